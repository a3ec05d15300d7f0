"""Operators that turn a raw text corpus into training data for language models.

Spark handles partitioning, shuffles and joins, while tasks process Arrow batches with NumPy.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

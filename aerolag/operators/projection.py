"""Predicate pushdown barriers that prevent repeated evaluation of expensive expressions.

When Spark pushes a filter below a projection, it inlines the projected expression at every
reference, which can parse the same document many times. It cannot push a filter below the generator
that produces a column, so these functions pass values through a single-element ``explode``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream."""
    # Use a separate projection so the expression gets codegen, which a generator may not.
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, so computed columns are not re-evaluated."""
    return (
        df.withColumn("_keep", F.explode(F.array(condition)))
        .filter("_keep")
        .drop("_keep")
    )

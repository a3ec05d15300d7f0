"""Structured Streaming jobs that read from landing directories.

Responses can arrive arbitrarily late and must still be processed, which rules out watermarks.
Instead of holding all history in the state store, most jobs append each micro-batch to an
intermediate table partitioned by hour and recompute only the hours affected by that batch.

Each module provides ``start_...`` functions, which run a job on any stream, and queries taking
``(spark, data_dir)``, which replay a stored table through that job and return its final output.
"""

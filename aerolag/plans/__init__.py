"""Batch jobs and reports.

Each module has functions that implement its logic on DataFrames and stores, and query entry points
that take ``(spark, data_dir)`` and run them on the tables in a data directory. Queries that write
output use a new scratch store and never modify their inputs.
"""

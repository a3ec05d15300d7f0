"""File-based streaming sources."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from aerolag.sources.schemas import TABLE_SCHEMAS
from aerolag.sources.tables import scan_table
from aerolag.storage.scratch import scratch_store
from aerolag.storage.store import Store


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    *,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from a landing directory using the declared schema of an input table."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing_dir)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, batches: int = 3
) -> DataFrame:
    """Replay an input table unchanged in roughly ``batches`` micro-batches, as in a backfill.

    A plain directory with enough files is streamed in place; any other table is copied first.
    """
    df = scan_table(spark, data_dir, table)
    landing_dir = f"{data_dir}/{table}.parquet"
    if len(df.inputFiles()) < batches or Store(spark, data_dir).table(table).exists():
        landing_dir = scratch_store(spark, "landing").path(table)
        rows_per_file = ceil(
            df.count() / (batches * spark.sparkContext.defaultParallelism)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(landing_dir)
        df = spark.read.schema(df.schema).parquet(landing_dir)
    files_per_batch = ceil(len(df.inputFiles()) / batches)
    return read_landing(spark, landing_dir, table, files_per_batch=files_per_batch)

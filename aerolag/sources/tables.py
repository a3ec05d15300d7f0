"""Read input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aerolag.session import apply_execution_settings
from aerolag.sources.schemas import TABLE_SCHEMAS
from aerolag.storage.history import read_stored
from aerolag.storage.store import Store

# Maps each unparsed table to a repartition key that distributes its rows evenly.
_RAW_TABLE_REPARTITION_KEYS = {
    "flight_csv_lines": "line_no",
    "weather_responses": "response_id",
    "state_responses": "response_id",
}


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a table from the store at ``data_dir``, falling back to ``NAME.parquet``."""
    apply_execution_settings(spark)
    store = Store(spark, data_dir)
    if store.table(name).exists():
        return read_stored(store, name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning raw tables for parallel parsing.

    Parsing a row costs far more than shuffling it, and raw text compresses so well that a few files
    can hold many rows. A raw table is repartitioned across all cores if its scan would underuse them.
    """
    df = scan_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if name in _RAW_TABLE_REPARTITION_KEYS and df.rdd.getNumPartitions() <= parallelism:
        return df.repartition(parallelism, _RAW_TABLE_REPARTITION_KEYS[name])
    return df

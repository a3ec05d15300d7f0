"""SparkSession setup and recommended configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings affect only execution and storage, never query results.
EXECUTION_SETTINGS = {
    # Split skewed partitions in shuffle joins, even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default timestamp encoding has no Parquet statistics for row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # With the default open cost, many small files cause all large files to be packed into one task.
    "spark.sql.files.openCostInBytes": "256k",
    # Prevent per-airport sketches from falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Parse JSON with duplicate keys directly; the repair fallback would give the same result.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "aerolag",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with ``SESSION_SETTINGS``, overridden by ``settings``.

    Also applies ``EXECUTION_SETTINGS``, unless already set by the cluster or ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    apply_execution_settings(spark)
    return spark


def apply_execution_settings(spark: SparkSession) -> None:
    """Apply any ``EXECUTION_SETTINGS`` that are not already set on the session.

    They stay set, so they also apply to jobs in other threads and to lazily evaluated results.
    """
    for key, value in EXECUTION_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    current_values = {key: spark.conf.get(key, None) for key in settings}
    values_to_restore = {
        key: value for key, value in current_values.items() if value != settings[key]
    }
    for key in values_to_restore:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in values_to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

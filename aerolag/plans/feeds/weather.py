"""The weather history: all observations for the monitored airports, retained indefinitely."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.instants import DAY
from aerolag.sources.tables import read_table
from aerolag.sources.weather_feed import observations
from aerolag.storage.layouts import by_month, partition_start
from aerolag.storage.scratch import scratch_store
from aerolag.storage.store import Store, Table

WEATHER_TABLE = "weather_current"
WEATHER_LAYOUT = by_month("fetched_at", key="airport_code")

_MAX_MONTH_DURATION = 31 * DAY


def weather_table(store: Store) -> Table:
    """Return the store's weather history table."""
    return store.table(WEATHER_TABLE, WEATHER_LAYOUT)


def ingest_weather(responses: DataFrame, airports: DataFrame, history: Table) -> None:
    """Append the observations parsed from landed responses, without deduplicating.

    Failed and incomplete responses are dropped, and a batch without observations is a no-op.
    """
    history.append(observations(responses, airports))


def read_weather_between(history: Table, start: datetime, end: datetime) -> DataFrame:
    """Read the observations in ``[start, end)``, pruning partitions by month."""
    months = {
        month
        for month in history.partitions()
        if start - _MAX_MONTH_DURATION < partition_start(month) < end
    }
    return history.read(months).filter(
        (F.col("fetched_at") >= start) & (F.col("fetched_at") < end)
    )


def compact_weather(history: Table, since: datetime | None = None) -> None:
    """Deduplicate the history and compact it into fewer files.

    Month partitions that start before ``since``, if given, are skipped. Readers see the old
    version until the new one is committed. On a concurrent append, this fails and changes nothing.
    """
    version = history.version()
    months = {
        month
        for month in history.partitions()
        if since is None or partition_start(month) >= since
    }
    history.append(history.read(months).distinct(), dropping=months, read_at=version)


def _create_scratch_table(spark: SparkSession, data_dir: str) -> Table:
    history = weather_table(scratch_store(spark, "weather"))
    history.replace(read_table(spark, data_dir, WEATHER_TABLE))
    return history


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed weather responses to a scratch copy of the history, and return it."""
    history = _create_scratch_table(spark, data_dir)
    responses = read_table(spark, data_dir, "weather_responses")
    ingest_weather(
        responses, read_table(spark, data_dir, "monitored_airports"), history
    )
    return history.read()


def weather_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a scratch copy of the weather history, and return it."""
    history = _create_scratch_table(spark, data_dir)
    compact_weather(history)
    return history.read()

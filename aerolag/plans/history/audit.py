"""Post-load audit of row counts and delay metrics."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.plans.history.load import CODE_LISTS, with_delay_label
from aerolag.sources.tables import read_table
from aerolag.storage.history import FLIGHTS_TABLE, read_stored
from aerolag.storage.scratch import materialize
from aerolag.storage.store import Store

logger = logging.getLogger(__name__)


def audit_table(name: str, df: DataFrame) -> DataFrame:
    """Return a table's row count, plus the mean delay and delayed count for labelled flights."""
    is_flights = {"departure_delay", "is_delayed"} <= set(df.columns)
    delay, label = (
        ("departure_delay", "is_delayed") if is_flights else (F.lit(None), F.lit(None))
    )
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.avg(delay).alias("avg_departure_delay"),
        F.sum(label).cast("bigint").alias("delayed_flights"),
    )


def audit_store(
    store: Store, names: Sequence[str] = (*CODE_LISTS, FLIGHTS_TABLE)
) -> DataFrame:
    """Audit stored tables. Unreadable tables are logged and reported with null metrics."""

    def try_audit(name: str) -> DataFrame:
        try:
            return materialize(audit_table(name, read_stored(store, name)))
        except Exception:
            logger.exception("the audit of %s failed", name)
            placeholder = audit_table(name, store.spark.range(0))
            return placeholder.withColumn("row_count", F.lit(None).cast("bigint"))

    return reduce(DataFrame.unionByName, map(try_audit, names))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts for the already loaded tables, and delay metrics for all raw flights."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in (*CODE_LISTS, FLIGHTS_TABLE, "weather_current", "live_flights")
    }
    tables[FLIGHTS_TABLE] = with_delay_label(tables[FLIGHTS_TABLE])
    return reduce(
        DataFrame.unionByName, (audit_table(*entry) for entry in tables.items())
    )

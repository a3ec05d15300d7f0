"""Filtered lookups on the stored raw flights."""

from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.conditions import all_of
from aerolag.plans.history.load import store_flights
from aerolag.sources.tables import read_table
from aerolag.storage.scratch import scratch_store

# Filter columns that the history's layout is optimized for, in addition to the delay label.
_LOOKUPS = {
    "airline": ("airline",),
    "origin": ("origin_airport",),
    "destination": ("destination_airport",),
    "date": ("year", "month", "day"),
}


def look_up(flights: DataFrame, **filters: Any) -> DataFrame:
    """Return the total count, delayed count and mean delay of flights matching all ``filters``.

    The values are literals, so they are pushed down to prune partitions and Parquet row groups.
    """
    matched = flights.filter(
        all_of(F.col(name) == value for name, value in filters.items())
    )
    return matched.agg(
        F.count("*").alias("total_flights"),
        F.count_if(F.col("is_delayed") == 1).alias("delayed_flights"),
        F.avg("departure_delay").alias("avg_departure_delay"),
    )


def flight_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw flights and run each lookup using the first record with no null lookup keys."""
    stored = store_flights(
        read_table(spark, data_dir, "flights"), scratch_store(spark, "lookups")
    )
    columns = [name for names in _LOOKUPS.values() for name in names]
    sample_row = (
        stored.dropna(subset=columns).orderBy("record_id").select(*columns).first()
    )

    def run_lookup(lookup: str, **filters: Any) -> DataFrame:
        return look_up(stored, **filters).select(F.lit(lookup).alias("lookup"), "*")

    delayed_result = run_lookup("delayed", is_delayed=1)
    if sample_row is None:
        return delayed_result.limit(0)
    results = [
        run_lookup(lookup, **{name: sample_row[name] for name in names})
        for lookup, names in _LOOKUPS.items()
    ]
    return reduce(DataFrame.unionByName, [*results, delayed_result])

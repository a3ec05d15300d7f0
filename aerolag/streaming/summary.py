"""Streaming aggregation of flight records into the delay summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerolag.plans.models.staging import stage_flights
from aerolag.plans.models.summary import (
    SUMMARY_TABLE,
    delay_summary,
    sort_by_delay_rate,
)
from aerolag.session import overriding
from aerolag.storage.scratch import scratch_store
from aerolag.storage.store import Store
from aerolag.streaming.batches import start_job
from aerolag.streaming.landing import replay_table


def start_delay_summary(
    flights: DataFrame,
    store: Store,
    *,
    every: str | None = None,
    state_partitions: int = 4
) -> StreamingQuery:
    """Overwrite the summary table with the cumulative summary after each batch.

    Spark's state store holds the unrounded totals: one row per summary row, regardless of the
    number of flights, so no watermark is needed to bound it. Every batch writes files for each
    state partition, and ``state_partitions`` is fixed for a checkpoint by its first run.
    """
    summary_table = store.table(SUMMARY_TABLE)
    with overriding(
        flights.sparkSession, {"spark.sql.shuffle.partitions": str(state_partitions)}
    ):
        return start_job(
            "delay_summary",
            delay_summary(stage_flights(flights)),
            store,
            lambda batch: summary_table.replace(batch.rows),
            every=every,
            output_mode="complete",
        )


def delay_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flight records as a stream and return the delay summary."""
    store = scratch_store(spark, "summary-stream")
    start_delay_summary(
        replay_table(spark, data_dir, "flights"), store
    ).awaitTermination()
    return sort_by_delay_rate(store.read(SUMMARY_TABLE))

"""Streaming ingestion of the weather and aircraft feeds into the tables the batch jobs use."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerolag.plans.feeds.live import RETENTION, append_positions, live_table
from aerolag.plans.feeds.weather import weather_table
from aerolag.sources.state_feed import positions
from aerolag.sources.tables import read_table
from aerolag.sources.weather_feed import observations
from aerolag.storage.scratch import scratch_store
from aerolag.storage.store import Store
from aerolag.streaming.batches import MicroBatch, start_job
from aerolag.streaming.landing import replay_table


def start_weather_ingest(
    responses: DataFrame,
    monitored: DataFrame,
    store: Store,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append the observations in a stream of responses to the weather history."""
    history_table = weather_table(store)
    stream = observations(responses, monitored)
    return start_job(
        "weather_ingest",
        stream,
        store,
        lambda batch: batch.append_to(history_table),
        every=every,
    )


def start_live_ingest(
    responses: DataFrame,
    store: Store,
    *,
    retention: timedelta = RETENTION,
    every: str | None = None,
) -> StreamingQuery:
    """Append the positions in a stream of snapshots to the live table, expiring old ones."""
    positions_table = live_table(store)

    def append_batch(batch: MicroBatch) -> None:
        if not batch.is_in(positions_table):
            append_positions(
                batch.rows, positions_table, retention=retention, marks=batch.marks
            )

    return start_job(
        "live_ingest", positions(responses), store, append_batch, every=every
    )


def weather_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of raw weather responses and return the weather history."""
    store = scratch_store(spark, "weather-stream")
    responses = replay_table(spark, data_dir, "weather_responses")
    monitored = read_table(spark, data_dir, "monitored_airports")
    start_weather_ingest(responses, monitored, store).awaitTermination()
    return weather_table(store).read()


def live_flights_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the snapshot stream and return the positions in the 24-hour retention window."""
    store = scratch_store(spark, "live-stream")
    start_live_ingest(
        replay_table(spark, data_dir, "state_responses"), store
    ).awaitTermination()
    return live_table(store).read()

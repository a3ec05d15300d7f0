"""Hourly traffic metrics from the stream of aircraft snapshots."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolag.functions.instants import HOUR, floor_timestamp
from aerolag.operators.spatial import join_within
from aerolag.sources.state_feed import positions
from aerolag.sources.tables import read_table
from aerolag.sources.weather_feed import observations
from aerolag.storage.layouts import by_hour
from aerolag.storage.scratch import scratch_store
from aerolag.storage.store import Store
from aerolag.streaming.batches import MicroBatch, start_job
from aerolag.streaming.landing import replay_table

CARRIER_TRAFFIC_TABLE = "airline_traffic"
AIRPORT_BOARD_TABLE = "airport_traffic_weather"
NEARBY_KM = 100.0


def start_carrier_traffic(
    responses: DataFrame, store: Store, *, every: str | None = None
) -> StreamingQuery:
    """Maintain exact hourly counts of aircraft and distinct positions for each carrier."""

    def aggregate_traffic(distinct_positions: DataFrame) -> DataFrame:
        return distinct_positions.groupBy("hour_start", "airline_icao").agg(
            F.count_distinct("icao24").alias("aircraft"),
            F.count("*").alias("positions"),
            F.avg("velocity").alias("avg_velocity"),
        )

    stream = _with_hour_start(positions(responses).dropna(subset="icao24"))
    return _start_hourly_aggregation(
        CARRIER_TRAFFIC_TABLE, stream, aggregate_traffic, store, every
    )


def start_airport_board(
    state_responses: DataFrame,
    weather_responses: DataFrame,
    monitored: DataFrame,
    store: Store,
    *,
    nearby_km: float = NEARBY_KM,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain hourly nearby traffic and weather metrics for each monitored airport.

    The two streams are unioned and grouped by airport and hour. This acts as a full outer join,
    without pairing every aircraft with every observation.
    """
    group_keys = ("airport_code", "hour_start")

    def aggregate_traffic_weather(distinct_df: DataFrame) -> DataFrame:
        return distinct_df.groupBy(*group_keys).agg(
            F.count("icao24").alias("nearby_aircraft"),
            F.count_distinct("fetched_at").alias("observations"),
            F.max("wind_speed_mph").alias("max_wind_mph"),
            F.min("visibility_m").alias("min_visibility_m"),
        )

    nearby_positions = join_within(
        positions(state_responses), monitored, "airport_code", nearby_km
    )
    traffic = _with_hour_start(nearby_positions).select(*group_keys, "icao24")
    weather = _with_hour_start(observations(weather_responses, monitored)).select(
        *group_keys, "fetched_at", "wind_speed_mph", "visibility_m"
    )
    stream = traffic.unionByName(weather, allowMissingColumns=True)
    return _start_hourly_aggregation(
        AIRPORT_BOARD_TABLE, stream, aggregate_traffic_weather, store, every
    )


def _with_hour_start(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_start", floor_timestamp("fetched_at", HOUR))


def _start_hourly_aggregation(
    table_name: str,
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    store: Store,
    every: str | None,
) -> StreamingQuery:
    """Maintain ``table_name`` as an hourly ``aggregate`` of the stream's distinct rows."""
    events_table = store.table(f"{table_name}_evidence", by_hour("hour_start"))
    result_table = store.table(table_name, by_hour("hour_start"))

    def process_batch(batch: MicroBatch) -> None:
        batch_hours = batch.append_to(events_table)
        result_table.append(
            aggregate(events_table.read(batch_hours).distinct()), dropping=batch_hours
        )

    return start_job(table_name, stream, store, process_batch, every=every)


def airline_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the snapshot stream and return each carrier's hourly airborne traffic."""
    store = scratch_store(spark, "airline-traffic")
    responses = replay_table(spark, data_dir, "state_responses")
    start_carrier_traffic(responses, store).awaitTermination()
    return store.read(CARRIER_TRAFFIC_TABLE)


def airport_traffic_weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both streams and return hourly nearby traffic and weather per monitored airport."""
    store = scratch_store(spark, "airport-board")
    start_airport_board(
        replay_table(spark, data_dir, "state_responses"),
        replay_table(spark, data_dir, "weather_responses"),
        read_table(spark, data_dir, "monitored_airports"),
        store,
    ).awaitTermination()
    return store.read(AIRPORT_BOARD_TABLE)

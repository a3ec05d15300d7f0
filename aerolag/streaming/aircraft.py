"""Per-aircraft latest positions and sessionization over the snapshot stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolag.functions.conditions import holds
from aerolag.functions.instants import (
    HOUR,
    floor_timestamp,
    follows_within,
    from_epoch_micros,
    period_number,
)
from aerolag.operators.grouping import last_per_key
from aerolag.plans.reports.live import MAX_SIGHTING_GAP
from aerolag.sources.schemas import POSITION_SCHEMA
from aerolag.sources.state_feed import positions
from aerolag.storage.layouts import Partition, by_hour, hour_partition, partition_start
from aerolag.storage.scratch import cached, scratch_store
from aerolag.storage.store import Store
from aerolag.streaming.batches import MicroBatch, start_job
from aerolag.streaming.landing import replay_table

LATEST_POSITIONS_TABLE = "latest_positions"
SESSIONS_TABLE = "aircraft_sessions"

_CALLSIGN_SET = "callsigns_seen"


def start_latest_positions(
    responses: DataFrame, store: Store, *, every: str | None = None
) -> StreamingQuery:
    """Upsert each aircraft's latest position into a table keyed by ``icao24``.

    Existing and incoming rows are ranked together, so neither a late response nor a replayed batch
    can overwrite a newer position. The table is not partitioned, because a single snapshot updates
    aircraft across the whole fleet.
    """
    latest_table = store.table(LATEST_POSITIONS_TABLE)

    def upsert(batch: MicroBatch) -> None:
        candidates = (
            latest_table.read().unionByName(batch.rows)
            if latest_table.exists()
            else batch.rows
        )
        latest_table.replace(
            last_per_key(
                candidates, ["icao24"], ["fetched_at", "response_id", "vector_no"]
            )
        )

    stream = positions(responses, "response_id", "vector_no").dropna(subset="icao24")
    return start_job(LATEST_POSITIONS_TABLE, stream, store, upsert, every=every)


def build_partial_sessions(
    sightings: DataFrame, existing_sightings: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Aggregate new sightings into one partial session per aircraft and ``max_gap`` time bucket.

    A sighting whose aircraft and timestamp are already in ``existing_sightings`` may add a
    callsign, but is not counted again.
    """
    join_keys = ["icao24", "fetched_at"]
    existing_keys = (
        existing_sightings.select(join_keys)
        .distinct()
        .withColumn("is_held", F.lit(True))
    )
    return (
        sightings.join(existing_keys, join_keys, "left")
        .groupBy("icao24", period_number("fetched_at", max_gap).alias("slot"))
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count_distinct(F.when(F.isnull("is_held"), F.col("fetched_at"))).alias(
                "sightings"
            ),
            F.collect_set("callsign").alias(_CALLSIGN_SET),
        )
        .drop("slot")
    )


def merge_sessions(partial_sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each aircraft's partial and existing sessions that are at most ``max_gap`` apart."""
    aircraft_window = Window.partitionBy("icao24").orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    callsigns = F.array_distinct(F.flatten(F.collect_list(_CALLSIGN_SET)))
    return (
        partial_sessions.withColumn(
            "opens", ~holds(follows_within(previous_end, "first_seen", max_gap))
        )
        .withColumn("session", F.count_if("opens").over(aircraft_window))
        .groupBy("icao24", "session")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
            F.size(callsigns).cast("bigint").alias("callsigns"),
            callsigns.alias(_CALLSIGN_SET),
        )
        .drop("session")
    )


def start_aircraft_sessions(
    responses: DataFrame,
    store: Store,
    *,
    max_gap: timedelta = MAX_SIGHTING_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the sessions table, including open sessions.

    Each session stores its count and callsigns, so a batch is merged into it without reading its
    earlier sightings, regardless of session length. Sessions are partitioned by end hour. Those
    that ended over ``max_gap`` before the batch's first hour are not read, and a partition is
    rewritten only if the batch adds to one of its sessions.
    """
    sightings_table = store.table(f"{SESSIONS_TABLE}_evidence", by_hour("fetched_at"))
    sessions_table = store.table(SESSIONS_TABLE, by_hour("last_seen"))

    def upsert_sessions(sightings: DataFrame, batch: MicroBatch) -> None:
        batch_hours = _collect_hour_partitions(sightings, "fetched_at")
        existing_sightings = (
            sightings_table.read(batch_hours)
            if sightings_table.exists()
            else sightings.limit(0)
        )
        partial_sessions = build_partial_sessions(
            sightings, existing_sightings, max_gap
        )
        affected_hours = set()
        if batch_hours and sessions_table.exists():
            cutoff = min(map(partition_start, batch_hours)) - max_gap - HOUR
            recent_hours = {
                hour
                for hour in sessions_table.partitions()
                if partition_start(hour) > cutoff
            }
            affected_hours = _collect_hour_partitions(
                _find_affected_sessions(
                    sessions_table.read(recent_hours), partial_sessions, max_gap
                ),
                "last_seen",
            )
            partial_sessions = partial_sessions.unionByName(
                sessions_table.read(affected_hours).drop("callsigns")
            )
        sessions_table.append(
            merge_sessions(partial_sessions, max_gap),
            dropping=affected_hours,
            marks=batch.marks,
        )

    def process_batch(batch: MicroBatch) -> None:
        # Commit sessions first, so every stored sighting is already counted in a session.
        with cached(batch.rows.distinct()) as sightings:
            if not batch.is_in(sessions_table):
                upsert_sessions(sightings, batch)
            batch.append_to(sightings_table, sightings.drop("callsign"))

    stream = (
        positions(responses)
        .dropna(subset="icao24")
        .select("icao24", "fetched_at", "callsign")
    )
    return start_job(SESSIONS_TABLE, stream, store, process_batch, every=every)


def _find_affected_sessions(
    sessions: DataFrame, partial_sessions: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return sessions overlapping or within ``max_gap`` of the same aircraft's partial sessions."""
    new_intervals = partial_sessions.selectExpr(
        "icao24 AS aircraft", "first_seen AS begins", "last_seen AS ends"
    )
    join_condition = (
        (F.col("icao24") == F.col("aircraft"))
        & follows_within("last_seen", "begins", max_gap)
        & follows_within("ends", "first_seen", max_gap)
    )
    return sessions.join(new_intervals, join_condition, "left_semi")


def _collect_hour_partitions(df: DataFrame, time_col: str) -> set[Partition]:
    hours = df.select(F.unix_micros(floor_timestamp(time_col, HOUR))).distinct()
    return {hour_partition(from_epoch_micros(micros)) for (micros,) in hours.collect()}


def latest_positions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the snapshot stream and return each aircraft's last known airborne position."""
    store = scratch_store(spark, "latest-positions")
    responses = replay_table(spark, data_dir, "state_responses")
    start_latest_positions(responses, store).awaitTermination()
    return store.read(LATEST_POSITIONS_TABLE).select(*POSITION_SCHEMA.names)


def aircraft_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the snapshot stream and return each aircraft's activity sessions."""
    store = scratch_store(spark, "aircraft-sessions")
    responses = replay_table(spark, data_dir, "state_responses")
    start_aircraft_sessions(responses, store).awaitTermination()
    return store.read(SESSIONS_TABLE).drop(_CALLSIGN_SET)

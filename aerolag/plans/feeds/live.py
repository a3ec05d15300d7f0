"""The live table: the positions of airborne aircraft over the last 24 hours.

The table is partitioned by hour, so expiry drops whole partitions and rewrites only the one that
contains the cutoff. Positions exactly at the cutoff are retained.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.instants import HOUR, from_epoch_micros
from aerolag.sources.schemas import STATE_VECTOR_SCHEMA
from aerolag.sources.state_feed import UNITED_STATES, explode_vectors, positions
from aerolag.sources.tables import read_table
from aerolag.storage.layouts import Partition, by_hour, partition_start
from aerolag.storage.scratch import cached, scratch_store
from aerolag.storage.store import Store, Table

LIVE_TABLE = "live_flights"
LIVE_LAYOUT = by_hour("fetched_at")
RETENTION = timedelta(hours=24)

_CLOCK_KEY = "clock"


def live_table(store: Store) -> Table:
    """Return the store's live positions table."""
    return store.table(LIVE_TABLE, LIVE_LAYOUT)


def append_positions(
    rows: DataFrame,
    live: Table,
    *,
    retention: timedelta = RETENTION,
    marks: Mapping[str, int] | None = None,
) -> None:
    """Append positions and expire old ones in the same commit.

    Retention is measured from the latest ``fetched_at`` ever appended, not wall-clock time, so a
    feed outage expires nothing and late-arriving data cannot recreate expired partitions.
    """
    with cached(rows):
        batch_max_micros = _max_fetched_at_micros(rows)
        if batch_max_micros is None:
            live.append(rows)
            return
        version = live.version()
        high_water_mark = max(
            batch_max_micros, live.mark(_CLOCK_KEY) or batch_max_micros
        )
        cutoff = from_epoch_micros(high_water_mark) - retention
        unexpired = rows.filter(F.col("fetched_at") >= cutoff)
        stale_hours = _list_partitions_before(live, cutoff)
        if stale_hours:
            unexpired = unexpired.unionByName(
                _read_unexpired_rows(live, stale_hours, cutoff)
            )
        marks = {**(marks or {}), _CLOCK_KEY: high_water_mark}
        live.append(unexpired, dropping=stale_hours, marks=marks, read_at=version)


def expire_positions(
    live: Table, clock: datetime | None = None, retention: timedelta = RETENTION
) -> None:
    """Delete positions older than ``clock - retention``.

    ``clock`` defaults to the latest ``fetched_at`` in the table.
    """
    version = live.version()
    if not live.partitions():
        return
    if clock is None:
        latest_hour = max(live.partitions(), key=partition_start)
        clock = from_epoch_micros(_max_fetched_at_micros(live.read({latest_hour})))
    cutoff = clock - retention
    stale_hours = _list_partitions_before(live, cutoff)
    if stale_hours:
        live.append(
            _read_unexpired_rows(live, stale_hours, cutoff),
            dropping=stale_hours,
            read_at=version,
        )


def _max_fetched_at_micros(rows: DataFrame) -> int | None:
    return rows.agg(F.unix_micros(F.max("fetched_at"))).first()[0]


def _list_partitions_before(live: Table, cutoff: datetime) -> set[Partition]:
    return {hour for hour in live.partitions() if partition_start(hour) < cutoff}


def _read_unexpired_rows(
    live: Table, stale_hours: set[Partition], cutoff: datetime
) -> DataFrame:
    """Read unexpired rows from the stale partitions; only the one spanning the cutoff has any."""
    boundary_hours = {
        hour for hour in stale_hours if partition_start(hour) + HOUR > cutoff
    }
    return live.read(boundary_hours).filter(F.col("fetched_at") >= cutoff)


def _create_scratch_table(spark: SparkSession, data_dir: str) -> Table:
    live = live_table(scratch_store(spark, "live"))
    live.replace(read_table(spark, data_dir, LIVE_TABLE))
    return live


def state_vectors_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all state vectors into typed columns and flag those inside the bounding box."""
    vectors = explode_vectors(read_table(spark, data_dir, "state_responses")).filter(
        "is_vector"
    )
    in_box = UNITED_STATES.filters()["in_box"].alias("in_box")
    return vectors.select(
        "response_id", "vector_no", "fetched_at", *STATE_VECTOR_SCHEMA.names, in_box
    )


def live_flights_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed snapshots to a scratch copy of the live table; return the retained rows."""
    live = _create_scratch_table(spark, data_dir)
    append_positions(positions(read_table(spark, data_dir, "state_responses")), live)
    return live.read()


def live_flights_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retention policy to a scratch copy of the live table; return the retained rows."""
    live = _create_scratch_table(spark, data_dir)
    expire_positions(live)
    return live.read()

"""Merge-on-read raw flight history, which appends corrections instead of rewriting their months.

Corrections are sparse and spread across all months. Each merge writes its corrections to a new
``revision``, and reads filter out records superseded by a later revision. Run compaction to merge
the revisions back into revision 0 when read performance degrades.
"""

import logging
from collections.abc import Collection
from dataclasses import replace
from secrets import randbits

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.functions.text import quoted
from aerolag.operators.lookup import sparse_join
from aerolag.operators.projection import with_column_once
from aerolag.session import overriding
from aerolag.storage.layouts import (
    SMALL_PAGE_OPTIONS,
    Layout,
    Partition,
    interleaved_sql,
)
from aerolag.storage.store import Store, Table

logger = logging.getLogger(__name__)

FLIGHTS_TABLE = "flights"
# Natural key of a flight. A record with a null key column never matches another record.
FLIGHT_KEY = ["year", "month", "day", "flight_number", "_airline", "_origin"]

_CODE_COLUMNS = ("origin_airport", "airline", "destination_airport")
# Month and label filters prune partitions. Clustering lets airline and origin filters skip files.
# Within a file, rows are sorted by a key that interleaves the day and each code's first letter.
_LAYOUT = Layout(
    partition_by=("revision", "year", "month", "is_delayed"),
    cluster_by=("origin_airport", "airline"),
    sort_by=(
        interleaved_sql(
            "day", *(f"ascii({code}) - 64" for code in _CODE_COLUMNS), bits=5
        ),
        *_CODE_COLUMNS,
    ),
    options=SMALL_PAGE_OPTIONS,
)
# Up to roughly this row count a month fits in one file, so clustering would only create small files.
_SMALL_FLIGHT_COUNT = 20_000_000
_LAST_CHANGE_KEY = "change_id"
_NEXT_RECORD_ID_KEY = "next_record_id"
# Size of the ID range that ``monotonically_increasing_id`` reserves for each task.
_IDS_PER_TASK = 2**33
# Only Spark's V2 Parquet reader supports aggregate pushdown to footer statistics.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}

Month = tuple[int, int]


def with_flight_key(flights: DataFrame) -> DataFrame:
    """Add the trimmed airline and origin columns used in ``FLIGHT_KEY``."""
    return flights.withColumns(
        {"_airline": F.trim("airline"), "_origin": F.trim("origin_airport")}
    )


def new_change_id() -> int:
    """Generate a random ID that identifies a change in ``FlightHistory.state``."""
    return randbits(63)


class FlightHistory:
    """A store's table of labelled raw flights."""

    def __init__(self, store: Store):
        self.table = store.table(FLIGHTS_TABLE, _LAYOUT)

    def state(self) -> str:
        """Return an identifier for the current snapshot, which changes with every commit."""
        return f"{self.table.version()}:{self.table.mark(_LAST_CHANGE_KEY)}"

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read the current records, optionally restricted to ``months``."""
        partitions = self._partitions(months)
        return self._corrected(self.table.read(partitions), partitions)

    def around_last_add(self) -> tuple[DataFrame, DataFrame]:
        """Return the snapshot before the last commit and the records that commit appended.

        The last commit must be an ``add``.
        """
        revision = self.table.version() - 1
        df = self.table.read()
        is_added = self.table.in_newest_write()
        prior_partitions = {p for p in self.table.partitions() if p[0] != str(revision)}
        added_df = df.filter(is_added).withColumn(
            "supersedes", F.col("revision") == revision
        )
        return self._corrected(df.filter(~is_added), prior_partitions), added_df.drop(
            "revision"
        )

    def replace(self, flights: DataFrame, approx_count: int) -> None:
        """Overwrite the history, using the approximate row count to decide whether to cluster."""
        layout = (
            _LAYOUT
            if approx_count > _SMALL_FLIGHT_COUNT
            else replace(_LAYOUT, cluster_by=())
        )
        Table(self.table.spark, self.table.path, layout).replace(
            _with_initial_revision(flights)
        )

    def add(self, records: DataFrame, change_id: int, read_version: int) -> None:
        """Append materialized records; one flagged ``supersedes`` replaces its flight's records.

        If the table has a ``record_id`` column, new IDs are higher than any previously assigned.
        """
        marks = {_LAST_CHANGE_KEY: change_id}
        if "record_id" in self.table.read(()).columns:
            first_id = self.table.mark(_NEXT_RECORD_ID_KEY)
            if first_id is None:
                first_id = self._id_above_stored()
            marks[_NEXT_RECORD_ID_KEY] = (
                first_id + records.rdd.getNumPartitions() * _IDS_PER_TASK
            )
            records = records.withColumn(
                "record_id", first_id + F.monotonically_increasing_id()
            )
        revision = F.when(F.col("supersedes"), read_version).otherwise(0)
        df = records.withColumn("revision", revision).drop("supersedes")
        self.table.append(df, marks=marks, read_at=read_version)

    def compact(self) -> None:
        """Rewrite the months that have corrections, dropping superseded records."""
        version = self.table.version()
        months = {
            (int(p[1]), int(p[2])) for p in self.table.partitions() if p[0] != "0"
        }
        compacted_df = _with_initial_revision(self.read(months))
        self.table.append(
            compacted_df, dropping=self._partitions(months), read_at=version
        )

    def _corrected(self, df: DataFrame, partitions: set[Partition]) -> DataFrame:
        """Filter out the rows of ``df`` that are superseded by a correction in ``partitions``."""
        correction_partitions = {
            partition for partition in partitions if partition[0] != "0"
        }
        if not correction_partitions:
            return df.drop("revision")
        corrections = with_flight_key(self.table.read(correction_partitions))
        latest_revisions = corrections.groupBy(*FLIGHT_KEY).agg(
            F.max("revision").alias("newest")
        )
        return (
            sparse_join(with_flight_key(df), latest_revisions, FLIGHT_KEY, "left")
            .filter(F.isnull("newest") | (F.col("revision") >= F.col("newest")))
            .select(*map(quoted, df.columns))
            .drop("revision")
        )

    def _id_above_stored(self) -> int:
        next_id = F.zeroifnull(F.max("record_id")) + 1
        try:
            with overriding(self.table.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
                return self.table.read().agg(next_id).first()[0]
        except Py4JJavaError:
            # A file with only null IDs has no max statistic. Any other error also fails the scan.
            logger.warning(
                "the footers of %s give no last record_id; scanning it", self.table.path
            )
            return self.table.read().agg(next_id).first()[0]

    def _partitions(self, months: Collection[Month] | None) -> set[Partition]:
        month_keys = {(str(year), str(month)) for year, month in months or ()}
        return {
            p for p in self.table.partitions() if months is None or p[1:3] in month_keys
        }


def read_stored(store: Store, name: str) -> DataFrame:
    """Read a table's current rows from a store, applying corrections for the flight history."""
    return FlightHistory(store).read() if name == FLIGHTS_TABLE else store.read(name)


def _with_initial_revision(flights: DataFrame) -> DataFrame:
    # If Spark detects a constant partition column, its writer discards the layout's sort order.
    return with_column_once(flights, "revision", F.lit(0))

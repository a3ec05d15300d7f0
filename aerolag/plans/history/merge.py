"""Deduplicate flight reports and upsert corrections into the history."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.conditions import holds
from aerolag.operators.grouping import last_per_key
from aerolag.operators.lookup import materialise_lookup, sparse_join
from aerolag.plans.history.load import store_flights, with_delay_label
from aerolag.plans.models.names import refresh_views
from aerolag.sources.flight_csv import parse_flight_records, read_deliveries
from aerolag.sources.schemas import FLIGHT_RECORD_SCHEMA
from aerolag.sources.tables import read_table
from aerolag.sources.text_files import CsvFiles
from aerolag.storage.history import (
    FLIGHT_KEY,
    FlightHistory,
    new_change_id,
    with_flight_key,
)
from aerolag.storage.scratch import materialize, materialize_with_metrics, scratch_store
from aerolag.storage.store import Store


def latest_reports(flights: DataFrame) -> DataFrame:
    """Return the most recently loaded report of each flight, with its total ``report_count``.

    Duplicates are rare and are detected using only the key columns.
    """
    keyed = with_flight_key(flights)
    duplicate_keys = (
        keyed.dropna(subset=FLIGHT_KEY)
        .groupBy(*FLIGHT_KEY)
        .agg(F.max("record_id").alias("last_id"), F.count("*").alias("reports"))
        .filter(F.col("reports") > 1)
    )
    return (
        keyed.join(materialise_lookup(duplicate_keys), FLIGHT_KEY, "left")
        .filter(F.isnull("last_id") | (F.col("record_id") == F.col("last_id")))
        .select(*flights.columns, F.coalesce("reports", F.lit(1)).alias("report_count"))
    )


def get_latest_delivered_records(delivery: CsvFiles) -> DataFrame:
    """Return each flight's last record in file and line order, dropping records with null keys."""
    order_columns = ("file_id", "line_no")
    keyed = with_flight_key(parse_flight_records(delivery, *order_columns)).dropna(
        subset=FLIGHT_KEY
    )
    return last_per_key(keyed, FLIGHT_KEY, order_columns).drop(*order_columns)


@dataclass(frozen=True)
class MergePlan:
    """A merge that has been computed but not yet committed.

    The ``incoming`` records, each tagged with a ``merge_action``, supersede the ``replaced`` ones.
    Only records whose ``differs`` flag is set are written, and existing files are never rewritten.
    """

    store: Store
    read_at: int
    incoming: DataFrame
    replaced: DataFrame
    changes: int
    change_id: int = field(default_factory=new_change_id)

    @property
    def state_after(self) -> str:
        """The expected state of the history after this merge commits its changes."""
        return f"{self.read_at + 1}:{self.change_id}"

    def commit(self) -> None:
        """Commit the merge. This is a no-op if there are no changes."""
        if self.changes:
            supersedes = (F.col("merge_action") == "updated").alias("supersedes")
            records = self.incoming.filter("differs").select(
                *FLIGHT_RECORD_SCHEMA.names, supersedes
            )
            FlightHistory(self.store).add(
                with_delay_label(records), self.change_id, self.read_at
            )
            refresh_views(self.store)

    def outcome(self) -> DataFrame:
        """Return the full history after the commit, with this merge's ``merge_action`` per row."""
        history = FlightHistory(self.store)
        if history.state() == self.state_after:
            tagged = self._marked(*history.around_last_add())
        else:
            actions = self.incoming.select(*FLIGHT_KEY, "merge_action")
            tagged = sparse_join(
                with_flight_key(history.read()), actions, FLIGHT_KEY, "left"
            )
        result = tagged.select(*FLIGHT_RECORD_SCHEMA.names, "merge_action")
        return result.fillna({"merge_action": "untouched"})

    def _marked(self, before: DataFrame, written: DataFrame) -> DataFrame:
        """Union the retained reports and newly written records, tagged with their merge actions.

        A single join drops the superseded reports and tags those that were redelivered unchanged.
        The written records need no join, so inserts are excluded from the lookup.
        """
        updates = self.incoming.filter("merge_action = 'updated'").select(
            *FLIGHT_KEY, "differs"
        )
        retained = (
            sparse_join(with_flight_key(before), updates, FLIGHT_KEY, "left")
            .filter(~holds(F.col("differs")))
            .withColumn("merge_action", F.when(F.isnotnull("differs"), "updated"))
        )
        action = F.when(F.col("supersedes"), "updated").otherwise("inserted")
        upserted = written.withColumn("merge_action", action)
        return retained.unionByName(upserted, allowMissingColumns=True)


def plan_merge(store: Store, delivery: CsvFiles) -> MergePlan:
    """Plan an upsert of delivered files with a single scan of only the affected month partitions.

    A flight's last delivered record replaces all its stored reports, or is inserted if it has none.
    A record identical to the only stored report is a no-op, so that report keeps its ``record_id``.
    """
    history = FlightHistory(store)
    version = history.table.version()
    latest, delivery_metrics = materialize_with_metrics(
        get_latest_delivered_records(delivery),
        months=F.collect_set(F.struct("year", "month")),
    )
    existing = with_flight_key(history.read(delivery_metrics["months"]))
    replaced = materialize(
        sparse_join(existing, latest.select(*FLIGHT_KEY), FLIGHT_KEY, "semi")
    )

    record = F.struct(*FLIGHT_RECORD_SCHEMA.names)
    reports = replaced.groupBy(*FLIGHT_KEY).agg(
        F.count("*").alias("reports"), F.any_value(record).alias("stored")
    )
    merge_columns = {
        "merge_action": F.when(F.isnull("reports"), "inserted").otherwise("updated"),
        "differs": ~(
            F.col("reports").eqNullSafe(1) & F.col("stored").eqNullSafe(record)
        ),
    }
    incoming, merge_metrics = materialize_with_metrics(
        latest.join(reports, FLIGHT_KEY, "left")
        .withColumns(merge_columns)
        .drop("reports", "stored"),
        changes=F.count_if("differs"),
    )
    return MergePlan(store, version, incoming, replaced, merge_metrics["changes"])


def flights_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the raw history without duplicate or superseded reports, and return it."""
    latest = latest_reports(read_table(spark, data_dir, "flights"))
    return scratch_store(spark, "latest-reports").save("flights_latest_reports", latest)


def flights_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered flight files into a scratch copy of the history, and return it."""
    store = scratch_store(spark, "upsert")
    store_flights(read_table(spark, data_dir, "flights"), store)
    merge_plan = plan_merge(store, read_deliveries(spark, data_dir))
    merge_plan.commit()
    return merge_plan.outcome()

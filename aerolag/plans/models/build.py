"""Build the staging, feature and summary models in dependency order."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.plans.history.load import store_flights
from aerolag.plans.history.merge import plan_merge
from aerolag.plans.models.features import (
    FEATURES_TABLE,
    STATISTICS_TABLE,
    build_flight_features,
    compute_group_statistics,
)
from aerolag.plans.models.names import open_store, refresh_views
from aerolag.plans.models.staging import STAGING_VIEW, stage_flights
from aerolag.plans.models.summary import (
    SUMMARY_TABLE,
    delay_summary,
    sort_by_delay_rate,
)
from aerolag.sources.flight_csv import read_deliveries
from aerolag.sources.tables import read_table
from aerolag.storage.history import FLIGHTS_TABLE
from aerolag.storage.scratch import scratch_store
from aerolag.storage.store import Store


def build_models(flights: DataFrame, store: Store) -> DataFrame:
    """Define staging as a view, rebuild the feature and summary tables, and report on each.

    All three can then be queried by name in this session, or in any other after ``open_store``.
    Tables from an earlier or interrupted build are overwritten. The group statistics are also
    saved, to build features for flights that are delivered later.
    """
    staged = stage_flights(flights)
    statistics = store.save(STATISTICS_TABLE, compute_group_statistics(staged))
    features = store.save(FEATURES_TABLE, build_flight_features(staged, statistics))
    summary = sort_by_delay_rate(store.save(SUMMARY_TABLE, delay_summary(features)))
    refresh_views(store)
    models = {STAGING_VIEW: staged, FEATURES_TABLE: features, SUMMARY_TABLE: summary}
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return describe_models(store)


def describe_models(store: Store) -> DataFrame:
    """Return each model's row count and delayed flight count, read through the session catalog."""

    def describe_model(name: str, delayed_count: Column) -> DataFrame:
        return store.spark.table(name).agg(
            F.lit(name).alias("model_name"),
            F.lit("table" if store.table(name).exists() else "view").alias("stored_as"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(delayed_count)).alias("delayed_flights"),
        )

    delayed_counts = {
        STAGING_VIEW: F.col("is_delayed"),
        FEATURES_TABLE: F.col("is_delayed"),
        # Every staged flight is counted in exactly one of the summary's month rows.
        SUMMARY_TABLE: F.when(F.col("dimension") == "month", F.col("delayed_flights")),
    }
    return reduce(
        DataFrame.unionByName,
        (describe_model(*model) for model in delayed_counts.items()),
    )


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging, features and summary from the raw flights and return the build report."""
    return build_models(
        read_table(spark, data_dir, "flights"), scratch_store(spark, "models")
    )


def reopen_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen a built store in a new session, merge a delivery and rebuild; report each phase."""
    root = scratch_store(spark, "models").root
    report_store = scratch_store(spark, "report")
    initial = Store(spark.newSession(), root)
    reopened = Store(spark.newSession(), root)
    build_models(
        store_flights(read_table(initial.spark, data_dir, "flights"), initial), initial
    )

    # Each report is pinned to the files its views reference when the phase ends; later writes keep
    # those files. All reports run in one query, so phases that share a model reuse its scan.
    phase_reports = []

    def record_phase(phase: str) -> None:
        model_counts = describe_models(reopened).drop("stored_as")
        phase_reports.append(model_counts.select(F.lit(phase).alias("phase"), "*"))

    open_store(reopened)
    record_phase("opened")
    plan_merge(reopened, read_deliveries(reopened.spark, data_dir)).commit()
    record_phase("merged")
    build_models(reopened.spark.table(FLIGHTS_TABLE), reopened)
    record_phase("rebuilt")
    report_store.table("phases").append(reduce(DataFrame.unionByName, phase_reports))
    return report_store.read("phases")

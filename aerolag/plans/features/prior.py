"""Point-in-time features that avoid target leakage, and AUC scores for the delay-rate features."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolag.operators.grouping import GROUP_NAME, aggregate_grouping_sets, key_columns
from aerolag.operators.lookup import materialise_lookups
from aerolag.operators.ranking import area_under_roc
from aerolag.plans.models.features import (
    BUCKET_FEATURES,
    GROUPS,
    STATISTIC_FEATURES,
    STATISTICS_TABLE,
    build_flight_features,
    compute_group_statistics,
)
from aerolag.plans.models.staging import stage_delivery, stg_flights
from aerolag.sources.flight_csv import read_deliveries
from aerolag.sources.text_files import CsvFiles
from aerolag.storage.scratch import scratch_store
from aerolag.storage.store import Store

_PRIOR_GROUPS = {group: GROUPS[group] for group in ("airline", "origin", "route")}
_PRIOR_FEATURES = tuple(
    f"{group}_{measure}"
    for group in _PRIOR_GROUPS
    for measure in ("prior_flights", "delay_rate")
)
_DATE_COLUMNS = ("year", "month", "day")


def with_prior_rates(staged: DataFrame) -> DataFrame:
    """Add the flight count and delay rate over all prior days, per airline, origin and route.

    Flights are pre-aggregated by group and day, so the running totals operate on daily rows.
    """
    daily_keys = {
        group: (*keys, *_DATE_COLUMNS) for group, keys in _PRIOR_GROUPS.items()
    }
    daily_counts = aggregate_grouping_sets(
        staged,
        daily_keys,
        F.count("*").alias("flights"),
        F.sum("is_delayed").alias("delayed"),
    )
    prior_days_window = (
        Window.partitionBy(GROUP_NAME, *key_columns(_PRIOR_GROUPS))
        .orderBy(*_DATE_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_counts = daily_counts.withColumns(
        {name: F.sum(name).over(prior_days_window) for name in ("flights", "delayed")}
    )

    flights = staged
    for group, lookup in materialise_lookups(
        prior_counts, GROUP_NAME, daily_keys
    ).items():
        rates = lookup.select(
            *daily_keys[group],
            F.zeroifnull("flights").alias(f"{group}_prior_flights"),
            (F.col("delayed") / F.col("flights")).alias(f"{group}_delay_rate"),
        )
        flights = flights.join(rates, list(daily_keys[group]), "left")
    return flights.select(*staged.columns, *_PRIOR_FEATURES)


def build_delivery_features(delivery: CsvFiles, store: Store) -> DataFrame:
    """Stage delivered records and join the stored statistics, which exclude those records."""
    features = build_flight_features(
        stage_delivery(delivery), store.read(STATISTICS_TABLE)
    )
    return features.select(
        "file_id", "line_no", "is_delayed", *STATISTIC_FEATURES, *BUCKET_FEATURES
    )


def compute_delay_rate_auc(staged: DataFrame) -> DataFrame:
    """Compute the in-sample ROC AUC of each of the six delay-rate features.

    All flights in a group have the same rate, so per-group counts are enough to rank them.
    """
    group_counts = aggregate_grouping_sets(
        staged,
        GROUPS,
        F.count("*").alias("flights"),
        F.sum("is_delayed").alias("delayed"),
    )
    auc_scores = area_under_roc(
        group_counts.withColumn("rate", F.col("delayed") / F.col("flights")),
        [GROUP_NAME],
        "rate",
        cases=F.col("flights"),
        positives=F.col("delayed"),
    )
    all_groups = staged.sparkSession.tvf.explode(F.lit(list(GROUPS))).toDF(GROUP_NAME)
    return all_groups.join(auc_scores, GROUP_NAME, "left").select(
        F.concat(GROUP_NAME, F.lit("_delay_rate")).alias("feature"),
        F.zeroifnull("cases").alias("scored_flights"),
        F.zeroifnull("positives").alias("delayed_flights"),
        "auc",
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay rates from prior days only, so same-day and later outcomes cannot leak."""
    features = with_prior_rates(stg_flights(spark, data_dir))
    return features.select("record_id", "is_delayed", *_PRIOR_FEATURES)


def new_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scoring features for newly delivered flights, using historical statistics only."""
    store = scratch_store(spark, "statistics")
    store.save(STATISTICS_TABLE, compute_group_statistics(stg_flights(spark, data_dir)))
    return build_delivery_features(read_deliveries(spark, data_dir), store)


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each delay-rate feature alone separates delayed from on-time flights."""
    return compute_delay_rate_auc(stg_flights(spark, data_dir))

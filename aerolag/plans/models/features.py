"""Historical delay statistics and the feature table that joins them to each flight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.flights import distance_category, is_weekend, time_of_day
from aerolag.operators.grouping import GROUP_NAME, aggregate_grouping_sets
from aerolag.operators.lookup import materialise_lookups
from aerolag.plans.models.staging import ROUTE, stg_flights
from aerolag.storage.scratch import scratch_store

FEATURES_TABLE = "int_flight_features"
STATISTICS_TABLE = "delay_statistics"

# Grouping sets to compute statistics for, mapped to their key columns.
GROUPS = {
    "airline": ("airline_iata",),
    "origin": ("origin_airport",),
    "route": ROUTE,
    "hour": ("scheduled_hour",),
    "month": ("month",),
    "dow": ("day_of_week",),
}
# Statistics exposed as features for each group, in columns named ``<group>_<statistic>``.
_STATISTICS_BY_GROUP = {
    "airline": ("delay_rate", "avg_delay_min"),
    "origin": ("delay_rate", "avg_delay_min"),
    "route": ("delay_rate", "avg_delay_min", "avg_air_time_min", "total_flights"),
    "hour": ("delay_rate",),
    "month": ("delay_rate",),
    "dow": ("delay_rate",),
}
STATISTIC_FEATURES = tuple(
    f"{group}_{statistic}"
    for group, statistics in _STATISTICS_BY_GROUP.items()
    for statistic in statistics
)
BUCKET_FEATURES = ("time_of_day", "is_weekend", "distance_category")

_GROUP_KEY_COLUMNS = ("group_value", "route_destination")


def compute_group_statistics(staged_df: DataFrame) -> DataFrame:
    """Compute flight count, delay rate, mean delay and mean air time per group in a single scan.

    Keys are stored as strings in ``group_value`` and, for routes, ``route_destination``. A null
    delay counts as on time in the rate but is excluded from the mean.
    """
    aggregated_df = aggregate_grouping_sets(
        staged_df,
        GROUPS,
        F.count("*").alias("total_flights"),
        F.avg("is_delayed").alias("delay_rate"),
        F.avg("departure_delay_min").alias("avg_delay_min"),
        F.avg("air_time_min").alias("avg_air_time_min"),
    )
    first_key = F.coalesce(*(F.col(keys[0]).cast("string") for keys in GROUPS.values()))
    return aggregated_df.select(
        GROUP_NAME,
        first_key.alias("group_value"),
        F.coalesce("destination_airport", F.lit("")).alias("route_destination"),
        "total_flights",
        "delay_rate",
        "avg_delay_min",
        "avg_air_time_min",
    )


def attach_statistics(staged_df: DataFrame, statistics_df: DataFrame) -> DataFrame:
    """Left join group statistics to each flight. Null or unmatched keys get null statistics."""
    enriched_df = staged_df
    for group, lookup_df in materialise_lookups(
        statistics_df, GROUP_NAME, GROUPS
    ).items():
        key_cols = [
            F.col(source_col).try_cast(staged_df.schema[key].dataType).alias(key)
            for source_col, key in zip(_GROUP_KEY_COLUMNS, GROUPS[group])
        ]
        feature_cols = [
            F.col(name).alias(f"{group}_{name}") for name in _STATISTICS_BY_GROUP[group]
        ]
        enriched_df = enriched_df.join(
            lookup_df.select(*key_cols, *feature_cols), list(GROUPS[group]), "left"
        )
    return enriched_df.select(*staged_df.columns, *STATISTIC_FEATURES)


def with_buckets(staged_df: DataFrame) -> DataFrame:
    """Add the time of day, weekend flag and distance category columns."""
    return staged_df.withColumns(
        {
            "time_of_day": time_of_day(F.col("scheduled_hour")),
            "is_weekend": is_weekend(F.col("day_of_week")),
            "distance_category": distance_category(F.col("distance_miles")),
        }
    )


def build_flight_features(
    staged_df: DataFrame, statistics_df: DataFrame | None = None
) -> DataFrame:
    """Add group statistics and bucket features to staged flights.

    By default the statistics are computed from the input, which leaks each flight's own label
    and future data. Pass ``statistics_df`` from an earlier period to avoid this leakage.
    """
    if statistics_df is None:
        statistics_df = compute_group_statistics(staged_df)
    return with_buckets(attach_statistics(staged_df, statistics_df))


def int_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with one row per staged flight and return the saved table."""
    features_df = build_flight_features(stg_flights(spark, data_dir))
    return scratch_store(spark, "features").save(FEATURES_TABLE, features_df)


def delay_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save statistics for all six groups so that scoring does not depend on the feature table."""
    statistics_df = compute_group_statistics(stg_flights(spark, data_dir))
    return scratch_store(spark, "statistics").save(STATISTICS_TABLE, statistics_df)

"""Compare a delivery with the flight history, for review before merging or scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.operators.grouping import GROUP_NAME, aggregate_grouping_sets, last_per_key
from aerolag.operators.lookup import materialise_lookup
from aerolag.plans.history.merge import get_latest_delivered_records
from aerolag.plans.models.features import with_buckets
from aerolag.plans.models.staging import ROUTE, stage_delivery, stg_flights
from aerolag.sources.flight_csv import read_deliveries
from aerolag.sources.schemas import FLIGHT_RECORD_SCHEMA
from aerolag.sources.tables import read_table
from aerolag.sources.text_files import CsvFiles
from aerolag.storage.history import FLIGHT_KEY, with_flight_key
from aerolag.storage.scratch import materialize

DRIFT_FEATURES = (
    "airline_iata",
    *ROUTE,
    "scheduled_hour",
    "day_of_week",
    "distance_category",
    "is_delayed",
)

# Additive smoothing for both distributions, so the log ratio is defined when a count is zero.
_SMOOTHING = 0.5


def count_corrections_per_column(
    flights_df: DataFrame, delivery_files: CsvFiles
) -> DataFrame:
    """Count the values that a merge would fill, clear or alter in each affected column.

    Each flight's latest delivered record is compared with its latest stored record.
    """
    incoming_df = materialize(get_latest_delivered_records(delivery_files))
    matched_df = with_flight_key(flights_df).join(
        materialise_lookup(incoming_df.select(*FLIGHT_KEY)), FLIGHT_KEY, "semi"
    )
    record = F.struct(*FLIGHT_RECORD_SCHEMA.names)
    existing_df = last_per_key(matched_df, FLIGHT_KEY, ["record_id"]).select(
        *FLIGHT_KEY, record.alias("old")
    )
    joined_df = existing_df.join(
        incoming_df.select(*FLIGHT_KEY, record.alias("new")), FLIGHT_KEY
    )

    comparisons = ", ".join(
        f"struct('{name}' AS column_name, old.{name} <=> new.{name} AS same, "
        f"old.{name} IS NULL AS was_null, new.{name} IS NULL AS is_null)"
        for name in FLIGHT_RECORD_SCHEMA.names
    )
    return (
        joined_df.selectExpr(f"inline(array({comparisons}))")
        .filter(~F.col("same"))
        .groupBy("column_name")
        .agg(
            F.count_if("was_null").alias("filled"),
            F.count_if("is_null").alias("cleared"),
            F.count_if(~F.col("was_null") & ~F.col("is_null")).alias("altered"),
        )
    )


def compute_feature_drift(history_df: DataFrame, delivery_df: DataFrame) -> DataFrame:
    """Measure each feature's distribution drift between two sets of staged flights, ignoring nulls.

    ``stability_index`` is the population stability index (PSI). By convention, up to 0.1 is stable
    and over 0.25 indicates a shift. ``unseen_flights`` counts delivered flights whose value does
    not appear in the history.
    """

    def select_tagged_features(staged_df: DataFrame, is_new: bool) -> DataFrame:
        return with_buckets(staged_df).select(
            *DRIFT_FEATURES, F.lit(is_new).alias("is_new")
        )

    counts_df = aggregate_grouping_sets(
        select_tagged_features(history_df, False).unionByName(
            select_tagged_features(delivery_df, True)
        ),
        {name: (name,) for name in DRIFT_FEATURES},
        F.count_if(~F.col("is_new")).alias("old"),
        F.count_if("is_new").alias("new"),
    )
    smoothed_old = F.col("old") + _SMOOTHING
    smoothed_new = F.col("new") + _SMOOTHING

    def mean_log_ratio(weight: Column) -> Column:
        return F.sum(weight * F.log(smoothed_new / smoothed_old)) / F.sum(weight)

    is_comparable = (F.sum("old") > 0) & (F.sum("new") > 0)
    return counts_df.groupBy(F.col(GROUP_NAME).alias("feature")).agg(
        F.sum("old").alias("history_flights"),
        F.sum("new").alias("delivered_flights"),
        F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias(
            "unseen_flights"
        ),
        F.when(
            is_comparable, mean_log_ratio(smoothed_new) - mean_log_ratio(smoothed_old)
        ).alias("stability_index"),
    )


def delivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes per column that the delivery files would make to existing flights."""
    flights_df = read_table(spark, data_dir, "flights")
    return count_corrections_per_column(flights_df, read_deliveries(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between delivered flights and the history used for model training."""
    return compute_feature_drift(
        stg_flights(spark, data_dir), stage_delivery(read_deliveries(spark, data_dir))
    )

"""Delay summary with one row for each airline, origin airport, scheduled hour or month.

The full build, incremental refresh and streaming job all derive it from unrounded totals, so
rounding is only applied in the final step.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.operators.grouping import GROUP_NAME, aggregate_grouping_sets, key_columns
from aerolag.plans.models.staging import stg_flights
from aerolag.storage.scratch import scratch_store

SUMMARY_TABLE = "mart_delay_summary"
SUMMARY_KEY = ("dimension", "dimension_value")
DIMENSIONS = {
    "airline": ("airline_iata",),
    "airport": ("origin_airport",),
    "hour": ("scheduled_hour",),
    "month": ("month",),
}


def aggregate_by_dimension(
    staged_df: DataFrame, *measures: Column, and_by: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate by ``dimension``, non-null ``dimension_value`` and ``and_by`` in a single scan."""
    key_cols = key_columns(DIMENSIONS)
    dimension_value = F.coalesce(*(F.col(key).cast("string") for key in key_cols))
    grouping_sets = {
        name: (*dimension_cols, *and_by) for name, dimension_cols in DIMENSIONS.items()
    }
    return (
        aggregate_grouping_sets(staged_df, grouping_sets, *measures)
        .select(
            F.col(GROUP_NAME).alias("dimension"),
            dimension_value.alias("dimension_value"),
            "*",
        )
        .drop(GROUP_NAME, *key_cols)
    )


def summary_from_totals(totals_df: DataFrame) -> DataFrame:
    """Compute the summary measures, rounded to one decimal place (half away from zero)."""
    # Multiply first to keep rounding ties exact: 2300 / 80 is 28.75, but 23 / 80 * 100 is slightly less.
    rate_pct = F.col("delayed_flights") * 100 / F.col("total_flights")
    return totals_df.select(
        *SUMMARY_KEY,
        "total_flights",
        "delayed_flights",
        F.round(rate_pct, 1).alias("delay_rate_pct"),
        F.round(F.try_divide("delay_sum", "measured_flights"), 1).alias(
            "avg_delay_min"
        ),
    )


def delay_summary(staged_df: DataFrame) -> DataFrame:
    """Build the delay summary from staged flights or the feature table, which has the same rows."""
    totals_df = aggregate_by_dimension(
        staged_df,
        F.count("*").alias("total_flights"),
        F.sum("is_delayed").alias("delayed_flights"),
        F.count("departure_delay_min").alias("measured_flights"),
        F.sum("departure_delay_min").alias("delay_sum"),
    )
    return summary_from_totals(totals_df)


def sort_by_delay_rate(summary_df: DataFrame) -> DataFrame:
    """Sort the summary for the dashboard: by dimension, then by descending delay rate."""
    return summary_df.orderBy("dimension", F.desc("delay_rate_pct"), "dimension_value")


def mart_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delay summary by airline, airport, hour and month, and return the saved table."""
    summary_df = delay_summary(stg_flights(spark, data_dir))
    return sort_by_delay_rate(
        scratch_store(spark, "summary").save(SUMMARY_TABLE, summary_df)
    )

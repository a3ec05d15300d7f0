"""Delay percentiles, approximate distinct counts and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.operators.ranking import exact_percentiles
from aerolag.plans.models.staging import ROUTE, stg_flights
from aerolag.plans.models.summary import SUMMARY_KEY, aggregate_by_dimension
from aerolag.storage.scratch import materialize_with_metrics

DELAY_PERCENTILES = {"p50_delay_min": 0.5, "p90_delay_min": 0.9, "p99_delay_min": 0.99}

# A theta sketch with 2^14 entries is exact up to that cardinality, with about 0.8% error above it.
_SKETCH_LOG_SIZE = 14


def compute_route_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the exact percentiles and maximum of non-null departure delays per route."""
    percentiles = {**DELAY_PERCENTILES, "max_delay_min": 1.0}
    return exact_percentiles(flights, ROUTE, "departure_delay_min", percentiles).select(
        *ROUTE,
        F.col("value_count").alias("measured_flights"),
        *(F.round(name, 4).alias(name) for name in DELAY_PERCENTILES),
        "max_delay_min",
    )


def estimate_summary_quantiles(
    flights: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate the delay percentiles for each summary row using mergeable sketches."""
    estimates = F.percentile_approx(
        "departure_delay_min",
        list(DELAY_PERCENTILES.values()),
        round(1 / relative_error),
    )
    aggregated = aggregate_by_dimension(
        flights.dropna(subset="departure_delay_min"),
        F.count("*").alias("measured_flights"),
        estimates.alias("estimates"),
    )
    return aggregated.select(
        *SUMMARY_KEY,
        "measured_flights",
        *(
            F.col("estimates")[index].alias(name)
            for index, name in enumerate(DELAY_PERCENTILES)
        ),
    )


def estimate_aircraft_per_airport(flights: DataFrame) -> DataFrame:
    """Count flights and estimate distinct aircraft per origin, by month and overall.

    The ``all`` period is the union of the monthly sketches, so the flights are scanned only once.
    """
    tail_number = F.nullif("tail_number", F.lit(""))
    month = F.format_string("%04d-%02d", "year", "month")
    merged_sketch = F.theta_union_agg("sketch", _SKETCH_LOG_SIZE)
    return (
        flights.dropna(subset="origin_airport")
        .groupBy("origin_airport", "year", "month")
        .agg(
            F.count("*").alias("flights"),
            F.theta_sketch_agg(tail_number, _SKETCH_LOG_SIZE).alias("sketch"),
        )
        .withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("origin_airport", "period")
        .agg(
            F.sum("flights").alias("total_flights"),
            F.theta_sketch_estimate(merged_sketch).alias("aircraft"),
        )
    )


def find_frequent_delayed_routes(
    flights: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Find the routes that account for at least ``1 / support_denominator`` of delayed flights.

    Routes have low cardinality, so map-side aggregation is cheaper than a frequency sketch and
    the reported estimate is an exact count.
    """
    delayed = flights.filter(F.col("is_delayed") == 1).dropna(subset=ROUTE)
    routes, metrics = materialize_with_metrics(
        delayed.groupBy(*ROUTE).count(), total=F.sum("count")
    )
    total = F.lit(metrics["total"]).cast("bigint")
    return routes.filter(F.col("count") * support_denominator >= total).select(
        *ROUTE,
        F.col("count").alias("estimated_delayed_flights"),
        total.alias("all_delayed_flights"),
    )


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact departure delay percentiles for each route."""
    return compute_route_percentiles(stg_flights(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the departure delay percentiles for every row of the delay summary."""
    return estimate_summary_quantiles(stg_flights(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft departing each airport, per month and overall."""
    return estimate_aircraft_per_airport(stg_flights(spark, data_dir))


def approx_frequent_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that each account for at least 0.1% of all delayed flights."""
    return find_frequent_delayed_routes(stg_flights(spark, data_dir))

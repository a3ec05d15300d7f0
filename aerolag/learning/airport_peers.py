"""Clustering of airports by their time-of-day delay profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.flights import DAY_PARTS, OTHER_DAY_PART, time_of_day
from aerolag.plans.models.staging import stg_flights
from aerolag.storage.scratch import materialize

PROFILE_COLUMNS = {part: f"{part}_rate" for part in (*DAY_PARTS, OTHER_DAY_PART)}

# Centroid movement within this tolerance is floating-point noise from summation order.
_ROUNDING_TOLERANCE = 1e-12
_MAX_ITERATIONS = 10_000
_SEEDS = range(20)


def build_delay_profiles(flights: DataFrame, min_flights: int = 20) -> DataFrame:
    """Compute each origin's delay rate by time of day, using its overall rate for empty buckets."""
    day_part = time_of_day(F.col("scheduled_hour"))
    is_delayed = F.col("is_delayed")
    rates = [
        F.coalesce(
            F.avg(F.when(F.col("part") == part, is_delayed)), F.avg(is_delayed)
        ).alias(name)
        for part, name in PROFILE_COLUMNS.items()
    ]
    return (
        flights.dropna(subset="origin_airport")
        .withColumn("part", day_part)
        .groupBy("origin_airport")
        .agg(*rates, F.count("*").alias("flights"))
        .filter(F.col("flights") >= min_flights)
        .drop("flights")
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``cluster_id`` column by running k-means to convergence.

    No cluster is empty. There are fewer than ``num_clusters`` only if there are fewer distinct
    profiles.
    """
    profiles = materialize(profiles)
    profile = F.array(*PROFILE_COLUMNS.values())
    distinct_profiles = profiles.select(profile).distinct().take(num_clusters + 1)
    if len(distinct_profiles) <= num_clusters:
        centroids = F.lit(sorted(rates for (rates,) in distinct_profiles)).cast(
            "array<array<double>>"
        )
        position = F.array_position(centroids, profile)
        return profiles.withColumn("cluster_id", (position - 1).cast("int"))

    features_df = profiles.withColumn("features", array_to_vector(profile))
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_clusters, seed=seed, tol=_ROUNDING_TOLERANCE, maxIter=_MAX_ITERATIONS
        )
        model = kmeans.setPredictionCol("cluster_id").fit(features_df)
        if all(model.summary.clusterSizes):
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"k-means left one of {num_clusters} clusters empty from every start"
    )


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports by time-of-day delay profile for peer comparison."""
    return cluster_profiles(build_delay_profiles(stg_flights(spark, data_dir)))

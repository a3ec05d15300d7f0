"""Route network reports. Flights are aggregated by route before any graph algorithm runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.flights import DELAY_THRESHOLD_MIN
from aerolag.operators.graph import connected_components, page_rank, shortest_paths
from aerolag.plans.models.staging import ROUTE, stg_flights
from aerolag.plans.reports.airports import get_dated_departures
from aerolag.sources.tables import read_table
from aerolag.storage.scratch import materialize


def compute_delay_influence(flights: DataFrame) -> DataFrame:
    """Score airports by their contribution to delays across the network.

    Runs PageRank on the reversed route graph: each airport distributes its score to the origins
    of its delayed arrivals, weighted by the number of delayed flights.
    """
    routes = materialize(
        flights.dropna(subset=ROUTE)
        .groupBy(*ROUTE)
        .agg(F.sum("is_delayed").alias("weight"))
    )
    reversed_edges = routes.withColumnsRenamed(
        {"destination_airport": "source", "origin_airport": "target"}
    )
    departures = routes.groupBy(F.col("origin_airport").alias("node")).agg(
        F.sum("weight").alias("delayed")
    )
    return (
        page_rank(reversed_edges)
        .join(departures, "node", "left")
        .select(
            F.col("node").alias("airport_code"),
            F.zeroifnull("delayed").alias("delayed_departures"),
            F.col("score").alias("influence"),
        )
    )


def find_best_connections(
    flights: DataFrame, monitored_airports: DataFrame
) -> DataFrame:
    """Find the minimum expected minutes and legs from each monitored airport to each reachable one.

    A route's cost is its mean air time plus mean delay. Schedules and layovers are ignored.
    """
    routes = (
        flights.dropna(subset=ROUTE)
        .filter(F.col("air_time_min") > 0)
        .groupBy(*ROUTE)
        .agg(F.avg(F.col("air_time_min") + F.col("delay_minutes")).alias("cost"))
        .withColumnsRenamed(
            {"origin_airport": "source", "destination_airport": "target"}
        )
    )
    start_nodes = monitored_airports.select(F.col("airport_code").alias("start"))
    return shortest_paths(routes, start_nodes).select(
        F.col("start").alias("source_airport"),
        F.col("node").alias("target_airport"),
        F.col("cost").alias("expected_minutes"),
        F.col("hops").alias("fewest_legs"),
    )


def cluster_disrupted_airports(
    flights: DataFrame, threshold: float = DELAY_THRESHOLD_MIN
) -> DataFrame:
    """Group each day's disrupted airports into connected components, with its flights as edges.

    An airport is disrupted if its mean departure delay is at least ``threshold`` minutes.
    Each cluster is identified by its alphabetically first airport code.
    """

    def build_node_key(airport_column: str) -> Column:
        return F.struct("flight_date", F.col(airport_column).alias("airport_code"))

    daily_routes = materialize(
        get_dated_departures(flights)
        .groupBy("flight_date", *ROUTE)
        .agg(F.count("*").alias("flights"), F.sum("delay_minutes").alias("minutes"))
    )
    disrupted_airports = materialize(
        daily_routes.groupBy("flight_date", "origin_airport")
        .agg((F.sum("minutes") / F.sum("flights")).alias("avg_delay_minutes"))
        .filter(F.col("avg_delay_minutes") >= threshold)
        .select(build_node_key("origin_airport").alias("node"), "avg_delay_minutes")
    )
    edges = daily_routes.select(
        build_node_key("origin_airport").alias("source"),
        build_node_key("destination_airport").alias("target"),
    )
    for endpoint in ("source", "target"):
        edges = edges.join(
            disrupted_airports.select(F.col("node").alias(endpoint)),
            endpoint,
            "left_semi",
        )

    components = connected_components(disrupted_airports, edges)
    cluster_sizes = components.groupBy("component").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        disrupted_airports.join(components, "node")
        .join(cluster_sizes, "component")
        .select(
            "node.*",
            "avg_delay_minutes",
            F.col("component.airport_code").alias("cluster_code"),
            "cluster_size",
        )
    )


def airport_delay_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by how much delay traces back to them over any number of legs."""
    return compute_delay_influence(stg_flights(spark, data_dir))


def fastest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shortest travel times and fewest legs from each monitored airport."""
    monitored_airports = read_table(spark, data_dir, "monitored_airports")
    return find_best_connections(stg_flights(spark, data_dir), monitored_airports)


def disruption_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster disrupted airports by day to distinguish network-wide from local disruptions."""
    return cluster_disrupted_airports(stg_flights(spark, data_dir))

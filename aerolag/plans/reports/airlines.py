"""Delay reports by airline."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolag.plans.models.features import BUCKET_FEATURES, with_buckets
from aerolag.plans.models.staging import DELAY_CAUSES, ROUTE, stg_flights


def build_delay_cube(staged_df: DataFrame) -> DataFrame:
    """Build a cube of delay metrics over airline and the three bucket features.

    ``rolled_up`` is the grouping ID: a bitmask of the rolled-up columns, with airline as the most
    significant bit. Flights are pre-aggregated at the finest grain so that only the aggregated
    rows are expanded into the 16 grouping sets.
    """
    dimension_cols = ("airline_iata", *BUCKET_FEATURES)
    pre_aggregated_df = (
        with_buckets(staged_df)
        .groupBy(*dimension_cols)
        .agg(
            F.count("*").alias("flights"),
            F.sum("is_delayed").alias("delayed"),
            F.count("departure_delay_min").alias("measured"),
            F.sum("departure_delay_min").alias("minutes"),
        )
    )
    cube_df = pre_aggregated_df.cube(*dimension_cols).agg(
        F.sum("flights").alias("total_flights"),
        F.sum("delayed").alias("delayed_flights"),
        (F.sum("delayed") / F.sum("flights")).alias("delay_rate"),
        F.try_divide(F.sum("minutes"), F.sum("measured")).alias("avg_delay_min"),
        F.grouping_id().cast("int").alias("rolled_up"),
    )
    return cube_df.select("rolled_up", *cube_df.drop("rolled_up").columns)


def aggregate_delays_by_cause(staged_df: DataFrame) -> DataFrame:
    """Compute affected flights, delay minutes and share of minutes per airline, month and cause."""
    group_keys = ("airline_iata", "year", "month")
    positive_delays = {
        cause: F.when(F.col(f"{cause}_delay_min") > 0, F.col(f"{cause}_delay_min"))
        for cause in DELAY_CAUSES
    }
    total_minutes = {
        cause: F.zeroifnull(F.sum(positive_delays[cause])) for cause in DELAY_CAUSES
    }
    cause_structs = [
        F.struct(
            F.lit(cause).alias("cause"),
            F.count(positive_delays[cause]).alias("affected_flights"),
            total_minutes[cause].alias("cause_minutes"),
            F.try_divide(total_minutes[cause], sum(total_minutes.values())).alias(
                "share"
            ),
        )
        for cause in DELAY_CAUSES
    ]
    return (
        staged_df.dropna(subset="airline_iata")
        .groupBy(*group_keys)
        .agg(F.array(*cause_structs).alias("causes"))
        .select(*group_keys, F.inline("causes"))
    )


def find_worst_routes(staged_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each airline's ``top_n`` routes by total delay minutes, breaking ties by airport code."""
    measures = {
        "total_flights": F.count("*"),
        "delay_rate": F.avg("is_delayed"),
        "total_delay_minutes": F.sum("delay_minutes"),
    }
    rank_window = Window.partitionBy("airline_iata").orderBy(
        F.desc("total_delay_minutes"), *ROUTE
    )
    return (
        staged_df.dropna(subset=["airline_iata", *ROUTE])
        .groupBy("airline_iata", *ROUTE)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(
            "airline_iata",
            F.row_number().over(rank_window).alias("route_rank"),
            *ROUTE,
            *measures,
        )
        .filter(F.col("route_rank") <= top_n)
    )


def rank_airlines_by_month(staged_df: DataFrame) -> DataFrame:
    """Rank airlines by descending delay rate per month, with the previous month's rate and rank."""
    rank_window = Window.partitionBy("year", "month").orderBy(F.desc("delay_rate"))
    previous_month_window = (
        Window.partitionBy("airline_iata")
        .orderBy(F.col("year") * 12 + F.col("month"))
        .rangeBetween(-1, -1)
    )
    return (
        staged_df.dropna(subset="airline_iata")
        .groupBy("year", "month", "airline_iata")
        .agg(
            F.count("*").alias("total_flights"), F.avg("is_delayed").alias("delay_rate")
        )
        .withColumn("delay_rank", F.rank().over(rank_window))
        .withColumns(
            {
                "previous_delay_rate": F.max("delay_rate").over(previous_month_window),
                "previous_delay_rank": F.max("delay_rank").over(previous_month_window),
            }
        )
    )


def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delays by airline, time of day, weekend and distance, with all drill-down subtotals."""
    return build_delay_cube(stg_flights(spark, data_dir))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's monthly delay minutes by the four staged causes."""
    return aggregate_delays_by_cause(stg_flights(spark, data_dir))


def worst_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's top ten routes by total departure delay minutes."""
    return find_worst_routes(stg_flights(spark, data_dir))


def monthly_airline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by monthly delay rate, with a month-over-month comparison."""
    return rank_airlines_by_month(stg_flights(spark, data_dir))

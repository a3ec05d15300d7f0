"""Delay and cancellation reports by airport."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from aerolag.functions.conditions import holds
from aerolag.functions.flights import flight_date, is_delayed
from aerolag.plans.models.staging import scheduled_flights, stg_flights
from aerolag.sources.tables import read_table

# Maps ``cancellation_reason`` codes to their labels.
CANCELLATION_REASONS = {
    "A": "carrier",
    "B": "weather",
    "C": "air_system",
    "D": "security",
}


def compute_airport_delay_rates(
    staged_df: DataFrame, airports_df: DataFrame
) -> DataFrame:
    """Compute departure and arrival counts and delay rates per airport, with name and coordinates.

    Airports missing from the reference table are retained. Duplicate reference rows are
    deduplicated by taking the minimum of each column.
    """

    def build_movement(airport_col: str, delay_col: str, is_departure: bool) -> Column:
        return F.struct(
            F.col(airport_col).alias("airport_code"),
            is_delayed(F.col(delay_col)).alias("late"),
            F.lit(is_departure).alias("departs"),
        )

    movements = F.array(
        build_movement("origin_airport", "departure_delay_min", is_departure=True),
        build_movement("destination_airport", "arrival_delay_min", is_departure=False),
    )
    is_departure = F.col("departs")
    is_late = F.col("late")
    rates_df = (
        staged_df.select(F.inline(movements))
        .dropna(subset="airport_code")
        .groupBy("airport_code")
        .agg(
            F.count_if(is_departure).alias("departures"),
            F.count_if(~is_departure).alias("arrivals"),
            F.avg(F.when(is_departure, is_late)).alias("departure_delay_rate"),
            F.avg(F.when(~is_departure, is_late)).alias("arrival_delay_rate"),
        )
    )
    airport_lookup_df = airports_df.groupBy(
        F.col("iata_code").alias("airport_code")
    ).agg(
        F.min("airport").alias("airport_name"),
        F.min("latitude").alias("latitude"),
        F.min("longitude").alias("longitude"),
    )
    return airport_lookup_df.join(rates_df, "airport_code", "right")


def count_cancellations(flights_df: DataFrame) -> DataFrame:
    """Count cancellations by reason and diversions in raw flights, per origin and month."""
    is_cancelled = F.col("cancelled") == 1
    reason = F.col("cancellation_reason")
    reason_counts = [
        F.count_if(is_cancelled & (reason == code)).alias(f"by_{name}")
        for code, name in CANCELLATION_REASONS.items()
    ]
    return (
        scheduled_flights(flights_df)
        .dropna(subset="origin_airport")
        .groupBy(
            F.trim("origin_airport").alias("origin_airport"),
            *(F.col(part).cast("int").alias(part) for part in ("year", "month")),
        )
        .agg(
            F.count("*").alias("scheduled_flights"),
            F.count_if(is_cancelled).alias("cancelled_flights"),
            F.count_if(~is_cancelled & (F.col("diverted") == 1)).alias(
                "diverted_flights"
            ),
            F.avg("cancelled").alias("cancellation_rate"),
            *reason_counts,
            F.count_if(is_cancelled & ~holds(reason.isin(*CANCELLATION_REASONS))).alias(
                "by_unknown"
            ),
        )
    )


def get_dated_departures(staged_df: DataFrame) -> DataFrame:
    """Add ``flight_date`` to staged flights and drop rows with a null origin or an invalid date."""
    dated_df = staged_df.withColumn("flight_date", flight_date())
    return dated_df.dropna(subset=["origin_airport", "flight_date"])


def compute_daily_delay_trend(
    staged_df: DataFrame, week_days: int = 7, baseline_days: int = 28
) -> DataFrame:
    """Compute each origin's daily, rolling weekly and trailing baseline delay rates.

    Windows span calendar days, and the baseline excludes the current day. Rates are weighted by
    flight count, so low-volume days have little effect.
    """
    date_window = Window.partitionBy("origin_airport").orderBy(
        F.unix_date("flight_date")
    )
    week_window = date_window.rangeBetween(1 - week_days, 0)
    baseline_window = date_window.rangeBetween(-baseline_days, -1)

    def rolling_delay_rate(window: WindowSpec) -> Column:
        return F.sum("delayed").over(window) / F.sum("total_flights").over(window)

    return (
        get_dated_departures(staged_df)
        .groupBy("origin_airport", "flight_date")
        .agg(F.count("*").alias("total_flights"), F.sum("is_delayed").alias("delayed"))
        .select(
            "origin_airport",
            "flight_date",
            "total_flights",
            (F.col("delayed") / F.col("total_flights")).alias("delay_rate"),
            F.sum("total_flights").over(week_window).alias("week_flights"),
            rolling_delay_rate(week_window).alias("week_delay_rate"),
            rolling_delay_rate(baseline_window).alias("baseline_delay_rate"),
        )
    )


def airport_delay_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's departure and arrival delay rates, name and coordinates for a map."""
    return compute_airport_delay_rates(
        stg_flights(spark, data_dir), read_table(spark, data_dir, "airports")
    )


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancellations and diversions per origin and month, which the delay summary omits."""
    return count_cancellations(read_table(spark, data_dir, "flights"))


def daily_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's daily delay rate with its rolling 7-day rate and 28-day baseline."""
    return compute_daily_delay_trend(stg_flights(spark, data_dir))

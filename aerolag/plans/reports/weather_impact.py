"""Reports on the impact of weather on departures."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolag.functions.conditions import holds
from aerolag.functions.flights import is_delayed
from aerolag.functions.instants import HOUR, follows_within, period_number, add_interval
from aerolag.operators.sequences import find_runs
from aerolag.plans.features.timeline import with_scheduled_utc
from aerolag.plans.features.weather import NUMERIC_READINGS, read_flights_with_weather
from aerolag.plans.models.staging import scheduled_flights
from aerolag.plans.quality.feeds import MAX_POLL_GAP
from aerolag.sources.tables import read_table

# Weather is bad below this visibility, at or above this wind speed, or in any of these conditions.
POOR_VISIBILITY_M = 1600
STRONG_WIND_MPH = 25
SEVERE_CONDITIONS = ("Thunderstorm", "Snow")
# How long a bad weather spell is assumed to continue after its last observation.
SPELL_AFTERMATH = timedelta(hours=1)


def compute_delay_rates_by_condition(flights: DataFrame) -> DataFrame:
    """Compute delay rates per origin and condition, with ``lift`` over the origin's baseline."""
    airport_window = Window.partitionBy("origin_airport")
    baseline_rate = F.sum("delayed_flights").over(airport_window) / F.sum(
        "total_flights"
    ).over(airport_window)
    return (
        flights.filter(F.isnotnull("weather_main"))
        .groupBy("origin_airport", "weather_main")
        .agg(
            F.count("*").alias("total_flights"),
            F.sum("is_delayed").alias("delayed_flights"),
            F.avg("is_delayed").alias("delay_rate"),
            F.avg("departure_delay_min").alias("avg_delay_min"),
        )
        .withColumn("lift", F.try_divide("delay_rate", baseline_rate))
    )


def compute_weather_correlations(flights: DataFrame) -> DataFrame:
    """Compute each reading's Pearson correlation with both delay targets, ignoring nulls."""
    targets = ("is_delayed", "delay_minutes")

    def safe_corr(target: str) -> Column:
        # For a constant column, ``corr`` raises or returns a spurious value due to rounding error.
        both_have_variance = (F.min("value") < F.max("value")) & (
            F.min(target) < F.max(target)
        )
        stddev_product = F.stddev_pop("value") * F.stddev_pop(target)
        return F.when(
            both_have_variance,
            F.try_divide(F.covar_pop("value", target), stddev_product),
        )

    correlations = (
        flights.filter(F.isnotnull("observed_at"))
        .unpivot(targets, NUMERIC_READINGS, "reading", "value")
        .dropna(subset="value")
        .groupBy("reading")
        .agg(
            F.count("*").alias("paired_flights"),
            *(safe_corr(target).alias(f"corr_{target}") for target in targets),
        )
    )
    reading_names = flights.sparkSession.tvf.explode(
        F.lit(list(NUMERIC_READINGS))
    ).toDF("reading")
    return reading_names.join(correlations, "reading", "left").fillna(
        {"paired_flights": 0}
    )


def find_bad_weather_spells(
    weather: DataFrame, max_gap: timedelta = MAX_POLL_GAP
) -> DataFrame:
    """Find each airport's maximal runs of bad weather observations at most ``max_gap`` apart."""
    is_bad = holds(
        (F.col("visibility_m") < POOR_VISIBILITY_M)
        | (F.col("wind_speed_mph") >= STRONG_WIND_MPH)
        | F.col("weather_main").isin(*SEVERE_CONDITIONS)
    )

    # Good weather is grouped into runs too, which collapses most of the history in the first pass.
    def is_same_run(previous: Column, current: Column) -> Column:
        within_max_gap = follows_within(
            previous["fetched_at"], current["fetched_at"], max_gap
        )
        return within_max_gap & (previous["is_bad"] == current["is_bad"])

    runs = find_runs(
        weather.select("airport_code", "fetched_at", is_bad.alias("is_bad")).distinct(),
        key="airport_code",
        time="fetched_at",
        continues=is_same_run,
        period=6 * HOUR,
    )
    return runs.filter("first.is_bad").select(
        "airport_code",
        F.col("first.fetched_at").alias("first_seen"),
        F.col("last.fetched_at").alias("last_seen"),
        F.col("length").alias("observations"),
    )


def with_spell_departures(
    spells: DataFrame, flights: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count the raw flights that were scheduled, cancelled and delayed during each spell.

    Flights are pre-aggregated by minute, so each hour of a spell joins to at most 60 rows.
    """
    is_cancelled = F.col("cancelled") == 1
    count_exprs = {
        "scheduled_flights": F.count("*"),
        "cancelled_flights": F.count_if(is_cancelled),
        "delayed_flights": F.count_if(
            ~is_cancelled & (is_delayed(F.col("departure_delay")) == 1)
        ),
    }
    departures = scheduled_flights(flights).withColumn(
        "origin_airport", F.trim("origin_airport")
    )
    counts_by_minute = (
        with_scheduled_utc(departures, airports)
        .groupBy("origin_airport", "scheduled_utc")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )

    spell_end = add_interval("last_seen", SPELL_AFTERMATH)
    hour_buckets = F.sequence(
        period_number("first_seen", HOUR), period_number(spell_end, HOUR)
    )
    join_conditions = [
        F.col("airport_code") == F.col("origin_airport"),
        F.col("hour") == period_number("scheduled_utc", HOUR),
        F.col("scheduled_utc") >= F.col("first_seen"),
        F.col("scheduled_utc") < spell_end,
    ]
    return (
        spells.withColumn("hour", F.explode(hour_buckets))
        .join(counts_by_minute, join_conditions, "left")
        .groupBy(*spells.columns)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_exprs))
    )


def delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's delay rate per weather condition with its overall rate."""
    return compute_delay_rates_by_condition(read_flights_with_weather(spark, data_dir))


def weather_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature, visibility, wind and precipitation with departure delay."""
    return compute_weather_correlations(read_flights_with_weather(spark, data_dir))


def bad_weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airport's bad weather spells with their departure counts."""
    return with_spell_departures(
        find_bad_weather_spells(read_table(spark, data_dir, "weather_current")),
        read_table(spark, data_dir, "flights"),
        read_table(spark, data_dir, "airports"),
    )

"""Checks for missing or invalid data in the aircraft state and weather feeds."""

from datetime import timedelta
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.conditions import first_failed_check
from aerolag.functions.instants import MINUTE, utc_date, whole_units_between
from aerolag.operators.lookup import materialise_lookup
from aerolag.operators.ranking import exact_percentiles
from aerolag.operators.sequences import activity_slots
from aerolag.plans.features.weather import read_flights_with_weather
from aerolag.sources.responses import call_succeeded
from aerolag.sources.state_feed import UNITED_STATES, Coverage, explode_vectors
from aerolag.sources.tables import read_table
from aerolag.sources.weather_feed import get_rejected_responses
from aerolag.storage.scratch import scratch_store

WEATHER_QUARANTINE = "weather_response_rejects"
# Polling is hourly, so a gap longer than this indicates a missed poll.
MAX_POLL_GAP = timedelta(minutes=90)
# Valid temperatures rarely deviate from the daily median by more than this.
MAX_TEMPERATURE_SWING_F = 50


def compute_filter_funnel(
    responses_df: DataFrame, coverage: Coverage = UNITED_STATES
) -> DataFrame:
    """Return each aircraft poll's ``outcome`` and its state vector count after each filter."""
    filters = {"vectors": F.col("is_vector"), **coverage.filters()}
    cumulative_filters = accumulate(filters.values(), and_)
    counts_df = (
        explode_vectors(responses_df)
        .groupBy("response_id", "fetched_at", "status", "has_body")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in zip(filters, cumulative_filters)
            )
        )
    )
    checks = {
        "failed_call": call_succeeded(),
        "bad_payload": F.col("has_body"),
        "no_states": F.col("vectors") > 0,
        "none_kept": F.col("kept") > 0,
    }
    outcome = F.coalesce(first_failed_check(checks), F.lit("ok"))
    return counts_df.select(
        "response_id", "fetched_at", outcome.alias("outcome"), *filters
    )


def find_poll_gaps(
    weather_df: DataFrame, max_gap: timedelta = MAX_POLL_GAP
) -> DataFrame:
    """Find gaps longer than ``max_gap`` between consecutive observations at each airport."""
    slots_df = activity_slots(
        weather_df, key="airport_code", time="fetched_at", max_gap=max_gap
    )
    return slots_df.dropna(subset="silent_since").select(
        "airport_code",
        F.col("silent_since").alias("gap_start"),
        F.col("first_seen").alias("gap_end"),
        whole_units_between("silent_since", "first_seen", MINUTE).alias("gap_minutes"),
    )


def compute_weather_coverage(
    flights_df: DataFrame, monitored_airports_df: DataFrame
) -> DataFrame:
    """Count the flights per origin with a UTC departure time and with a weather observation."""
    counts_df = (
        flights_df.dropna(subset="origin_airport")
        .groupBy("origin_airport")
        .agg(
            F.count("*").alias("total_flights"),
            F.count("scheduled_utc").alias("timed_flights"),
            F.count("observed_at").alias("observed_flights"),
            (F.count("observed_at") / F.count("*")).alias("coverage"),
        )
    )
    codes_df = monitored_airports_df.select("airport_code").distinct()
    return counts_df.join(
        codes_df, F.col("origin_airport") == F.col("airport_code"), "left"
    ).select(
        "origin_airport",
        F.isnotnull("airport_code").alias("is_monitored"),
        *counts_df.columns[1:]
    )


def find_temperature_outliers(
    weather_df: DataFrame, max_deviation: float = MAX_TEMPERATURE_SWING_F
) -> DataFrame:
    """Find temperatures more than ``max_deviation`` from the median for their airport and UTC date.

    The median is used because, unlike the mean, it is robust to the outliers being detected.
    """
    group_keys = ["airport_code", "date"]
    readings_df = weather_df.select("airport_code", "fetched_at", "temp_f")
    dated_df = readings_df.withColumn("date", utc_date("fetched_at"))
    medians_df = exact_percentiles(
        dated_df.distinct(), group_keys, "temp_f", {"median_temp_f": 0.5}
    )
    return (
        dated_df.join(materialise_lookup(medians_df), group_keys)
        .filter(F.abs(F.col("temp_f") - F.col("median_temp_f")) > max_deviation)
        .select(*readings_df.columns, "median_temp_f")
        .distinct()
    )


def weather_response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine weather responses that yield no observation, with payload and rejection reason."""
    rejected_df = get_rejected_responses(
        read_table(spark, data_dir, "weather_responses"),
        read_table(spark, data_dir, "monitored_airports"),
    )
    quarantined_df = scratch_store(spark, "quarantine").save(
        WEATHER_QUARANTINE, rejected_df
    )
    return quarantined_df.select(
        "response_id", "airport_code", "fetched_at", "status", "reason"
    )


def state_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each aircraft poll failed or was empty, and its counts after each filter."""
    return compute_filter_funnel(read_table(spark, data_dir, "state_responses"))


def weather_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outages in each airport's weather history."""
    return find_poll_gaps(read_table(spark, data_dir, "weather_current"))


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather data coverage per origin to help decide which airports to poll."""
    monitored_airports_df = read_table(spark, data_dir, "monitored_airports")
    return compute_weather_coverage(
        read_flights_with_weather(spark, data_dir), monitored_airports_df
    )


def implausible_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored temperatures that are outliers relative to the airport's daily median."""
    return find_temperature_outliers(read_table(spark, data_dir, "weather_current"))

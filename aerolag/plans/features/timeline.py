"""Convert flight times to UTC, so they are comparable across flights and with the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.flights import hhmm_to_minutes, flight_date
from aerolag.functions.instants import add_minutes, utc_midnight
from aerolag.operators.projection import with_column_once
from aerolag.plans.models.staging import stage_flights
from aerolag.sources.tables import read_table


def with_scheduled_utc(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``scheduled_utc`` from the local date, ``scheduled_departure`` and the origin's offset.

    The result is null if the date or HHMM time is invalid, or the origin has no UTC offset. If an
    airport is listed with several offsets, the minimum is used.
    """
    offsets = airports.groupBy(F.col("iata_code").alias("origin_airport")).agg(
        (F.min("utc_offset_hours").cast("bigint") * 60).alias("_offset_min")
    )
    utc_minutes = hhmm_to_minutes(F.col("scheduled_departure")) - F.col("_offset_min")
    scheduled_utc = add_minutes(utc_midnight(flight_date()), utc_minutes)
    joined = flights.join(offsets, "origin_airport", "left")
    return with_column_once(joined, "scheduled_utc", scheduled_utc).drop("_offset_min")


def timed_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Stage raw flights and add ``scheduled_utc``, ``departed_utc`` and ``arrived_utc``.

    All three have minute precision. The raw ``scheduled_time`` (planned duration) is retained.
    """
    staged = stage_flights(flights, "scheduled_departure", "scheduled_time")
    scheduled_arrival = add_minutes("scheduled_utc", "scheduled_time")
    return with_scheduled_utc(staged, airports).withColumns(
        {
            "departed_utc": add_minutes("scheduled_utc", "departure_delay_min"),
            "arrived_utc": add_minutes(scheduled_arrival, "arrival_delay_min"),
        }
    )


def read_timed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flights and airports from ``data_dir`` and apply ``timed_flights``."""
    return timed_flights(
        read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports")
    )


def flight_utc_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled, departure and arrival times of each staged flight in UTC."""
    return read_timed_flights(spark, data_dir).select(
        "record_id", "origin_airport", "scheduled_utc", "departed_utc", "arrived_utc"
    )

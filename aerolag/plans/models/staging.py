"""Staging model for operated flights, with trimmed codes, cast types and both delay targets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.conditions import all_of
from aerolag.functions.flights import (
    DELAY_THRESHOLD_MIN,
    hhmm_to_hour,
    is_delayed,
    minutes_late,
)
from aerolag.sources.flight_csv import parse_flight_records
from aerolag.sources.tables import read_table
from aerolag.sources.text_files import CsvFiles

STAGING_VIEW = "stg_flights"
ROUTE = ("origin_airport", "destination_airport")
# Delay causes included in staging, each as a ``<cause>_delay_min`` column.
DELAY_CAUSES = ("weather", "airline", "late_aircraft", "air_system")


def date_validation_rules() -> dict[str, Column]:
    """Return the date validation rules for raw flights, keyed by failure reason.

    Only ranges are checked, not calendar validity, so 31 February passes.
    """
    return {
        "no_year": F.col("year").isNotNull(),
        "bad_month": F.col("month").between(1, 12),
        "bad_day": F.col("day").between(1, 31),
    }


def scheduled_flights(flights_df: DataFrame) -> DataFrame:
    """Return the raw flights that pass date validation and are marked operated or cancelled."""
    return flights_df.filter(
        F.col("cancelled").isin(0, 1) & all_of(date_validation_rules().values())
    )


def stage_flights(
    flights_df: DataFrame,
    *passthrough_cols: str,
    threshold: float = DELAY_THRESHOLD_MIN,
) -> DataFrame:
    """Clean raw flights, retaining diverted flights and duplicate records.

    The output also includes ``record_id``, if present, and the raw ``passthrough_cols``.
    """
    delay = F.col("departure_delay")
    operated_df = flights_df.filter(
        (F.col("cancelled") == 0) & all_of(date_validation_rules().values())
    )
    labelled_df = operated_df.withColumns(
        {
            "scheduled_hour": hhmm_to_hour(F.col("scheduled_departure")),
            "is_delayed": is_delayed(delay, threshold),
            "delay_minutes": minutes_late(delay),
        }
    )
    duration_cols = ("departure_delay", "arrival_delay", "taxi_out", "air_time")
    return labelled_df.selectExpr(
        *(["record_id"] if "record_id" in flights_df.columns else []),
        "trim(airline) AS airline_iata",
        "flight_number",
        *(f"trim({code}) AS {code}" for code in ("tail_number", *ROUTE)),
        *(f"int({part}) AS {part}" for part in ("year", "month", "day", "day_of_week")),
        "scheduled_hour",
        *(f"double({name}) AS {name}_min" for name in duration_cols),
        "double(distance) AS distance_miles",
        *(f"double({cause}_delay) AS {cause}_delay_min" for cause in DELAY_CAUSES),
        *(f"int({status}) AS is_{status}" for status in ("cancelled", "diverted")),
        "is_delayed",
        "delay_minutes",
        *passthrough_cols,
    )


def stage_delivery(delivery_files: CsvFiles, *passthrough_cols: str) -> DataFrame:
    """Parse and stage delivery files, identifying each record by ``file_id`` and ``line_no``."""
    lineage_cols = ("file_id", "line_no")
    return stage_flights(
        parse_flight_records(delivery_files, *lineage_cols),
        *lineage_cols,
        *passthrough_cols,
    )


def stg_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operated flights, cleaned and labelled."""
    return stage_flights(read_table(spark, data_dir, "flights"))

"""Flatten weather API responses into observations. Supports batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.conditions import all_of, first_failed_check
from aerolag.sources.responses import BODY, call_succeeded, with_body
from aerolag.sources.schemas import OBSERVATION_SCHEMA

# The API returns a list of conditions; only the first is used.
_CONDITION = BODY["weather"][0]
# JSON path of each reading in the response body.
_READINGS = {
    "temp_f": BODY["main"]["temp"],
    "humidity_pct": BODY["main"]["humidity"],
    "pressure_hpa": BODY["main"]["pressure"],
    "visibility_m": BODY["visibility"],
    "wind_speed_mph": BODY["wind"]["speed"],
    "wind_gust_mph": BODY["wind"]["gust"],
    "wind_deg": BODY["wind"]["deg"],
    "cloud_pct": BODY["clouds"]["all"],
    "weather_main": _CONDITION["main"],
    "weather_desc": _CONDITION["description"],
    "rain_1h_mm": BODY["rain"]["1h"],
    "snow_1h_mm": BODY["snow"]["1h"],
}
# The API omits these readings when there is no precipitation.
_DEFAULT_ZERO_READINGS = ("rain_1h_mm", "snow_1h_mm")


def observations(
    responses: DataFrame, monitored_airports: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return one observation per successful, complete response for a monitored airport.

    A missing, null or mistyped reading becomes null without rejecting the response, except that
    missing precipitation defaults to zero. ``passthrough_cols`` lists additional response columns
    to include in the output.
    """
    valid_df = _validate_responses(responses, monitored_airports).filter(
        F.col("reason").isNull()
    )
    readings = (_parse_reading(name).alias(name) for name in _READINGS)
    return valid_df.select("airport_code", "fetched_at", *readings, *passthrough_cols)


def get_rejected_responses(
    responses: DataFrame, monitored_airports: DataFrame
) -> DataFrame:
    """Return invalid responses unchanged, with the first failed check as ``reason``."""
    validated_df = _validate_responses(responses, monitored_airports)
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *responses.columns, "reason"
    )


def _validate_responses(
    responses: DataFrame, monitored_airports: DataFrame
) -> DataFrame:
    """Add the parsed body and a rejection ``reason``, which is null for valid responses."""
    airport_codes = monitored_airports.select(
        "airport_code", F.lit(True).alias("is_monitored")
    ).distinct()
    checks = {
        "unmonitored_airport": F.col("is_monitored"),
        "failed_call": call_succeeded(),
        "bad_payload": BODY.is_object(),
        "missing_section": all_of(
            BODY[key].is_object() for key in ("main", "wind", "clouds")
        ),
        "no_condition": _CONDITION.is_object(),
        "bad_precipitation": all_of(
            BODY[key].is_absent() | BODY[key].is_object() for key in ("rain", "snow")
        ),
    }
    parsed_df = with_body(responses.join(airport_codes, "airport_code", "left"))
    return parsed_df.withColumn("reason", first_failed_check(checks))


def _parse_reading(name: str) -> Column:
    raw = _READINGS[name]
    value = raw.typed(OBSERVATION_SCHEMA[name].dataType)
    return (
        F.when(raw.is_absent(), 0.0).otherwise(value)
        if name in _DEFAULT_ZERO_READINGS
        else value
    )

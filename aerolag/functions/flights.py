"""Row-level flight expressions for delays, dates, times and buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolag.functions.text import parse_digits, parse_number

# Minimum delay, in minutes, for a flight to count as delayed.
DELAY_THRESHOLD_MIN = 15
# Inclusive scheduled-hour range of each time-of-day bucket; all other hours are evening.
DAY_PARTS = {"morning": (6, 9), "midday": (10, 14), "afternoon": (15, 19)}
OTHER_DAY_PART = "evening"
# Saturday and Sunday, where Monday is 1.
WEEKEND_DAYS = (6, 7)
# Inclusive lower bounds, in miles, for medium-haul and long-haul flights.
MEDIUM_HAUL_MILES = 500
LONG_HAUL_MILES = 1500

# An HHMM time from 0000 to 2400, with optional leading zeros.
_HHMM_PATTERN = r"^(?:(?:(?:[01]?[0-9]|2[0-3])?[0-5])?[0-9]|2400)\z"


def is_delayed(delay: Column, threshold: float = DELAY_THRESHOLD_MIN) -> Column:
    """Return 1 for a delay of at least ``threshold`` minutes, else 0. Null counts as on time."""
    return F.when(delay >= threshold, 1).otherwise(0)


def minutes_late(delay: Column) -> Column:
    """Return the delay with negative and null values replaced by 0."""
    return F.greatest(delay.cast("double"), F.lit(0.0))


def hhmm_to_hour(hhmm: Column) -> Column:
    """Extract the hour from an HHMM time parsed as a number: ``2400`` is 24 and ``930.0`` is 9.

    Return 0 for null input and null for non-numeric text.
    """
    return F.when(hhmm.isNull(), 0).otherwise(
        F.floor(parse_number(hhmm) / 100).try_cast("int")
    )


def hhmm_to_minutes(hhmm: Column) -> Column:
    """Convert an HHMM time up to ``2400`` to minutes after midnight, or null if malformed."""
    hhmm_int = hhmm.try_cast("int")
    return F.when(
        hhmm.rlike(_HHMM_PATTERN), F.floor(hhmm_int / 100) * 60 + hhmm_int % 100
    )


def flight_date() -> Column:
    """Build a date from ``year``, ``month`` and ``day``, or null if the date is invalid."""
    year = F.col("year")
    month = F.col("month")
    day = F.col("day")
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    is_valid_day = day.between(1, 28) | ((day > 28) & (day <= days_in_month))
    return F.when(
        month.between(1, 12), F.when(is_valid_day, F.make_date(year, month, day))
    )


def time_of_day(hour: Column) -> Column:
    """Map an hour to its time-of-day bucket. Null maps to evening."""
    cases = [
        F.when(hour.between(first, last), name)
        for name, (first, last) in DAY_PARTS.items()
    ]
    return F.coalesce(*cases, F.lit(OTHER_DAY_PART))


def is_weekend(day_of_week: Column) -> Column:
    """Return 1 for Saturday and Sunday, else 0. Null counts as a weekday."""
    return F.when(day_of_week.isin(*WEEKEND_DAYS), 1).otherwise(0)


def distance_category(miles: Column) -> Column:
    """Bucket a distance as ``short``, ``medium`` or ``long``. Null maps to ``long``."""
    return (
        F.when(miles < MEDIUM_HAUL_MILES, "short")
        .when(miles < LONG_HAUL_MILES, "medium")
        .otherwise("long")
    )


def callsign_carrier(callsign: Column) -> Column:
    """Extract the ICAO carrier code, the first three characters of a callsign."""
    return F.substring(callsign, 1, 3)


def callsign_flight_number(callsign: Column) -> Column:
    """Extract the flight number after a callsign's carrier code, or null if not all digits."""
    return parse_digits(F.substr(callsign, F.lit(4)), at_most=9)

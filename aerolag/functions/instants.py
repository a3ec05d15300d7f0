"""UTC timestamp arithmetic.

Spark truncates and subtracts timestamps in the session time zone. These functions use epoch
microseconds instead, so they are independent of the time zone and daylight saving time.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def from_epoch_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_units_between(
    start: Column | str, end: Column | str, unit: timedelta
) -> Column:
    """Return the time elapsed from ``start`` to ``end`` in ``unit``, rounded down."""
    return F.floor(micros_between(start, end) / to_micros(unit))


def follows_within(
    start: Column | str, end: Column | str, max_gap: timedelta
) -> Column:
    """Return whether ``end`` is at most ``max_gap`` after ``start``."""
    return micros_between(start, end) <= to_micros(max_gap)


def add_interval(timestamp: Column | str, interval: timedelta) -> Column:
    """Add ``interval`` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(interval))


def add_minutes(timestamp: Column | str, minutes: Column | str) -> Column:
    """Add ``minutes``, rounded down to an integer, to a timestamp. Return null on overflow."""
    offset_micros = F.try_multiply(F.floor(minutes), F.lit(to_micros(MINUTE)))
    return F.timestamp_micros(F.try_add(F.unix_micros(timestamp), offset_micros))


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned ``interval``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def period_number(timestamp: Column | str, interval: timedelta) -> Column:
    """Count the whole intervals since the epoch. ``interval`` must be at least one second."""
    return F.floor(F.unix_seconds(timestamp) / (interval // SECOND))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * (DAY // SECOND))

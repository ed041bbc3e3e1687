"""UTC date and timestamp functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MILLIS_PER_HOUR = 3_600_000
_MILLIS_PER_DAY = 24 * _MILLIS_PER_HOUR
_LAST_MILLI_OF_YEAR_9999 = 253_402_300_799_999


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp without losing precision; null before 1970 or after 9999."""
    return F.when(
        millis.between(0, _LAST_MILLI_OF_YEAR_9999), F.timestamp_millis(millis)
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_millis(timestamp) / _MILLIS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_millis(
        F.floor(F.unix_millis(timestamp) / _MILLIS_PER_HOUR) * _MILLIS_PER_HOUR
    )


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month. Unlike the month number, this preserves the year."""
    return F.trunc(day, "month")

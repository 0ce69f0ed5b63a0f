"""Scalar column expressions for numbers and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    date_sub,
    floor,
    isnan,
    lit,
    next_day,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def is_missing(value: Column) -> Column:
    """Return true for null and NaN."""
    return value.isNull() | isnan(value)


def truncate_to_long(value: Column) -> Column:
    """Truncate a number toward zero, returning null if it does not fit in a 64-bit integer."""
    return when(value < 2.0**63, value.try_cast("long"))


def week_ending(day: Column) -> Column:
    """Return the Sunday on or after a date."""
    return next_day(date_sub(day, 1), "Sun")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))

"""Truncate timestamps to UTC calendar units, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of complete periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(period_number(timestamp, _SECONDS_PER_DAY))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(utc_date(timestamp), "month")

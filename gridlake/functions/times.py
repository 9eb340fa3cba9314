"""Timestamp arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_micros, unix_seconds

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing ``timestamp``."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))

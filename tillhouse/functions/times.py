"""UTC dates and time buckets, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add elapsed time to a timestamp. Unlike adding an interval, this is unaffected by DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def time_bucket(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the timestamp's fixed-size bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_size.total_seconds())


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")

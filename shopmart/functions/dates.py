"""Calendar arithmetic on dates and ``timestamp_ntz``, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmart.functions import ColumnOrName, as_column

UNKNOWN_DATE_KEY = -1
_EPOCH = "1970-01-01 00:00:00"


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def quarter_of(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its quarter."""
    return F.trunc(day_of(timestamp), "quarter")


def date_key(date_col: ColumnOrName) -> Column:
    """Return the yyyymmdd integer join key for the date dimension, or -1 for a null date."""
    key = F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    return F.coalesce(key, F.lit(UNKNOWN_DATE_KEY))


def is_in_dates(date_col: ColumnOrName, dates: Iterable[date]) -> Column:
    """Check whether a date is in ``dates``. Unlike plain ``isin``, supports years before 1000."""
    return as_column(date_col).isin(
        [F.lit(day.isoformat()).cast("date") for day in dates]
    )


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def timestamp_literal(text: str | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit(datetime)`` would use the system time zone."""
    return F.lit(text).cast("timestamp_ntz")


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the type that watermarks require."""
    seconds = seconds_between(timestamp_literal(_EPOCH), timestamp)
    return F.timestamp_micros((seconds * 1_000_000).cast("bigint"))


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark time windows and watermarks."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def time_bucket_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the tumbling window that contains ``timestamp``."""
    return F.window(timestamp, format_duration(duration))["start"]

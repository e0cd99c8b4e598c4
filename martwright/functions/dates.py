"""Calendar arithmetic in UTC, independent of the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_month(timestamp: str) -> Column:
    """Truncate a timestamp column to the first day of its UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def month_index(date: str) -> Column:
    """Return a sequential month index for computing differences in months."""
    return F.expr(f"year({date}) * 12 + month({date})")


def elapsed_micros(start: str, end: str) -> Column:
    """Return the microseconds between two timestamp columns, negative if `end` precedes `start`."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the whole seconds between two timestamp columns, truncated toward zero."""
    return _elapsed_periods(start, end, MICROS_PER_SECOND)


def elapsed_hours(start: str, end: str) -> Column:
    """Return the fractional hours between two timestamp columns."""
    return elapsed_micros(start, end) / MICROS_PER_HOUR


def elapsed_days(start: str, end: str) -> Column:
    """Count 24-hour periods (not calendar days) between two timestamps, truncated toward zero."""
    return _elapsed_periods(start, end, MICROS_PER_DAY)


def _elapsed_periods(start: str, end: str, period_micros: int) -> Column:
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) div {period_micros}")

"""Timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _period_start(timestamp_col: str, period: int) -> Column:
    micros = F.unix_micros(timestamp_col)
    return micros - F.pmod(micros, F.lit(period))


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the hour in UTC."""
    return F.timestamp_micros(_period_start(timestamp_col, MICROS_PER_HOUR))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    days = _period_start(timestamp_col, MICROS_PER_DAY) / MICROS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time between two timestamp columns in fractional seconds."""
    return (F.unix_micros(end_col) - F.unix_micros(start_col)) / MICROS_PER_SECOND

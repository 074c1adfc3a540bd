"""UTC time arithmetic on epoch values, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    month,
    pmod,
    timestamp_micros,
    year,
)

from spanloom.functions import ColumnOrName, as_column

MILLISECOND_US = 1_000
SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

MICROSECOND_NS = 1_000
MILLISECOND_NS = 1_000_000

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def epoch_us(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds without loss of precision."""
    return (to_utc(dt) - EPOCH) // timedelta(microseconds=1)


def timestamp_lit(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return timestamp_micros(lit(epoch_us(dt)))


def days_before(dt: datetime, days: int) -> date:
    """Return the UTC date ``days`` days before ``dt``."""
    return to_utc(dt).date() - timedelta(days=days)


def floor_to(value: ColumnOrName, unit: int) -> Column:
    """Round an integer down (towards negative infinity) to a multiple of ``unit``."""
    return as_column(value) - pmod(value, lit(unit))


def ceil_to(value: ColumnOrName, unit: int) -> Column:
    """Round an integer up to a multiple of ``unit``."""
    return as_column(value) + pmod(-as_column(value), lit(unit))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to floating point."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def millisecond_timestamp(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp floored to milliseconds."""
    return timestamp_micros(floor_to(micros, MILLISECOND_US))


def utc_hour(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp floored to the UTC hour."""
    return timestamp_micros(floor_to(micros, HOUR_US))


def utc_date(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return date_from_unix_date(floor_div(micros, DAY_US).cast("int"))


def year_month(date_col: ColumnOrName) -> Column:
    """Convert a date to a YYYYMM integer, such as 202503."""
    return year(date_col) * 100 + month(date_col)

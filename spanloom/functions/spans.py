"""Row-level column expressions for the span log and the query log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, greatest, lit

from spanloom.conventions import QUERY_ID, QUERY_OPERATION, QUERY_STARTED, STATEMENT
from spanloom.functions.maps import get_or_empty
from spanloom.functions.times import MILLISECOND_US


def duration_us() -> Column:
    """Return the span duration in microseconds, which is negative if the clock jumped back."""
    return expr("finish_time_us - start_time_us")


def busy_us() -> Column:
    """Return the span duration in microseconds, clamping negative values to 0."""
    return greatest(duration_us(), lit(0))


def duration_ms() -> Column:
    """Return the span duration in fractional milliseconds."""
    return duration_us() / MILLISECOND_US


def is_query() -> Column:
    """Return whether the span represents an entire query."""
    return col("operation_name") == QUERY_OPERATION


def own_query_id() -> Column:
    """Return the span's query id attribute, or '' if it is missing."""
    return get_or_empty("attribute", QUERY_ID)


def statement() -> Column:
    """Return the span's SQL statement attribute, or '' if it is missing."""
    return get_or_empty("attribute", STATEMENT)


def is_terminal_event() -> Column:
    """Return whether the event marks a query as finished or failed."""
    return col("type") > QUERY_STARTED


def is_child_query() -> Column:
    """Return whether ``initial_query_id`` is set and differs from ``query_id``; never null."""
    return expr("coalesce(initial_query_id NOT IN ('', query_id), false)")

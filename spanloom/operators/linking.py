"""Link query spans to their end events (finishes or failures) in the query log.

An end event records the user-issued query that triggered the query. This distinguishes child
queries on other nodes from user-issued queries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, map_contains_key, unix_micros, when

from spanloom.conventions import INITIAL_QUERY_ID, QUERY_OPERATION
from spanloom.functions.spans import (
    is_child_query,
    is_terminal_event,
    is_query,
    own_query_id,
    statement,
)
from spanloom.functions.times import MINUTE_US, SECOND_US, ceil_to, days_before
from spanloom.operators.timeline import join_asof_forward

LOOK_BACK_DAYS = 14

# Query ids are scoped to the node that ran the query, so the join key includes the host.
QUERY_KEY = ["query_id", "hostname"]

EVENT_TIME_SECONDS_COL = "event_time"
EVENT_TIME_MICROS_COL = "event_time_microseconds"

_RESOLUTION_US = {EVENT_TIME_SECONDS_COL: SECOND_US, EVENT_TIME_MICROS_COL: 1}

# Width of the time bucket that a single task scans for one query id and host.
_TIME_BUCKET_US = MINUTE_US


def get_recent_finished_queries(
    query_log: DataFrame,
    now: datetime | None = None,
    lookback_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Return end events dated strictly after the date ``lookback_days`` days before ``now``."""
    cutoff = days_before(now or datetime.now(timezone.utc), lookback_days)
    return query_log.filter(is_terminal_event() & (col("event_date") > cutoff))


def get_query_spans(log: DataFrame) -> DataFrame:
    """Return the spans that represent whole queries, adding a ``query_id`` column."""
    return log.filter(is_query()).withColumn("query_id", own_query_id())


def get_root_candidates(log: DataFrame) -> DataFrame:
    """Return query spans without an initial query id attribute, adding their SQL as ``query``.

    An attribute set to the empty string counts as present.
    """
    return (
        get_query_spans(log)
        .filter(~map_contains_key("attribute", INITIAL_QUERY_ID))
        .withColumn("query", statement())
        .drop("attribute")
    )


def join_end_event(
    queries: DataFrame,
    end_events: DataFrame,
    value_cols: Sequence[str] = ("initial_query_id",),
    time_col: str = EVENT_TIME_SECONDS_COL,
) -> DataFrame:
    """Add ``value_cols`` from each query's earliest end event at or after its start.

    Query ids are reused, so this is a forward as-of join. Ties resolve to the smallest
    ``value_cols``, and unmatched queries get nulls. At second precision, a query that starts and
    ends within the same second misses its own end event.
    """
    return join_asof_forward(
        queries,
        end_events,
        QUERY_KEY,
        ceil_to("start_time_us", _RESOLUTION_US[time_col]),
        unix_micros(time_col),
        value_cols,
        slice_width=_TIME_BUCKET_US,
    )


def link_queries(
    log: DataFrame, end_events: DataFrame, time_col: str = EVENT_TIME_SECONDS_COL
) -> DataFrame:
    """Return every span once, adding ``query_id`` and the linked ``initial_query_id``.

    Non-query spans, which make up most of the log, get nulls and are not shuffled.
    """
    linked_spans = join_end_event(get_query_spans(log), end_events, time_col=time_col)
    # This form of the predicate lets the optimizer prune the branch when only query spans are read.
    non_query_spans = log.filter(~col("operation_name").eqNullSafe(QUERY_OPERATION))
    return linked_spans.unionByName(non_query_spans, allowMissingColumns=True)


def root_spans(
    log: DataFrame, end_events: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the root candidates that are not linked as child queries.

    The result contains the query key, the start time and ``extra_cols``.
    """
    candidates = get_root_candidates(log).select(
        *QUERY_KEY, "start_time_us", *extra_cols
    )
    return (
        join_end_event(candidates, end_events)
        .filter(~is_child_query())
        .drop("initial_query_id")
    )


def link_queries_precise(log: DataFrame, end_events: DataFrame) -> DataFrame:
    """Link query spans to end events at microsecond precision, so short child queries match."""
    queries = get_query_spans(log).select(
        "trace_id", "span_id", "hostname", "start_time_us", "query_id"
    )
    return (
        join_end_event(
            queries,
            end_events,
            [EVENT_TIME_MICROS_COL, "initial_query_id", "type"],
            EVENT_TIME_MICROS_COL,
        )
        .withColumnsRenamed({EVENT_TIME_MICROS_COL: "ended_at", "type": "end_type"})
        .withColumn("is_child", is_child_query())
    )


def false_root_queries(
    log: DataFrame,
    query_log: DataFrame,
    now: datetime,
    lookback_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Return child queries that the root index misclassifies as user-issued.

    ``reason`` is ``look_back`` if the actual end event is outside the lookback window, or
    ``whole_second`` if it was missed because the event time has only second precision.
    """
    columns = ["trace_id", "span_id", "hostname", "query_id"]
    end_events = get_recent_finished_queries(query_log, now, lookback_days)
    roots = root_spans(log, end_events, ["trace_id", "span_id"])
    precise_links = join_end_event(
        roots,
        query_log.filter(is_terminal_event()),
        ["initial_query_id", "event_date"],
        EVENT_TIME_MICROS_COL,
    )
    is_outside_lookback = col("event_date") <= days_before(now, lookback_days)
    return precise_links.filter(is_child_query()).select(
        *columns,
        "initial_query_id",
        when(is_outside_lookback, "look_back")
        .otherwise("whole_second")
        .alias("reason"),
    )

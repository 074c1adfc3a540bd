"""Query dashboard jobs, covering the overview panels and per-query trace details."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from spanloom.conventions import REMOTE_CALL_OPERATION
from spanloom.functions.times import timestamp_lit
from spanloom.operators import dashboard, query_traces
from spanloom.operators.linking import get_recent_finished_queries, root_spans
from spanloom.operators.search import SpanFilter
from spanloom.operators.skew import union_all
from spanloom.operators.span_views import normalize_spans, root_index
from spanloom.operators.time_range import split_by_date, filter_spans_by_start_time
from spanloom.plans.defaults import NOW, PANEL_TAGS, QUERY_ID, resolve_time_range
from spanloom.sources.files import LOG_COMPRESSION
from spanloom.sources.query_index import get_query_references
from spanloom.sources.readers import Inputs
from spanloom.sources.scratch import new_scratch_path, scratch_scope, stage
from spanloom.sources.sinks import publish_snapshot, read_snapshot
from spanloom.sources.trace_store import TraceStore
from spanloom.streaming.ingest import stream_span_log
from spanloom.streaming.replay import replay

_PANEL_TIME_MS = {
    "span_rate_series": "t",
    "traced_queries": "unix_millis(Start)",
    "traced_query": "unix_millis(Start)",
    "trace_detail": "unix_millis(startTime)",
    "query_ids": "bigint(NULL)",
}
_SELECTIONS = {
    "matches": "is_match",
    "critical": "is_critical",
    "both": "is_match AND is_critical",
}


def trace_detail(
    spark: SparkSession,
    data_dir: str,
    query_id: str = QUERY_ID,
    now: datetime = NOW,
    limit: int = query_traces.VIEWER_SPAN_LIMIT,
    service: str | None = None,
    name: str | None = None,
    with_tags: Mapping[str, str] | None = None,
    matches_only: bool = False,
    critical_only: bool = False,
) -> DataFrame:
    """Return the earliest spans of a query's traces, formatted for a trace viewer.

    ``matches_only`` filters to spans with the given service, name and tags, and
    ``critical_only`` to spans on the critical path. Both filters apply before the limit.
    """
    lookup = _build_query_lookup(Inputs(spark, data_dir), query_id, now)
    if not (matches_only or critical_only):
        return lookup.detail(limit)
    filtered_spans = lookup.filtered(
        SpanFilter(service, name, with_tags), matches_only, critical_only
    )
    return query_traces.get_earliest_viewer_rows(filtered_spans, limit)


def filter_trace_detail(
    spark: SparkSession,
    data_dir: str,
    query_id: str = QUERY_ID,
    now: datetime = NOW,
    service: str | None = None,
    name: str | None = REMOTE_CALL_OPERATION,
    with_tags: Mapping[str, str] | None = PANEL_TAGS,
) -> DataFrame:
    """Return the ``matches``, ``critical`` and ``both`` span selections for a query's traces."""
    span_filter = SpanFilter(service, name, with_tags)
    flagged_spans = _build_query_lookup(
        Inputs(spark, data_dir), query_id, now
    ).filtered(span_filter)
    selections = array(
        *(when(expr(predicate), label) for label, predicate in _SELECTIONS.items())
    )
    return query_traces.trace_view_rows(
        flagged_spans, "is_match", "is_critical"
    ).select(explode(array_compact(selections)).alias("selection"), "*")


def spans_of_query(
    spark: SparkSession, data_dir: str, query_id: str = QUERY_ID, now: datetime = NOW
) -> DataFrame:
    """Return all spans of a query's traces, formatted for a trace viewer, with no row limit."""
    return query_traces.trace_view_rows(
        _build_query_lookup(Inputs(spark, data_dir), query_id, now).spans()
    )


def trace_ids_of_query(
    spark: SparkSession, data_dir: str, query_id: str = QUERY_ID, now: datetime = NOW
) -> DataFrame:
    """Return the IDs of the traces that contain a query or any of its child queries."""
    return _build_query_lookup(Inputs(spark, data_dir), query_id, now).trace_ids()


def query_bounds(
    spark: SparkSession, data_dir: str, query_id: str = QUERY_ID, now: datetime = NOW
) -> DataFrame:
    """Return the time bounds of a query ID's user-issued runs, padding the end by one second."""
    return query_traces.query_bounds(
        _get_query_roots(Inputs(spark, data_dir), query_id, now), query_id
    )


def spans_within_query_bounds(
    spark: SparkSession, data_dir: str, query_id: str = QUERY_ID, now: datetime = NOW
) -> DataFrame:
    """Return a query's trace spans that start within its time bounds and finish on the end date."""
    spans = _build_query_lookup(
        Inputs(spark, data_dir), query_id, now
    ).spans_within_bounds()
    time_columns = ["start_time", "finish_date", "trace_start", "trace_end"]
    return spans.select("trace_id", "span_id", "operation_name", *time_columns)


def trace_view_rows(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return every span in the log, formatted for a trace viewer."""
    inputs = Inputs(spark, data_dir)
    return query_traces.trace_view_rows(
        normalize_spans(inputs.span_log, inputs.query_log, now=now)
    )


def span_rate(
    spark: SparkSession, data_dir: str, step_s: int = dashboard.RATE_STEP_SECONDS
) -> DataFrame:
    """Count spans per time bucket over the whole log."""
    return dashboard.span_rate(Inputs(spark, data_dir).span_log, step_s)


def span_rate_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    now: datetime = NOW,
    step_s: int = dashboard.RATE_STEP_SECONDS,
) -> DataFrame:
    """Count spans per time bucket in the dashboard's time range, ordered by time."""
    span_log = Inputs(spark, data_dir).span_log
    return dashboard.span_rate_series(
        span_log, *resolve_time_range(now, start, end), step_s
    )


def list_spans(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Return a preview of the first 100 spans in the dashboard's time range."""
    return dashboard.list_spans(
        Inputs(spark, data_dir).span_log, *resolve_time_range(now, start, end)
    )


def traced_queries(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Return the user-issued queries that started in the dashboard's time range, newest first.

    Both logs are filtered before the join. The query log filter has no upper bound, since a
    query may end long after the range.
    """
    inputs = Inputs(spark, data_dir)
    start, end = resolve_time_range(now, start, end)
    span_log = filter_spans_by_start_time(inputs.span_log, start, end)
    query_log = inputs.query_log.filter(col("event_time") >= timestamp_lit(start))
    return dashboard.traced_queries(root_index(span_log, query_log, now), start, end)


def traced_query(
    spark: SparkSession, data_dir: str, query_id: str = QUERY_ID, now: datetime = NOW
) -> DataFrame:
    """Return the statement, start time and end time of each user-issued run of a query ID."""
    return dashboard.traced_query(
        _get_query_roots(Inputs(spark, data_dir), query_id, now), query_id
    )


def query_ids(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the ID of every user-issued query, for the dashboard's query selector."""
    inputs = Inputs(spark, data_dir)
    finished_queries = get_recent_finished_queries(inputs.query_log, now)
    return dashboard.query_ids(root_spans(inputs.span_log, finished_queries))


def dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    query_id: str = QUERY_ID,
    start: datetime | None = None,
    end: datetime | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Publish a consistent snapshot of all panels and return their row counts and time ranges."""
    store = store or new_scratch_path(spark, "snapshot")
    with scratch_scope(spark):
        panels = _build_panels(
            Inputs(spark, data_dir), query_id, *resolve_time_range(now, start, end), now
        )
        publish_snapshot(spark, store, panels)
    return _summarize_panels(read_snapshot(spark, store))


def live_dashboard(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    stream_from: date = date(2025, 2, 26),
    query_id: str = QUERY_ID,
    start: datetime | None = None,
    end: datetime | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Load a trace store, stream in later spans and compact it, publishing panels after each stage.

    Panels are computed from the store alone and saved in it under ``panels/<stage>``. Stages that
    already have a snapshot are skipped. To compute panels from a store at any other time, pass its
    path to ``dashboard_snapshot`` as ``data_dir``.
    """
    inputs = Inputs(spark, data_dir)
    trace_store = TraceStore(
        spark, store or new_scratch_path(spark, "trace-store"), now
    )
    initial_spans, later_spans = split_by_date(
        inputs.span_log, col("finish_date"), [stream_from]
    )
    stream_job = partial(stream_span_log, store=trace_store.spans)
    stages = {
        "loaded": partial(
            trace_store.set_up, initial_spans, inputs.query_log, inputs.topology
        ),
        "streamed": partial(
            replay, [later_spans], stream_job, trace_store.root, data_dir
        ),
        "compacted": trace_store.compact,
    }

    summaries = []
    for stage_name, run_stage in stages.items():
        snapshot_path = f"{trace_store.root}/panels/{stage_name}"
        if not read_snapshot(spark, snapshot_path):
            run_stage()
            with scratch_scope(spark):
                store_inputs = trace_store.current()
                panels = _build_panels(
                    store_inputs, query_id, *resolve_time_range(now, start, end), now
                )
                span_count_df = store_inputs.span_log.groupBy().count()
                publish_snapshot(
                    spark, snapshot_path, {**panels, "stored_spans": span_count_df}
                )
        snapshot = read_snapshot(spark, snapshot_path)
        charted_count = (
            snapshot["span_rate_series"].agg(zeroifnull(F.sum("span_count"))).scalar()
        )
        summaries.append(
            _summarize_panels(snapshot).select(
                lit(stage_name).alias("stage"),
                "*",
                snapshot["stored_spans"].scalar().alias("stored_spans"),
                when(col("panel") == "span_rate_series", charted_count).alias(
                    "charted_spans"
                ),
            )
        )
    return union_all(summaries)


def query_trace_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trace count, span count and time bounds for each query ID."""
    return query_traces.query_trace_sizes(Inputs(spark, data_dir).span_log)


def slow_query_trace_details(
    spark: SparkSession, data_dir: str, query_count: int = 100
) -> DataFrame:
    """Return the earliest trace spans for each of the ``query_count`` slowest queries."""
    return query_traces.slow_query_trace_details(
        Inputs(spark, data_dir).span_log, query_count
    )


def _build_query_lookup(
    inputs: Inputs, query_id: str, now: datetime
) -> query_traces.QueryLookup:
    return query_traces.QueryLookup(
        inputs.span_log,
        inputs.query_log,
        query_id,
        now,
        references=get_query_references(inputs),
    )


def _get_query_roots(inputs: Inputs, query_id: str, now: datetime) -> DataFrame:
    return query_traces.get_query_roots(
        inputs.span_log, inputs.query_log, query_id, now
    )


def _build_panels(
    inputs: Inputs, query_id: str, start: datetime, end: datetime, now: datetime
) -> dict[str, DataFrame]:
    detail = _build_query_lookup(inputs, query_id, now).detail()
    roots = root_index(inputs.span_log, inputs.query_log, now).drop("TraceId")
    staged_roots = stage(roots, compression=LOG_COMPRESSION)
    return {
        "span_rate_series": dashboard.span_rate_series(inputs.span_log, start, end),
        "traced_queries": dashboard.traced_queries(staged_roots, start, end),
        "traced_query": dashboard.traced_query(staged_roots, query_id),
        "trace_detail": detail,
        "query_ids": dashboard.query_ids(staged_roots),
    }


def _summarize_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        [
            panels[panel].agg(
                lit(panel).alias("panel"),
                count("*").alias("row_count"),
                F.min(expr(time_ms)).alias("first_ms"),
                F.max(expr(time_ms)).alias("last_ms"),
            )
            for panel, time_ms in _PANEL_TIME_MS.items()
        ]
    )

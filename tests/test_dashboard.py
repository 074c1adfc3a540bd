"""Tests for dashboard panels and single-query lookups."""

from datetime import timedelta

import pytest

from spanloom.conventions import INITIAL_QUERY_ID, SERVER_ADDRESS
from spanloom.functions.times import HOUR_US
from spanloom.operators import dashboard, query_traces
from spanloom.operators.span_views import normalize_spans
from spanloom.operators.time_range import filter_spans_by_start_time
from spanloom.plans import dashboard as jobs
from spanloom.plans.defaults import NOW
from spanloom.sources.readers import Inputs
from spanloom.sources.sinks import publish_snapshot, read_snapshot
from tests.support.compare import assert_same_rows, normalize_rows
from tests.support.rows import (
    NOW_US,
    at,
    event,
    make_df,
    query_span,
    span,
    trace,
    write_tables,
)

pytestmark = pytest.mark.in_parallel


def look_up(spark, spans, events=(), query_id="wanted") -> query_traces.QueryLookup:
    span_log = make_df(spark, "span_log", spans)
    query_log = make_df(spark, "query_log", events)
    return query_traces.QueryLookup(span_log, query_log, query_id, NOW)


def test_traces_match_by_direct_linked_or_declared_query_id(spark):
    attributes = {INITIAL_QUERY_ID: "wanted"}
    spans = [
        query_span(1, "wanted", at(1), in_trace=1),
        query_span(1, "child", at(1), in_trace=2),
        span(1, in_trace=3, attributes=attributes),
        query_span(1, "child", at(5), in_trace=4),
        query_span(1, "overruled", at(1), attributes, in_trace=5),
        query_span(1, "wanted too", at(1), in_trace=6),
    ]
    events = [
        event("child", "wanted", at(2)),
        event("child", "x", at(6)),
        event("overruled", "x", at(2)),
    ]
    assert_same_rows(
        look_up(spark, spans, events).trace_ids(), [(trace(n),) for n in (1, 2, 3)]
    )


@pytest.mark.parametrize("list_limit", [4096, 2], ids=["few ids", "many ids"])
def test_lookup_matches_equivalent_view_query(
    spark, as_if_large, awkward_dir, list_limit
):
    inputs = Inputs(spark, awkward_dir)
    view = normalize_spans(inputs.span_log, inputs.query_log, now=NOW)
    lookup = query_traces.QueryLookup(
        inputs.span_log, inputs.query_log, "p", NOW, list_limit
    )
    assert_same_rows(lookup.spans(), query_traces.spans_of_query(view, "p"))
    sort_cols = ["startTime", "traceID", "spanID", "duration", "parentSpanID"]
    expected = query_traces.trace_detail(view, "p", 50)
    assert normalize_rows(lookup.detail(50).select(sort_cols)) == normalize_rows(
        expected.select(sort_cols)
    )


def test_detail_returns_earliest_spans_in_order_up_to_limit(spark):
    spans = [query_span(1, "wanted", at(0))] + [
        span(n, 1, at(n)) for n in range(1001, 1, -1)
    ]
    assert [row.spanID for row in look_up(spark, spans).detail().collect()] == list(
        range(1, 1001)
    )


def test_panel_filters_keep_matching_or_critical_path_spans(spark, tmp_path):
    tags = {SERVER_ADDRESS: "b"}
    spans = [
        query_span(1, "wanted", 0, finish=9000),
        span(2, 1, 1000, 8000, "fetch", attributes=tags),
        span(3, 1, 2000, 3000, "fetch", host="b"),
        span(4, 1, 3000, 4000, "fetch"),
        span(5, 2, 4000, 5000, "read", attributes=tags),
    ]
    data_dir = write_tables(tmp_path, span_log=spans)

    def get_span_ids(**options) -> list[int]:
        df = jobs.trace_detail(
            spark, data_dir, "wanted", name="fetch", with_tags=tags, **options
        )
        return [row.spanID for row in df.collect()]

    assert get_span_ids() == [1, 2, 3, 4, 5]
    assert get_span_ids(matches_only=True) == [2, 3]
    assert get_span_ids(critical_only=True) == [1, 2, 5]
    assert get_span_ids(matches_only=True, critical_only=True) == [2]
    assert get_span_ids(matches_only=True, service="other") == []


def test_slowest_query_trace_sizes_and_details(spark):
    spans = [
        query_span(1, "slow", 0, finish=900),
        span(2, 1, 5, 950),
        query_span(1, "quick", 2, {INITIAL_QUERY_ID: "slow"}, finish=3, in_trace=2),
        query_span(1, "", 0, finish=9999, in_trace=3),
    ]
    span_log = make_df(spark, "span_log", spans)
    assert_same_rows(
        query_traces.query_trace_sizes(span_log, limit=2),
        [("slow", 2, 3, 0, 950, True), ("quick", 1, 1, 2, 3, False)],
    )
    details_df = query_traces.slow_query_trace_details(span_log, query_count=1)
    assert_same_rows(
        details_df.select(
            "query_id", "span_rank", "query_duration_us", "span_id", "duration_us"
        ),
        [("slow", 1, 900, 1, 900), ("slow", 2, 900, 2, 945)],
    )


def test_empty_id_raises_and_unknown_id_returns_no_rows(spark):
    with pytest.raises(ValueError, match="must not be empty"):
        look_up(spark, [], query_id="")
    lookup = look_up(spark, [query_span(1, "other", at(1))])
    assert lookup.detail().isEmpty() and lookup.spans_within_bounds().isEmpty()


def test_bounds_filter_can_drop_spans_finished_before_midnight(spark):
    midnight = NOW_US - 12 * HOUR_US
    lookup = look_up(
        spark,
        [
            query_span(1, "wanted", midnight - 9000, finish=midnight + 9000),
            span(2, 1, midnight - 5000, midnight - 1),
            span(3, 1, midnight + 1_009_999),
            span(4, 1, midnight + 1_010_000),
        ],
    )
    assert_same_rows(lookup.spans_within_bounds().select("span_id"), [(1,), (3,)])
    assert_same_rows(
        lookup.spans_within_bounds(False).select("span_id"), [(1,), (2,), (3,)]
    )


def test_time_range_is_inclusive_at_millisecond_precision(spark):
    offsets = [-1001, -1000, -1, 0, 999, 1000]
    span_log = make_df(
        spark, "span_log", [span(1, start=NOW_US + offset) for offset in offsets]
    )

    def get_offsets_in_range(lookback_us: int) -> list[int]:
        df = filter_spans_by_start_time(
            span_log, NOW - timedelta(microseconds=lookback_us), NOW
        )
        return [row.start_time_us - NOW_US for row in df.collect()]

    assert get_offsets_in_range(1000) == [-1000, -1, 0, 999]
    assert get_offsets_in_range(999) == [0, 999]


def test_span_rate_aligns_to_epoch_and_omits_empty_buckets(spark):
    span_log = make_df(
        spark,
        "span_log",
        [span(1, start=ms * 1000) for ms in (4999, 5000, 5000, 15000)],
    )
    assert_same_rows(dashboard.span_rate(span_log), [(0, 1), (5000, 2), (15000, 1)])


def test_panel_rows_are_sorted(spark, awkward_dir):
    sort_keys = [
        (-row.Start.timestamp(), row.query_id)
        for row in jobs.traced_queries(spark, awkward_dir).collect()
    ]
    statements = [row.query for row in jobs.traced_query(spark, awkward_dir).collect()]
    buckets = [row.t for row in jobs.span_rate_series(spark, awkward_dir).collect()]
    for values in (sort_keys, statements, buckets):
        assert len(set(values)) > 1 and values == sorted(values)


def test_new_snapshot_replaces_previous_snapshot(spark, awkward_dir, tmp_path):
    first_snapshot = {
        row.panel: row
        for row in jobs.dashboard_snapshot(spark, awkward_dir, str(tmp_path)).collect()
    }
    for row in jobs.dashboard_snapshot(
        spark, awkward_dir, str(tmp_path), "unknown id"
    ).collect():
        depends_on_id = row.panel in ("traced_query", "trace_detail")
        assert row == (
            (row.panel, 0, None, None) if depends_on_id else first_snapshot[row.panel]
        )


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path):
    publish_snapshot(spark, str(tmp_path), {"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(1).selectExpr("string(raise_error('out of order')) AS id")
    with pytest.raises(Exception, match="out of order"):
        publish_snapshot(spark, str(tmp_path), {"a": spark.range(9), "b": failing_df})
    assert {
        name: df.count() for name, df in read_snapshot(spark, str(tmp_path)).items()
    } == {
        "a": 1,
        "b": 2,
    }

"""Tests for linking query spans to their initial query, with hand-computed expected results."""

import pytest

from spanloom.conventions import (
    INITIAL_QUERY_ID,
    QUERY_ID,
    ROOTS_VIEW,
    SERVER_ADDRESS,
    SPANS_VIEW,
)
from spanloom.functions.times import DAY_US, HOUR_US
from spanloom.operators import linking, span_views
from spanloom.plans import views
from spanloom.plans.defaults import NOW
from tests.support.compare import assert_same_rows, normalize_rows
from tests.support.rows import (
    NOW_US,
    at,
    event,
    make_df,
    micros_to_datetime,
    query_span,
    span,
)

pytestmark = pytest.mark.in_parallel

LAST_EXCLUDED_US = NOW_US - 14 * DAY_US + 12 * HOUR_US - 1


def get_initial_query_ids(
    spark, spans, events, time_col=linking.EVENT_TIME_SECONDS_COL
) -> list[str | None]:
    end_events = linking.get_recent_finished_queries(
        make_df(spark, "query_log", events), NOW
    )
    linked_df = linking.link_queries(
        make_df(spark, "span_log", spans), end_events, time_col
    )
    return [row.initial_query_id for row in linked_df.collect()]


def normalized(spark, spans, events=()):
    span_log = make_df(spark, "span_log", spans)
    query_log = make_df(spark, "query_log", events)
    return span_views.normalize_spans(span_log, query_log, now=NOW)


@pytest.mark.parametrize(
    ("events", "expected"),
    [
        pytest.param(
            [
                event("q", "past", at(9)),
                event("q", "next", at(12)),
                event("q", "later", at(15)),
            ],
            "next",
            id="earliest later ending",
        ),
        pytest.param([event("q", "same", at(10))], "same", id="same instant"),
        pytest.param(
            [event("q", "b", at(11)), event("q", "a", at(11.5))],
            "a",
            id="tie within a second",
        ),
        pytest.param([event("q", "x", at(11), host="b")], None, id="other host"),
        pytest.param([event("Q", "x", at(11))], None, id="other case"),
        pytest.param([event("q", "x", at(11), kind=1)], None, id="only a start"),
    ],
)
def test_links_to_earliest_matching_end_event(spark, events, expected):
    assert get_initial_query_ids(spark, [query_span(1, "q", at(10))], events) == [
        expected
    ]


def test_preserves_duplicates_and_links_only_query_spans(spark):
    spans = [query_span(1, "q", at(1))] * 2 + [
        span(2, start=at(1), attributes={QUERY_ID: "q"})
    ]
    assert sorted(
        get_initial_query_ids(spark, spans, [event("q", "x", at(2))] * 3), key=str
    ) == [
        None,
        "x",
        "x",
    ]


@pytest.mark.parametrize(
    ("ended_us", "expected"), [(LAST_EXCLUDED_US, None), (LAST_EXCLUDED_US + 1, "x")]
)
def test_lookback_window_excludes_fourteenth_day(spark, ended_us, expected):
    assert get_initial_query_ids(
        spark, [query_span(1, "q", 0)], [event("q", "x", ended_us)]
    ) == [expected]


def test_same_second_child_query_links_only_with_microsecond_precision(spark):
    spans = [query_span(1, "q", at(10.3))]
    events = [event("q", "x", at(10.8))]
    assert get_initial_query_ids(spark, spans, events) == [None]
    assert get_initial_query_ids(
        spark, spans, events, linking.EVENT_TIME_MICROS_COL
    ) == ["x"]
    audit_df = linking.false_root_queries(
        make_df(spark, "span_log", spans), make_df(spark, "query_log", events), NOW
    )
    assert normalize_rows(audit_df.select("initial_query_id", "reason")) == [
        ("x", "whole_second")
    ]


def test_enrichment_overwrites_resource_attributes_and_preserves_span_attributes(spark):
    attrs = {SERVER_ADDRESS: "peer", INITIAL_QUERY_ID: "declared"}
    row = normalized(
        spark, [query_span(1, "q", at(1), attrs)], [event("q", "x", at(2))]
    ).first()
    assert row.SpanAttributes == {QUERY_ID: "q", **attrs}
    assert row.ResourceAttributes == {
        QUERY_ID: "q",
        SERVER_ADDRESS: "a",
        INITIAL_QUERY_ID: "x",
    }


def test_timestamps_truncate_to_milliseconds_but_duration_keeps_microseconds(spark):
    spans = normalized(spark, [span(1, start=1_000_999, finish=1_002_001)])
    assert_same_rows(
        spans.select("Timestamp", "FinishTimestamp", "Duration"),
        [(micros_to_datetime(1_000_000), micros_to_datetime(1_002_000), 1.002)],
    )


def test_roots_are_queries_without_initial_query_id(spark):
    spans = [
        query_span(1, name, at(1)) for name in ("own", "empty", "unlinked", "child")
    ]
    spans.append(query_span(1, "declared", at(1), {INITIAL_QUERY_ID: ""}))
    events = [
        event("own", "own", at(2)),
        event("empty", "", at(2)),
        event("child", "own", at(2)),
    ]
    roots = span_views.root_queries(normalized(spark, spans, events))
    assert_same_rows(
        roots.select("query_id", "query"),
        [("own", ""), ("empty", ""), ("unlinked", "")],
    )


def test_bound_parameters_prevent_sql_injection(spark, awkward_dir):
    spans = views.normalize_spans(spark, awkward_dir)
    assert spark.table(SPANS_VIEW).count() == spans.count()

    def count_query_runs(query_id: str) -> int:
        sql = "SELECT * FROM IDENTIFIER(:view) WHERE query_id = :id"
        return span_views.query_views(spark, sql, view=ROOTS_VIEW, id=query_id).count()

    assert count_query_runs("p") > 0
    # Simulate a SQL injection attempt.
    assert count_query_runs("p' OR '1' = '1") == 0

"""Tests for incremental merges into persisted tables."""

from datetime import timedelta
from functools import partial

import pytest

from spanloom.functions.times import DAY_US
from spanloom.incremental.root_index import MergeReport, RootIndex
from spanloom.incremental.trace_bounds import merge_trace_bounds, trace_bounds_table
from spanloom.plans.defaults import NOW
from spanloom.sources.tables import LoadId
from spanloom.streaming.links import QueryLinks, union_spans_and_end_events
from tests.support.compare import assert_same_rows
from tests.support.plans import measure_bytes_read
from tests.support.rows import at, event, make_df, query_span, span, trace


def test_late_end_events_retract_and_restore_roots(spark, tmp_path):
    def merge(batch_id: int, spans=(), events=()) -> tuple[MergeReport, list[str]]:
        index = RootIndex(spark, str(tmp_path))
        span_log = make_df(spark, "span_log", spans)
        query_log = make_df(spark, "query_log", events)
        report = index.merge(span_log, query_log, LoadId("logs", batch_id), NOW)
        return report, sorted(row.query_id for row in index.read().collect())

    spans = [query_span(1, "q", at(1))] * 2 + [query_span(2, "old", at(1) - DAY_US)]
    assert merge(1, spans) == (MergeReport(3, 0), ["old", "q", "q"])
    initial_files = set(RootIndex(spark, str(tmp_path)).read().inputFiles())
    assert merge(1, spans) == (MergeReport(0, 0), ["old", "q", "q"])
    assert merge(2, events=[event("q", "parent", at(9))]) == (
        MergeReport(0, 2),
        ["old"],
    )
    assert merge(3, [query_span(3, "q", at(5))]) == (MergeReport(0, 0), ["old"])
    assert merge(4, events=[event("q", "q", at(2))]) == (
        MergeReport(2, 0),
        ["old", "q", "q"],
    )

    unchanged_files = initial_files & set(
        RootIndex(spark, str(tmp_path)).read().inputFiles()
    )
    assert ["start_date=2025-03-09" in path for path in unchanged_files] == [True]


def test_link_persists_after_end_event_leaves_lookback_window(spark, tmp_path):
    index = RootIndex(spark, str(tmp_path))
    span_log = make_df(
        spark, "span_log", [query_span(1, "child", at(1)), query_span(2, "open", at(1))]
    )
    index.merge(
        span_log,
        make_df(spark, "query_log", [event("child", "x", at(2))]),
        LoadId("first"),
        NOW,
    )
    later_events = make_df(
        spark, "query_log", [event("open", "open", at(0) + 30 * DAY_US)]
    )
    report = index.merge(
        span_log.limit(0), later_events, LoadId("second"), NOW + timedelta(days=30)
    )
    assert report == MergeReport(0, 0)
    assert_same_rows(index.read().select("query_id"), [("open",)])


def test_trace_bounds_merge_is_idempotent_and_order_independent(spark, tmp_path):
    loads = {
        3: [span(1, 0, 50, 90)],
        1: [span(2, 0, 10, 20), span(1, 0, 1, 2, in_trace=2)],
        2: [],
    }
    applied = [
        merge_trace_bounds(
            trace_bounds_table(spark, str(tmp_path)),
            make_df(spark, "span_log", loads[n]),
            n,
        )
        for n in (3, 1, 3, 2, 1)
    ]
    assert applied == [True, True, False, True, False]
    assert_same_rows(
        trace_bounds_table(spark, str(tmp_path)).read(),
        [(trace(1), 10, 90, 2, 1, 3), (trace(2), 1, 2, 1, 1, 1)],
    )


def merge_roots(spark, root: str, log, query_log, load: LoadId) -> None:
    RootIndex(spark, root).merge(log, query_log, load, NOW)


def merge_links(spark, root: str, log, query_log, load: LoadId) -> None:
    QueryLinks(spark, root).merge(union_spans_and_end_events(log, query_log), load, NOW)


@pytest.mark.parametrize("merge", [merge_roots, merge_links])
def test_small_batch_reads_similar_bytes_with_10x_history(spark, tmp_path, merge):
    def make_logs(numbers: range, start: int):
        """Build span and query logs in which every tenth query has no end event."""
        ids = {number: trace(number**9 % 2**128) for number in numbers}
        spans = [
            query_span(1, ids[number], start + number, in_trace=number)
            for number in numbers
        ]
        events = [event(ids[n], ids[n], start + 10**6) for n in numbers if n % 10]
        return make_df(spark, "span_log", spans), make_df(spark, "query_log", events)

    bytes_read, sizes = [], []
    for history_size in (2_000, 20_000):
        root = tmp_path / str(history_size)
        merge(
            spark,
            str(root),
            *make_logs(range(10**5, 10**5 + history_size), at(0) - DAY_US),
            LoadId("old"),
        )
        sizes.append(sum(path.stat().st_size for path in root.rglob("*.parquet")))
        batch = make_logs(range(10**4, 10**4 + 20), at(0))
        bytes_read.append(
            measure_bytes_read(
                spark, partial(merge, spark, str(root), *batch, LoadId("new"))
            )
        )
    assert 0 < bytes_read[1] < 1.5 * bytes_read[0] and bytes_read[1] - bytes_read[
        0
    ] < 0.05 * (sizes[1] - sizes[0])

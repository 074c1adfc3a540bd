"""Tests for reading a trace store from jobs and SQL while it receives writes."""

from spanloom import cli
from spanloom.conventions import INITIAL_QUERY_ID, ROOTS_VIEW, SESSIONS_VIEW, SPANS_VIEW
from spanloom.operators.query_traces import build_query_references
from spanloom.operators.span_views import query_views
from spanloom.plans import dashboard, stores
from spanloom.sources.query_index import get_query_references
from spanloom.sources.readers import Inputs
from spanloom.sources.span_store import write_span_log
from spanloom.sources.trace_store import TraceStore
from tests.support import rows
from tests.support.compare import assert_same_rows
from tests.support.plans import measure_bytes_read, scan_details
from tests.support.rows import at, event, query_span, span, trace

COUNTS_SQL = "SELECT " + ", ".join(
    f"(SELECT count(*) FROM {view}) AS {view}"
    for view in (SPANS_VIEW, ROOTS_VIEW, SESSIONS_VIEW)
)


def set_up(spark, tmp_path) -> str:
    data_dir = rows.write_tables(
        tmp_path / "input",
        span_log=[query_span(1, "q", at(1))],
        topology=[rows.node("a", 1)],
        user_sessions=[rows.user_session("u", 0, 16, "Rat")],
    )
    stores.setup_trace_store(spark, data_dir, str(tmp_path / "store"))
    return str(tmp_path / "store")


def test_new_session_reads_streamed_spans_before_and_after_compaction(spark, tmp_path):
    store = set_up(spark, tmp_path)
    inbox = tmp_path / "inbox"
    rows.write_file(
        inbox / "span_log.parquet" / "1.parquet", "span_log", [span(2, 1, at(2))] * 2
    )

    def assert_visible_spans(span_ids: list[int]) -> None:
        reader_session = spark.newSession()
        detail_df = dashboard.trace_detail(reader_session, store, "q")
        assert [row.spanID for row in detail_df.collect()] == span_ids
        assert_same_rows(
            cli.sql(reader_session, store, COUNTS_SQL), [(len(span_ids), 1, 1)]
        )

    assert cli.main(["follow", "span_log", str(inbox), store, "--once"]) == 0
    assert_visible_spans([1, 2, 2])
    assert cli.main(["compact", store]) == 0
    assert_visible_spans([1, 2])


def test_views_reflect_appends_after_setup(spark, tmp_path):
    writer = TraceStore(spark.newSession(), set_up(spark, tmp_path))
    snapshot_df = query_views(spark, COUNTS_SQL)
    writer.append(rows.make_df(spark, "span_log", [query_span(2, "child", at(1))]))
    assert_same_rows(query_views(spark, COUNTS_SQL), [(2, 2, 1)])
    writer.append(
        query_log=rows.make_df(spark, "query_log", [event("child", "q", at(2))]),
        sessions=rows.make_df(
            spark, "user_sessions", [rows.user_session("v", 0, 1, "Bat")]
        ),
    )
    assert_same_rows(query_views(spark, COUNTS_SQL), [(2, 1, 2)])
    assert_same_rows(snapshot_df, [(1, 1, 1)])


def test_lookups_are_correct_with_stale_index(spark, tmp_path):
    store = TraceStore(spark, str(tmp_path))

    def assert_lookup(expected_traces: list[int], scans_log: bool) -> None:
        actual_df = dashboard.trace_ids_of_query(spark, store.root, "q")
        assert_same_rows(
            actual_df, [(trace(trace_num),) for trace_num in expected_traces]
        )
        input_files = get_query_references(store.current()).inputFiles()
        assert any("query_index" not in uri for uri in input_files) == scans_log

    initial_spans = [
        query_span(1, "q", at(1)),
        query_span(1, "child", at(1), in_trace=2),
    ]
    events_df = rows.make_df(spark, "query_log", [event("child", "q", at(2))])
    store.append(rows.make_df(spark, "span_log", initial_spans), events_df)
    assert_lookup([1, 2], scans_log=False)

    snapshot = store.current()
    assert snapshot.span_log.count() == 2
    unindexed_span = span(1, in_trace=3, attributes={INITIAL_QUERY_ID: "q"})
    write_span_log(rows.make_df(spark, "span_log", [unindexed_span]), store.spans)
    assert_lookup([1, 2, 3], scans_log=True)

    store.compact()
    assert_lookup([1, 2, 3], scans_log=False)
    assert len(store.query_index.entries.current().folders) == len(
        store.spans.current().folders
    )
    assert_same_rows(
        get_query_references(snapshot), build_query_references(snapshot.span_log)
    )

    store.spans.truncate()
    assert_lookup([], scans_log=False)
    store.query_index.update()
    assert not store.query_index.entries.current().folders


def test_index_reduces_bytes_read_by_lookup(spark, sample_dir, tmp_path):
    log_df = Inputs(spark, sample_dir("sf0.01")).span_log
    store = TraceStore(spark, str(tmp_path))
    write_span_log(log_df, store.spans)
    store.events.create()

    def measure_lookup_bytes() -> int:
        return measure_bytes_read(
            spark, lambda: dashboard.trace_ids_of_query(spark, store.root, "absent")
        )

    full_scan_bytes = measure_lookup_bytes()
    store.query_index.update()
    assert measure_lookup_bytes() < full_scan_bytes / 3

    references_df = get_query_references(store.current())
    filtered_df = references_df.filter("named_id = 'q'")
    assert "EqualTo(named_id,q)" in scan_details(filtered_df, "PushedFilters")
    assert_same_rows(references_df, build_query_references(log_df))

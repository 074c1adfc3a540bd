"""Tests for the node, query and service reports against hand-computed results."""

import pytest

from spanloom import conventions
from spanloom.conventions import DATABASE_SERVICE, REMOTE_CALL_OPERATION, SERVER_ADDRESS
from spanloom.functions.times import HOUR_US
from spanloom.operators import (
    latency,
    nodes,
    query_events,
    requests,
    search,
    services,
    span_views,
    tags,
    trees,
)
from spanloom.operators.app_spans import unify_spans
from spanloom.plans import applications
from spanloom.plans.defaults import NOW
from tests.support.compare import assert_same_rows, normalize_rows
from tests.support.rows import (
    app_span,
    at,
    event,
    make_df,
    micros_to_datetime,
    node,
    span,
    trace,
    write_tables,
)

pytestmark = pytest.mark.in_parallel


def test_query_is_unfinished_without_end_event_before_next_start(spark):
    start_events = [
        event("q", "q", at(second), kind=1) for second in (0, 0, 100.5, 3000)
    ]
    end_events = [event("q", "q", at(100.5)), event("q", "q", at(3601))]
    query_log = make_df(spark, "query_log", start_events + end_events)
    assert_same_rows(
        query_events.unfinished_queries(query_log, NOW).drop("hostname", "query_id"),
        [
            (micros_to_datetime(at(0)), micros_to_datetime(at(100.5)), 100),
            (micros_to_datetime(at(3000)), None, 600),
        ],
    )


def test_concurrency_carries_across_hours_with_exclusive_finish_time(spark):
    intervals = [(0, 3 * HOUR_US), (5, 2 * HOUR_US), (2 * HOUR_US, 2 * HOUR_US + 9)]
    queries = [
        span(span_id, 0, *interval, "query")
        for span_id, interval in enumerate(intervals)
    ]
    assert_same_rows(
        nodes.node_query_concurrency(make_df(spark, "span_log", queries * 2)),
        [
            ("a", micros_to_datetime(0), 2, 2, 5),
            ("a", micros_to_datetime(2 * HOUR_US), 1, 2, 2 * HOUR_US),
        ],
    )


def test_hourly_load_fills_gaps_for_configured_nodes(spark):
    span_log = [span(1), span(2), span(3, start=2 * HOUR_US, host="unlisted")]
    topology = make_df(spark, "topology", [node("a", 1), node("silent", 2)])
    load = nodes.node_hourly_load(make_df(spark, "span_log", span_log), topology)
    assert normalize_rows(
        load.orderBy("hostname", "hour_start").drop("hour_start")
    ) == [
        ("a", 2, None, 0),
        ("a", 0, 2.0, 1),
        ("a", 0, 1.0, 2),
        ("silent", 0, None, 1),
        ("silent", 0, 0.0, 2),
        ("silent", 0, 0.0, 3),
    ]


def test_stragglers_require_multiple_peers_and_break_ties_by_name(spark):
    fanouts = {
        1: [("x", 10), ("y", 30), ("y", 5)],
        2: [("x", 7), ("y", 7)],
        3: [("z", 99)],
    }
    calls = [
        span(
            9,
            parent,
            0,
            finish,
            REMOTE_CALL_OPERATION,
            attributes={SERVER_ADDRESS: peer},
        )
        for parent, fanout in fanouts.items()
        for peer, finish in fanout
    ]
    stragglers = nodes.node_stragglers(make_df(spark, "span_log", calls))
    assert_same_rows(stragglers, [("x", 2, 1, 0, 0), ("y", 2, 1, 20, 20)])


def test_dependencies_include_database_and_errors_originate_at_deepest_service(spark):
    call_chain = [
        app_span(1, 0, "shop", status_code=2),
        app_span(0xAB, 1, "pay", status_code=2),
    ]
    app_spans = make_df(spark, "app_spans", call_chain * 2)
    unified = unify_spans(
        app_spans, make_df(spark, "span_log", [span(3, 0xAB), span(4, 3)])
    )
    assert_same_rows(
        services.service_dependencies(unified),
        [("shop", "pay", 1, 1, 1), ("pay", DATABASE_SERVICE, 1, 0, 1)],
    )
    assert_same_rows(
        services.error_origins(app_spans), [("shop", 1, 0, 0), ("pay", 1, 1, 1)]
    )


def test_latency_anomalies_apply_mad_threshold_and_min_group_size(spark):
    durations = {"steady": [100] * 8 + [110, 111], "rare": [100] * 8 + [10**9]}
    spans = [
        app_span(1, 0, name, duration_ns=ns)
        for name in durations
        for ns in durations[name]
    ]
    anomalies = latency.latency_anomalies(make_df(spark, "app_spans", spans))
    assert_same_rows(
        anomalies.select("service_name", "mad_ns", "score"), [("steady", 0, 11.0)]
    )


def test_failure_patterns_report_tag_pair_when_neither_tag_qualifies_alone(spark):
    failure_counts = {("1", "1"): 4, ("1", "2"): 1, ("2", "1"): 1, ("2", "2"): 2}
    spans = [
        app_span(
            1, span_attributes={"v": version, "z": zone}, status_code=2 * (i < failures)
        )
        for (version, zone), failures in failure_counts.items()
        for i in range(4)
    ]
    patterns = tags.failure_tag_patterns(make_df(spark, "app_spans", spans))
    assert_same_rows(patterns, [("v=1", "z=1", "", 4, 4, 2.0)])


def test_fanout_deduplicates_child_queries_per_host(spark):
    events = [
        event("root", "root", at(1), kind=4),
        event("root", "root", at(9)),
        *[event("child", "root", at(2))] * 2,
        event("child", "root", at(3), kind=3, host="b"),
        event("starting", "root", at(4), kind=1),
        event("orphan", "gone", at(5)),
    ]
    assert_same_rows(
        query_events.query_fanout(make_df(spark, "query_log", events)),
        [
            ("root", 2, 2, 1, micros_to_datetime(at(2)), micros_to_datetime(at(3)), 2),
            (
                "gone",
                1,
                1,
                0,
                micros_to_datetime(at(5)),
                micros_to_datetime(at(5)),
                None,
            ),
        ],
    )


def test_outcomes_roll_up_at_every_grain(spark):
    events = [event("q", "q", at(1), kind) for kind in (1, 2, 2, 4)]
    events.append(event("q", "q", at(1), kind=1, host="unlisted"))
    outcomes = query_events.query_outcomes_by_shard(
        make_df(spark, "query_log", events), make_df(spark, "topology", [node("a", 1)])
    )
    assert_same_rows(
        outcomes.drop("event_date"),
        [
            ("replica", "01", "01", 1, 1, 0, 1, 0.5),
            ("replica", "unknown", "unknown", 1, 0, 0, 0, None),
            ("shard", "01", None, 1, 1, 0, 1, 0.5),
            ("shard", "unknown", None, 1, 0, 0, 0, None),
            ("day", None, None, 2, 1, 0, 1, 0.5),
            ("all", None, None, 2, 1, 0, 1, 0.5),
        ],
    )


def test_sampled_request_without_spans_counts_as_lost(spark):
    # Synthetic headers; the last two requests have a malformed and a missing header.
    headers = [
        f"00-{1:032x}-{parent:016x}-{flags}" for parent, flags in ((7, "00"), (8, "01"))
    ]
    request_rows = [
        {
            "request_id": i,
            "received_at": micros_to_datetime(0),
            "client_name": None,
            "traceparent": header,
        }
        for i, header in enumerate([*headers, headers[0][:-1], None])
    ]
    coverage = requests.request_trace_coverage(
        make_df(spark, "client_requests", request_rows * 2),
        make_df(spark, "span_log", [span(1, 7)]),
    )
    assert_same_rows(coverage, [(None, 4, 3, 2, 1, 1, 1, 1)])


def test_attribute_catalog_counts_blanks_separately_and_measures_length_in_bytes(spark):
    span_log = [
        span(1, attributes={"k": value})
        for value in ("b", "b", "a", "a", "éé", "", "", "")
    ]
    catalog = tags.attribute_catalog(
        make_df(spark, "span_log", span_log),
        make_df(spark, "app_spans", [app_span(1, span_attributes={"k": None})]),
    )
    assert_same_rows(
        catalog,
        [("db", "k", 8, 3, 3, 4, "a", 2), ("app_span", "k", 1, 1, 0, None, None, None)],
    )


def test_service_health_excludes_negative_durations_and_test_load_from_latency(spark):
    spans = [app_span(1, duration_ns=ms * 10**6) for ms in range(1, 21)]
    spans += [app_span(1, duration_ns=-1, status_code=2)]
    spans += [app_span(1, service=conventions.TEST_LOAD_SERVICE)]
    assert_same_rows(
        latency.service_health_series(make_df(spark, "app_spans", spans)),
        [("shop", "", micros_to_datetime(at(0)), 21, 1, 10.5, 19.0)],
    )


def test_trace_uses_first_span_service_and_max_span_duration(spark, tmp_path):
    spans = [
        app_span(2, 0, "basket", duration_ns=9 * 10**6),
        app_span(1, 0, "till", duration_ns=10**6),
        app_span(1, 0, "till", in_trace=2, duration_ns=5 * 10**6),
        app_span(2, 1, "unchosen", in_trace=2, duration_ns=70 * 10**6),
    ]
    first, second = ((trace(i), micros_to_datetime(at(0)), "till") for i in (1, 2))
    summary = search.trace_summary(make_df(spark, "app_spans", spans))
    assert_same_rows(summary, [(*first, 9.0), (*second, 70.0)])

    data_dir = write_tables(tmp_path, app_spans=spans)
    assert normalize_rows(applications.slowest_traces(spark, data_dir)) == [
        (*first, 9.0),
        (*second, 5.0),
    ]
    filtered_traces = applications.slowest_traces(spark, data_dir, trace_ids=[trace(2)])
    assert normalize_rows(filtered_traces) == [(*second, 5.0)]
    search_results = applications.search_spans(spark, data_dir, trace_ids=[trace(2)])
    assert_same_rows(
        search_results.groupBy("search_name").count(), [("all", 3), ("listed", 1)]
    )


def test_epoch_views_preserve_precision_and_add_topology_for_known_hosts(spark):
    span_log = make_df(
        spark,
        "span_log",
        [span(1, 0, 1_500_250, 1_502_750, host=host) for host in "ax"],
    )
    topology = make_df(spark, "topology", [node("a", 7, "03", "02")])
    topology_attrs = (
        (conventions.SERVER_REPLICA, "02"),
        (conventions.SERVER_SHARD, "03"),
    )
    seconds = span_views.spans_epoch_seconds(span_log, topology)
    assert_same_rows(
        seconds.select("Timestamp", "Duration", "ResourceAttributes"),
        [
            (1.50025, 0.0025, ((SERVER_ADDRESS, "a"), *topology_attrs)),
            (1.50025, 0.0025, ((SERVER_ADDRESS, "x"),)),
        ],
    )
    millis = span_views.spans_epoch_millis(span_log, topology)
    assert_same_rows(
        millis.select("Timestamp", "Duration", "Shard", "Replica"),
        [(1500.25, 2.5, "7", "a"), (1500.25, 2.5, None, "x")],
    )


def test_queries_are_attributed_to_earliest_root_span_of_trace(spark):
    root_spans = [
        app_span(2, 0, "shop"),
        app_span(1, 0, "late", started_at=micros_to_datetime(at(1))),
    ]
    queries = [
        span(7, 99, 0, 10, "query"),
        span(7, 99, 0, 30, "query"),
        span(8, 7, 9, 4, "query"),
    ]
    load = services.database_load_by_endpoint(
        make_df(spark, "app_spans", root_spans),
        make_df(
            spark,
            "span_log",
            [*queries, span(9, 7), span(1, 0, 0, 5, "query", in_trace=2)],
        ),
    )
    assert_same_rows(load, [("shop", "serve", 1, 2, 30, 2), (None, None, 1, 1, 5, 1)])


@pytest.mark.parametrize("tree_limit", [1000, 2], ids=["in a task", "with joins"])
def test_thread_usage_is_attributed_to_nearest_ancestor_query_on_same_node(
    spark, tree_limit
):
    def thread_span(
        span_id: int, parent: int, start: int, finish: int, thread: str, **kwargs
    ) -> dict:
        attributes = {conventions.THREAD_NUM: thread}
        return span(span_id, parent, start, finish, attributes=attributes, **kwargs)

    spans = [
        span(1, 0, name="query"),
        thread_span(2, 1, 0, 10, "1"),
        thread_span(3, 2, 5, 20, "1"),
        thread_span(4, 1, 15, 30, "2"),
        thread_span(5, 1, 30, 31, "3"),
        thread_span(6, 3, 0, 99, "9", name="query", host="b"),
        thread_span(7, 6, 50, 54, "1", host="b"),
        thread_span(8, 6, 50, 99, "4"),
        span(10, 11, name="query"),
        thread_span(11, 10, 0, 5, "1"),
    ]
    usage = trees.query_thread_usage(make_df(spark, "span_log", spans * 2), tree_limit)
    assert_same_rows(
        usage.drop("trace_id"), [(1, "a", 3, 36, 20, 31, 2), (6, "b", 1, 4, 4, 4, 1)]
    )

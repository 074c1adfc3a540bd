"""Tests for physical plan properties that matter at scale: shuffles, scans and pushdown."""

from datetime import date

import pytest

from spanloom.conventions import SPANS_VIEW
from spanloom.operators.query_traces import QueryLookup
from spanloom.plans.catalog import JOBS
from spanloom.plans.defaults import NOW, QUERY_ID
from spanloom.sources.readers import Inputs
from spanloom.sources.span_store import (
    span_store,
    spans_finished_between,
    write_span_log,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import (
    get_final_plan,
    count_jobs_started,
    get_plan,
    scan_details,
    count_shuffles,
)


@pytest.fixture
def job(spark, sample_dir):
    return lambda name: JOBS[name](spark, sample_dir("sf0.001"))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("spans_unlinked", 0),
        ("unify_spans", 0),
        ("sample_traces", 0),
        ("match_spans", 0),
        ("users_by_last_session", 1),
        ("trace_integrity", 1),
        ("slowest_traces", 1),
    ],
)
def test_shuffle_counts_and_no_python_udfs(job, name, expected):
    result = job(name)
    assert count_shuffles(result) == expected
    assert not any(
        op in get_plan(result) for op in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_span_rate_series_pushes_down_time_filter_and_prunes_columns(job):
    series = job("span_rate_series")
    assert "GreaterThanOrEqual(start_time_us" in scan_details(series, "PushedFilters")
    assert (
        scan_details(series, "ReadSchema") == "ReadSchema: struct<start_time_us:bigint>"
    )


@pytest.mark.parametrize(
    "threshold", ["-1", "1g"], ids=["nothing is small", "everything is small"]
)
@pytest.mark.parametrize("name", ["root_queries", "query_ids", "link_queries_precise"])
def test_linking_scans_and_shuffles_each_log_once_at_any_size(
    configure, job, name, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    plan = get_final_plan(job(name))
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (2, 1)
    assert not any(op in plan for op in ("Python", "Arrow", "Cartesian", "NestedLoop"))


def test_span_view_is_lazy_and_reads_only_input_files(spark, job, sample_dir):
    assert count_jobs_started(spark, lambda: job("normalize_spans")) == 0
    assert all(
        sample_dir("sf0.001") in path for path in spark.table(SPANS_VIEW).inputFiles()
    )


def test_lookup_pushes_down_id_filters_without_staging(spark, job, sample_dir):
    inputs = Inputs(spark, sample_dir("sf0.001"))
    spans = QueryLookup(inputs.span_log, inputs.query_log, QUERY_ID, NOW).logged_spans()
    assert (
        "In(trace_id" in scan_details(spans, "PushedFilters")
        and count_shuffles(spans) == 0
    )
    detail = job("trace_detail")
    assert "In(query_id" in scan_details(detail, "PushedFilters")
    assert detail.inputFiles() == inputs.query_log.inputFiles()


def test_root_queries_pushes_down_filters(job):
    span_filters, event_filters, *_ = scan_details(
        job("root_queries"), "PushedFilters"
    ).splitlines()
    assert "EqualTo(operation_name,query)" in span_filters
    assert (
        "GreaterThan(type,1)" in event_filters
        and "GreaterThan(event_date" in event_filters
    )


def test_span_view_avoids_shuffles_when_link_columns_are_unused(spark, job):
    job("normalize_spans")
    assert (
        count_shuffles(spark.sql(f"SELECT SpanName, Duration, Shard FROM {SPANS_VIEW}"))
        == 0
    )


@pytest.mark.parametrize("name", ["list_spans", "slowest_traces", "trace_detail"])
def test_limits_avoid_a_full_sort(job, name):
    plan = get_plan(job(name))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["unfinished_queries", "node_query_concurrency"])
def test_time_sliced_jobs_scan_input_once(job, name):
    assert get_final_plan(job(name)).count("FileScan") == 1


def test_span_store_prunes_month_partitions(spark, sample_dir, tmp_path):
    store = span_store(spark, str(tmp_path))
    span_log = Inputs(spark, sample_dir("sf0.001")).span_log
    write_span_log(span_log, store)
    march_spans = spans_finished_between(store, date(2025, 3, 2), date(2025, 3, 9))
    assert "202503" in scan_details(march_spans, "PartitionFilters")
    assert_same_rows(
        march_spans,
        span_log.filter("finish_date BETWEEN '2025-03-02' AND '2025-03-09'"),
    )

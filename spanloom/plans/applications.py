"""Jobs that analyze application spans and client requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spanloom.operators import latency, requests, sampling, search, services, tags
from spanloom.operators.app_spans import has_failed, unify_spans
from spanloom.operators.skew import union_all
from spanloom.plans import defaults
from spanloom.sources.readers import Inputs
from spanloom.sources.schemas import APP_SPANS
from spanloom.sources.scratch import new_scratch_path, stage
from spanloom.sources.tables import Table

_SPAN_COLUMNS = ["trace_id", "span_id", "service_name", "span_name"]


def search_spans(
    spark: SparkSession,
    data_dir: str,
    service_names: Sequence[str] = defaults.SERVICES,
    start: datetime | None = None,
    end: datetime | None = None,
    now: datetime = defaults.NOW,
    trace_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Search spans by service and time range, across ``all`` traces and within ``listed`` traces.

    The ``listed`` search uses ``trace_ids``, defaulting to traces that contain a failed span.
    """
    spans = Inputs(spark, data_dir).app_spans
    start, end = defaults.resolve_time_range(now, start, end)
    listed_traces = spans.filter(has_failed()) if trace_ids is None else trace_ids
    return union_all(
        [
            search.search_spans(spans, service_names, start, end, trace_filter).select(
                lit(name).alias("search_name"),
                *_SPAN_COLUMNS,
                "started_at",
                "duration_ns",
            )
            for name, trace_filter in {"all": None, "listed": listed_traces}.items()
        ]
    )


def slowest_traces(
    spark: SparkSession,
    data_dir: str,
    service_names: Sequence[str] = defaults.SERVICES,
    start: datetime | None = None,
    end: datetime | None = None,
    now: datetime = defaults.NOW,
    trace_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return the 100 slowest traces, filtered by service, trace id and dashboard time range."""
    spans = Inputs(spark, data_dir).app_spans
    start, end = defaults.resolve_time_range(now, start, end)
    return search.slowest_traces(spans, service_names, start, end, trace_ids)


def match_spans(
    spark: SparkSession,
    data_dir: str,
    service: str | None = defaults.MATCH_SERVICE,
    name: str | None = defaults.MATCH_NAME,
    with_tags: Mapping[str, str] | None = defaults.MATCH_TAGS,
    matches_only: bool = False,
) -> DataFrame:
    """Flag spans that match the given service, name and tags, like a trace viewer's filter."""
    flagged_spans = search.match_spans(
        Inputs(spark, data_dir).app_spans, service, name, with_tags, matches_only
    )
    return flagged_spans.select(*_SPAN_COLUMNS, "is_match")


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application trace's start time, first service and longest span duration."""
    return search.trace_summary(Inputs(spark, data_dir).app_spans)


def tail_sample_traces(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write all failed or slow traces and 10% of the rest, and return their sampling decisions."""
    spans = Inputs(spark, data_dir).app_spans
    decisions = stage(sampling.select_tail_sampled_traces(spans))
    table = Table(spark, store or new_scratch_path(spark, "sampled-traces"), APP_SPANS)
    table.replace(sampling.filter_to_sampled_traces(spans, decisions))
    return decisions


def service_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service dependency graph, including the database, with call and failure counts."""
    inputs = Inputs(spark, data_dir)
    return services.service_dependencies(unify_spans(inputs.app_spans, inputs.span_log))


def database_load_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute database query load to the application endpoints that triggered it."""
    inputs = Inputs(spark, data_dir)
    return services.database_load_by_endpoint(inputs.app_spans, inputs.span_log)


def service_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive dependencies of each service."""
    return services.service_reach(Inputs(spark, data_dir).app_spans)


def error_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per service, distinguishing originating errors from propagated ones."""
    return services.error_origins(Inputs(spark, data_dir).app_spans)


def service_health_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly traffic, failure and latency metrics for each service version."""
    return latency.service_health_series(Inputs(spark, data_dir).app_spans)


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans that are high-latency outliers for their service and operation."""
    return latency.latency_anomalies(Inputs(spark, data_dir).app_spans)


def failure_tag_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag combinations with an unusually high span failure rate."""
    return tags.failure_tag_patterns(Inputs(spark, data_dir).app_spans)


def extract_trace_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's trace header into join keys for the span log."""
    parsed_requests = requests.extract_trace_context(
        Inputs(spark, data_dir).client_requests
    )
    return parsed_requests.select(
        "request_id", "version", "trace_id", "parent_span_id", "sampled"
    )


def request_trace_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each client's requests have valid trace headers and match logged spans."""
    inputs = Inputs(spark, data_dir)
    return requests.request_trace_coverage(inputs.client_requests, inputs.span_log)

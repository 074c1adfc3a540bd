"""Jobs that build the span views and link child queries to their initial query."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spanloom.conventions import ROOTS_VIEW, SPANS_VIEW
from spanloom.operators import app_spans, linking, span_views
from spanloom.plans.defaults import NOW, REPORT_QUERY_ID
from spanloom.sources.readers import Inputs

SPANS_BY_SHARD_REPORT = f"""
    WITH per_trace AS (
        SELECT TraceId, Shard, SpanName, count(*) AS spans, max(Duration) AS longest
        FROM IDENTIFIER(:spans_view)
        GROUP BY TraceId, Shard, SpanName
    ),
    selected AS (SELECT DISTINCT TraceId FROM {ROOTS_VIEW} WHERE query_id = :query_id)
    SELECT Shard,
           SpanName,
           sum(spans) AS span_count,
           sum(if(selected.TraceId IS NULL, 0, spans)) AS selected_count,
           max(longest) AS max_duration
    FROM per_trace LEFT JOIN selected ON per_trace.TraceId = selected.TraceId
    GROUP BY Shard, SpanName
"""


def normalize_spans(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Normalize spans from all nodes, link child queries and register the SQL views."""
    inputs = Inputs(spark, data_dir)
    spans_df = span_views.normalize_spans(
        inputs.span_log, inputs.query_log, inputs.topology, now
    )
    span_views.register_views(spark, span_views.build_span_views(spans_df))
    return spans_df


def root_queries(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Build the index of user-issued queries and register it as a SQL view."""
    inputs = Inputs(spark, data_dir)
    roots_df = span_views.root_index(inputs.span_log, inputs.query_log, now)
    span_views.register_views(spark, {ROOTS_VIEW: roots_df})
    return roots_df


def query_views(
    spark: SparkSession,
    data_dir: str,
    query_id: str = REPORT_QUERY_ID,
    now: datetime = NOW,
) -> DataFrame:
    """Run a parameterized SQL report of one query's share of spans by shard and operation."""
    normalize_spans(spark, data_dir, now)
    return span_views.query_views(
        spark, SPANS_BY_SHARD_REPORT, spans_view=SPANS_VIEW, query_id=query_id
    )


def spans_unlinked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cluster-wide span view for use when no query log is available."""
    inputs = Inputs(spark, data_dir)
    return span_views.spans_unlinked(inputs.span_log, inputs.topology)


def spans_epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all spans with node columns and timestamps in epoch milliseconds."""
    inputs = Inputs(spark, data_dir)
    return span_views.spans_epoch_millis(inputs.span_log, inputs.topology)


def spans_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all spans with node resource attributes and timestamps in epoch seconds."""
    inputs = Inputs(spark, data_dir)
    return span_views.spans_epoch_seconds(inputs.span_log, inputs.topology)


def attach_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw span log with each node's shard and replica in both cluster layouts."""
    inputs = Inputs(spark, data_dir)
    return span_views.attach_topology(inputs.span_log, inputs.topology)


def recent_finished_queries(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the query end events in the lookback window, which are the candidates for linking."""
    return linking.get_recent_finished_queries(Inputs(spark, data_dir).query_log, now)


def link_queries(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Enrich the raw span log with each query span's query ID and linked initial query ID."""
    end_events_df = recent_finished_queries(spark, data_dir, now)
    return linking.link_queries(Inputs(spark, data_dir).span_log, end_events_df)


def link_queries_precise(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Join each query span to its end event using microsecond-precision timestamps."""
    end_events_df = recent_finished_queries(spark, data_dir, now)
    return linking.link_queries_precise(Inputs(spark, data_dir).span_log, end_events_df)


def false_root_queries(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return child queries that the root index misclassifies as user-issued, with the reason."""
    inputs = Inputs(spark, data_dir)
    return linking.false_root_queries(inputs.span_log, inputs.query_log, now)


def unify_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union application and database spans under a common schema for end-to-end tracing."""
    inputs = Inputs(spark, data_dir)
    return app_spans.unify_spans(inputs.app_spans, inputs.span_log).drop("failed")

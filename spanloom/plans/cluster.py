"""Jobs that report on the database cluster: its queries, nodes, operations and tags."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spanloom.operators import latency, nodes, query_events, sketches, tags
from spanloom.plans.defaults import NOW
from spanloom.sources.readers import Inputs
from spanloom.sources.scratch import new_scratch_path
from spanloom.sources.tables import Table


def query_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the child queries, child nodes and child failures of each user-issued query."""
    return query_events.query_fanout(Inputs(spark, data_dir).query_log)


def unfinished_queries(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Find hung or lost queries: start events with no matching end event."""
    return query_events.unfinished_queries(Inputs(spark, data_dir).query_log, now)


def query_outcomes_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, finished and failed queries by day, shard and replica, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return query_events.query_outcomes_by_shard(inputs.query_log, inputs.topology)


def node_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each node responds last in a distributed query, and by how much it lags."""
    return nodes.node_stragglers(Inputs(spark, data_dir).span_log)


def node_query_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly peak query concurrency for each node."""
    return nodes.node_query_concurrency(Inputs(spark, data_dir).span_log)


def node_call_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls and estimate clock skew between each pair of nodes."""
    return nodes.node_call_skew(Inputs(spark, data_dir).span_log)


def node_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled hourly span counts and a trailing mean for each configured node."""
    inputs = Inputs(spark, data_dir)
    return nodes.node_hourly_load(inputs.span_log, inputs.topology)


def operation_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles for each operation, per node and cluster-wide."""
    return latency.operation_latency(Inputs(spark, data_dir).span_log)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles for each operation, per day and overall."""
    return latency.approx_latency_quantiles(Inputs(spark, data_dir).span_log)


def statement_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traced query counts and durations by statement fingerprint."""
    return latency.statement_fingerprints(Inputs(spark, data_dir).span_log)


def approx_trace_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write a trace sketch per node and day, then estimate distinct traces from the stored data."""
    trace_sketches = sketches.trace_sketches(Inputs(spark, data_dir).span_log)
    table = Table(
        spark, store or new_scratch_path(spark, "trace-sketches"), trace_sketches.schema
    )
    table.replace(trace_sketches)
    return sketches.estimate_trace_counts(table.read())


def attribute_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each attribute key's usage count, cardinality and most frequent value."""
    inputs = Inputs(spark, data_dir)
    return tags.attribute_catalog(inputs.span_log, inputs.app_spans)


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter attribute values and trace ids in the span log."""
    return tags.find_heavy_hitter_tags(Inputs(spark, data_dir).span_log)

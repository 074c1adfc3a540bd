"""Jobs that analyze traces and their span trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanloom.operators import components, sampling, traces, trees
from spanloom.plans.defaults import SAMPLE_PROBABILITY
from spanloom.sources.readers import Inputs


def trace_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace's start and end time in integer epoch seconds and milliseconds."""
    return traces.trace_bounds(Inputs(spark, data_dir).span_log)


def trace_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each trace for duplicate, conflicting, orphaned and negative-duration spans."""
    return traces.trace_integrity(Inputs(spark, data_dir).span_log)


def sample_traces(
    spark: SparkSession, data_dir: str, probability: float = SAMPLE_PROBABILITY
) -> DataFrame:
    """Sample traces deterministically and return all spans of each sampled trace."""
    sampled_df = sampling.sample_traces(Inputs(spark, data_dir).span_log, probability)
    return sampled_df.drop("finish_date", "attribute")


def linked_trace_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group traces that are connected by retries, reused IDs or lost trace context."""
    inputs = Inputs(spark, data_dir)
    return components.linked_trace_groups(inputs.span_log, inputs.query_log)


def span_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each span's root, depth, path and start offset."""
    return trees.span_tree(Inputs(spark, data_dir).span_log)


def span_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each span's self time: the duration not covered by its children."""
    return trees.span_self_time(Inputs(spark, data_dir).span_log)


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans on each trace's critical path, which determines its end time."""
    return trees.critical_path(Inputs(spark, data_dir).span_log)


def critical_time_by_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate critical path time by operation and node to identify query bottlenecks."""
    return trees.critical_time_by_operation(Inputs(spark, data_dir).span_log)


def flame_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all traces by call stack into a single flame graph."""
    return trees.flame_graph(Inputs(spark, data_dir).span_log)


def subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics over each query span's subtree, across all nodes."""
    return trees.subtree_totals(Inputs(spark, data_dir).span_log)


def query_thread_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each query's thread count, busy time, peak concurrency and thread skew."""
    return trees.query_thread_usage(Inputs(spark, data_dir).span_log)


def trace_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group span trees by structure to distinguish common execution patterns from rare ones."""
    return trees.trace_shapes(Inputs(spark, data_dir).span_log)


def correct_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust timestamps for clock skew so that remote spans fall within their parent span."""
    return trees.correct_clock_skew(Inputs(spark, data_dir).span_log)

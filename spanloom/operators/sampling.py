"""Deterministic sampling of whole traces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from spanloom.functions.ids import is_sampled
from spanloom.operators.app_spans import has_failed
from spanloom.operators.skew import skew_aware_join

SLOW_SPAN_NS = 1_000_000_000


def sample_traces(spans: DataFrame, probability: float = 1.0) -> DataFrame:
    """Sample traces by id and return all their spans, without a shuffle.

    The sample at a lower ``probability`` is a subset of the sample at a higher one.
    """
    return spans.filter(is_sampled("trace_id", probability))


def select_tail_sampled_traces(
    app_spans: DataFrame, sample_one_in: int = 10, slow_threshold_ns: int = SLOW_SPAN_NS
) -> DataFrame:
    """Select all failed or slow traces, plus a sample of the rest.

    ``weight`` is the number of traces that each selected trace represents.
    """
    trace_stats = (
        app_spans.filter("trace_id IS NOT NULL")
        .groupBy("trace_id")
        .agg(
            bool_or(has_failed()).alias("failed"),
            F.max("duration_ns").alias("longest_ns"),
            count("*").alias("span_count"),
        )
    )
    reason = (
        when(col("failed"), "failed")
        .when(col("longest_ns") >= slow_threshold_ns, "slow")
        .when(is_sampled("trace_id", 1 / sample_one_in), "sampled")
    )
    return (
        trace_stats.select("trace_id", reason.alias("reason"), "span_count")
        .filter("reason IS NOT NULL")
        .withColumn(
            "weight", when(col("reason") == "sampled", sample_one_in).otherwise(1)
        )
    )


def filter_to_sampled_traces(app_spans: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return all spans of the traces selected by :func:`select_tail_sampled_traces`."""
    return skew_aware_join(
        app_spans, decisions.select("trace_id"), ["trace_id"], "left_semi"
    )

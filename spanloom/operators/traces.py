"""Per-trace time bounds and data quality metrics for the span log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from spanloom.functions.times import MILLISECOND_US, SECOND_US, floor_div
from spanloom.operators.skew import GROUP_ROW_LIMIT
from spanloom.operators.span_graph import (
    SPAN_KEY,
    ParentLookup,
    to_keyed_spans,
    per_trace,
)


def compute_trace_bounds(log: DataFrame) -> DataFrame:
    """Return each trace's earliest start, latest finish and row count."""
    return log.groupBy("trace_id").agg(
        F.min("start_time_us").alias("first_start_us"),
        F.max("finish_time_us").alias("last_finish_us"),
        count("*").alias("span_count"),
    )


def trace_bounds(log: DataFrame) -> DataFrame:
    """Return each trace's start and end times, floored to epoch seconds and milliseconds."""
    return compute_trace_bounds(log).select(
        col("trace_id").alias("TraceId"),
        floor_div("first_start_us", SECOND_US).alias("Start"),
        floor_div("last_finish_us", SECOND_US).alias("End"),
        floor_div("first_start_us", MILLISECOND_US).alias("StartMs"),
        floor_div("last_finish_us", MILLISECOND_US).alias("EndMs"),
    )


def trace_integrity(log: DataFrame, trace_limit: int = GROUP_ROW_LIMIT) -> DataFrame:
    """Count rows and distinct, conflicting, root, orphan and negative-duration spans per trace."""
    return per_trace(to_keyed_spans(log), _count_trace_defects, trace_limit)


def _count_trace_defects(rows: DataFrame, ask_parent: ParentLookup) -> DataFrame:
    versions = rows.groupBy(rows.columns).count()
    spans = (
        ask_parent(versions, F.max, lit(True))
        .groupBy(*SPAN_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            expr("count(*) > 1 AS conflicting"),
            expr("bool_or(parent_key IS NULL) AS root"),
            expr("bool_or(parent_key IS NOT NULL AND parent IS NULL) AS orphan"),
            expr("bool_or(finish_time_us < start_time_us) AS backward"),
        )
    )
    flag_cols = ["conflicting", "root", "orphan", "backward"]
    return spans.groupBy("trace_id").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("span_count"),
        *[count_if(flag).alias(f"{flag}_spans") for flag in flag_cols],
    )

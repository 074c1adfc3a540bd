"""Queries for the dashboard's overview panels: span rate, query lists and the query id picker."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count, desc

from spanloom.functions.spans import duration_ms
from spanloom.functions.times import (
    MILLISECOND_US,
    SECOND_US,
    floor_div,
    millisecond_timestamp,
)
from spanloom.operators.time_range import (
    filter_spans_by_start_time,
    filter_by_time_range,
)

RATE_STEP_SECONDS = 5


def rate_bucket(step_s: int = RATE_STEP_SECONDS) -> Column:
    """Floor a span's start time to an epoch-aligned bucket, in epoch milliseconds."""
    if step_s <= 0:
        raise ValueError(f"the step must be positive, got {step_s}")
    step_us = step_s * SECOND_US
    return (floor_div("start_time_us", step_us) * (step_us // MILLISECOND_US)).alias(
        "t"
    )


def span_rate(log: DataFrame, step_s: int = RATE_STEP_SECONDS) -> DataFrame:
    """Count spans per time bucket in a batch or streaming DataFrame. Empty buckets are omitted."""
    return log.groupBy(rate_bucket(step_s)).agg(count("*").alias("span_count"))


def span_rate_series(
    log: DataFrame, start: datetime, end: datetime, step_s: int = RATE_STEP_SECONDS
) -> DataFrame:
    """Return the span rate within a time range, sorted by time."""
    return span_rate(filter_spans_by_start_time(log, start, end), step_s).orderBy("t")


def list_spans(
    log: DataFrame, start: datetime, end: datetime, limit: int = 100
) -> DataFrame:
    """Return the earliest ``limit`` spans in a time range."""
    spans = filter_spans_by_start_time(log, start, end).select(
        col("trace_id").alias("TraceId"),
        col("span_id").alias("SpanId"),
        col("parent_span_id").alias("ParentSpanId"),
        col("operation_name").alias("SpanName"),
        millisecond_timestamp("start_time_us").alias("Timestamp"),
        duration_ms().alias("Duration"),
        col("hostname").alias("Hostname"),
    )
    sort_keys = [
        "Timestamp",
        "TraceId",
        "SpanId",
        "Duration",
        "ParentSpanId",
        "SpanName",
        "Hostname",
    ]
    return spans.orderBy(*sort_keys).limit(limit)


def sort_queries(
    queries: DataFrame, by: str = "Start", descending: bool = True
) -> DataFrame:
    """Sort queries by one column, breaking ties by query id."""
    return queries.orderBy(desc(by) if descending else asc(by), "query_id")


def traced_queries(
    root_queries: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the user-issued queries that started in a time range, newest first."""
    queries = filter_by_time_range(root_queries, "Start", start, end).select(
        col("Replica").alias("hostname"),
        col("query").alias("sql"),
        "query_id",
        "Start",
        "End",
    )
    return sort_queries(queries)


def traced_query(root_queries: DataFrame, query_id: str) -> DataFrame:
    """Return all user-issued runs of ``query_id``, sorted by statement."""
    runs = root_queries.filter(col("query_id") == query_id).select(
        "query_id", "query", "Start", "End"
    )
    return sort_queries(runs, by="query", descending=False)


def query_ids(root_queries: DataFrame) -> DataFrame:
    """Return the query id of every user-issued run for the picker, without deduplicating."""
    return root_queries.select("query_id")

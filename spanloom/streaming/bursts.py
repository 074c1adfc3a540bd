"""Sessionize each trace into bursts of activity, to split up trace IDs that clients reuse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from spanloom.functions.spans import is_query
from spanloom.functions.times import SECOND_US, floor_to
from spanloom.sources.schemas import LONG, TEXT, build_schema
from spanloom.sources.tables import MergeTable
from spanloom.streaming.batches import FLUSH_INTERVAL_MS, for_each_batch

BURST_GAP_US = 30 * SECOND_US

BURSTS = build_schema(
    trace_id=TEXT,
    first_start_us=LONG,
    last_start_us=LONG,
    last_finish_us=LONG,
    span_count=LONG,
    query_count=LONG,
)


def bursts_table(
    spark: SparkSession, root: str, gap_us: int = BURST_GAP_US
) -> MergeTable:
    """Open the bursts table. A gap of over ``gap_us`` between span starts begins a new burst."""
    return MergeTable(spark, root, BURSTS, partial(merge_bursts, gap_us=gap_us))


def stream_trace_bursts(
    spans: DataFrame,
    table: MergeTable,
    checkpoint: str,
    flush_ms: int | None = FLUSH_INTERVAL_MS,
) -> StreamingQuery:
    """Upsert bursts from a span stream. Late spans are never dropped and may merge two bursts."""
    return for_each_batch(single_span_bursts(spans), table.upsert, checkpoint, flush_ms)


def single_span_bursts(spans: DataFrame) -> DataFrame:
    """Convert each span to a single-span burst."""
    return spans.select(
        "trace_id",
        col("start_time_us").alias("first_start_us"),
        col("start_time_us").alias("last_start_us"),
        col("finish_time_us").alias("last_finish_us"),
        lit(1).cast("bigint").alias("span_count"),
        is_query().cast("bigint").alias("query_count"),
    )


def merge_bursts(bursts: DataFrame, gap_us: int = BURST_GAP_US) -> DataFrame:
    """Merge bursts in the same trace that overlap or are within ``gap_us`` of each other.

    Bursts starting in the same ``gap_us``-wide time bucket always merge, so they are
    pre-aggregated. The window then processes at most one row per bucket, even for skewed traces.
    """
    bucketed = bursts.groupBy("trace_id", floor_to("first_start_us", gap_us)).agg(
        *_burst_aggregates()
    )
    trace_window = Window.partitionBy("trace_id").orderBy("first_start_us")
    prev_max_start_us = F.max("last_start_us").over(
        trace_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed.withColumn(
            "after_gap", col("first_start_us") - prev_max_start_us > gap_us
        )
        .withColumn("burst", count_if("after_gap").over(trace_window))
        .groupBy("trace_id", "burst")
        .agg(*_burst_aggregates())
        .drop("burst")
    )


def _burst_aggregates() -> list[Column]:
    return [
        F.min("first_start_us").alias("first_start_us"),
        F.max("last_start_us").alias("last_start_us"),
        F.max("last_finish_us").alias("last_finish_us"),
        F.sum("span_count").alias("span_count"),
        F.sum("query_count").alias("query_count"),
    ]

"""Approximate distinct counts using HyperLogLog sketches, mergeable across days and nodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    unix_micros,
    xxhash64,
)

from spanloom.functions.times import utc_date

# 2^14 registers: about 16 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14


def _hll_sketch(column: str) -> Column:
    """Build an HLL sketch of ``column``, hashing first because sketches ignore empty strings."""
    return hll_sketch_agg(xxhash64(column), SKETCH_PRECISION)


def trace_sketches(log: DataFrame) -> DataFrame:
    """Compute a span count and an HLL sketch of trace ids per finish date and node."""
    return log.groupBy("finish_date", "hostname").agg(
        count("*").alias("span_count"), _hll_sketch("trace_id").alias("traces")
    )


def estimate_trace_counts(sketches: DataFrame) -> DataFrame:
    """Count spans and estimate distinct traces per day and node, per day, per node and overall.

    A null key means all days or all nodes. Sketches from multiple loads may be passed together.
    """
    keys = ["finish_date", "hostname"]
    agg_exprs = [
        expr("coalesce(sum(span_count), 0) AS span_count"),
        hll_sketch_estimate(hll_union_agg("traces")).alias("trace_estimate"),
    ]
    subtotals = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(*agg_exprs)
    return subtotals.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)


def approx_active_users(
    sessions: DataFrame, periods: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users per app and active day over rolling windows of ``periods`` days.

    Sessions are scanned once into a sketch per app and day; longer windows merge those sketches.
    """
    activity_date = utc_date(unix_micros("created_at")).alias("activity_date")
    daily_sketches = sessions.groupBy("app", activity_date).agg(
        count("*").alias("session_count"), _hll_sketch("user_id").alias("users")
    )
    date_window = Window.partitionBy("app").orderBy(unix_date("activity_date"))

    def estimate_rolling_users(days: int) -> Column:
        merged_sketch = hll_union_agg("users").over(
            date_window.rangeBetween(1 - days, 0)
        )
        return hll_sketch_estimate(merged_sketch).alias(f"users_{days}d")

    return daily_sketches.select(
        "app", "activity_date", "session_count", *map(estimate_rolling_users, periods)
    )

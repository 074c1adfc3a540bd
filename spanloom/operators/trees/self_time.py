"""Compute self time: the part of a span not covered by its children, which may run in parallel."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spanloom.functions.ids import span_id_from_key
from spanloom.functions.spans import busy_us
from spanloom.functions.times import SECOND_US
from spanloom.operators.in_task import Columns
from spanloom.operators.skew import GROUP_ROW_LIMIT, skew_aware_join
from spanloom.operators.span_graph import (
    PARENT_KEY,
    SPAN_KEY,
    clipped_children,
    to_keyed_spans,
)
from spanloom.operators.timeline import aggregate_preceding
from spanloom.operators.trees.forest import Forest
from spanloom.operators.trees.traversal import map_forests, split_oversized_traces


def span_self_time(log: DataFrame, tree_limit: int = GROUP_ROW_LIMIT) -> DataFrame:
    """Return each span's duration, time covered by at least one child, and remaining self time."""
    return with_self_time(to_keyed_spans(log), tree_limit).select(
        "trace_id",
        span_id_from_key("span_key").alias("span_id"),
        "operation_name",
        "child_count",
        busy_us().alias("duration_us"),
        "covered_us",
        "self_us",
    )


def with_self_time(spans: DataFrame, tree_limit: int = GROUP_ROW_LIMIT) -> DataFrame:
    """Deduplicate keyed spans and add ``child_count``, ``covered_us`` and ``self_us``."""
    regular, oversized = split_oversized_traces(spans, tree_limit)
    schema = f"{regular.schema.toDDL()}, child_count long, covered_us long"
    with_coverage = map_forests(
        regular, ["trace_id"], _compute_child_coverage_in_task, schema
    )
    if oversized is not None:
        with_coverage = with_coverage.unionByName(
            _compute_child_coverage_with_joins(oversized)
        )
    return with_coverage.withColumn("self_us", busy_us() - col("covered_us"))


def _compute_child_coverage_in_task(forest: Forest) -> Iterator[Columns]:
    """Compute child coverage with a sweep line over start and end events.

    The active count returns to zero after each parent, so one cumulative sum serves all parents.
    """
    rows, start, end = forest.clipped_children()
    event_rows = np.tile(rows, 2)
    event_times = np.concatenate([start, end])
    order = np.lexsort((event_times, forest.parent[event_rows]))
    active_count = np.cumsum(np.repeat([1, -1], len(rows))[order])
    covered_durations = np.diff(event_times[order], append=0) * (active_count > 0)
    yield {
        **forest.columns(*forest.spans.column_names),
        "child_count": forest.sum_by_parent(forest.children(), 1),
        "covered_us": forest.sum_by_parent(event_rows[order], covered_durations),
    }


def _compute_child_coverage_with_joins(spans: DataFrame) -> DataFrame:
    """Sum the time each child covers beyond the latest end of its earlier-starting siblings."""
    intervals = (
        clipped_children(spans)
        .groupBy(*PARENT_KEY, "from_us")
        .agg(F.max("to_us").alias("to_us"))
    )
    coverage_increments = aggregate_preceding(
        intervals,
        PARENT_KEY,
        col("from_us"),
        col("to_us"),
        F.max,
        name="reached_us",
        slice_width=SECOND_US,
    ).selectExpr(
        *PARENT_KEY, "greatest(to_us - greatest(from_us, reached_us), 0) AS gain_us"
    )
    children = spans.filter("parent_key <> span_key").selectExpr(
        *PARENT_KEY, "span_key AS child"
    )
    child_stats = (
        children.unionByName(coverage_increments, allowMissingColumns=True)
        .groupBy("trace_id", col("parent_key").alias("span_key"))
        .agg(count("child").alias("child_count"), F.sum("gain_us").alias("covered_us"))
    )
    return skew_aware_join(spans, child_stats, SPAN_KEY, "left").fillna(
        0, ["child_count", "covered_us"]
    )

"""Span graph utilities: compact join keys, deduplication and parent lookups."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, struct, when

from spanloom.functions.ids import span_id_to_key
from spanloom.operators.skew import (
    GROUP_ROW_LIMIT,
    broadcast_if_small,
    skew_aware_join,
    split_oversized_buckets,
    split_oversized_groups,
    repartition_by_group,
)
from spanloom.sources.scratch import stage

SPAN_KEY = ["trace_id", "span_key"]
PARENT_KEY = ["trace_id", "parent_key"]
_LOOKUP_KEY = ["trace_id", "_about"]

# Deduplication keeps the row of each span that sorts last by these columns.
_VERSION_ORDER = [
    "finish_time_us",
    "start_time_us",
    "parent_key",
    "operation_name",
    "hostname",
]

Aggregate = Callable[[Column], Column]
ParentLookup = Callable[[DataFrame, Aggregate, Column], DataFrame]


def with_keys(spans: DataFrame) -> DataFrame:
    """Add the span and parent ids as ``bigint`` keys; ``parent_key`` is null without a parent."""
    has_parent = col("parent_span_id") != 0
    return spans.withColumns(
        {
            "span_key": span_id_to_key("span_id"),
            "parent_key": when(has_parent, span_id_to_key("parent_span_id")),
        }
    )


def to_keyed_spans(log: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Project the log to its keys, timestamps, operation, host and ``extra_cols``."""
    return with_keys(log).select(*SPAN_KEY, *_VERSION_ORDER, *extra_cols)


def get_version_order(spans: DataFrame) -> list[str]:
    """Return the columns that order a keyed span's versions, with extra columns as tiebreakers."""
    extra_cols = [
        name for name in spans.columns if name not in SPAN_KEY + _VERSION_ORDER
    ]
    return _VERSION_ORDER + extra_cols


def deduplicate_spans(spans: DataFrame) -> DataFrame:
    """Deduplicate by span key, keeping the row with the latest finish time."""
    return (
        spans.groupBy(*SPAN_KEY)
        .agg(F.max(struct(*get_version_order(spans))).alias("latest"))
        .select(*SPAN_KEY, "latest.*")
    )


def per_trace(
    spans: DataFrame,
    transform: Callable[[DataFrame, ParentLookup], DataFrame],
    trace_limit: int = GROUP_ROW_LIMIT,
) -> DataFrame:
    """Apply a trace-local transform that relates keyed spans to their parents.

    ``transform`` receives the spans and a lookup function that adds a ``parent`` column holding an
    aggregate over the rows of each span's parent. Regular traces are shuffled once, into partitions
    whose size does not grow with the log, after which the lookup and any grouping that includes
    the trace id need no further shuffle. Oversized traces are partitioned by span instead, with
    the same target partition size.
    """
    regular_df, oversized_df = split_oversized_groups(spans, ["trace_id"], trace_limit)
    result = transform(
        repartition_by_group(regular_df, ["trace_id"]), _lookup_parent_with_window
    )
    if oversized_df is not None:
        repartitioned_df = _repartition_by_span(stage(oversized_df), trace_limit)
        result = result.unionByName(
            transform(
                repartitioned_df, partial(_lookup_parent_skew_aware, limit=trace_limit)
            )
        )
    return result


def _repartition_by_span(spans: DataFrame, limit: int) -> DataFrame:
    """Repartition by span key, or round-robin if any span has too many rows for one task.

    In the round-robin case, a span's rows are combined by the downstream aggregation.
    """
    _, oversized_df = split_oversized_buckets(spans, SPAN_KEY, limit)
    return repartition_by_group(spans, SPAN_KEY if oversized_df is None else [])


def _lookup_parent_with_window(
    spans: DataFrame, aggregate: Aggregate, fact: Column
) -> DataFrame:
    return _aggregate_parent_over_window(
        _explode_parent_child_roles(spans), aggregate, fact
    )


def _lookup_parent_skew_aware(
    spans: DataFrame, aggregate: Aggregate, fact: Column, limit: int
) -> DataFrame:
    """Look up parents by co-locating them with their children, falling back to a join for hot keys.

    A plain join would be sized by compressed bytes, and might broadcast whole traces.
    """
    exploded_df = _explode_parent_child_roles(stage(spans)).filter(
        "_asks = 1 OR (trace_id IS NOT NULL AND span_key IS NOT NULL)"
    )
    regular_df, oversized_df = split_oversized_buckets(exploded_df, _LOOKUP_KEY, limit)
    windowed_df = _aggregate_parent_over_window(
        repartition_by_group(regular_df, _LOOKUP_KEY), aggregate, fact
    )
    if oversized_df is None:
        return windowed_df
    parent_aggs = (
        oversized_df.filter("_asks = 0")
        .groupBy(*_LOOKUP_KEY)
        .agg(aggregate(fact).alias("parent"))
    )
    joined_df = skew_aware_join(
        oversized_df.filter("_asks = 1"),
        broadcast_if_small(parent_aggs),
        _LOOKUP_KEY,
        "left",
    )
    return windowed_df.unionByName(joined_df.select(windowed_df.columns))


def _explode_parent_child_roles(spans: DataFrame) -> DataFrame:
    """Emit each row twice: as a parent under its own key, and as a child under its parent's key.

    ``_about`` holds the lookup key, and ``_asks`` is 0 for the parent role and 1 for the child.
    """
    keys = array("span_key", "parent_key")
    return spans.select("*", posexplode(keys).alias("_asks", "_about"))


def _aggregate_parent_over_window(
    exploded_df: DataFrame, aggregate: Aggregate, fact: Column
) -> DataFrame:
    parent_agg = aggregate(when(col("_asks") == 0, fact)).over(
        Window.partitionBy(*_LOOKUP_KEY)
    )
    return (
        exploded_df.withColumn("parent", parent_agg)
        .filter("_asks = 1")
        .drop("_asks", "_about")
    )


def join_parents(spans: DataFrame, how: str = "inner") -> DataFrame:
    """Add the parent's start time, finish time and host to deduplicated keyed spans."""
    parents = spans.selectExpr(
        "trace_id",
        "span_key AS parent_key",
        "start_time_us AS parent_start_us",
        "finish_time_us AS parent_finish_us",
        "hostname AS parent_host",
    )
    return skew_aware_join(spans, parents, PARENT_KEY, how)


def clipped_children(spans: DataFrame) -> DataFrame:
    """Clip each child's interval to its parent's, as ``from_us`` and ``to_us``; drop empty ones."""
    return (
        join_parents(spans)
        .selectExpr(
            *SPAN_KEY,
            "parent_key",
            "greatest(start_time_us, parent_start_us) AS from_us",
            "least(finish_time_us, parent_finish_us) AS to_us",
        )
        .filter("to_us > from_us AND span_key <> parent_key")
    )

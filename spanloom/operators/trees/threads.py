"""Per-query thread usage metrics, computed from descendant processor spans."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, zeroifnull

from spanloom.conventions import QUERY_OPERATION, THREAD_NUM
from spanloom.functions.ids import span_id_from_key
from spanloom.functions.maps import get_or_empty
from spanloom.functions.spans import duration_us, is_query
from spanloom.functions.times import SECOND_US
from spanloom.operators.in_task import Columns, codes
from spanloom.operators.skew import GROUP_ROW_LIMIT, skew_aware_join
from spanloom.operators.span_graph import PARENT_KEY, SPAN_KEY
from spanloom.operators.timeline import aggregate_preceding
from spanloom.operators.trees.ancestors import resolve_ancestors
from spanloom.operators.trees.forest import NO_PARENT, Forest
from spanloom.operators.trees.traversal import map_trees
from spanloom.sources.scratch import stage

_QUERY_SPAN_KEY = [*SPAN_KEY, "hostname"]
_METRIC_COLUMNS = [
    "thread_count",
    "busy_us",
    "max_thread_us",
    "active_us",
    "peak_threads",
]
_THREAD_USAGE_SCHEMA = "trace_id string, span_key long, hostname string, " + ", ".join(
    f"{name} long" for name in _METRIC_COLUMNS
)


def query_thread_usage(
    span_log: DataFrame, tree_limit: int = GROUP_ROW_LIMIT
) -> DataFrame:
    """Compute thread count, busy time and peak concurrency for each query span with work spans.

    A work span has a thread and a positive duration. It is attributed to its nearest ancestor
    query span, provided both ran on the same node. Overlapping spans on a thread are merged.
    ``busy_us`` is the total busy time across threads, ``max_thread_us`` is the busiest thread's
    time, and ``active_us`` is the wall-clock time during which at least one thread was busy.
    """
    with_thread = span_log.withColumn("thread", get_or_empty("attribute", THREAD_NUM))
    usage = map_trees(
        with_thread,
        _THREAD_USAGE_SCHEMA,
        _compute_thread_usage_in_task,
        _compute_thread_usage_with_joins,
        tree_limit,
        ["thread"],
    )
    return usage.select(
        "trace_id",
        span_id_from_key("span_key").alias("span_id"),
        "hostname",
        *_METRIC_COLUMNS,
    )


def _compute_thread_usage_in_task(forest: Forest) -> Iterator[Columns]:
    is_query_span = np.asarray(
        pc.equal(forest.spans["operation_name"], QUERY_OPERATION)
    )
    has_parent = forest.parent != NO_PARENT
    ancestor_idx = np.where(
        is_query_span | ~has_parent, np.arange(forest.size), forest.parent
    )
    for _ in range(forest.size.bit_length()):
        ancestor_idx = ancestor_idx[ancestor_idx]
    query_idx = ancestor_idx[forest.parent]

    (host_codes, _), (thread_codes, threads) = (
        codes(forest.spans[name]) for name in ("hostname", "thread")
    )
    is_work_span = np.asarray(pc.not_equal(forest.spans["thread"], "")) & (
        forest.busy > 0
    )
    is_work_span &= (
        forest.is_rooted
        & has_parent
        & is_query_span[query_idx]
        & (host_codes[query_idx] == host_codes)
    )

    thread_keys = (query_idx * len(threads) + thread_codes)[is_work_span]
    thread_keys, starts, ends, _ = _merge_intervals(
        thread_keys, forest.start[is_work_span], forest.finish[is_work_span]
    )
    distinct_thread_keys, interval_offsets = np.unique(thread_keys, return_index=True)
    thread_busy_us = np.add.reduceat(ends - starts, interval_offsets)
    query_rows, thread_offsets, thread_counts = np.unique(
        distinct_thread_keys // len(threads), return_index=True, return_counts=True
    )
    interval_query_idx, starts, ends, peak_concurrency = _merge_intervals(
        thread_keys // len(threads), starts, ends
    )
    interval_offsets = np.searchsorted(interval_query_idx, query_rows)
    yield {
        **forest.columns(*_QUERY_SPAN_KEY, rows=query_rows),
        "thread_count": thread_counts,
        "busy_us": np.add.reduceat(thread_busy_us, thread_offsets),
        "max_thread_us": np.maximum.reduceat(thread_busy_us, thread_offsets),
        "active_us": np.add.reduceat(ends - starts, interval_offsets),
        "peak_threads": np.maximum.reduceat(peak_concurrency, interval_offsets),
    }


def _merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping intervals per group, returning group, start, end and peak concurrency."""
    groups = np.tile(groups, 2)
    times = np.concatenate([starts, ends])
    deltas = np.repeat([1, -1], len(starts))
    order = np.lexsort((deltas, times, groups))
    concurrency = np.cumsum(deltas[order])
    start_offsets = np.flatnonzero(concurrency == deltas[order])
    end_offsets = np.flatnonzero(concurrency == 0)
    start_idx = order[start_offsets]
    end_idx = order[end_offsets]
    return (
        groups[start_idx],
        times[start_idx],
        times[end_idx],
        np.maximum.reduceat(concurrency, start_offsets),
    )


def _compute_thread_usage_with_joins(spans: DataFrame) -> DataFrame:
    query_subtrees = spans.select(
        *SPAN_KEY, when(~is_query(), col("parent_key")).alias("parent_key")
    )
    subtree_roots = resolve_ancestors(query_subtrees).selectExpr(
        "trace_id", "span_key AS parent_key", "root_key AS span_key"
    )
    thread_spans = spans.filter((col("thread") != "") & (duration_us() > 0)).drop(
        "span_key"
    )
    work_spans = skew_aware_join(
        skew_aware_join(thread_spans, subtree_roots, PARENT_KEY),
        spans.filter(is_query()),
        _QUERY_SPAN_KEY,
        "left_semi",
    )
    events = work_spans.selectExpr(
        *_QUERY_SPAN_KEY,
        "thread",
        "stack(2, start_time_us, 1, finish_time_us, -1) AS (time_us, step)",
    )

    # Total duration is sum(ends) - sum(starts). Cast to decimal so partial sums cannot overflow.
    total_duration = expr("bigint(sum(-step * CAST(time_us AS decimal(20, 0))))")
    transitions = stage(
        _compute_activity_transitions(events, [*_QUERY_SPAN_KEY, "thread"]).filter(
            "step <> 0"
        )
    )
    thread_metrics = (
        transitions.groupBy(*_QUERY_SPAN_KEY, "thread")
        .agg(total_duration.alias("us"))
        .groupBy(*_QUERY_SPAN_KEY)
        .agg(
            count("*").alias("thread_count"),
            F.sum("us").alias("busy_us"),
            F.max("us").alias("max_thread_us"),
        )
    )
    concurrency_metrics = (
        _compute_activity_transitions(transitions, _QUERY_SPAN_KEY)
        .groupBy(*_QUERY_SPAN_KEY)
        .agg(total_duration.alias("active_us"), F.max("depth").alias("peak_threads"))
    )
    return thread_metrics.join(concurrency_metrics, _QUERY_SPAN_KEY)


def _compute_activity_transitions(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the concurrency (``depth``) and activity transition (``step``) at each timestamp.

    ``step`` is 1 when the group becomes active, -1 when it becomes idle, and 0 otherwise.
    """
    net_changes = events.groupBy(*keys, "time_us").agg(F.sum("step").alias("change"))
    time, change = col("time_us"), col("change")
    running_totals = aggregate_preceding(
        net_changes, keys, time, change, F.sum, name="before", slice_width=SECOND_US
    )
    prev_concurrency = zeroifnull("before")
    concurrency = prev_concurrency + col("change")
    step = (concurrency > 0).cast("int") - (prev_concurrency > 0).cast("int")
    return running_totals.select(
        *keys, "time_us", concurrency.alias("depth"), step.alias("step")
    )

"""Critical path analysis: find the spans that determine when a trace ends.

Every root is on the path. For each span on the path, children are clipped to its interval and
selected in reverse time order: first the latest to end, then the latest to end at or before that
child's start, and so on. Ties are broken by the smallest span id. A span's critical time is the
part of its duration not covered by a selected child.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    struct,
)

from spanloom.functions.ids import span_id_from_key
from spanloom.functions.spans import busy_us
from spanloom.functions.times import SECOND_US
from spanloom.operators.in_task import Columns
from spanloom.operators.skew import GROUP_ROW_LIMIT, skew_aware_join
from spanloom.operators.span_graph import PARENT_KEY, SPAN_KEY, clipped_children
from spanloom.operators.timeline import join_asof_forward
from spanloom.operators.trees.ancestors import resolve_ancestors, double_pointers
from spanloom.operators.trees.forest import Forest
from spanloom.operators.trees.traversal import map_trees
from spanloom.sources.scratch import stage

_CRITICAL_PATH_SCHEMA = (
    "trace_id string, span_key long, operation_name string, hostname string, depth int, "
    "on_path boolean, critical_us long"
)


def critical_path(log: DataFrame, tree_limit: int = GROUP_ROW_LIMIT) -> DataFrame:
    """Return the spans on each trace's critical path, with their depth and critical time."""
    marked = map_trees(
        log,
        _CRITICAL_PATH_SCHEMA,
        _mark_critical_path_in_task,
        _mark_critical_path_with_joins,
        tree_limit,
    )
    return marked.filter("on_path").select(
        "trace_id",
        span_id_from_key("span_key").alias("span_id"),
        "operation_name",
        "depth",
        "critical_us",
    )


def critical_time_by_operation(
    log: DataFrame, tree_limit: int = GROUP_ROW_LIMIT
) -> DataFrame:
    """Aggregate span count, critical path span count and critical time by operation and host."""
    marked = map_trees(
        log,
        _CRITICAL_PATH_SCHEMA,
        _mark_critical_path_in_task,
        _mark_critical_path_with_joins,
        tree_limit,
    )
    return marked.groupBy("operation_name", "hostname").agg(
        count("*").alias("span_count"),
        count_if("on_path").alias("path_count"),
        expr("sum(if(on_path, critical_us, 0)) AS critical_us"),
    )


def _mark_critical_path_in_task(forest: Forest) -> Iterator[Columns]:
    selected, durations = _select_critical_children_in_task(forest)
    on_path = np.zeros(forest.size, dtype=bool)
    on_path[selected] = forest.is_rooted[selected]
    on_path[forest.levels[0]] = True
    for rows in forest.levels[1:]:
        on_path[rows] &= on_path[forest.parent[rows]]
    yield {
        **forest.columns("trace_id", "span_key", "operation_name", "hostname"),
        "depth": forest.depth,
        "on_path": on_path,
        "critical_us": forest.busy - forest.sum_by_parent(selected, durations),
    }


def _select_critical_children_in_task(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and clipped durations of each parent's critical children."""
    rows, start, end = forest.clipped_children()
    order = np.lexsort((~forest.key[rows], end, forest.parent[rows]))
    rows = rows[order]
    start = start[order]
    end = end[order]
    parent = forest.parent[rows]

    # Dense-rank times to pack (parent, time) into one key, so one sorted array covers all parents.
    times, ranks = np.unique(np.concatenate([start, end]), return_inverse=True)
    start_key, end_key = ranks.reshape(2, -1) + parent * len(times)
    previous = np.searchsorted(end_key, start_key, side="right") - 1
    has_previous = (previous >= 0) & (parent[previous] == parent)

    is_selected = np.zeros(len(rows), dtype=bool)
    cursor = np.flatnonzero(np.diff(parent, append=-1))
    while len(cursor):
        is_selected[cursor] = True
        cursor = previous[cursor[has_previous[cursor]]]
    return rows[is_selected], (end - start)[is_selected]


def _mark_critical_path_with_joins(spans: DataFrame) -> DataFrame:
    selected = stage(
        _select_critical_children_with_joins(stage(clipped_children(spans)))
    )
    roots = spans.filter("depth = 0").select(SPAN_KEY)
    selected_edges = selected.select(*SPAN_KEY, "parent_key").unionByName(
        roots, allowMissingColumns=True
    )
    path_roots = resolve_ancestors(selected_edges).select(
        *SPAN_KEY, col("root_key").alias("top_key")
    )
    coverage = selected.groupBy("trace_id", col("parent_key").alias("span_key")).agg(
        expr("sum(to_us - from_us) AS covered_us")
    )
    return skew_aware_join(
        skew_aware_join(spans, path_roots, SPAN_KEY, "left"), coverage, SPAN_KEY, "left"
    ).withColumns(
        {
            "on_path": expr("top_key <=> root_key"),
            "critical_us": busy_us() - coalesce("covered_us", lit(0)),
        }
    )


def _select_critical_children_with_joins(children: DataFrame) -> DataFrame:
    """Filter the clipped children to each parent's critical children.

    An as-of join on negated times links each child to the sibling that would be selected next.
    These chains are then traversed by pointer jumping, starting at each parent's last-ending child.
    """
    candidates = children.select(*PARENT_KEY, "to_us", col("span_key").alias("target"))
    sibling_links = join_asof_forward(
        children,
        candidates,
        PARENT_KEY,
        -col("from_us"),
        -col("to_us"),
        ["target"],
        slice_width=SECOND_US,
    )
    pointers = stage(
        sibling_links.filter("target IS NOT NULL").select(*SPAN_KEY, "target")
    )
    last_ending_child = min_by("span_key", struct(-col("to_us"), "span_key")).alias(
        "span_key"
    )
    selected = stage(
        children.groupBy(*PARENT_KEY).agg(last_ending_child).select(SPAN_KEY)
    )
    while True:
        newly_selected = stage(
            skew_aware_join(selected, pointers, SPAN_KEY).selectExpr(
                "trace_id", "target AS span_key"
            )
        )
        if newly_selected.isEmpty():
            return skew_aware_join(children, selected, SPAN_KEY, "left_semi")
        selected = selected.unionByName(newly_selected)
        pointers = double_pointers(pointers)

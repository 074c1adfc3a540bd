"""Build trace hierarchies and flame graphs from root-to-span paths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    translate,
)

from spanloom.functions.ids import span_id_from_key
from spanloom.functions.spans import busy_us
from spanloom.operators.in_task import Columns
from spanloom.operators.skew import GROUP_ROW_LIMIT, skew_aware_join
from spanloom.operators.span_graph import SPAN_KEY
from spanloom.operators.trees.ancestors import resolve_ancestors
from spanloom.operators.trees.forest import Forest
from spanloom.operators.trees.traversal import TREE_KEY, map_trees

PATH_SEPARATOR = "/"
STACK_SEPARATOR = ";"
STACK_SEPARATOR_REPLACEMENT = ":"

_HIERARCHY_SCHEMA = "trace_id string, span_key long, root_key long, depth int, path string, start_offset_us long"
_STACK_FRAME_SCHEMA = (
    "trace_id string, call_stack string, depth int, total_us long, self_us long"
)


def span_tree(log: DataFrame, tree_limit: int = GROUP_ROW_LIMIT) -> DataFrame:
    """Return each span's root, depth, span id path and start offset from the root.

    Spans in or below a parent cycle are retained, with nulls in these columns.
    """
    return map_trees(
        log,
        _HIERARCHY_SCHEMA,
        _build_hierarchy_in_task,
        _build_hierarchy_with_joins,
        tree_limit,
    ).select(
        "trace_id",
        span_id_from_key("span_key").alias("span_id"),
        span_id_from_key("root_key").alias("root_span_id"),
        "depth",
        "path",
        "start_offset_us",
    )


def _build_hierarchy_in_task(forest: Forest) -> Iterator[Columns]:
    span_ids = pa.array(forest.key.view(np.uint64) ^ np.uint64(2**63)).cast(pa.string())
    for rows, paths in forest.paths(span_ids, PATH_SEPARATOR):
        roots = forest.root[rows]
        yield {
            **forest.columns("trace_id", "span_key", rows=rows),
            "root_key": forest.key[roots],
            "depth": forest.depth[rows],
            "path": paths,
            "start_offset_us": forest.start[rows] - forest.start[roots],
        }
    unrooted = np.flatnonzero(~forest.is_rooted)
    yield {
        **forest.columns("trace_id", "span_key", rows=unrooted),
        **dict.fromkeys(
            ["root_key", "depth", "path", "start_offset_us"], pa.nulls(len(unrooted))
        ),
    }


def _build_hierarchy_with_joins(spans: DataFrame) -> DataFrame:
    roots = spans.filter("depth = 0").select(
        *TREE_KEY, col("start_time_us").alias("root_start_us")
    )
    with_ancestors = resolve_ancestors(
        spans, trail=array(span_id_from_key("span_key").cast("string"))
    )
    return skew_aware_join(with_ancestors, roots, TREE_KEY).withColumns(
        {
            "path": array_join("trail", PATH_SEPARATOR),
            "start_offset_us": expr("start_time_us - root_start_us"),
        }
    )


def flame_graph(log: DataFrame, tree_limit: int = GROUP_ROW_LIMIT) -> DataFrame:
    """Aggregate total time and self time by call stack of operation names, across all traces.

    Self time is a span's duration minus the sum of its children's durations, clamped at zero.
    """
    frames = map_trees(
        log,
        _STACK_FRAME_SCHEMA,
        _build_stack_frames_in_task,
        _build_stack_frames_with_joins,
        tree_limit,
    )
    return frames.groupBy("call_stack", "depth").agg(
        count("*").alias("span_count"),
        count_distinct("trace_id").alias("trace_count"),
        F.sum("total_us").alias("total_us"),
        F.sum("self_us").alias("self_us"),
    )


def _build_stack_frames_in_task(forest: Forest) -> Iterator[Columns]:
    children = forest.children()
    self_time = np.maximum(
        forest.busy - forest.sum_by_parent(children, forest.busy[children]), 0
    )
    frame_names = pc.replace_substring(
        forest.spans["operation_name"], STACK_SEPARATOR, STACK_SEPARATOR_REPLACEMENT
    )
    for rows, stacks in forest.paths(frame_names, STACK_SEPARATOR):
        yield {
            **forest.columns("trace_id", rows=rows),
            "call_stack": stacks,
            "depth": forest.depth[rows],
            "total_us": forest.busy[rows],
            "self_us": self_time[rows],
        }


def _build_stack_frames_with_joins(spans: DataFrame) -> DataFrame:
    frame_name = translate(
        "operation_name", STACK_SEPARATOR, STACK_SEPARATOR_REPLACEMENT
    )
    child_totals = spans.groupBy("trace_id", col("parent_key").alias("span_key")).agg(
        F.sum(busy_us()).alias("children_us")
    )
    return skew_aware_join(
        resolve_ancestors(spans, trail=array(frame_name)),
        child_totals,
        SPAN_KEY,
        "left",
    ).withColumns(
        {
            "call_stack": array_join("trail", STACK_SEPARATOR),
            "total_us": busy_us(),
            "self_us": greatest(busy_us() - coalesce("children_us", lit(0)), lit(0)),
        }
    )

"""Process each span tree within a single task, falling back to joins for oversized trees."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from spanloom.operators.in_task import Columns, map_group_batches
from spanloom.operators.skew import split_oversized_groups, union_all
from spanloom.operators.span_graph import (
    to_keyed_spans,
    deduplicate_spans,
    get_version_order,
)
from spanloom.operators.trees.ancestors import find_roots
from spanloom.operators.trees.forest import Forest
from spanloom.sources.scratch import stage

TREE_KEY = ["trace_id", "root_key"]

ForestTransform = Callable[[Forest], Iterable[Columns]]


def map_trees(
    span_log: DataFrame,
    schema: str,
    in_task_transform: ForestTransform,
    join_transform: Callable[[DataFrame], DataFrame],
    tree_limit: int,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Transform every tree in the span log, using the cheapest strategy for its size.

    Regular traces are passed to ``in_task_transform`` after one shuffle. An oversized trace
    usually comes from a reused trace id, so it is split into trees that are processed the same
    way. Only individual trees with more than ``tree_limit`` spans are passed to
    ``join_transform``, with ``root_key`` and ``depth`` already populated.
    ``extra_columns`` lists additional span log columns that the transforms read.
    """
    regular_traces, oversized_traces = split_oversized_traces(
        to_keyed_spans(span_log, extra_columns), tree_limit
    )
    results = [map_forests(regular_traces, ["trace_id"], in_task_transform, schema)]
    if oversized_traces is not None:
        rooted_spans = _isolate_cycles(find_roots(oversized_traces, tree_limit))
        regular_trees, oversized_trees = split_oversized_groups(
            rooted_spans, TREE_KEY, tree_limit
        )
        results.append(map_forests(regular_trees, TREE_KEY, in_task_transform, schema))
        if oversized_trees is not None:
            results.append(
                join_transform(stage(oversized_trees)).select(results[0].columns)
            )
    return union_all(results)


def split_oversized_traces(
    spans: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of regular traces and the deduplicated spans of oversized traces, if any."""
    regular_traces, oversized_traces = split_oversized_groups(
        spans, ["trace_id"], limit
    )
    return regular_traces, (
        None if oversized_traces is None else stage(deduplicate_spans(oversized_traces))
    )


def map_forests(
    spans: DataFrame, keys: Sequence[str], transform: ForestTransform, schema: str
) -> DataFrame:
    """Apply a vectorized transform to keyed spans. Groups must be small and hold complete trees."""
    sort_order = ["span_key", *get_version_order(spans)]
    return map_group_batches(
        spans, keys, lambda batch: transform(Forest(batch)), schema, sort_order
    )


def _isolate_cycles(resolved_spans: DataFrame) -> DataFrame:
    """Make each rootless span its own parent and root to avoid skew on a null ``root_key``."""
    return resolved_spans.withColumns(
        {
            "parent_key": expr("if(root_key IS NULL, span_key, parent_key)"),
            "root_key": coalesce("root_key", "span_key"),
        }
    )

"""Join-based ancestor resolution for traces that are too large for one task.

Each span's traversal state consists of ``root_key`` (the highest ancestor reached so far),
``depth`` (the distance to it) and ``_next`` (that ancestor's parent, or null once resolved).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, expr, lit, struct

from spanloom.operators.in_task import Columns, map_sorted_batches
from spanloom.operators.skew import broadcast_if_small, skew_aware_join, union_all
from spanloom.operators.span_graph import SPAN_KEY
from spanloom.operators.trees.forest import Forest
from spanloom.sources.scratch import stage, stage_with_metrics

_TRAVERSAL_STATE_COLUMNS = ("root_key", "depth", "_next", "trail")


def resolve_ancestors(spans: DataFrame, trail: Column | None = None) -> DataFrame:
    """Add ``root_key`` and ``depth`` to deduplicated spans.

    ``root_key`` is null for spans in or below a cycle. If ``trail`` is given, it must be an array
    expression; the output column ``trail`` concatenates its values from the root down to the span.
    """
    initial_state = {
        "root_key": col("span_key"),
        "depth": lit(0),
        "_next": col("parent_key"),
    }
    if trail is not None:
        initial_state["trail"] = trail
    return _finalize_roots(_run_pointer_jumping(spans.withColumns(initial_state)))


def find_roots(spans: DataFrame, run_rows: int) -> DataFrame:
    """Resolve roots like :func:`resolve_ancestors`, optimized for traces of many short-lived trees.

    Spans start close in time to their parents, so most links resolve within batches of ``run_rows``
    spans sorted by start time. Only parents referenced from another batch are resolved with joins.
    """
    schema = f"{spans.schema.toDDL()}, root_key long, depth int, _next long"
    sort_cols = ["trace_id", "start_time_us", "span_key"]
    partially_resolved = stage(
        map_sorted_batches(
            spans, sort_cols, run_rows, _resolve_ancestors_in_task, schema
        )
    )
    pending_keys = partially_resolved.filter("_next IS NOT NULL").selectExpr(
        "trace_id", "_next AS span_key"
    )
    cross_batch_parents = stage(
        skew_aware_join(
            partially_resolved,
            broadcast_if_small(pending_keys.distinct()),
            SPAN_KEY,
            "left_semi",
        )
    )
    return _finalize_roots(
        _advance_pointers(
            partially_resolved,
            broadcast_if_small(
                _to_ancestor_lookup(_run_pointer_jumping(cross_batch_parents))
            ),
        )
    )


def double_pointers(pointers: DataFrame) -> DataFrame:
    """Replace each ``target`` with its own target, drop rows with none, and stage the result."""
    next_pointers = pointers.selectExpr(
        "trace_id", "span_key AS target", "target AS beyond"
    )
    doubled = skew_aware_join(pointers, next_pointers, ["trace_id", "target"])
    return stage(doubled.selectExpr(*SPAN_KEY, "beyond AS target"))


def _resolve_ancestors_in_task(run: pa.RecordBatch) -> Iterator[Columns]:
    forest = Forest(run)
    root_indices = pa.array(forest.root, mask=~forest.is_rooted)
    yield {
        **forest.columns(*run.column_names),
        "root_key": forest.spans["span_key"].take(root_indices),
        "depth": forest.depth * forest.is_rooted,
        "_next": forest.spans["parent_key"].take(root_indices),
    }


def _run_pointer_jumping(spans: DataFrame) -> DataFrame:
    """Advance unresolved spans until convergence, doubling the distance on each iteration.

    Every iteration resolves the highest unresolved span of each tree, so if an iteration resolves
    nothing, only spans in or below cycles remain.
    """
    resolved: list[DataFrame] = []
    while True:
        ancestors = _to_ancestor_lookup(union_all([*resolved, spans]))
        resolved.append(spans.filter("_next IS NULL"))
        spans, metrics = stage_with_metrics(
            _advance_pointers(spans.filter("_next IS NOT NULL"), ancestors),
            advanced=count("*"),
            unfinished=count("_next"),
        )
        if metrics["unfinished"] in (0, metrics["advanced"]):
            return union_all([*resolved, spans])


def _to_ancestor_lookup(spans: DataFrame) -> DataFrame:
    state = struct(
        *[name for name in _TRAVERSAL_STATE_COLUMNS if name in spans.columns]
    )
    return spans.select(
        "trace_id", col("span_key").alias("_next"), state.alias("_above")
    )


def _advance_pointers(spans: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Merge each span's state with its next ancestor's; unmatched spans are marked resolved."""
    next_state = {
        "root_key": expr("if(_above IS NULL, root_key, _above.root_key)"),
        "depth": expr("depth + coalesce(_above.depth + 1, 0)"),
        "_next": col("_above._next"),
    }
    if "trail" in spans.columns:
        next_state["trail"] = coalesce(concat("_above.trail", "trail"), "trail")
    joined = skew_aware_join(spans, ancestors, ["trace_id", "_next"], "left")
    return joined.withColumns(next_state).drop("_above")


def _finalize_roots(spans: DataFrame) -> DataFrame:
    return spans.withColumn("root_key", expr("if(_next IS NULL, root_key, NULL)")).drop(
        "_next"
    )

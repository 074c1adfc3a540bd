"""Correct clock skew between hosts by shifting remote spans into their parent's interval."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    expr,
    greatest,
    lit,
    shiftright,
    struct,
    when,
)

from spanloom.functions.ids import span_id_from_key
from spanloom.operators.in_task import Columns, codes
from spanloom.operators.skew import GROUP_ROW_LIMIT
from spanloom.operators.span_graph import join_parents
from spanloom.operators.trees.ancestors import resolve_ancestors
from spanloom.operators.trees.forest import Forest
from spanloom.operators.trees.traversal import map_trees
from spanloom.sources.scratch import stage

_SHIFT_SCHEMA = "trace_id string, span_key long, start_time_us long, finish_time_us long, shift_us long"


def correct_clock_skew(log: DataFrame, tree_limit: int = GROUP_ROW_LIMIT) -> DataFrame:
    """Return each span's clock shift and adjusted timestamps, preserving durations.

    A child on the same host as its parent shares its clock and inherits its shift. A child on
    another host is not shifted if it lies within the adjusted parent. Otherwise it is centred in
    the parent, or aligned with the parent's start if it is longer than the parent. Roots and spans
    in or below a cycle are not shifted.
    """
    return map_trees(
        log,
        _SHIFT_SCHEMA,
        _compute_shifts_in_task,
        _compute_shifts_with_joins,
        tree_limit,
    ).select(
        "trace_id",
        span_id_from_key("span_key").alias("span_id"),
        "shift_us",
        expr("start_time_us + shift_us AS adjusted_start_us"),
        expr("finish_time_us + shift_us AS adjusted_finish_us"),
    )


def _compute_shifts_in_task(forest: Forest) -> Iterator[Columns]:
    host_codes, _ = codes(forest.spans["hostname"])
    duration = forest.finish - forest.start
    shift = np.zeros(forest.size, dtype=np.int64)
    for rows in forest.levels[1:]:
        parents = forest.parent[rows]
        early_by = forest.start[parents] + shift[parents] - forest.start[rows]
        slack = duration[parents] - duration[rows]
        within_parent = (early_by <= 0) & (-early_by <= slack)
        remote_shift = np.where(within_parent, 0, early_by + np.maximum(slack, 0) // 2)
        shift[rows] = np.where(
            host_codes[rows] == host_codes[parents], shift[parents], remote_shift
        )
    yield {
        **forest.columns("trace_id", "span_key", "start_time_us", "finish_time_us"),
        "shift_us": shift,
    }


def _compute_shifts_with_joins(spans: DataFrame) -> DataFrame:
    """Accumulate shifts over the cross-host hops from the root, as only those change the shift."""
    hop_struct = struct(
        expr("parent_start_us - start_time_us AS early_by"),
        expr(
            "(parent_finish_us - parent_start_us) - (finish_time_us - start_time_us) AS slack"
        ),
    )
    hops = array_compact(array(when(expr("hostname <> parent_host"), hop_struct)))
    with_hops = stage(
        join_parents(spans, "left").select(*spans.columns, hops.alias("hops"))
    )

    def apply_hop(shift: Column, hop: Column) -> Column:
        early_by = hop["early_by"] + shift
        centred_shift = early_by + shiftright(greatest(hop["slack"], lit(0)), 1)
        return when((-early_by).between(0, hop["slack"]), 0).otherwise(centred_shift)

    return resolve_ancestors(with_hops, trail=col("hops")).withColumn(
        "shift_us", aggregate("trail", lit(0).cast("bigint"), apply_hop)
    )

"""Roll up metrics over the subtree of each query span."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from spanloom.conventions import QUERY_OPERATION
from spanloom.functions.ids import span_id_from_key
from spanloom.functions.spans import busy_us, is_query
from spanloom.operators.in_task import Columns, codes
from spanloom.operators.skew import GROUP_ROW_LIMIT, skew_aware_join
from spanloom.operators.span_graph import SPAN_KEY
from spanloom.operators.trees.ancestors import double_pointers
from spanloom.operators.trees.forest import Forest
from spanloom.operators.trees.traversal import map_trees
from spanloom.sources.scratch import stage

_SUBTREE_TOTALS_SCHEMA = (
    "trace_id string, span_key long, span_count long, host_count long, height int, "
    "leaf_time_us long, last_finish_us long"
)


def subtree_totals(log: DataFrame, tree_limit: int = GROUP_ROW_LIMIT) -> DataFrame:
    """Return span count, host count, height, leaf time and latest finish for each query subtree.

    Nested queries also count towards their ancestors. Spans in or below a cycle are excluded.
    """
    totals = map_trees(
        log,
        _SUBTREE_TOTALS_SCHEMA,
        _aggregate_subtrees_in_task,
        _aggregate_subtrees_with_joins,
        tree_limit,
    )
    return totals.select(
        "trace_id",
        span_id_from_key("span_key").alias("span_id"),
        *totals.drop(*SPAN_KEY).columns,
    )


def _aggregate_subtrees_in_task(forest: Forest) -> Iterator[Columns]:
    span_count = np.ones(forest.size, dtype=np.int64)
    height = np.zeros(forest.size, dtype=np.int64)
    leaf_time = np.where(
        forest.sum_by_parent(forest.children(), 1) == 0, forest.busy, 0
    )
    last_finish = forest.finish.copy()
    for rows in reversed(forest.levels[1:]):
        parents = forest.parent[rows]
        np.add.at(span_count, parents, span_count[rows])
        np.add.at(leaf_time, parents, leaf_time[rows])
        np.maximum.at(height, parents, height[rows] + 1)
        np.maximum.at(last_finish, parents, last_finish[rows])

    is_query_span = pc.equal(forest.spans["operation_name"], QUERY_OPERATION)
    query_rows = np.flatnonzero(
        is_query_span.to_numpy(zero_copy_only=False) & forest.is_rooted
    )
    yield {
        **forest.columns("trace_id", "span_key", rows=query_rows),
        "span_count": span_count[query_rows],
        "host_count": _count_distinct_subtree_hosts(forest)[query_rows],
        "height": height[query_rows],
        "leaf_time_us": leaf_time[query_rows],
        "last_finish_us": last_finish[query_rows],
    }


def _count_distinct_subtree_hosts(forest: Forest) -> np.ndarray:
    """Count distinct hosts per subtree by propagating integer-encoded (span, host) pairs upward."""
    host_codes, unique_hosts = codes(forest.spans["hostname"])
    counts = np.zeros(forest.size, dtype=np.int64)
    propagated_pairs = np.empty(0, dtype=np.int64)
    for rows in reversed(forest.levels):
        pair_rows, pair_hosts = np.divmod(
            np.union1d(propagated_pairs, rows * len(unique_hosts) + host_codes[rows]),
            len(unique_hosts),
        )
        np.add.at(counts, pair_rows, 1)
        propagated_pairs = forest.parent[pair_rows] * len(unique_hosts) + pair_hosts
    return counts


def _aggregate_subtrees_with_joins(spans: DataFrame) -> DataFrame:
    """Propagate per-host totals up the tree using pointer jumping.

    Before iteration k, a span's totals cover 2^k levels. They are then merged with the totals of
    descendants exactly 2^k levels below, which avoids materializing every ancestor-descendant pair.
    """
    agg_exprs = [
        F.sum("span_count").alias("span_count"),
        F.max("deepest").alias("deepest"),
        F.min("depth").alias("depth"),
        F.sum("leaf_time_us").alias("leaf_time_us"),
        F.max("last_finish_us").alias("last_finish_us"),
    ]
    parents = spans.selectExpr(
        "trace_id", "parent_key AS span_key", "true AS is_parent"
    ).distinct()
    totals = skew_aware_join(spans, parents, SPAN_KEY, "left").select(
        *SPAN_KEY,
        "hostname",
        lit(1).alias("span_count"),
        col("depth").alias("deepest"),
        "depth",
        when(col("is_parent"), 0).otherwise(busy_us()).alias("leaf_time_us"),
        col("finish_time_us").alias("last_finish_us"),
    )
    pointers = spans.filter("depth > 0").selectExpr(*SPAN_KEY, "parent_key AS target")
    while not pointers.isEmpty():
        propagated = skew_aware_join(totals, pointers, SPAN_KEY).withColumn(
            "span_key", col("target")
        )
        combined = totals.unionByName(propagated.drop("target"))
        totals = stage(combined.groupBy(*SPAN_KEY, "hostname").agg(*agg_exprs))
        pointers = double_pointers(pointers)
    return (
        skew_aware_join(totals, spans.filter(is_query()), SPAN_KEY, "left_semi")
        .groupBy(*SPAN_KEY)
        .agg(*agg_exprs, count("*").alias("host_count"))
        .withColumn("height", expr("deepest - depth"))
    )

"""Group trees by structure (operation names and nesting), ignoring sibling order.

A shape is identified by the tree's size and a 128-bit digest. Sibling digests are summed, which is
order-independent, preserves multiplicity, and allows partial aggregation for high-fan-out spans.
The in-task and join-based implementations produce different digests, but never process trees of
the same size.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from spanloom.functions.ids import span_id_from_key
from spanloom.functions.spans import duration_us
from spanloom.operators.in_task import Columns, codes
from spanloom.operators.skew import GROUP_ROW_LIMIT, skew_aware_join
from spanloom.operators.span_graph import PARENT_KEY, SPAN_KEY
from spanloom.operators.trees.forest import Forest
from spanloom.operators.trees.traversal import map_trees
from spanloom.sources.scratch import stage, stage_with_metrics

_TREE_HASH_SCHEMA = (
    "trace_id string, span_key long, span_count long, high long, low long, root_us long"
)


def trace_shapes(log: DataFrame, tree_limit: int = GROUP_ROW_LIMIT) -> DataFrame:
    """Return one row per shape, with an example root, tree count and total root duration."""
    trees = map_trees(
        log, _TREE_HASH_SCHEMA, _hash_trees_in_task, _hash_trees_with_joins, tree_limit
    )
    shapes = trees.groupBy("high", "low", "span_count").agg(
        F.min(struct(*SPAN_KEY)).alias("example"),
        count("*").alias("tree_count"),
        F.sum("root_us").alias("total_root_us"),
    )
    return shapes.select(
        col("example.trace_id").alias("example_trace_id"),
        span_id_from_key("example.span_key").alias("example_span_id"),
        "tree_count",
        "span_count",
        "total_root_us",
    )


def _hash_trees_in_task(forest: Forest) -> Iterator[Columns]:
    name_codes, unique_names = codes(forest.spans["operation_name"])
    name_digests = b"".join(
        hashlib.sha256(name.encode()).digest()[:16] for name in unique_names.to_pylist()
    )
    digest = np.frombuffer(name_digests, dtype="<u8").reshape(-1, 2)[name_codes]
    for rows in reversed(forest.levels[1:]):
        child_hashes = pd.util.hash_array(digest[rows].ravel()).reshape(-1, 2)
        np.add.at(digest, forest.parent[rows], child_hashes)

    roots = forest.levels[0]
    high, low = digest[roots].view(np.int64).T
    yield {
        **forest.columns("trace_id", "span_key", rows=roots),
        "span_count": np.bincount(forest.root, minlength=forest.size)[roots],
        "high": high,
        "low": low,
        "root_us": forest.finish[roots] - forest.start[roots],
    }


def _hash_trees_with_joins(spans: DataFrame) -> DataFrame:
    """Hash each tree using rake-and-compress tree contraction (Miller and Reif, 1985).

    Every step depends only on structure, so trees with the same shape contract identically.
    """
    nodes = spans.select(
        *SPAN_KEY,
        expr("if(depth > 0, parent_key, NULL) AS parent_key"),
        "depth",
        expr("depth - 1 AS parent_depth"),
        _digest("span", "operation_name").alias("digest"),
    )
    for iteration in itertools.count():
        contracted = _rake_leaves(stage(_compress_chains(nodes, iteration)))
        nodes, metrics = stage_with_metrics(
            contracted.select(nodes.columns), below=count("parent_key")
        )
        if not metrics["below"]:
            break
    trees = spans.groupBy("trace_id", col("root_key").alias("span_key")).agg(
        count("*").alias("span_count"), min_by(duration_us(), "depth").alias("root_us")
    )
    return trees.join(nodes.select(*SPAN_KEY, "digest.*"), SPAN_KEY)


def _compress_chains(nodes: DataFrame, iteration: int) -> DataFrame:
    """Merge a subset of single-child nodes into their child.

    Deterministic, hash-based coin flips ensure that two adjacent nodes are never both removed.
    """

    def is_heads(depth_col: str) -> Column:
        return xxhash64(lit(iteration), depth_col) >= 0

    child_counts = nodes.groupBy("trace_id", col("parent_key").alias("span_key")).agg(
        count("*").alias("child_count")
    )
    with_counts = skew_aware_join(nodes, child_counts, SPAN_KEY, "left")
    should_compress = (
        expr("child_count <=> 1 AND depth > 0")
        & is_heads("depth")
        & ~is_heads("parent_depth")
    )
    compressed_nodes = with_counts.where(should_compress).select(
        "trace_id",
        col("span_key").alias("parent_key"),
        struct("parent_key", "parent_depth", "digest").alias("above"),
    )
    merged_digest = when(
        col("above").isNotNull(), _digest("chain", "above.digest", "digest")
    )
    return skew_aware_join(
        with_counts.where(~should_compress), compressed_nodes, PARENT_KEY, "left"
    ).withColumns(
        {
            "parent_key": coalesce("above.parent_key", "parent_key"),
            "parent_depth": coalesce("above.parent_depth", "parent_depth"),
            "digest": coalesce(merged_digest, "digest"),
        }
    )


def _rake_leaves(nodes: DataFrame) -> DataFrame:
    """Remove all leaves and merge their digests into their parents."""
    is_leaf = expr("child_count IS NULL AND parent_key IS NOT NULL")
    digest_sums = [
        F.sum(col(f"digest.{half}").cast("decimal(38,0)")) for half in ("high", "low")
    ]
    leaf_digests = (
        nodes.where(is_leaf)
        .groupBy("trace_id", col("parent_key").alias("span_key"))
        .agg(array(*digest_sums).alias("leaves"))
    )
    merged_digest = when(
        col("leaves").isNotNull(), _digest("leaves", "digest", "leaves")
    )
    return skew_aware_join(
        nodes.where(~is_leaf), leaf_digests, SPAN_KEY, "left"
    ).withColumn("digest", coalesce(merged_digest, "digest"))


def _digest(kind: str, *cols: str) -> Column:
    halves = [
        xxhash64(lit(f"{kind} {half}"), *cols).alias(half) for half in ("high", "low")
    ]
    return struct(*halves)

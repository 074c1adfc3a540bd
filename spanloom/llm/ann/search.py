"""Batched greedy beam search over the neighbour graph, and recall measurement.

Each query keeps a beam of the best nodes seen so far. Each hop joins the top unvisited nodes with
their adjacency lists, scores the neighbours and merges them into the beam. No task has to hold the
whole graph in memory.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    variance,
    when,
    xxhash64,
    zeroifnull,
)

from spanloom.llm.ann.arrays import (
    CANDIDATES_SCHEMA,
    as_matrix,
    merge_top_candidates,
    build_candidate_lists,
)
from spanloom.llm.ann.graph import GraphIndex, default_num_passes, select_valid_vectors
from spanloom.llm.common.ragged import Ragged
from spanloom.llm.common.staging import stage_and_clean_up, stage
from spanloom.llm.common.tasks import chunk_ranges, map_tasks
from spanloom.operators.in_task import Batches, Columns
from spanloom.operators.skew import top_n_per_group, skew_aware_join

logger = logging.getLogger(__name__)

_ENTRY_POINTS = 16
_SCORED_COMPONENTS = 2**18
_RECALL_BLOCK = 2048


def default_beam_width(n_nodes: int) -> int:
    """Return 384 for up to 65,536 nodes, scaling with the square root of ``n_nodes`` above that."""
    return math.ceil(384 * math.sqrt(max(1, n_nodes / 2**16)))


def search(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 10,
    beam: int | None = None,
    stride: int | None = None,
    max_hops: int | None = None,
    exclude_self: bool = False,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` must have ``vec_id`` and ``embedding`` columns. Queries that are rejected by
    :func:`select_valid_vectors` or do not match the index dimensions produce no rows.
    ``exclude_self`` drops the match with the query's own id. Scores are exact inner products, ranks
    start at 1, and ties are broken by the smaller id.

    Each hop expands the top ``stride`` unvisited nodes in a beam of width ``beam``, until none
    remain or ``max_hops`` is reached. By default, ``beam`` comes from :func:`default_beam_width`,
    ``stride`` is a third of it, and ``max_hops`` grows logarithmically with the index size. Larger
    values improve recall. Use :func:`measure_recall` to evaluate it, or :func:`search_to_recall` to
    meet a target.
    """
    query_vectors, max_hops = _prepare_queries(
        index, queries
    ), max_hops or _default_max_hops(index.n_nodes)
    beam = beam or default_beam_width(index.n_nodes)
    stride = stride or math.ceil(beam / 3)
    max_abs = greatest(array_max("vector"), -array_min("vector"))

    def run_search() -> DataFrame:
        directions = stage(
            query_vectors.withColumn("largest", max_abs).select(
                col("query_id").alias("owner"),
                expr(
                    "transform(vector, value -> CAST(value / largest AS float)) AS direction"
                ),
            )
        )
        beams = _beam_search(index, directions, max(beam, k + 1), stride, max_hops)
        candidates = beams.select(
            col("owner").alias("query_id"), explode("nodes").alias("node")
        )
        return _rerank_exact(index, query_vectors, candidates, k, exclude_self)

    return stage_and_clean_up(queries.sparkSession, run_search)


def search_to_recall(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 10,
    min_recall: float = 0.9,
    sample_size: int = 500,
    exclude_self: bool = False,
) -> DataFrame:
    """Run :func:`search`, widening the beam until the estimated recall reaches ``min_recall``.

    All queries are searched. Ground truth is computed by brute force for the ``sample_size``
    queries with the lowest id hashes. The search is retried with double the beam width and stride,
    and more hops, until the sample recall minus two standard errors meets the target. If the beam
    would cover the whole index, all queries fall back to exact brute-force search.
    """

    def run_adaptive_search() -> DataFrame:
        query_vectors = _prepare_queries(index, queries)
        sample = stage(
            query_vectors.orderBy(F.hash("query_id"), "query_id").limit(sample_size)
        )
        ground_truth = stage(_brute_force_knn(index, sample, k, exclude_self))
        beam = default_beam_width(index.n_nodes)
        hops = _default_max_hops(index.n_nodes)
        while True:
            results = search(
                index, queries, k, beam, max_hops=hops, exclude_self=exclude_self
            )
            recall, std_error = _compute_recall(ground_truth, results)
            logger.info(
                "a beam of %d has recall %.4f, standard error %.4f",
                beam,
                recall,
                std_error,
            )
            if recall - 2 * std_error >= min_recall:
                return results
            beam = 2 * beam
            hops = hops + _default_max_hops(index.n_nodes)
            if beam >= index.n_nodes:
                return _brute_force_knn(index, stage(query_vectors), k, exclude_self)

    return stage_and_clean_up(queries.sparkSession, run_adaptive_search)


def measure_recall(
    index: GraphIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    exclude_self: bool = False,
) -> float:
    """Return the recall@k of ``results``, or 1 if the queries have no true neighbours.

    Ground truth is computed by blockwise brute force, so pass only a sample of the queries.
    """
    ground_truth = _brute_force_knn(
        index, stage(_prepare_queries(index, queries)), k, exclude_self
    )
    return _compute_recall(ground_truth, results)[0]


def _default_max_hops(n_nodes: int) -> int:
    return 2 * default_num_passes(n_nodes)


def _brute_force_knn(
    index: GraphIndex, query_vectors: DataFrame, k: int, exclude_self: bool
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each query."""
    n_node_blocks, n_query_blocks = (
        max(1, math.ceil(count / _RECALL_BLOCK))
        for count in (index.n_nodes, query_vectors.count())
    )
    dimensions = index.dimensions

    def select_block_candidates(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        left, right = (
            as_matrix(table["vector"].combine_chunks(), dimensions)
            for table in (queries, nodes)
        )
        node_ids = nodes["node"].to_numpy()
        order = np.argsort(node_ids)
        top_indices = np.argsort(-(left @ right[order].T), axis=1, kind="stable")[
            :, : k + 1
        ]
        query_ids = np.repeat(queries["query_id"].to_numpy(), top_indices.shape[1])
        return pa.table(
            {"query_id": query_ids, "node": node_ids[order][top_indices].ravel()}
        )

    def explode_block_ids(n_blocks: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))

    replicated_nodes = index.vectors.select(
        "*",
        (col("node") % n_node_blocks).alias("across"),
        explode_block_ids(n_query_blocks).alias("down"),
    )
    replicated_queries = query_vectors.select(
        "*",
        explode_block_ids(n_node_blocks).alias("across"),
        pmod(xxhash64("query_id"), lit(n_query_blocks)).alias("down"),
    )
    blocks = replicated_nodes.groupBy("across", "down").cogroup(
        replicated_queries.groupBy("across", "down")
    )
    candidates = blocks.applyInArrow(
        select_block_candidates, "query_id long, node long"
    )
    return _rerank_exact(index, query_vectors, candidates, k, exclude_self)


def _compute_recall(ground_truth: DataFrame, results: DataFrame) -> tuple[float, float]:
    """Return the recall against ``ground_truth`` and its standard error across queries."""
    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    matched = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    counts = matched.groupBy("query_id").agg(
        F.count("hit").alias("hits"), F.count("*").alias("n")
    )
    return counts.agg(
        coalesce(F.sum("hits") / F.sum("n"), lit(1.0)),
        zeroifnull(sqrt(try_divide(variance(col("hits") / col("n")), F.count("*")))),
    ).first()


def _prepare_queries(index: GraphIndex, queries: DataFrame) -> DataFrame:
    valid_queries = select_valid_vectors(queries).filter(
        size("vector") == index.dimensions
    )
    return valid_queries.withColumnRenamed("vec_id", "query_id")


def _beam_search(
    index: GraphIndex, directions: DataFrame, width: int, stride: int, max_hops: int
) -> DataFrame:
    """Run beam search and return the final beam for each query."""

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        visits = frontier.select(
            "owner", "direction", "floor", explode("visit").alias("node")
        )
        score_fn = partial(_score_neighbours, dimensions=index.dimensions)
        return map_tasks(
            skew_aware_join(visits, index.links, ["node"]), score_fn, CANDIDATES_SCHEMA
        )

    n_nodes = max(index.n_nodes, 1)
    entry_points = transform(
        sequence(lit(0).cast("long"), lit(min(_ENTRY_POINTS, n_nodes) - 1)),
        lambda step: (
            pmod(xxhash64("owner"), lit(n_nodes))
            + step * max(1, n_nodes // _ENTRY_POINTS)
        )
        % n_nodes,
    )
    initial_frontier = directions.withColumns(
        {"visit": entry_points, "floor": lit(float("-inf"))}
    )
    beams = stage(merge_top_candidates(expand_frontier(initial_frontier), width))

    unvisited_indices = transform(
        "fresh", lambda is_unvisited, i: when(is_unvisited, i)
    )
    for _ in range(1, max_hops):
        planned = beams.withColumn(
            "next", F.slice(array_compact(unvisited_indices), 1, stride)
        )
        frontier = planned.filter(array_contains("fresh", True)).select(
            "owner",
            expr("transform(next, place -> nodes[place]) AS visit"),
            coalesce(get("scores", width - 1), lit(float("-inf"))).alias("floor"),
        )
        if frontier.isEmpty():
            break
        visited = planned.withColumn(
            "last", coalesce(array_max("next"), lit(-1))
        ).select(
            "owner",
            "nodes",
            "scores",
            concat(
                array_repeat(lit(False), col("last") + 1),
                F.slice("fresh", col("last") + 2, lit(width)),
            ),
        )
        beams = stage(
            merge_top_candidates(
                expand_frontier(frontier.join(directions, "owner")).union(visited),
                width,
            )
        )
    return beams


def _score_neighbours(batches: Batches, dimensions: int) -> Iterator[Columns]:
    """Yield, per query, the neighbours of visited nodes that exceed the beam's lowest score."""
    for batch in filter(len, batches):
        neighbours = Ragged.from_arrow(batch["nodes"])
        row_indices = neighbours.owners
        codes, directions = (
            as_matrix(batch[name], dimensions) for name in ("codes", "direction")
        )
        scores = Ragged.from_arrow(batch["scales"]).values.copy()
        for start, end in chunk_ranges(
            neighbours.offsets, _SCORED_COMPONENTS // dimensions
        ):
            chunk = slice(neighbours.offsets[start], neighbours.offsets[end])
            scores[chunk] *= np.einsum(
                "ij,ij->i",
                codes[chunk].astype(np.float32),
                directions.take(row_indices[chunk], axis=0),
            )
        selected = np.flatnonzero(scores > batch["floor"].to_numpy()[row_indices])
        query_ids = batch["owner"].to_numpy()[row_indices[selected]]
        order = np.argsort(query_ids)
        yield build_candidate_lists(
            query_ids[order],
            neighbours.values[selected[order]],
            scores[selected[order]],
        )


def _rerank_exact(
    index: GraphIndex,
    query_vectors: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool,
) -> DataFrame:
    """Rescore candidate nodes using the original vectors, then rank their member rows."""
    dimensions = index.dimensions

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            left, right = (
                as_matrix(batch[name], dimensions) for name in ("asked", "vector")
            )
            # cumsum fixes the summation order, so scores are reproducible across machines.
            scores = np.cumsum(left * right, axis=1)[:, -1]
            yield {
                "query_id": batch["query_id"],
                "node": batch["node"],
                "score": scores,
            }

    pairs = candidates.join(
        query_vectors.withColumnRenamed("vector", "asked"), "query_id"
    )
    scored = map_tasks(
        skew_aware_join(pairs, index.vectors, ["node"]),
        score_batches,
        "query_id long, node long, score double",
    )
    # Nodes are numbered in order of their smallest vec_id, so ties break the same way on either.
    query_window = Window.partitionBy("query_id")
    node_rank = row_number().over(query_window.orderBy(desc("score"), "node"))
    top_nodes = scored.withColumn("place", node_rank).filter(col("place") <= k + 1)
    members = top_n_per_group(index.members, ["node"], ["vec_id"], k + 1).drop("rank")
    rank = row_number().over(query_window.orderBy(desc("score"), "vec_id"))
    return (
        skew_aware_join(top_nodes, members, ["node"])
        .filter((col("vec_id") != col("query_id")) | lit(not exclude_self))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )

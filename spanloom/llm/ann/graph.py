"""Build a nearest neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Starting from a
random graph, each pass joins every node with the vectors of its forward and reverse neighbours,
scores those neighbours pairwise, and keeps the top candidates per node. Every pass is
checkpointed to shared storage.

The graph uses int8-quantized vectors. Results are scored on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    array_union,
    arrays_zip,
    coalesce,
    col,
    exists,
    forall,
    get,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from spanloom.llm.ann.arrays import (
    CANDIDATES_SCHEMA,
    as_matrix,
    merge_top_candidates,
    build_candidate_lists,
    quantize,
)
from spanloom.llm.common.artifacts import read_arrays, write_arrays
from spanloom.llm.common.documents import long_id, deduplicate_by_id
from spanloom.llm.common.ragged import Ragged, is_run_start, run_offsets
from spanloom.llm.common.relations import prefix_sums
from spanloom.llm.common.staging import stage_and_clean_up, stage
from spanloom.llm.common.tasks import rebatch_by_group, map_tasks
from spanloom.operators.in_task import Batches, Columns
from spanloom.operators.skew import skew_aware_join

# Maximum number of candidates the local join proposes for each member of a neighbourhood.
_CANDIDATES_PER_MEMBER = 3
_TABLES = ("vectors", "members", "links")


@dataclass(frozen=True)
class GraphIndex:
    """Nearest neighbour graph with one ``node`` per distinct vector, numbered from 0.

    ``vectors`` maps each node to its ``vector``, and ``members`` maps each ``vec_id`` to its node.
    ``links`` stores each node's neighbours with their quantized vectors, so a hop takes one join.
    """

    vectors: DataFrame
    members: DataFrame
    links: DataFrame
    n_nodes: int
    dimensions: int


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``vector`` for each valid embedding.

    An ``embedding`` is invalid if it is null, empty or all zeros, or has a null or non-finite
    component. Ids are handled as in :func:`deduplicate_by_id`.
    """
    deduplicated = deduplicate_by_id(
        embeddings.select(
            long_id("vec_id"), col("embedding").cast("array<double>").alias("vector")
        ),
        "vec_id",
        "vector",
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return deduplicated.filter(is_finite & exists("vector", lambda value: value != 0))


def default_num_passes(n_nodes: int) -> int:
    """Return four passes for up to 65,535 nodes, plus one for each further doubling."""
    return max(4, n_nodes.bit_length() - 12)


def build_index(
    embeddings: DataFrame,
    degree: int = 32,
    max_passes: int | None = None,
    settled: float = 0.1,
) -> GraphIndex:
    """Index the vectors from :func:`select_valid_vectors` that have the most common dimension.

    Ties go to the larger dimension. Each node keeps ``degree`` neighbours. ``settled`` is the
    convergence threshold: NN-descent stops once a pass replaces at most that fraction of all
    neighbours, or after ``max_passes`` (by default :func:`default_num_passes` of the node count).
    Empty input produces an empty index.
    """
    spark = embeddings.sparkSession
    valid_rows = stage(select_valid_vectors(embeddings))
    length_counts = valid_rows.groupBy(F.size("vector").alias("length")).count()
    dimensions = (
        length_counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 1
    )
    rows = valid_rows.filter(F.size("vector") == dimensions)

    unique_vectors = rows.groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), lit(1).alias("one")
    )
    vectors = stage_and_clean_up(
        spark,
        lambda: prefix_sums(unique_vectors, [], ["vec_id"], node="one").select(
            "node", "vector"
        ),
    )
    members = stage(skew_aware_join(rows, vectors, ["vector"]).select("node", "vec_id"))
    n_nodes = vectors.count()
    max_passes = max_passes or default_num_passes(n_nodes)
    build_links = partial(
        _run_nn_descent, vectors, n_nodes, dimensions, degree, max_passes, settled
    )
    return GraphIndex(
        vectors, members, stage_and_clean_up(spark, build_links), n_nodes, dimensions
    )


def write_index(index: GraphIndex, path: str) -> None:
    """Write an index to the new directory ``path``, with ``sizes.npz`` last as a commit marker."""
    for table in _TABLES:
        getattr(index, table).write.parquet(f"{path}/{table}")
    sizes = {"n_nodes": index.n_nodes, "dimensions": index.dimensions}
    write_arrays(index.links.sparkSession, f"{path}/sizes.npz", "graph index", **sizes)


def read_index(spark: SparkSession, path: str) -> GraphIndex:
    """Load a searchable index written by :func:`write_index`."""
    sizes = read_arrays(spark, f"{path}/sizes.npz", "graph index")
    return GraphIndex(
        **{table: spark.read.parquet(f"{path}/{table}") for table in _TABLES},
        **{name: int(size) for name, size in sizes.items()},
    )


def _run_nn_descent(
    vectors: DataFrame,
    n_nodes: int,
    dimensions: int,
    degree: int,
    max_passes: int,
    settled: float,
) -> DataFrame:
    encode = partial(_quantize_batches, dimensions=dimensions)
    codes = stage(map_tasks(vectors, encode, "node long, code binary, scale double"))
    graph = _init_random_graph(codes, n_nodes, degree)
    cleared_flags = array_repeat(lit(False), F.size("nodes"))
    for pass_idx in range(max_passes):
        candidates = map_tasks(
            _build_neighbourhoods(graph, codes, degree, pass_idx),
            partial(_local_join, dimensions=dimensions),
            CANDIDATES_SCHEMA,
        )
        # The initial random graph has no scores, so the first pass replaces it entirely.
        prev_graph = graph.withColumn("fresh", cleared_flags)
        graph = stage(
            merge_top_candidates(
                candidates.union(prev_graph) if pass_idx else candidates, degree
            )
        )
        n_updates = F.sum(F.size(array_remove("fresh", False)))
        if (graph.agg(n_updates).first()[0] or 0) <= settled * degree * n_nodes:
            break

    # Link each node to the next in a ring so all nodes are reachable, even from a tight cluster.
    ring_edge = array((col("owner") + 1) % max(n_nodes, 1))
    connected_graph = (
        codes.selectExpr("node AS owner")
        .join(graph, "owner", "left")
        .withColumn("nodes", array_union(ring_edge, coalesce("nodes", ring_edge)))
        .withColumn("fresh", cleared_flags)
    )
    return map_tasks(
        _build_neighbourhoods(connected_graph, codes, degree, max_passes),
        _pack_links,
        "node long, nodes array<long>, codes binary, scales array<double>",
    )


def _quantize_batches(batches: Batches, dimensions: int) -> Iterator[Columns]:
    for batch in batches:
        codes, scales = quantize(as_matrix(batch["vector"], dimensions))
        packed = Ragged.from_lengths(
            codes.view(np.uint8).ravel(), np.full(len(batch), dimensions)
        )
        yield {"node": batch["node"], "code": packed.to_binary(), "scale": scales}


def _init_random_graph(codes: DataFrame, n_nodes: int, degree: int) -> DataFrame:
    """Give each node a random neighbour from each of ``degree`` equal ranges of other node ids."""
    n_neighbours = max(1, min(degree, n_nodes - 1))
    stride = max(1, (n_nodes - 1) // n_neighbours)
    neighbours = transform(
        sequence(lit(0).cast("long"), lit(n_neighbours - 1)),
        lambda step: (
            col("node") + 1 + step * stride + pmod(xxhash64("node", step), lit(stride))
        )
        % max(n_nodes, 1),
    )
    return codes.select(
        col("node").alias("owner"),
        neighbours.alias("nodes"),
        array().cast("array<double>").alias("scores"),
        array_repeat(lit(True), n_neighbours).alias("fresh"),
    )


def _build_neighbourhoods(
    graph: DataFrame, codes: DataFrame, degree: int, seed: int
) -> DataFrame:
    """Return each ``centre``'s neighbours and their vectors, sorted by centre within partitions.

    A neighbourhood contains the forward neighbours and a per-seed random sample of the reverse
    neighbours. The sample is capped before the shuffle so that hub nodes do not cause skew.
    A node's ``floor`` is the score a candidate must exceed to become its neighbour.
    """
    threshold = coalesce(get("scores", degree - 1), lit(float("-inf")))
    node_data = graph.withColumnRenamed("owner", "node").join(codes, "node")
    node_data = node_data.select(
        "node", "code", "scale", threshold.alias("floor"), "nodes", "fresh"
    )
    node_cols = ["node", "code", "scale", "floor"]
    entries = inline(arrays_zip("nodes", "fresh"))

    edges = graph.select(col("owner").alias("centre"), entries.alias("node", "fresh"))
    forward_edges = skew_aware_join(
        edges, node_data.select(*node_cols), ["node"]
    ).withColumn("draw", lit(-1))
    reverse_edges = node_data.select(
        *node_cols, entries.alias("centre", "fresh")
    ).withColumn("draw", pmod(F.hash(lit(seed), "node", "centre"), lit(2**16)))
    rank = row_number().over(Window.partitionBy("centre").orderBy("draw", "node"))
    return (
        forward_edges.unionByName(reverse_edges)
        .withColumn("place", rank)
        .filter(col("place") <= 2 * degree + degree // 2)
        .select("centre", *node_cols, "fresh")
        .sortWithinPartitions("centre")
    )


def _deduplicate_members(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate nodes that are both forward and reverse neighbours of the same centre."""
    centres = chunk["centre"].to_numpy()
    nodes = chunk["node"].to_numpy()
    order = np.lexsort((~np.asarray(chunk["fresh"]), nodes, centres))
    return chunk.take(order[is_run_start(centres[order]) | is_run_start(nodes[order])])


def _local_join(batches: Batches, dimensions: int) -> Iterator[Columns]:
    """Yield each member's top candidates in a neighbourhood, skipping pairs with no fresh node."""
    for chunk in map(_deduplicate_members, rebatch_by_group(batches, "centre")):
        nodes, scales, thresholds, fresh = (
            np.asarray(chunk[name]) for name in ("node", "scale", "floor", "fresh")
        )
        codes = as_matrix(chunk["code"], dimensions).astype(np.float32)
        candidate_idx = np.zeros((len(chunk), _CANDIDATES_PER_MEMBER), np.int64)
        dot_products = np.full(candidate_idx.shape, -np.inf)
        offsets = run_offsets(chunk["centre"].to_numpy()).tolist()
        for start, end in zip(offsets, offsets[1:]):
            rows = np.arange(end - start)
            is_old = ~fresh[start:end]
            gram_matrix = codes[start:end] @ codes[start:end].T
            gram_matrix[is_old[:, None] & is_old] = gram_matrix[rows, rows] = -np.inf
            ranking_scores = gram_matrix * scales[start:end]
            for rank in range(min(_CANDIDATES_PER_MEMBER, end - start)):
                best_idx = ranking_scores.argmax(axis=1)
                candidate_idx[start:end, rank] = start + best_idx
                dot_products[start:end, rank] = gram_matrix[rows, best_idx]
                ranking_scores[rows, best_idx] = gram_matrix[rows, best_idx] = -np.inf

        scores = dot_products * scales[candidate_idx] * scales[:, None]
        rows, ranks = np.nonzero(scores > thresholds[:, None])
        yield build_candidate_lists(
            nodes[rows], nodes[candidate_idx[rows, ranks]], scores[rows, ranks]
        )


def _pack_links(batches: Batches) -> Iterator[Columns]:
    for chunk in map(_deduplicate_members, rebatch_by_group(batches, "centre")):
        offsets = run_offsets(chunk["centre"].to_numpy())
        yield {
            "node": chunk["centre"].take(offsets[:-1]),
            "nodes": Ragged(chunk["node"].to_numpy(), offsets).to_lists(),
            "codes": Ragged.from_arrow(chunk["code"]).joined(offsets).to_binary(),
            "scales": Ragged(chunk["scale"].to_numpy(), offsets).to_lists(),
        }

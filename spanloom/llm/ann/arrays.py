"""Array utilities shared by graph construction and search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spanloom.llm.common.ragged import Ragged, is_run_start, run_offsets
from spanloom.llm.common.tasks import rebatch_by_group, map_tasks
from spanloom.operators.in_task import Batches, Columns

# A node's neighbours or a query's search beam, sorted by descending score. The fresh flag marks
# entries that have not been expanded yet.
CANDIDATES_SCHEMA = (
    "owner long, nodes array<long>, scores array<double>, fresh array<boolean>"
)


def quantize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize vectors to int8, returning the codes and a dequantization scale per vector."""
    max_abs = np.abs(vectors).max(axis=1)
    return np.rint(vectors / max_abs[:, None] * 127).astype(np.int8), max_abs / 127


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert numeric lists or binary :func:`quantize` codes to a matrix, one row per vector."""
    values = Ragged.from_arrow(vectors).values
    return (values.view(np.int8) if values.dtype == np.uint8 else values).reshape(
        -1, dimensions
    )


def build_candidate_lists(
    owners: np.ndarray, nodes: np.ndarray, scores: np.ndarray
) -> Columns:
    """Group scored nodes into one candidate list per run of equal ``owners``, all marked fresh."""
    return _pack_candidate_lists(owners, nodes, scores, np.ones(len(nodes), dtype=bool))


def merge_top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Merge each owner's candidate lists, keeping the top ``k`` distinct nodes by score.

    A node stays fresh only if it is fresh in every list that contains it.
    """

    def merge_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in rebatch_by_group(batches, "owner"):
            nodes = Ragged.from_arrow(chunk["nodes"])
            scores, fresh = (
                Ragged.from_arrow(chunk[name]).values for name in ("scores", "fresh")
            )
            owners = chunk["owner"].to_numpy()
            offsets = nodes.offsets[run_offsets(owners)].tolist()
            sort_keys = nodes.values << 1 | fresh
            top_per_owner = []
            for start, end in zip(offsets, offsets[1:]):
                order = start + np.argsort(sort_keys[start:end])
                unique_idx = order[is_run_start(nodes.values[order])]
                top_per_owner.append(
                    unique_idx[np.argsort(-scores[unique_idx], kind="stable")[:k]]
                )
            top_idx = np.concatenate(top_per_owner)
            yield _pack_candidate_lists(
                owners[nodes.owners[top_idx]],
                nodes.values[top_idx],
                scores[top_idx],
                fresh[top_idx],
            )

    return map_tasks(
        candidates.repartition("owner").sortWithinPartitions("owner"),
        merge_partition,
        CANDIDATES_SCHEMA,
    )


def _pack_candidate_lists(owners: np.ndarray, *columns: np.ndarray) -> Columns:
    offsets = run_offsets(owners)
    lists = (Ragged(values, offsets).to_lists() for values in columns)
    return {
        "owner": owners[offsets[:-1]],
        **dict(zip(("nodes", "scores", "fresh"), lists)),
    }

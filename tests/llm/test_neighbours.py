"""Tests for graph-based ANN search, checked against brute-force inner product search."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from spanloom.llm import queries
from spanloom.llm.ann.graph import build_index
from spanloom.llm.ann.search import (
    default_beam_width,
    measure_recall,
    search,
    search_to_recall,
)
from tests.llm.corpora import read_rows, collect_rows, with_conflicting_columns

pytestmark = pytest.mark.in_parallel


def exact_neighbours(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> dict[tuple, tuple]:
    """Map (query_id, vec_id) to (rank, score) for each query's exact top-k neighbours."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    result = {}
    for query_id in query_ids:
        scores = np.cumsum(matrix * np.array(vectors[query_id], np.float64), axis=1)[
            :, -1
        ]
        order = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if ids[idx] != query_id
        ]
        result |= {
            (query_id, ids[idx]): (rank, scores[idx])
            for rank, idx in enumerate(order[:k], 1)
        }
    return result


def as_pairs(neighbours_df) -> dict[tuple, tuple]:
    return {
        (row["query_id"], row["vec_id"]): (row["rank"], row["score"])
        for row in collect_rows(neighbours_df)
    }


def table(spark, rows: list[tuple]):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return spark.createDataFrame(pa.table(list(zip(*rows)), schema=schema))


def test_recall_and_scores_on_sample_vectors(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    expected = exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = as_pairs(queries.find_neighbours(spark, data_dir))
    hits = [pair for pair in expected if pair in actual]
    assert len(actual) == len(expected) and len(hits) >= 0.98 * len(expected)
    assert all(actual[pair][1] == expected[pair][1] for pair in hits)


def test_narrow_beam_recall_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(4500, 12)) * rng.lognormal(0, 0.3, (4500, 1))).astype(
        "f4"
    )
    matrix[::3] = 2 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = table(spark, list(vectors.items()))
    index = build_index(embeddings, degree=16)
    query_df = embeddings.filter("vec_id % 50 = 0")
    neighbours_df = search(index, query_df, k=10, beam=32, stride=16, exclude_self=True)

    expected = exact_neighbours(vectors, list(range(0, 4500, 50)), 10)
    recall = len(expected.keys() & as_pairs(neighbours_df).keys()) / len(expected)
    assert recall >= 0.95
    assert measure_recall(
        index, query_df, neighbours_df, 10, exclude_self=True
    ) == pytest.approx(recall)


def test_search_widens_beam_when_recall_is_low(session, tmp_path, monkeypatch):
    matrix = np.random.default_rng(1).normal(size=(6000, 64)).astype("f4")
    vectors = dict(enumerate(matrix.tolist()))
    table(session, list(vectors.items())).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    # A sparse graph lowers recall even at this size. Using ``session`` isolates the patch from other tests.
    monkeypatch.setattr(queries, "build_index", partial(build_index, degree=5))
    actual = as_pairs(queries.find_neighbours(session, str(tmp_path)))

    expected = exact_neighbours(vectors, list(range(0, 6000, 20)), 20)
    recall = len(expected.keys() & actual.keys()) / len(expected)
    assert len(actual) == len(expected)
    assert recall >= 0.9


def test_default_beam_width_scales_with_index_size():
    assert [
        default_beam_width(n_nodes) for n_nodes in (0, 2**16, 2**18, 2**20)
    ] == [384, 384, 768, 1536]


def test_falls_back_to_exact_search_when_graph_has_no_edges(spark):
    matrix = np.random.default_rng(2).normal(size=(100, 8)).astype("f4")
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = table(spark, list(vectors.items()))
    index = build_index(embeddings, max_passes=1)
    edgeless_index = replace(index, links=index.links.limit(0))
    neighbours_df = search_to_recall(
        edgeless_index, embeddings, k=5, sample_size=10, exclude_self=True
    )
    assert as_pairs(neighbours_df) == exact_neighbours(vectors, list(vectors), 5)
    assert search_to_recall(index, embeddings.limit(0)).isEmpty()


def test_search_ignores_invalid_and_duplicate_rows(spark):
    valid_vectors = {
        0: [1, 0],
        1: [1, 0],
        2: [0, 1],
        3: [0, -1],
        4: [-(2.0**100), 1],
        -5: [2.0**-100, 0],
    }
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [1, 2, 3],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (2, [0, 1]),
        (None, [1, 1]),
    ]
    embeddings = with_conflicting_columns(table(spark, rows))
    neighbours_df = search(build_index(embeddings), embeddings, k=20, exclude_self=True)
    assert as_pairs(neighbours_df) == exact_neighbours(
        valid_vectors, list(valid_vectors), 20
    )


def test_search_handles_all_identical_vectors(spark):
    vectors = dict.fromkeys(range(9), [3.0, 4.0])
    embeddings = table(spark, list(vectors.items()))
    neighbours_df = search(build_index(embeddings), embeddings, k=2, exclude_self=True)
    assert as_pairs(neighbours_df) == exact_neighbours(vectors, list(vectors), 2)

"""Tests that tree metrics match a brute-force reference under every execution strategy."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from spanloom.conventions import THREAD_NUM
from spanloom.functions.ids import span_id_from_key
from spanloom.operators import trees
from spanloom.operators.span_graph import to_keyed_spans, deduplicate_spans
from spanloom.operators.trees.ancestors import find_roots
from tests.support import brute_force
from tests.support.compare import assert_same_rows, normalize_rows
from tests.support.plans import count_shuffles
from tests.support.rows import make_df, span, trace

pytestmark = pytest.mark.in_parallel

# With a limit of 10 most trees are oversized; with 150 only the reused trace id is split.
LIMIT_BY_STRATEGY = {"whole traces": 10_000, "split traces": 150, "joins": 10}


def random_tree(
    rng: Random, span_ids: list[int], in_trace: int, lookback: int
) -> list[dict]:
    """Generate a span tree, choosing each span's parent from the previous ``lookback`` spans.

    Each child falls roughly within its parent's time range.
    """
    spans = [span(span_ids[0], rng.choice([0, 999]), 100, 160, "query", "a", in_trace)]
    for span_id in span_ids[1:]:
        parent = rng.choice(spans[-lookback:])
        start = parent["start_time_us"] + rng.randint(-3, 12)
        finish = start + rng.choice([-2, 0, 1, 3, 3, 8, 25, 60])
        name = rng.choice(["query", "x;y", "x:y", "z"])
        host = rng.choice("aabc")
        spans.append(
            span(span_id, int(parent["span_id"]), start, finish, name, host, in_trace)
        )
    return spans


def edge_case_forest() -> list[dict]:
    rng = Random(3)

    def random_ids(count: int) -> list[int]:
        return [rng.randrange(1000, 2**64) for _ in range(count)]

    spans = [
        row
        for _ in range(40)
        for row in random_tree(rng, random_ids(rng.randint(1, 14)), 0, 5)
    ]
    spans += random_tree(rng, random_ids(130), 1, 1) + random_tree(
        rng, random_ids(90), 2, 90
    )
    spans += random_tree(rng, random_ids(40), 0, 1)
    for trace_num in (3, 4):
        spans += random_tree(Random(11), random_ids(30), trace_num, 4)
    spans += [span(1, 0, 0, 100, in_trace=5)]
    spans += [
        span(10 + i, 1, i // 2 * 4, i // 2 * 4 + 4, in_trace=5) for i in range(40)
    ]
    for trace_num in (0, 6):
        cyclic_edges = [
            (1, 1),
            (2, 1),
            (3, 4),
            (4, 5),
            (5, 3),
            (6, 5),
            (0, 6),
            (7, 8),
            (8, 7),
        ]
        spans += [
            span(span_id, parent_id, span_id, 20, "query", "ab"[span_id % 2], trace_num)
            for span_id, parent_id in cyclic_edges
        ]
    spans += [
        span(0, 0, 0, 9, in_trace=7),
        span(1, 0, 1, 5, in_trace=7),
        span(2**64 - 1, 1, 2, 3, in_trace=7),
    ]

    for i, row in enumerate(spans):
        row["attribute"] = {THREAD_NUM: ["1", "2", "", "3", "1"][i % 5]}
    for row in rng.sample(spans, 40):
        spans.append(row)
    for row in rng.sample(spans[:250], 30):
        spans.append(
            {
                **row,
                "finish_time_us": row["finish_time_us"] + rng.choice([-1, 0, 1]),
                "hostname": "b",
            }
        )
    return rng.sample(spans, len(spans))


@pytest.mark.parametrize("route", LIMIT_BY_STRATEGY)
@pytest.mark.parametrize("measure", trees.__all__)
def test_matches_brute_force(spark, measure, route):
    spans = edge_case_forest()
    actual_df = getattr(trees, measure)(
        make_df(spark, "span_log", spans).coalesce(2), LIMIT_BY_STRATEGY[route]
    )
    assert_same_rows(
        actual_df, getattr(brute_force, measure)(brute_force.build_nodes(spans))
    )


@pytest.mark.parametrize("run_rows", [1, 3, 10_000])
def test_find_roots_is_independent_of_chunk_size(spark, run_rows):
    spans = edge_case_forest()
    spans_df = deduplicate_spans(to_keyed_spans(make_df(spark, "span_log", spans)))
    actual_df = find_roots(spans_df, run_rows).select(
        "trace_id",
        span_id_from_key("span_key"),
        span_id_from_key("root_key"),
        expr("if(root_key IS NULL, NULL, depth)"),
    )
    assert_same_rows(
        actual_df,
        [row[:4] for row in brute_force.span_tree(brute_force.build_nodes(spans))],
    )


def test_shapes_of_sample_traces_match_brute_force(spark, sample_dir):
    path = f"{sample_dir('sf0.01')}/span_log.parquet"
    spans = pq.read_table(path).to_pylist()
    nodes = brute_force.build_nodes(
        {**row, "attribute": dict(row["attribute"])} for row in spans
    )
    assert_same_rows(
        trees.trace_shapes(spark.read.parquet(path)), brute_force.trace_shapes(nodes)
    )


@pytest.mark.parametrize("tree_limit", [100, 2])
def test_shapes_differ_by_grouping_but_not_by_sibling_order(spark, tree_limit):
    leaves_by_trace = {
        1: ["xx", "yy"],
        2: ["yy", "xx"],
        3: ["xy", "xy"],
        4: ["xxy", "y"],
    }
    spans = []
    for trace_num, sibling_groups in leaves_by_trace.items():
        spans.append(span(1, in_trace=trace_num))
        for parent_id, leaves in enumerate(sibling_groups, 2):
            spans.append(span(parent_id, 1, in_trace=trace_num))
            spans += [
                span(parent_id * 10 + i, parent_id, name=leaf, in_trace=trace_num)
                for i, leaf in enumerate(leaves)
            ]
    shapes_df = trees.trace_shapes(make_df(spark, "span_log", spans), tree_limit)
    expected = [(trace(1), 2), (trace(3), 1), (trace(4), 1)]
    assert_same_rows(shapes_df.select("example_trace_id", "tree_count"), expected)


def test_critical_path_skips_work_that_overlaps_a_later_sibling(spark):
    spans = [
        span(1, 0, 0, 100, "handler"),
        span(2, 1, 2, 98, "query"),
        span(3, 2, 10, 70, "remote read"),
        span(4, 2, 60, 95, "merge"),
        span(5, 2, 3, 9, "plan"),
    ]
    path_df = trees.critical_path(make_df(spark, "span_log", spans)).select(
        "operation_name", "critical_us"
    )
    assert dict(normalize_rows(path_df)) == {
        "handler": 4,
        "query": 55,
        "merge": 35,
        "plan": 6,
    }


def test_clock_skew_correction_centres_remote_child_and_shifts_same_host_descendants(
    spark,
):
    spans = [
        span(1, 0, 100, 201),
        span(2, 1, 500, 550, host="b"),
        span(3, 2, 510, 520, host="b"),
    ]
    corrected_df = trees.correct_clock_skew(make_df(spark, "span_log", spans))
    assert dict(
        normalize_rows(corrected_df.select("span_id", "adjusted_start_us"))
    ) == {
        1: 100,
        2: 125,
        3: 135,
    }


def test_traces_within_size_limit_are_shuffled_once(spark, sample_dir):
    spans_df = spark.read.parquet(f"{sample_dir('sf0.001')}/span_log.parquet")
    assert count_shuffles(trees.critical_path(spans_df)) == 1

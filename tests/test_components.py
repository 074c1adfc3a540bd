"""Tests for connected components of linked traces."""

from random import Random

import pyarrow.parquet as pq
import pytest

from spanloom.conventions import INITIAL_QUERY_ID
from spanloom.operators.components import linked_trace_groups
from spanloom.plans import structure
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.rows import event, make_df, query_span, span, trace

pytestmark = pytest.mark.in_parallel


@pytest.mark.parametrize(
    "edge_limit", [10_000, 0], ids=["finished in a task", "contracted fully"]
)
def test_chains_stars_and_edge_case_ids_match_brute_force(spark, edge_limit):
    chain = Random(2).sample(range(100, 160), 60)
    spans = [
        query_span(1, f"link {i + step}", 0, in_trace=n)
        for i, n in enumerate(chain)
        for step in (0, 1)
    ]
    spans += [query_span(1, "hot", 0, in_trace=number) for number in range(200, 300)]
    spans += [
        query_span(1, "", 0, in_trace=1),
        query_span(1, "", 0, in_trace=2),
        span(1, in_trace=3),
    ]
    spans += [
        query_span(1, trace(3), 0, in_trace=4),
        query_span(1, "HOT", 0, in_trace=5),
    ]
    spans += [
        query_span(1, "step 0", 0, in_trace=6),
        span(1, in_trace=7, attributes={INITIAL_QUERY_ID: "step 9"}),
    ]
    events = [event(f"step {step}", f"step {step + 1}", 0) for step in range(9)]
    events += [
        event("hot", "", 0),
        event("HOT", "", 0),
        event("", "hot", 0),
        event("", "link 0", 0),
    ]

    groups_df = linked_trace_groups(
        make_df(spark, "span_log", spans),
        make_df(spark, "query_log", events),
        edge_limit,
    )
    assert_same_rows(groups_df, brute_force.linked_trace_groups(spans, events))


def test_sample_tables_match_brute_force(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    logs = [
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("span_log", "query_log")
    ]
    assert_same_rows(
        structure.linked_trace_groups(spark, data_dir),
        brute_force.linked_trace_groups(*logs),
    )

"""Tests that approximate aggregates stay within their error bounds."""

from math import ceil

import pytest

from spanloom.operators.tags import find_heavy_hitter_tags
from spanloom.plans import cluster, cluster_sql, users, users_sql
from spanloom.sources.readers import Inputs
from tests.support.compare import assert_same_rows, connect, normalize_rows


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, sample_dir) -> str:
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)


def pair_with_exact(
    approx_df, exact_sql: str, data_dir: str
) -> list[tuple[tuple, tuple]]:
    """Pair approximate and exact values, using the first two columns as the join key."""
    approx_by_key, exact_by_key = (
        {row[:2]: row[2:] for row in normalize_rows(result)}
        for result in (approx_df, connect(data_dir).sql(exact_sql).to_arrow_table())
    )
    assert approx_by_key.keys() == exact_by_key.keys()
    return [(approx_by_key[key], exact_by_key[key]) for key in exact_by_key]


@pytest.mark.parametrize(
    ("job", "exact_sql"),
    [
        pytest.param(
            users.approx_active_users, users_sql.EXACT_ACTIVE_USERS, id="users"
        ),
        pytest.param(
            cluster.approx_trace_counts, cluster_sql.EXACT_TRACE_COUNTS, id="traces"
        ),
    ],
)
def test_distinct_counts_are_within_five_percent(spark, data_dir, job, exact_sql):
    for estimates, exact_counts in pair_with_exact(
        job(spark, data_dir), exact_sql, data_dir
    ):
        assert estimates[0] == exact_counts[0]
        assert estimates[1:] == pytest.approx(exact_counts[1:], rel=0.05, abs=2)


def test_quantile_ranks_are_within_half_a_percent(spark, data_dir):
    approx_df = cluster.approx_latency_quantiles(spark, data_dir)
    for (count, *estimates), (durations,) in pair_with_exact(
        approx_df, cluster_sql.SORTED_DURATIONS, data_dir
    ):
        assert count == len(durations) and estimates == sorted(estimates)
        for permille, estimate in zip((500, 950, 990), estimates):
            low, high = (
                durations[ceil((permille + tol) * count / 1000) - 1] for tol in (-5, 5)
            )
            assert low <= estimate <= high


def test_heavy_hitter_tags_are_exact_despite_bucket_collisions(spark, awkward_dir):
    span_log = Inputs(spark, awkward_dir).span_log
    assert_same_rows(
        find_heavy_hitter_tags(span_log, one_row_in=20, buckets=8),
        find_heavy_hitter_tags(span_log, one_row_in=20),
    )

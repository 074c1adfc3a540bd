"""Tests for source mixing against a brute-force iterative budget allocation."""

import math
from collections import Counter
from itertools import cycle

import pytest

from spanloom.llm import queries
from spanloom.llm.common.relations import prefix_sums
from spanloom.llm.mixing import apply_mix, plan_mix
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    prose,
    collect_rows,
)
from tests.support.plans import get_plan

pytestmark = pytest.mark.in_parallel


def check_plan(
    plan: list[dict], texts: dict, weights, budget_ratio: float, max_epochs: float
):
    assert len(plan) == len(texts)
    sizes = Counter()
    allocated = Counter()
    n_truncated = Counter()
    for row in plan:
        assert row["size"] == len(brute_force.words(texts[row["doc_id"]]))
        assert 0 <= row["taken"] <= math.ceil(max_epochs) * row["size"]
        sizes[row["source"]] += row["size"]
        allocated[row["source"]] += row["taken"]
        n_truncated[row["source"]] += row["taken"] % max(row["size"], 1) > 0
    if not isinstance(weights, dict):
        weights = dict(
            zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(weights))
        )
    targets = brute_force.mix_targets(sizes, Counter(weights), budget_ratio, max_epochs)
    for row in plan:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]], rel=1e-12)
        assert (
            abs(allocated[row["source"]] - row["target"]) <= 0.5
            and n_truncated[row["source"]] <= 1
        )


def test_sample_documents_match_brute_force(spark, data_dir, sample_texts):
    result_df = queries.mix_sources(spark, data_dir)
    assert not any(
        name in get_plan(result_df) for name in ("Python", "Arrow", "Pandas")
    )
    check_plan(collect_rows(result_df), sample_texts, **queries.MIX)


@pytest.mark.parametrize(
    "weights, budget_ratio, max_epochs",
    [
        ((3, 1, 2), 1.5, 2),
        ((1,), 9, 2.5),
        ({None: 5, "b": 0.5}, 0.25, 4),
        ({"absent": 1}, 1, 1),
    ],
)
def test_handles_edge_case_rows(spark, weights, budget_ratio, max_epochs):
    plan = plan_mix(make_edge_case_corpus(spark), weights, budget_ratio, max_epochs)
    check_plan(collect_rows(plan), EDGE_CASE_TEXTS, weights, budget_ratio, max_epochs)


def test_mix_matches_planned_word_counts_regardless_of_partitioning(spark, configure):
    texts = {
        key: f" {prose(key, 5 + key % 17)}\n".replace("a ", "a\t\n")
        for key in range(200)
    }
    documents = make_corpus(
        spark, texts, source={key: "aaabbc"[key % 6] for key in texts}
    )
    plan = plan_mix(documents, (1, 2, 3), budget_ratio=1.2)
    word_counts = Counter()
    for row in collect_rows(apply_mix(documents, plan)):
        assert texts[row["doc_id"]].startswith(row["text"]) and row["n_chars"] == len(
            row["text"]
        )
        word_counts[row["doc_id"]] += len(brute_force.words(row["text"]))
    assert word_counts == Counter(collect_by_id(plan, "taken"))

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    repartitioned_plan = plan_mix(documents.repartition(5), (1, 2, 3), budget_ratio=1.2)
    assert collect_by_id(repartitioned_plan, "taken") == collect_by_id(plan, "taken")


def test_prefix_sums_carry_across_range_partitions_for_hot_key(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(300).selectExpr("id", "id % 10 = 0 AS key", "id % 7 AS value")
    assert collect_by_id(
        prefix_sums(df, ["key"], ["id"], before="value"), "before"
    ) == {
        row_id: sum(
            prior_id % 7
            for prior_id in range(row_id)
            if (prior_id % 10 == 0) == (row_id % 10 == 0)
        )
        for row_id in range(300)
    }

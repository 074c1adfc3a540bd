"""Tests for the quality rules, rule ledger, quality classifier and site priors."""

import math

import pytest
from pyspark.sql.functions import avg, col

from spanloom.llm import quality_classifier, queries
from spanloom.llm import quality_rules as rules
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    prose,
    read_rows,
    collect_rows,
)

pytestmark = pytest.mark.in_parallel

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@pytest.fixture(scope="module")
def labels(data_dir) -> dict[int, int]:
    return {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}


def test_rules_on_sample_documents(spark, data_dir, sample_texts, labels):
    result = queries.judge_by_rules(spark, data_dir)
    expected = {
        doc_id: brute_force.compute_base_metrics(text)
        for doc_id, text in sample_texts.items()
    }
    assert collect_by_id(result, *BASE_METRIC_COLUMNS) == expected

    outcomes = collect_by_id(result, "base_failed", "kept")
    for doc_id, (n_words, *_, n_repeated) in expected.items():
        assert outcomes[doc_id][0] == (n_words < 50 or 2 * n_repeated > n_words)
    assert (True, True) not in outcomes.values()
    label_matches = [
        outcomes[doc_id][1] == label
        for doc_id, label in labels.items()
        if not outcomes[doc_id][0]
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches)


def test_ledger_metrics_match_brute_force_on_edge_cases(spark):
    ledger = rules.write_ledger(make_edge_case_corpus(spark))
    actual = [
        tuple(row.values())
        for row in collect_rows(ledger.select("doc_id", *BASE_METRIC_COLUMNS))
    ]
    assert len(actual) == len(EDGE_CASE_TEXTS) + 3
    for doc_id, text in EDGE_CASE_TEXTS.items():
        assert (doc_id, *brute_force.compute_base_metrics(text)) in actual


def test_policies_and_ablations_read_only_the_stored_ledger(spark, tmp_path):
    bullets = "\n".join(f"- {prose(line, 9)}" for line in range(9))
    texts = {
        1: prose(1, 50),
        2: prose(2, 49),
        3: prose(3, 60).upper(),
        4: prose(4, 10).upper(),
        5: bullets,
        6: bullets.replace("\n", "...\n"),
        7: prose(7, 60).replace(" ", "## "),
    }
    rules.write_ledger(make_corpus(spark, texts), str(tmp_path / "ledger"))
    ledger = spark.read.parquet(str(tmp_path / "ledger"))

    def get_kept_ids(policy: rules.Policy) -> set[int]:
        return set(
            collect_by_id(rules.apply_policy(ledger, policy).filter("kept"), "policy")
        )

    assert get_kept_ids(rules.BASE_POLICY) == {1, 3, 5, 6, 7}
    assert get_kept_ids(rules.STANDARD_POLICY) == {1, 5}
    assert get_kept_ids(rules.STRICT_POLICY) == {1}

    ablation = collect_by_id(
        rules.ablate_rules(ledger), "failing_documents", "saved_documents", "implied"
    )
    assert (
        ablation["too_short"]
        == ablation["shouting"]
        == ablation["bullet_list"]
        == (2, 1, 0)
    )
    assert ablation["trailing_off"] == (
        1,
        1,
        rules.rules_to_bitmask([rules.BULLET_LIST]),
    )
    assert ablation["repetitive"] == (0, 0, None)

    changes = rules.compare_policies(ledger, rules.BASE_POLICY, rules.STANDARD_POLICY)
    assert sorted(tuple(row)[:3] for row in changes.collect()) == [
        (False, False, 2),
        (True, False, 3),
        (True, True, 2),
    ]


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        rules.write_ledger(
            make_corpus(spark, {}), rules=[rules.TOO_SHORT, rules.Rule(0, "x", "true")]
        )


def test_classifier_predicts_held_out_labels(spark, data_dir, sample_texts, labels):
    predictions = collect_by_id(
        queries.score_quality(spark, data_dir), "held_out", "kept"
    )
    assert predictions.keys() == sample_texts.keys()
    for label, min_recall in ((1, 0.97), (0, 0.8)):
        held_out_ids = [
            doc_id
            for doc_id, value in labels.items()
            if value == label and predictions[doc_id][0]
        ]
        assert (
            sum(predictions[doc_id][1] == label for doc_id in held_out_ids)
            >= min_recall * len(held_out_ids)
            > 0
        )


def test_site_priors_resolve_borderline_documents_with_shrinkage_for_sparse_sites(
    spark,
):
    def make_section_rows(host: str, path: str, n_good: int, n_bad: int) -> list[tuple]:
        return [
            (None, host, path, evidence) for evidence in [6.0] * n_good + [-6.0] * n_bad
        ]

    borderline_doc_sites = [
        ("fine", "a"),
        ("spam", "a"),
        ("mixed", "a"),
        ("mixed", "b"),
        ("tiny", "a"),
    ]
    rows = [
        *make_section_rows("fine", "a", 48, 2),
        *make_section_rows("fine", "b", 45, 5),
        *make_section_rows("spam", "a", 3, 47),
        *make_section_rows("spam", "b", 5, 45),
        *make_section_rows("mixed", "a", 42, 8),
        *make_section_rows("mixed", "b", 8, 42),
        *make_section_rows("tiny", "a", 0, 1),
        *(
            (doc_id, *site, 0.0)
            for doc_id, site in enumerate([*borderline_doc_sites, ("lone", "a")])
        ),
        (6, "spam", "new", 0.0),
        (7, "spam", "a", 9.0),
    ]
    evidence_df = spark.createDataFrame(
        rows, "doc_id long, host string, path string, evidence double"
    )
    scored_df = quality_classifier.apply_site_priors(evidence_df, 0.5)
    scores = collect_by_id(scored_df.filter("doc_id IS NOT NULL"), "score")
    assert scores[0] > 0.9 and scores[1] < 0.1
    assert scores[2] > 0.7 and scores[3] < 0.3
    assert 0.25 < scores[4] < scores[5]
    assert math.isclose(scores[5], scored_df.agg(avg("text_score")).first()[0])
    assert scores[6] < 0.2 and scores[7] > 0.99


def test_classifier_handles_edge_cases(spark):
    documents = make_edge_case_corpus(spark)
    label_rows = [(5, 1), (5, 1), (6, None), (None, 0), (8, 0), (8, 1), (0, 0), (2, 7)]
    model = quality_classifier.fit_quality_model(
        documents, spark.createDataFrame(label_rows, "doc_id long, quality int")
    )
    scored_df = quality_classifier.score_quality(
        documents, model, col("source"), col("lang")
    )
    scores = [(row["doc_id"], row["score"]) for row in collect_rows(scored_df)]
    assert len(scores) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[5] > 0.5 > dict(scores)[8]


def test_url_levels_extracts_host_and_top_level_directory(spark):
    urls = [
        ("https://News.Example.org/sport/7?x=/y/",),
        ("http://a.example/7",),
        ("::",),
        (None,),
    ]
    levels = quality_classifier.url_levels(col("url"))
    actual = spark.createDataFrame(urls, "url string").select(*levels).collect()
    assert actual == [
        ("news.example.org", "sport"),
        ("a.example", ""),
        (None, None),
        (None, None),
    ]

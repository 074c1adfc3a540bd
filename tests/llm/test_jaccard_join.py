"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest

from spanloom.llm import jaccard_join, queries
from spanloom.llm.jaccard_join import (
    SimilarityConfig,
    find_similar_pairs,
    similarity_components,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    apply_random_edits,
    make_edge_case_corpus,
    prose,
    collect_rows,
)

pytestmark = pytest.mark.in_parallel


def make_near_duplicates(seed: int) -> dict[int, str]:
    """Generate near-duplicates around any threshold, edit chains, prefixes and a shared line."""
    rng = random.Random(seed)
    shared_line, base, edited = prose("line", 12), prose(0, 90), prose(1, 70)
    texts = [apply_random_edits(base, i % 7, (seed, i)) for i in range(60)]
    texts += [
        edited := apply_random_edits(edited, 1, (seed, step)) for step in range(25)
    ]
    texts += [" ".join(base.split()[:length]) for length in range(50, 90, 3)]
    texts += [f"{shared_line} {prose((seed, i), i % 12)}" for i in range(40)]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(0, 9))) for _ in range(50)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_sample_documents_match_brute_force(spark, data_dir, sample_texts):
    actual = collect_by_id(
        queries.join_similar(spark, data_dir), "n_shingles", "component_id"
    )
    assert actual == brute_force.find_connected_components(sample_texts, 3, 0.9)


CASES = {
    "three words": (make_near_duplicates(1), SimilarityConfig(3, 0.9)),
    "no token is rare": (
        make_near_duplicates(2),
        SimilarityConfig(5, 0.8, rare_groups=0),
    ),
    "tiny tiles": (
        make_near_duplicates(3),
        SimilarityConfig(2, 0.5, rare_groups=2, tile_tokens=700),
    ),
    "equal sets only": (make_near_duplicates(4), SimilarityConfig(1, 1.0)),
    "exactly at the threshold": (
        {
            1: "a b c d e f g h i j",
            2: "A b c d e f g h i",
            3: "a b c d e f g h",
            4: "É",
            5: "é",
        },
        SimilarityConfig(1, 0.9),
    ),
    "odd rows": (EDGE_CASE_TEXTS, SimilarityConfig()),
}


@pytest.mark.parametrize("case", CASES)
def test_components_match_brute_force(spark, case):
    texts, config = CASES[case]
    documents = (
        make_edge_case_corpus(spark)
        if texts is EDGE_CASE_TEXTS
        else make_corpus(spark, texts)
    )
    actual = collect_by_id(
        similarity_components(documents, config), "n_shingles", "component_id"
    )
    assert actual == brute_force.find_connected_components(
        texts, config.shingle_words, config.threshold
    )


@pytest.mark.parametrize("case", list(CASES)[:3])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, case):
    texts, config = CASES[case]
    pairs, classes = find_similar_pairs(make_corpus(spark, texts), config)
    class_ids = collect_by_id(classes, "class_id")
    links = brute_force.links(texts, config.shingle_words, config.threshold)
    expected = [
        pair for pair in links if all(class_ids[doc_id] == doc_id for doc_id in pair)
    ]
    assert sorted(tuple(row.values()) for row in collect_rows(pairs)) == sorted(
        expected
    )
    shingle_sets = {
        doc_id: brute_force.shingles(texts[doc_id], config.shingle_words)
        for doc_id in texts
    }
    assert all(
        shingle_sets[doc_id] == shingle_sets[class_id]
        for doc_id, class_id in class_ids.items()
    )
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    link_counts = collect_by_id(jaccard_join.count_links(pairs, classes), "n_links")
    assert link_counts == {doc_id: degrees[doc_id] for doc_id in texts}


def test_large_near_duplicate_cluster_with_shared_line_yields_few_candidates(spark):
    shared_line = prose("line", 12)
    base = prose("base", 150)
    texts = {
        i: f"{shared_line} {apply_random_edits(base, i % 3, i)}" for i in range(600)
    }
    texts |= {i: f"{shared_line} {prose(i, 60)}" for i in range(600, 1200)}
    _, shingle_sets = jaccard_join._build_classes_and_groups(
        make_corpus(spark, texts), SimilarityConfig()
    )
    assert (
        jaccard_join._find_candidate_groups(shingle_sets, SimilarityConfig()).count()
        < 100
    )

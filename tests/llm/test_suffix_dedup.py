"""Tests for exact substring deduplication, checked against a brute-force sliding window."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanloom.llm import queries
from spanloom.llm.common.ragged import Ragged
from spanloom.llm.suffix_dedup import find_repeats, remove_repeats
from spanloom.llm.suffix_sort import split_runs_by_anchor, radix_sort
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    prose,
)
from tests.support.plans import get_final_plan

pytestmark = pytest.mark.in_parallel

RESULT_COLUMNS = ("n_bytes", "spans", "kept")


@settings(deadline=None, database=None)
@given(st.text("ab\0", min_size=20, max_size=90), st.integers(2, 20))
def test_radix_sort_is_stable_and_groups_equal_windows(text, depth):
    data = text.encode()
    suffixes = np.arange(len(data) - depth + 1)
    expected = sorted(suffixes.tolist(), key=lambda start: data[start : start + depth])
    is_group_start = suffixes == 0
    radix_sort(np.frombuffer(data, np.uint8), suffixes, is_group_start, depth)
    windows = [data[start : start + depth] for start in expected]
    assert suffixes.tolist() == expected
    assert is_group_start.tolist() == [
        previous != current for previous, current in zip([None, *windows], windows)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("ab", max_size=60), min_size=1, max_size=3), st.integers(2, 30))
def test_duplicate_windows_are_never_in_singleton_buckets(texts, window):
    batches = split_runs_by_anchor(Ragged.from_arrow(pa.array(texts)), window)
    runs = [run for batch in batches for run in zip(*batch)]
    window_anchors = [
        (texts[doc_idx][offset : offset + window], anchor)
        for anchor, doc_idx, start, count in runs
        for offset in range(start, start + count)
    ]
    assert len(window_anchors) == sum(max(0, len(text) - window + 1) for text in texts)
    assert len(set(window_anchors)) == len(dict(window_anchors))
    anchors = [run[0] for run in runs]
    assert all(
        anchors.count(entry[1]) > 1
        for entry in window_anchors
        if window_anchors.count(entry) > 1
    )


def test_matches_brute_force_on_sample_documents(spark, data_dir, sample_texts):
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (
            n_bytes,
            spans,
            kept_bytes,
        ) in brute_force.remove_repeated_passages(sample_texts, 100).items()
    }
    result = queries.cut_repeats(spark, data_dir)
    assert collect_by_id(result, *result.columns[1:]) == expected


@pytest.mark.parametrize(
    "window, bucket_limit", [(2, 50), (9, 1), (13, 5), (30, 3), (100, 2)]
)
def test_handles_periodic_texts_and_skewed_buckets(spark, window, bucket_limit):
    rng = random.Random(window)
    parts = ["ab" * 70, "é" * 60, prose(1, 25), prose(2, 16), "a", "b", "abb"]
    texts = {doc_id: "".join(rng.choices(parts, k=doc_id % 9)) for doc_id in range(60)}
    result = find_repeats(
        make_corpus(spark, texts).repartition(3), window, bucket_limit
    )
    assert collect_by_id(
        result, *RESULT_COLUMNS
    ) == brute_force.remove_repeated_passages(texts, window)


def test_matches_brute_force_on_edge_cases(spark):
    assert collect_by_id(
        find_repeats(make_edge_case_corpus(spark)), *RESULT_COLUMNS
    ) == brute_force.remove_repeated_passages(EDGE_CASE_TEXTS, 100)


def test_remove_repeats_keeps_valid_utf8_and_drops_emptied_documents(
    spark, as_if_large
):
    passage = prose("passage", 30)
    # The two accented letters share their first UTF-8 byte, so the duplicate span ends mid-character.
    texts = {
        1: f"{passage}é one",
        2: f"two:{passage}è two",
        3: f" {passage}",
        4: None,
        5: "",
    }
    result = remove_repeats(make_corpus(spark, texts))
    assert "ReusedExchange" in get_final_plan(result)
    assert collect_by_id(result, "text", "n_chars") == {
        1: (texts[1], len(texts[1])),
        2: ("two: two", 8),
        4: (None, None),
        5: ("", 0),
    }

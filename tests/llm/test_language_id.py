"""Tests for language identification: codewords, decoding and accuracy on held-out texts."""

import random
import zlib

import numpy as np
import pytest

from spanloom.llm import queries
from spanloom.llm.language_id import (
    build_codewords,
    decode,
    fit_language_model,
    identify_languages,
)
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


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    predictions = collect_by_id(
        queries.predict_languages(spark, data_dir), "held_out", "lang_pred", "score"
    )
    is_correct = []
    for row in read_rows(data_dir, "documents"):
        held_out, language, score = predictions.pop(row["doc_id"])
        assert (
            held_out == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
            and 0 <= score <= 1
        )
        is_correct += [language == row["lang"]] * held_out
    assert not predictions and np.mean(is_correct) >= 0.98


@pytest.mark.parametrize(
    "n_languages, correctable", [(4, 1), (5, 3), (12, 3), (100, 4)]
)
def test_decode_corrects_bit_errors(n_languages, correctable):
    codewords = build_codewords(n_languages)
    rng = np.random.default_rng(0)
    flips = np.where(np.arange(codewords.shape[1]) < correctable, -2.0, 2.0)
    margins = codewords * rng.permuted(np.tile(flips, (n_languages, 1)), axis=1)
    scores, bit_errors = decode(margins, codewords, np.ones(codewords.shape))
    assert scores.argmax(axis=1).tolist() == list(range(n_languages))
    assert set(bit_errors.diagonal()) == {correctable}


def test_decode_downweights_unreliable_bits_per_language():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -1.5]])
    assert decode(margins, codewords, np.ones((2, 2)))[0].argmax() == 1
    assert decode(margins, codewords, np.array([[1, 0.3], [1, 1]]))[0].argmax() == 0


def test_identifies_many_languages_and_flags_mixed_text_as_ambiguous(spark):
    letters = "abcdefghijklmnopqrstuvwxyzäéñßжщюλω"
    alphabets = ["".join(random.Random(seed).sample(letters, 9)) for seed in range(9)]
    texts = {doc_id: prose(doc_id, 40, alphabets[doc_id % 9]) for doc_id in range(360)}
    train_df = make_corpus(
        spark, texts, lang={doc_id: f"l{doc_id % 9}" for doc_id in range(270)}
    )
    model = fit_language_model(train_df, examples_per_language=25)

    texts[-1] = f"{prose(1, 20, alphabets[0])} {prose(2, 20, alphabets[1])}"
    texts[-2] = "語"
    predictions = collect_by_id(
        identify_languages(make_corpus(spark, texts), model), "lang_pred", "ambiguous"
    )
    assert all(
        predictions[doc_id] == (f"l{doc_id % 9}", False) for doc_id in range(270, 360)
    )
    assert predictions[-1] in (("l0", True), ("l1", True)) and predictions[-2][1]


def test_handles_edge_case_rows(spark):
    documents = make_edge_case_corpus(spark)
    model = fit_language_model(documents)
    assert model.languages == ["aa", "bb"]
    predictions = collect_rows(identify_languages(documents, model))
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 3
    undetermined = {
        row["doc_id"]: row["score"] for row in predictions if row["lang_pred"] == "und"
    }
    assert undetermined == {-1: 0, 0: 0, 1: 0, 3: 0}


@pytest.mark.parametrize("labels, expected", [({}, ("und", 0)), ({1: "xx"}, ("xx", 1))])
def test_handles_fewer_than_two_languages(spark, labels, expected):
    documents = make_corpus(spark, {1: "one text", 2: "another"}, lang=labels)
    predictions_df = identify_languages(documents, fit_language_model(documents))
    assert collect_by_id(predictions_df, "lang_pred", "score") == {
        1: expected,
        2: expected,
    }

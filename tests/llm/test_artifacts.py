"""Tests for persisting models, lexicons and indexes for reuse across sessions."""

import json

import numpy as np
import pytest

from spanloom.llm import language_id, quality_classifier
from spanloom.llm.ann import graph
from spanloom.llm.ann.search import search
from spanloom.llm.bpe import codec
from spanloom.llm.bpe.vocabulary import read_tokenizer
from spanloom.llm.common.linear import N_WEIGHTS
from spanloom.sources.scratch import scratch_scope
from tests.llm.corpora import collect_by_id, make_corpus

pytestmark = pytest.mark.in_parallel


@pytest.mark.parametrize("languages", [[], ["aa", "bé", "cc"]])
def test_language_model_round_trips(spark, tmp_path, languages):
    codewords = language_id.build_codewords(len(languages))
    rng = np.random.default_rng(0)
    weights = rng.random((codewords.shape[1], N_WEIGHTS), np.float32)
    model = language_id.LanguageModel(
        languages, codewords, rng.random(codewords.shape), weights
    )
    path = str(tmp_path / "model")
    language_id.write_language_model(spark, model, path)
    np.testing.assert_equal(
        vars(language_id.read_language_model(spark, path)), vars(model)
    )


def test_quality_model_rejects_overwrite_and_read_as_wrong_type(spark, tmp_path):
    model = quality_classifier.QualityModel(
        np.ones((1, N_WEIGHTS), np.float32), 0.5, 0.9
    )
    path = str(tmp_path / "model")
    quality_classifier.write_quality_model(spark, model, path)
    np.testing.assert_equal(
        vars(quality_classifier.read_quality_model(spark, path)), vars(model)
    )
    with pytest.raises(FileExistsError):
        quality_classifier.write_quality_model(spark, model, path)
    with pytest.raises(ValueError, match="holds no language model"):
        language_id.read_language_model(spark, path)


def test_lexicon_is_reusable_across_corpora_but_rejects_tokenizer_mismatch(
    spark, tokenizer, tmp_path
):
    path = str(tmp_path / "lexicon")
    text = "unheard words, again"
    codec.write_lexicon(
        spark, codec.compile_lexicon(make_corpus(spark, {1: " words again" * 2})), path
    )
    encoded_df = codec.encode(
        make_corpus(spark, {2: text}), codec.read_lexicon(spark, path)
    )
    assert collect_by_id(encoded_df, "ids") == {
        2: tokenizer.encode(text, add_special_tokens=False).ids
    }

    modified_tokenizer = json.loads(read_tokenizer())
    modified_tokenizer["model"]["merges"].pop()
    (tmp_path / "other.json").write_text(json.dumps(modified_tokenizer))
    with pytest.raises(ValueError, match="another tokenizer"):
        codec.read_lexicon(spark, path, str(tmp_path / "other.json"))


def test_saved_index_is_usable_after_scratch_cleanup(spark, tmp_path):
    embeddings = spark.range(0, 3, 1, 1).selectExpr(
        "id AS vec_id", "array(id, 1.0) AS embedding"
    )
    with scratch_scope(spark):
        graph.write_index(graph.build_index(embeddings, max_passes=1), str(tmp_path))
    result_df = search(
        graph.read_index(spark, str(tmp_path)), embeddings, k=1, exclude_self=True
    )
    assert collect_by_id(result_df, "vec_id", "score") == {
        0: (1, 1.0),
        1: (2, 3.0),
        2: (1, 3.0),
    }

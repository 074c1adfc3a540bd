"""Language identification with error-correcting output codes.

Each language gets a codeword, and one binary n-gram classifier is trained per bit (Dietterich and
Bakiri, 1995). A text is assigned the codeword with the lowest loss, with each bit weighted by its
classifier's accuracy on that language (Escalera, Pujol and Radeva, 2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, count_if, from_json, lit

from spanloom.llm.common.artifacts import read_arrays, write_arrays
from spanloom.llm.common.documents import long_id, valid_text
from spanloom.llm.common.hashing import sliding_uint64, leading_bytes
from spanloom.llm.common.linear import (
    Features,
    feature_ids,
    fit_classifiers,
    predict_log_odds,
    sample_examples,
    downsample_by_label,
)
from spanloom.llm.common.ragged import Ragged
from spanloom.llm.common.tasks import map_tasks, rebatch_by_size
from spanloom.operators.in_task import Batches, Columns

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_NGRAM_BYTES = (2, 3, 5)
_CHUNK_BYTES = 2**16
# Added to the text length when normalizing counts, to avoid overconfidence on very short texts.
_LENGTH_PRIOR = 10
_LEARNING_RATE = 4.0
_EXHAUSTIVE_CODE_LIMIT = 5
_RANDOM_CODE_TRIALS = 200
# Bytes that can be part of a lowercase letter. All others are treated as word separators.
_IS_LETTER_BYTE = np.array([byte >= 0x80 or chr(byte).islower() for byte in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``code`` (values -1 and 1) and ``reliability`` have one row per language and one column per bit.
    """

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray


def fit_language_model(
    documents: DataFrame, examples_per_language: int = 2000
) -> LanguageModel:
    """Train a model on at most ``examples_per_language`` distinct full texts per ``lang``.

    Rows with a null ``lang`` or no letters in ``text`` are ignored. ``doc_id`` is used only for
    sampling. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled = documents.filter(col("lang").isNotNull()).select(
        "doc_id", col("lang").cast("string").alias("label"), valid_text()
    )
    sample = sample_examples(
        downsample_by_label(labelled, examples_per_language), examples_per_language
    )
    examples = sample.filter(col("text").rlike(r"\p{L}"))
    languages = sorted(
        row.label for row in examples.select("label").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    code = build_codewords(len(languages))
    label_index = array_position(lit(languages).cast("array<string>"), col("label")) - 1
    bits = from_json(lit(str((code > 0).astype(int).tolist())), "array<array<int>>")
    examples = examples.select(
        "text", label_index.alias("language"), bits[label_index].alias("targets")
    )
    weights = fit_classifiers(
        examples, _extract_ngram_features, code.shape[1], _LEARNING_RATE
    )
    return LanguageModel(
        languages, code, _estimate_reliability(examples, code, weights), weights
    )


def write_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model to a new file at ``path`` for reuse on other corpora."""
    write_arrays(spark, path, "language model", **vars(model))


def read_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by :func:`write_language_model`."""
    arrays = read_arrays(spark, path, "language model")
    return LanguageModel(arrays.pop("languages").tolist(), **arrays)


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous`` for each row.

    Each text is classified only as a whole. A prediction is ambiguous if it beats the runner-up by
    less than ``min_score_gap``, or if it has more bit errors than the code can correct.

    A text that is null or has no letters gets ``und`` with score 0 and is marked ambiguous, as is
    every text if the model has no languages. Ties go to the language that sorts first. Duplicate
    rows and rows without an id are processed normally, and extra columns are ignored.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    languages = model.languages
    code = model.code
    reliability = model.reliability

    def predict(batches: Batches) -> Iterator[Columns]:
        labels = np.array([*languages, None, None], dtype=object)
        max_bit_errors = (_min_hamming_distance(code) - 1) // 2
        for chunk in rebatch_by_size(batches):
            margins = predict_log_odds(
                broadcast_weights.value, _extract_ngram_features, chunk["text"]
            )
            # Pad with two columns so top-2 selection works even with fewer than two languages.
            scores, bit_errors = (
                np.pad(values, ((0, 0), (0, 2)))
                for values in decode(margins, code, reliability)
            )
            rows = np.arange(len(chunk))
            best, runner_up = np.argsort(-scores, axis=1, kind="stable")[:, :2].T
            has_letter = pc.match_substring_regex(chunk["text"], r"\pL")
            has_prediction = has_letter.to_numpy(zero_copy_only=False) & bool(languages)
            is_close = scores[rows, best] - scores[rows, runner_up] < min_score_gap
            yield {
                "doc_id": chunk["doc_id"],
                "lang_pred": np.where(has_prediction, labels[best], UNDETERMINED),
                "score": np.where(has_prediction, scores[rows, best], 0.0),
                "runner_up": np.where(has_prediction, labels[runner_up], None),
                "ambiguous": ~has_prediction
                | is_close
                | (bit_errors[rows, best] > max_bit_errors),
            }

    return map_tasks(
        documents.select(long_id(), valid_text()),
        predict,
        "doc_id long, lang_pred string, score double, runner_up string, ambiguous boolean",
    )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or pick the best of many random dense codes."""
    if n_languages < 2:
        return np.ones((n_languages, 1), np.int64)
    if n_languages <= _EXHAUSTIVE_CODE_LIMIT:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    n_bits = math.ceil(6 * math.log2(n_languages))
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2 - 1, n_bits)
    rng = np.random.default_rng(0)
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return max(candidates, key=_min_hamming_distance)


def decode(
    margins: np.ndarray, code: np.ndarray, reliability: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized likelihood and bit error count for each text and codeword.

    Two codewords differ in about half of their bits, all predicted from the same n-grams. Those
    bits are therefore weighted so that together they count as one classifier's evidence.
    """
    bit_weights = 2 * reliability / reliability.sum(axis=1, keepdims=True)
    loss = sum(
        np.logaddexp(0, -bit * margins) @ (bit_weights * (code == bit)).T
        for bit in (-1, 1)
    )
    likelihood = np.exp(loss.min(axis=1, keepdims=True, initial=np.inf) - loss)
    bit_errors = (code.shape[1] - np.where(margins > 0, 1, -1) @ code.T) // 2
    return likelihood / likelihood.sum(axis=1, keepdims=True), bit_errors


def _min_hamming_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (
        code.shape[1] - code.astype(np.float32) @ code.T.astype(np.float32)
    ) / 2
    np.fill_diagonal(distances, code.shape[1])
    return int(distances.min(initial=code.shape[1]))


def _estimate_reliability(
    examples: DataFrame, code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each classifier's smoothed accuracy on each language's examples."""
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def evaluate(batches: Batches) -> Iterator[Columns]:
        cell_ids = np.arange(code.size).reshape(code.shape)
        for chunk in rebatch_by_size(batches):
            language = chunk["language"].to_numpy()
            margins = predict_log_odds(
                broadcast_weights.value, _extract_ngram_features, chunk["text"]
            )
            yield {
                "cell": cell_ids[language].ravel(),
                "hit": (margins * code[language] > 0).ravel(),
            }

    accuracies = (
        map_tasks(
            examples.select("language", "text"), evaluate, "cell long, hit boolean"
        )
        .groupBy("cell")
        .agg(((count_if("hit") + 1) / (count("*") + 2)).alias("share"))
        .toArrow()
    )
    return accuracies.sort_by("cell")["share"].to_numpy().reshape(code.shape)


def _extract_ngram_features(texts: pa.Array) -> Iterator[Features]:
    """Yield byte n-gram features of each text's lowercased words, with one space around each."""
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    padded = Ragged.from_arrow(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    is_letter = _IS_LETTER_BYTE.take(padded.values)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[padded.offsets[:-1]] = True
    data = np.where(is_letter, padded.values, np.uint8(0x20))[keep_mask]
    offsets = padded.offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), padded.offsets
    )
    scale = 1 / (len(_NGRAM_BYTES) * (np.diff(offsets) + _LENGTH_PRIOR))

    for start in range(0, len(data), _CHUNK_BYTES):
        chunk = data[start : start + _CHUNK_BYTES + max(_NGRAM_BYTES)]
        row_indices = Ragged(chunk, np.clip(offsets - start, 0, len(chunk))).owners
        windows = sliding_uint64(chunk)
        for size in _NGRAM_BYTES:
            end_row_indices = row_indices[size - 1 :][:_CHUNK_BYTES]
            is_same_row = row_indices[: len(end_row_indices)] == end_row_indices
            ngrams = leading_bytes(windows[: len(is_same_row)][is_same_row], size)
            yield Features(
                end_row_indices[is_same_row], feature_ids(ngrams, size), scale
            )

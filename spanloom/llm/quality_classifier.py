"""Score document quality with hierarchical empirical Bayes.

A classifier produces a likelihood ratio for each document. The document's prior is the rate of
high-quality documents under its path, shrunk toward the host rate, which is in turn shrunk toward
the corpus rate. Each level's shrinkage strength is estimated from its between-group variance over
all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    try_divide,
    try_parse_url,
    var_pop,
    zeroifnull,
)

from spanloom.llm.common.artifacts import read_arrays, write_arrays
from spanloom.llm.common.documents import long_id, null_safe_key, text_bytes
from spanloom.llm.common.hashing import hash_sequences
from spanloom.llm.common.linear import (
    Features,
    feature_ids,
    fit_classifiers,
    predict_log_odds,
    sample_examples,
    downsample_by_label,
)
from spanloom.llm.common.ragged import Ragged
from spanloom.llm.common.staging import stage
from spanloom.llm.common.tasks import map_tasks, rebatch_by_size
from spanloom.llm.common.words import factorize_words
from spanloom.llm.measurements import measure
from spanloom.operators.in_task import Batches, Columns
from spanloom.operators.skew import broadcast_if_small, skew_aware_join

_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_lines", "n_words"),
    ("dup_line_bytes", "n_bytes"),
    ("n_upper", "n_letters"),
    ("n_digits", "word_chars"),
    ("n_letters", "word_chars"),
)
# Bin each ratio at two resolutions: coarse bins generalize, fine bins refine the decision boundary.
_BINS_PER_DOUBLING = (0.5, 3.0)
_LEARNING_RATE = 1.0
# Prior strength bounds as document pseudo-counts, for a level explaining all or none of the variance.
_WEAKEST, _STRONGEST = 1.0, 1e9
_PRIOR_EPSILON = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Classifier weights and the positive rates in the training sample and the full label set."""

    weights: np.ndarray
    example_rate: float
    label_rate: float


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, examples_per_class: int = 4000
) -> QualityModel:
    """Train on up to ``examples_per_class`` full texts for each ``quality`` label, 0 and 1.

    Nulls and other label values are ignored. If a document has conflicting labels, the lower one is
    used. With no labels, the model gives no evidence and has a base rate of 0.5.
    """
    valid_labels = stage(
        labels.filter(col("quality").isin(0, 1))
        .groupBy(long_id())
        .agg(F.min("quality").cast("int").alias("label"))
    )
    sampled = broadcast_if_small(downsample_by_label(valid_labels, examples_per_class))
    labelled = skew_aware_join(
        documents.select(long_id(), text_bytes()), sampled, ["doc_id"]
    )
    examples = sample_examples(labelled, examples_per_class)
    weights = fit_classifiers(
        examples.withColumn("targets", array("label")),
        _extract_features,
        1,
        _LEARNING_RATE,
    )
    rate = (count_if(col("label") == 1) + 1) / (count("*") + 2)
    return QualityModel(
        weights, examples.agg(rate).first()[0], valid_labels.agg(rate).first()[0]
    )


def write_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Save a model to a new file at ``path``. Site priors are computed per corpus when scoring."""
    write_arrays(spark, path, "quality model", **vars(model))


def read_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model saved by :func:`write_quality_model`."""
    arrays = read_arrays(spark, path, "quality model")
    weights = arrays.pop("weights")
    return QualityModel(weights, **{name: float(rate) for name, rate in arrays.items()})


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's probability of being high quality (``score``) and a ``kept`` flag.

    ``host`` and ``path`` are expressions over ``documents``; :func:`url_levels` derives them from
    a URL. The result also includes ``text_score`` (based on the text alone), ``host_prior`` and
    ``path_prior``.

    Null texts are treated as empty, and a null host or path forms its own group. Duplicate rows and
    rows with null ids are counted and scored like any other row. The threshold is inclusive.
    """
    weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    train_log_odds = math.log(model.example_rate / (1 - model.example_rate))

    def compute_evidence(batches: Batches) -> Iterator[Columns]:
        for chunk in rebatch_by_size(batches):
            evidence = (
                predict_log_odds(weights.value, _extract_features, chunk["text"])[:, 0]
                - train_log_odds
            )
            yield {
                "evidence": evidence,
                **{key: chunk[key] for key in ("doc_id", "host", "path")},
            }

    inputs = documents.select(
        long_id(),
        null_safe_key(host).alias("host"),
        null_safe_key(path).alias("path"),
        text_bytes(),
    )
    with_evidence = map_tasks(
        inputs,
        compute_evidence,
        "doc_id long, host string, path string, evidence double",
    )
    scored = apply_site_priors(stage(with_evidence), model.label_rate)
    return scored.withColumn("kept", col("score") >= threshold)


def apply_site_priors(documents: DataFrame, base_rate: float) -> DataFrame:
    """Combine each row's ``evidence`` (log likelihood ratio) with its ``host`` and ``path`` priors.

    Priors are leave-one-out to avoid double counting: a document is excluded from its own priors,
    and its path is excluded from its host prior. A host's only document therefore gets the corpus
    prior.
    """
    rows = documents.withColumn(
        "text_score", _bayes_update(lit(base_rate), col("evidence"))
    )
    corpus_rate, variance = rows.agg(
        coalesce(avg("text_score"), lit(base_rate)), zeroifnull(var_pop("text_score"))
    ).first()

    paths = stage(
        rows.groupBy("host", "path").agg(
            count("*").alias("n"), F.sum("text_score").alias("good")
        )
    )
    hosts = paths.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")
    )
    host_strength = _estimate_prior_strength(hosts, lit(corpus_rate), variance)

    host_prior = _smoothed_rate(
        col("host_good") - col("good"),
        col("host_n") - col("n"),
        lit(corpus_rate),
        host_strength,
    )
    host_totals = hosts.selectExpr("host", "n AS host_n", "good AS host_good")
    paths = skew_aware_join(paths, host_totals, ["host"]).select(
        *paths.columns, host_prior.alias("host_prior")
    )
    path_strength = _estimate_prior_strength(paths, col("host_prior"), variance)

    path_prior = _smoothed_rate(
        col("good") - col("text_score"), col("n") - 1, col("host_prior"), path_strength
    )
    return skew_aware_join(rows, broadcast_if_small(paths), ["host", "path"]).select(
        "doc_id",
        _bayes_update(path_prior, col("evidence")).alias("score"),
        "text_score",
        "host_prior",
        path_prior.alias("path_prior"),
    )


def url_levels(url: Column) -> tuple[Column, Column]:
    """Extract a URL's lowercase host and top-level directory, or nulls if it is malformed."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return lower(host), regexp_extract(path, "^/([^/]*)/", 1)


def _estimate_prior_strength(
    groups: DataFrame, parent_rate: Column, variance: float
) -> float:
    """Estimate the strength of a level's beta prior by the method of moments.

    Given intraclass correlation ``rho``, the expected value of ``n * (mean - parent) ** 2`` is
    ``variance * (1 + (n - 1) * rho)``, and the strength is ``1 / rho - 1``.
    """
    n = col("n")
    sum_squares = n * (col("good") / n - parent_rate) ** 2
    rho = groups.agg(
        try_divide(F.sum(sum_squares - variance), F.sum(n - 1) * variance)
    ).first()[0]
    return (
        min(max(1 / rho - 1, _WEAKEST), _STRONGEST) if rho and rho > 0 else _STRONGEST
    )


def _smoothed_rate(
    positives: Column, n: Column, parent_rate: Column, strength: float
) -> Column:
    return (positives + strength * parent_rate) / (n + strength)


def _bayes_update(prior: Column, evidence: Column) -> Column:
    """Apply Bayes' rule, clipping the prior so that strong evidence can always override it."""
    prior = least(greatest(prior, lit(_PRIOR_EPSILON)), lit(1 - _PRIOR_EPSILON))
    return prior / (prior + (1 - prior) * exp(-evidence))


def _extract_features(texts: pa.Array) -> Iterator[Features]:
    """Yield relative word frequencies, then binned text length and ratio features."""
    words, vocabulary = factorize_words(Ragged.from_arrow(texts))
    word_ids = feature_ids(hash_sequences(vocabulary), 0)
    yield Features(
        words.owners, word_ids[words.values], 1 / np.maximum(words.lengths, 1)
    )

    counts = measure(texts)
    ratios = [
        100 * counts[num] / np.maximum(counts[denom], 1) for num, denom in _RATIOS
    ]
    bins = [
        (np.log2(1 + metric) * resolution).astype(np.uint64)
        for metric in (counts["n_words"], *ratios)
        for resolution in _BINS_PER_DOUBLING
    ]
    ids = np.array(
        [feature_ids(values, namespace) for namespace, values in enumerate(bins, 1)]
    )
    row_indices = np.repeat(np.arange(len(texts)), len(bins))
    yield Features(row_indices, ids.T.ravel(), np.full(len(texts), len(bins) ** -0.5))

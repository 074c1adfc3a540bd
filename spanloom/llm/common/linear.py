"""Train and apply multiple binary logistic regression classifiers on hashed text features.

The labelled examples are hash-partitioned into shards. Each task fits its shard with AdaGrad, and
Spark averages the weights (Zinkevich et al., "Parallelized Stochastic Gradient Descent", 2010).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, row_number, xxhash64

from spanloom.llm.common.hashing import mix64
from spanloom.llm.common.ragged import Ragged, run_offsets
from spanloom.llm.common.staging import stage
from spanloom.llm.common.tasks import rebatch_by_size
from spanloom.operators.skew import broadcast_if_small, skew_aware_join

FEATURE_BITS = 18
# One weight per hashed feature, followed by the intercept.
N_WEIGHTS = 2**FEATURE_BITS + 1

_SHARD_EXAMPLES = 1000
_EPOCHS = 4


@dataclass(frozen=True)
class Features:
    """Sparse feature occurrences, sorted by text index: text ``owners[i]`` has feature ``ids[i]``.

    Occurrence ``i`` adds ``scale[owners[i]]`` to that feature's value in that text.
    """

    owners: np.ndarray
    ids: np.ndarray
    scale: np.ndarray


Featurizer = Callable[[pa.Array], Iterator[Features]]


def feature_ids(values: np.ndarray, namespace: int) -> np.ndarray:
    """Hash unsigned 64-bit values to feature ids, salted by ``namespace``."""
    hashes = mix64(values + np.uint64(namespace << 56))
    return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def predict_log_odds(
    weights: np.ndarray, featurize: Featurizer, texts: pa.Array
) -> np.ndarray:
    """Return a log-odds matrix with one row per text and one column per classifier."""
    log_odds = np.tile(weights[:, -1].astype(np.float64), (len(texts), 1))
    for features in featurize(texts):
        starts = run_offsets(features.owners)[:-1]
        text_indices = features.owners[starts]
        for classifier_idx, coefficients in enumerate(weights):
            sums = np.add.reduceat(
                coefficients.take(features.ids), starts, dtype=np.float64
            )
            log_odds[text_indices, classifier_idx] += (
                sums * features.scale[text_indices]
            )
    return log_odds


def downsample_by_label(labelled_df: DataFrame, per_label: int) -> DataFrame:
    """Sample about ``2 * per_label`` rows per ``label`` by ``doc_id`` hash, without a shuffle."""
    rates_df = labelled_df.groupBy("label").agg(
        (2.0 * per_label / count("*")).alias("rate")
    )
    uniform_hash = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    return skew_aware_join(labelled_df, broadcast_if_small(rates_df), ["label"]).filter(
        uniform_hash < col("rate")
    )


def sample_examples(downsampled_df: DataFrame, per_label: int) -> DataFrame:
    """Stage a deterministic sample of at most ``per_label`` distinct texts per ``label``."""
    row_num = row_number().over(
        Window.partitionBy("label").orderBy(xxhash64("text"), "text")
    )
    return stage(
        downsampled_df.select("label", "text")
        .distinct()
        .withColumn("place", row_num)
        .filter(col("place") <= per_label)
        .drop("place")
    )


def fit_classifiers(
    examples_df: DataFrame,
    featurize: Featurizer,
    n_classifiers: int,
    learning_rate: float,
) -> np.ndarray:
    """Train on ``text`` and binary ``targets``, and return one row of weights per classifier."""
    weights = np.zeros((n_classifiers, N_WEIGHTS), np.float32)
    n_shards = math.ceil(examples_df.count() / _SHARD_EXAMPLES)
    if not n_shards or not n_classifiers:
        return weights

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard_weights = _fit_sgd(
            shard.sort_by("order"), featurize, learning_rate
        ).T.ravel()
        nonzero_indices = np.flatnonzero(shard_weights)
        return pa.table(
            {"cell": nonzero_indices, "weight": shard_weights[nonzero_indices]}
        )

    avg_weights = (
        examples_df.select(
            "text", "targets", xxhash64("text", "targets").alias("order")
        )
        .withColumn("shard", pmod("order", lit(n_shards)))
        .repartition(4 * n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "cell long, weight float")
        .groupBy("cell")
        .agg((F.sum("weight") / n_shards).alias("weight"))
        .toArrow()
    )
    weights.ravel()[avg_weights["cell"].to_numpy()] = avg_weights["weight"].to_numpy()
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _fit_sgd(
    shard: pa.Table, featurize: Featurizer, learning_rate: float
) -> np.ndarray:
    targets = np.array(shard["targets"].to_pylist(), np.float32)
    vectors = [
        vector
        for chunk in rebatch_by_size(shard.to_batches())
        for vector in _sparse_vectors(chunk["text"], featurize)
    ]
    weights = np.zeros((N_WEIGHTS, targets.shape[1]), np.float32)
    sq_grad_sums = np.full_like(weights, 1e-8)
    sq_grad_sums[-1] = learning_rate**2 * 100
    for _ in range(_EPOCHS):
        for (ids, values), target in zip(vectors, targets):
            active_weights = weights.take(ids, axis=0)
            gradient = np.outer(values, _sigmoid(values @ active_weights) - target)
            sq_grad_sums[ids] = updated_sums = (
                sq_grad_sums.take(ids, axis=0) + gradient**2
            )
            weights[ids] = active_weights - learning_rate * gradient / np.sqrt(
                updated_sums
            )
    return weights


def _sparse_vectors(
    texts: pa.Array, featurize: Featurizer
) -> Iterator[tuple[np.ndarray, ...]]:
    """Return each text's distinct feature ids and their values, including the intercept."""
    bounds = np.arange(len(texts) + 1) * N_WEIGHTS
    flat_indices = [bounds[1:] - 1]
    values = [np.ones(len(texts))]
    for features in featurize(texts):
        distinct, counts = np.unique(
            features.owners * N_WEIGHTS + features.ids, return_counts=True
        )
        flat_indices.append(distinct)
        values.append(counts * features.scale[distinct // N_WEIGHTS])
    distinct, inverse = np.unique(np.concatenate(flat_indices), return_inverse=True)
    totals = np.bincount(inverse, np.concatenate(values)).astype(np.float32)
    offsets = np.searchsorted(distinct, bounds)
    ids = (distinct % N_WEIGHTS).astype(np.int32)
    return zip(Ragged(ids, offsets).split(), Ragged(totals, offsets).split())

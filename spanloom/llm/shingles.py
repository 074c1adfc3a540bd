"""NumPy routines for building and intersecting sets of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from spanloom.llm.common.hashing import hash_sequences, mix64
from spanloom.llm.common.ragged import Ragged, concat_ranges, is_run_start
from spanloom.llm.common.words import factorize_words

_CHUNK_COLUMNS = 2048


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes after ASCII lowercasing.

    A text with fewer than ``n_words`` words produces a single shingle containing all of them. A
    text with no words produces none.
    """
    raw = Ragged.from_arrow(texts)
    is_upper = (raw.values >= ord("A")) & (raw.values <= ord("Z"))
    words, vocabulary = factorize_words(
        Ragged(raw.values | is_upper * np.uint8(0x20), raw.offsets)
    )

    # Zero-pad each text so that short texts still fill a shingle.
    starts = words.offsets[:-1] + np.arange(len(words)) * n_words
    padded = np.zeros(len(words.values) + (len(words) + 1) * n_words, np.uint64)
    padded[concat_ranges(starts, words.lengths)] = hash_sequences(vocabulary)[
        words.values
    ]
    hashes = np.zeros(len(padded) - n_words, np.uint64)
    for offset in range(n_words):
        hashes = mix64(hashes + padded[offset:][: len(hashes)])

    counts = np.maximum(words.lengths - n_words + 1, np.minimum(words.lengths, 1))
    sorted_shingles = (
        np.sort(hashes[start : start + count].view(np.int64))
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_shingles]


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the pairwise intersection sizes of the left sets (rows) and right sets (columns)."""
    distinct = [
        (tokens := np.sort(side.values))[is_run_start(tokens)] for side in (left, right)
    ]
    common = np.intersect1d(*distinct, assume_unique=True)
    result = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _CHUNK_COLUMNS):
        columns = common[start : start + _CHUNK_COLUMNS]
        result += (
            _incidence_matrix(left, columns) @ _incidence_matrix(right, columns).T
        ).astype(np.int64)
    return result


def _incidence_matrix(sets: Ragged, columns: np.ndarray) -> np.ndarray:
    """Build a 0/1 matrix marking which of the sorted tokens in ``columns`` each set contains."""
    indices = np.flatnonzero((sets.values >= columns[0]) & (sets.values <= columns[-1]))
    col_indices = np.searchsorted(columns, sets.values[indices])
    is_match = columns[col_indices] == sets.values[indices]
    matrix = np.zeros((len(sets), len(columns)), np.float32)
    matrix[
        np.searchsorted(sets.offsets, indices[is_match], "right") - 1,
        col_indices[is_match],
    ] = 1
    return matrix

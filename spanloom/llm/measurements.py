"""Exact text statistics for quality rules and classifiers."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from spanloom.llm.common.ragged import Ragged
from spanloom.llm.common.words import is_space, factorize_words
from spanloom.operators.in_task import codes

MEASUREMENTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters that mark up or decorate, such as # and |",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur more than once",
    "n_lines": "lines with a word",
    "n_bytes": "bytes in UTF-8",
    "dup_line_bytes": "bytes of the repeated lines",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_upper": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_letters": "letters A to Z and a to z, and characters beyond ASCII",
}

_SYMBOLS = "#*$%&|<>"
_BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•", "‣", "◦", "▪"))
_ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))
_LINE_MEASUREMENTS = (
    "n_lines",
    "n_dup_lines",
    "dup_line_bytes",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``MEASUREMENTS`` for each text. ``texts`` must not contain nulls."""
    data = Ragged.from_arrow(texts)
    words, vocabulary = factorize_words(data)
    line_counts = np.array(
        [_count_lines(text) for text in data.to_binary().to_pylist()], np.int64
    )
    return {
        "n_words": words.lengths,
        "n_bytes": data.lengths,
        "n_repeat_words": _count_repeated_words(words, len(vocabulary)),
        **_count_characters(data),
        **dict(zip(_LINE_MEASUREMENTS, line_counts.T)),
    }


def _count_characters(data: Ragged) -> dict[str, np.ndarray]:
    byte_values = np.arange(256)
    is_multibyte_start = byte_values >= 0xC0

    def build_mask(characters: str) -> np.ndarray:
        return np.isin(byte_values, list(characters.encode()))

    masks = {
        "word_chars": ((byte_values < 0x80) & ~is_space(byte_values))
        | is_multibyte_start,
        "n_symbols": build_mask(_SYMBOLS),
        "n_upper": build_mask(string.ascii_uppercase),
        "n_digits": build_mask(string.digits),
        "n_letters": build_mask(string.ascii_letters) | is_multibyte_start,
    }
    histograms = np.array([np.bincount(text, minlength=256) for text in data.split()])
    return {name: histograms[:, mask].sum(axis=1) for name, mask in masks.items()}


def _count_repeated_words(words: Ragged, vocab_size: int) -> np.ndarray:
    row_indices = words.owners
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    # Factorize after each word to keep the keys collision-free and within 64 bits.
    ngram_ids = row_indices[starts]
    for offset in range(3):
        ngram_ids, _ = codes(
            pa.array(ngram_ids * vocab_size + words.values[starts + offset])
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(row_indices), dtype=bool)
    for offset in range(3):
        is_covered[repeated_starts + offset] = True
    return np.bincount(row_indices[is_covered], minlength=len(words))


def _count_lines(text: bytes) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    distinct_lines = set(lines)
    return (
        len(lines),
        len(lines) - len(distinct_lines),
        sum(map(len, lines)) - sum(map(len, distinct_lines)),
        sum(line.lstrip().startswith(_BULLETS) for line in lines),
        sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
    )

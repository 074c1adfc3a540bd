"""Whitespace tokenization. A word is a maximal run of characters other than ASCII whitespace."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, lit, regexp_count, split

from spanloom.llm.common.ragged import Ragged

_SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{_SPACE}]+")), lit(0)).cast("long")


def first_words(text: Column, n_words: Column) -> Column:
    """Truncate ``text`` after its first ``n_words`` words, preserving whitespace."""
    word_end_pattern = f"(?<=[^{_SPACE}])(?=[{_SPACE}])"
    return array_join(
        F.slice(split(text, word_end_pattern), 1, n_words.cast("int")), ""
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def factorize_words(texts: Ragged) -> tuple[Ragged, Ragged]:
    """Return each text as a sequence of word ids, along with the vocabulary they index."""
    in_word = ~is_space(texts.values)
    is_start = np.append(in_word, False)
    prev_in_word = np.zeros_like(is_start)
    prev_in_word[1:] = in_word
    prev_in_word[texts.offsets] = False
    is_start = (is_start & ~prev_in_word)[:-1]

    word_bytes = texts.values[in_word]
    words = Ragged(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    word_ids, vocabulary = words.distinct()
    return (
        Ragged(word_ids, np.searchsorted(np.flatnonzero(is_start), texts.offsets)),
        vocabulary,
    )

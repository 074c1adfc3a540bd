"""Pre-tokenize texts into the words that a byte-level BPE tokenizer merges independently.

Running the pre-tokenizer regex over every byte is slow. Texts are first split into pieces at
positions where the regex is guaranteed to split, and the remaining work is done once per distinct
piece.
"""

from __future__ import annotations

import re
import string
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from spanloom.llm.common.ragged import Ragged
from spanloom.llm.common.words import is_space

_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
# Optional ASCII whitespace, a run of either letters or digits, then optional ASCII punctuation.
_SIMPLE_PIECE = r"^[ \t-\r]*(?:\pL+|[0-9]+)[[:punct:]]*$"


def is_safe_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed word boundaries in UTF-8 ``data``, of length ``len(data) + 1``.

    A boundary is safe where whitespace follows a visible character, or a full stop or comma follows
    a lowercase ASCII letter. The regex has no lookbehind and only looks ahead from whitespace, so
    splitting there does not affect tokenization on either side.
    """
    is_visible_end = (data > 0x20) & (data < 0x7F)
    # Two-byte characters from U+00C0 upwards, none of which are whitespace.
    is_visible_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_dot_or_comma = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = (is_visible_end[:-1] & is_space(data[1:])) | (
        is_letter[:-1] & is_dot_or_comma[1:]
    )
    return is_boundary


def factorize_pieces(texts: Ragged) -> tuple[Ragged, Ragged]:
    """Split texts into pieces and return each text's piece indices and the distinct pieces."""
    is_boundary = is_safe_boundary(texts.values)
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    piece_indices, pieces = Ragged(texts.values, offsets).distinct()
    return Ragged(piece_indices, np.searchsorted(offsets, texts.offsets)), pieces


def split_pieces(
    pieces: Ragged, special_tokens: Collection[bytes]
) -> tuple[Ragged, Ragged]:
    """Split pieces into words and return each piece's word indices and the distinct words.

    Each special token is a separate word. Most pieces contain a single run of letters or digits and
    take a vectorized fast path. Only the rest go through the pre-tokenizer regex.
    """
    texts = pieces.to_binary().cast(pa.large_string())
    special_strings = sorted(
        (token.decode() for token in special_tokens), key=len, reverse=True
    )
    is_simple = np.asarray(pc.match_substring_regex(texts, _SIMPLE_PIECE))
    for token in special_strings:
        is_simple = is_simple & ~np.asarray(pc.match_substring(texts, token))

    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, special_strings)) or '(?!)'})"
    )
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def split_piece(piece: str) -> list[str]:
        words = []
        for part in special_pattern.split(piece):
            if part in special_strings:
                words.append(part)
            else:
                words += [
                    part[start:end]
                    for _, (start, end) in pre_tokenizer.pre_tokenize_str(part)
                ]
        return words

    simple_words, simple_offsets = _split_simple(pieces.take(is_simple))
    fallback_splits = [
        split_piece(piece) for piece in texts.filter(~is_simple).to_pylist()
    ]
    fallback_words = pa.array(
        [word for words in fallback_splits for word in words], pa.large_string()
    )
    word_indices, words = Ragged.concat(
        [simple_words, Ragged.from_arrow(fallback_words)]
    ).distinct()
    simple = Ragged(word_indices[: len(simple_words)], simple_offsets)
    fallback = Ragged.from_lengths(
        word_indices[len(simple_words) :],
        np.array([len(words) for words in fallback_splits]),
    )
    return Ragged.interleave(is_simple, simple, fallback), words


def _split_simple(pieces: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split pieces matching ``_SIMPLE_PIECE`` and return the words and per-piece word offsets.

    The last whitespace character is split from any whitespace before it. A plain space is attached
    to the following run, while any other whitespace character becomes a separate word.
    """
    data = pieces.values
    is_whitespace = is_space(data)
    is_punctuation = _IS_PUNCTUATION.take(data)
    last_whitespace = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
    is_word_start = np.zeros(len(data) + 1, dtype=bool)
    is_word_start[1:-1] = is_punctuation[1:] & ~is_punctuation[:-1]
    is_word_start[pieces.offsets] = is_word_start[last_whitespace] = True
    is_word_start[last_whitespace[data[last_whitespace] != ord(" ")] + 1] = True
    offsets = np.flatnonzero(is_word_start)
    return Ragged(data, offsets), np.searchsorted(offsets, pieces.offsets)


def expand_sequences(sequences: Ragged, lookup: Ragged) -> Ragged:
    """Replace each index in ``sequences`` with the values of that entry in ``lookup``."""
    return lookup.take(sequences.values).joined(sequences.offsets)

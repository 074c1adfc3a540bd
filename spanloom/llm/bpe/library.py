"""Encode texts with the tokenizers library, calling it only for pieces that are not cached."""

from __future__ import annotations

import json
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from spanloom.llm.bpe.pieces import expand_sequences, is_safe_boundary, factorize_pieces
from spanloom.llm.bpe.vocabulary import Vocabulary, is_plain_byte_level
from spanloom.llm.common.hashing import mix64
from spanloom.llm.common.ragged import Ragged, lengths_to_offsets

_PIECES_PER_CALL = 64
# Pieces that exceed these byte or token limits are rare and are not cached.
_SLOT_BYTES, _SLOT_IDS = 23, 12


def token_lengths(tokenizer: str) -> np.ndarray | None:
    """Return each token's byte length, or None if the tokenizer cannot encode piece by piece."""
    if not is_plain_byte_level(json.loads(tokenizer)):
        return None
    return Ragged.from_arrow(Vocabulary.parse(tokenizer).tokens).lengths


class LibraryEncoder:
    """Encoder that wraps the tokenizers library, without special tokens, truncation or padding.

    Given ``lengths`` from :func:`token_lengths`, it stores each piece's token ids in a fixed-size,
    direct-mapped cache, where a collision evicts the previous entry. Otherwise it passes whole
    texts to the tokenizer.
    """

    def __init__(self, tokenizer: str, lengths: np.ndarray | None, slot_bits: int = 21):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._lengths = lengths
        self._slot_bits = slot_bits
        id_type = np.min_scalar_type(0 if lengths is None else len(lengths))
        # Rows in both arrays end with their length. No piece is empty, so unused slots never match.
        self._pieces = np.zeros((2**slot_bits, _SLOT_BYTES + 1), np.uint8).view(
            np.uint64
        )
        self._ids = np.zeros((2**slot_bits, _SLOT_IDS + 1), id_type)

    def encode(self, texts: Ragged) -> Ragged:
        if self._lengths is None:
            return self._ask(texts)
        text_pieces, pieces = factorize_pieces(texts)
        keys = _to_padded_rows(pieces, _SLOT_BYTES).view(np.uint64)
        hashes = reduce(lambda acc, x: mix64(acc + x), keys.T, np.uint64(0))
        slots = (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)
        is_cached = (self._pieces.take(slots, axis=0) == keys).all(axis=1)
        cached_ids = _from_padded_rows(self._ids.take(slots[is_cached], axis=0))

        misses = np.flatnonzero(~is_cached)
        new_ids = self._encode_pieces(pieces.take(misses))
        cacheable = np.flatnonzero(
            (pieces.lengths[misses] <= _SLOT_BYTES) & (new_ids.lengths <= _SLOT_IDS)
        )
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self._pieces[target_slots] = keys[misses[cacheable[first_indices]]]
        self._ids[target_slots] = _to_padded_rows(new_ids, _SLOT_IDS)[
            cacheable[first_indices]
        ]
        return expand_sequences(
            text_pieces, Ragged.interleave(is_cached, cached_ids, new_ids)
        )

    def _encode_pieces(self, pieces: Ragged) -> Ragged:
        """Encode pieces in batches, concatenating only where the tokenizer is sure to split."""
        must_split = ~is_safe_boundary(pieces.values)[pieces.offsets]
        must_split[::_PIECES_PER_CALL] = True
        ids = self._ask(pieces.joined(np.flatnonzero(must_split))).values
        return Ragged(
            ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), pieces.offsets)
        )

    def _ask(self, texts: Ragged) -> Ragged:
        encode = self._tokenizer.encode_batch_fast
        strings = texts.to_binary().cast(pa.large_string()).to_pylist()
        return Ragged.from_lists(
            [encode([string], add_special_tokens=False)[0].ids for string in strings]
        )


def _to_padded_rows(sequences: Ragged, width: int) -> np.ndarray:
    """Pad or truncate each sequence to ``width`` and append its length, capped at ``width + 1``."""
    padded = np.pad(sequences.values, (0, width + 1))
    rows = sliding_window_view(padded, width + 1)[sequences.offsets[:-1]]
    rows *= np.arange(width + 1) < sequences.lengths[:, None]
    rows[:, -1] = np.minimum(sequences.lengths, width + 1)
    return rows


def _from_padded_rows(rows: np.ndarray) -> Ragged:
    is_filled = np.arange(rows.shape[1]) < rows[:, -1:]
    return Ragged.from_lengths(rows[is_filled].astype(np.int32), rows[:, -1])

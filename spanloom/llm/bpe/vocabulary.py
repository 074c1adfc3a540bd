"""Vocabulary and merge rules of a byte-level BPE tokenizer, and exact BPE merging of words."""

from __future__ import annotations

import heapq
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from spanloom.llm.bpe.pieces import is_safe_boundary
from spanloom.llm.common.hashing import find_keys, build_hash_table
from spanloom.llm.common.ragged import Ragged, run_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_NO_MERGE = 2**31 - 1
# Longer words are merged individually with a heap, as a vectorized pass merges one pair per word.
_ARRAY_MERGE_BYTES = 256


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as text, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    ).read_text("utf-8")


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer uses only standard regex pre-tokenization and byte-level BPE."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )

    def is_plain_token(token: dict) -> bool:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        has_options = any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        return not has_options and not is_safe_boundary(content).any()

    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(character in model["vocab"] for character in _bytes_to_unicode())
        and all(map(is_plain_token, config["added_tokens"]))
    )


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merge rules, stored as plain arrays so the fields can be broadcast.

    ``pairs`` holds the sorted keys of mergeable token id pairs, followed by a sentinel for all
    other pairs. ``ranks`` holds each pair's merge rank, ``slots`` is the hash table over ``pairs``,
    and ``merged`` maps each rank to the resulting token id.
    """

    tokens: pa.Array
    special: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    slots: np.ndarray
    merged: np.ndarray

    @staticmethod
    def parse(tokenizer_json: str) -> Vocabulary:
        config = json.loads(tokenizer_json)
        if not is_plain_byte_level(config):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        ids = config["model"]["vocab"]
        characters = _bytes_to_unicode()
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        unicode_to_byte = {
            ord(character): byte for byte, character in enumerate(characters)
        }
        tokens = [b""] * (max(*ids.values(), *special_tokens.values()) + 1)
        for token, token_id in ids.items():
            tokens[token_id] = token.translate(unicode_to_byte).encode(
                "latin-1", "ignore"
            )
        for content, token_id in special_tokens.items():
            tokens[token_id] = content

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        ranks = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        ranks[2**63 - 1] = _NO_MERGE
        pairs, pair_ranks = np.array(sorted(ranks.items())).T.copy()
        return Vocabulary(
            pa.array(tokens, pa.large_binary()),
            special_tokens,
            np.array([ids[character] for character in characters]),
            pairs,
            pair_ranks,
            build_hash_table(pairs),
            np.array([ids[left + right] for left, right in merges], np.int64),
        )

    def merge(self, words: Ragged) -> Ragged:
        """Encode each word by repeatedly merging its lowest-ranked pair, leftmost first."""
        is_long = words.lengths > _ARRAY_MERGE_BYTES
        long_word_ids = Ragged.from_lists(
            [self._merge_long(word) for word in words.take(is_long).split()]
        )
        return Ragged.interleave(
            is_long, long_word_ids, self._merge_together(words.take(~is_long))
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each token id sequence, skipping unknown ids and replacing invalid UTF-8."""
        is_known = (ids.values >= 0) & (ids.values < len(self.tokens))
        tokens = self.tokens.take(pa.array(ids.values, mask=~is_known)).fill_null(b"")
        texts = Ragged.from_arrow(tokens).joined(ids.offsets)
        return [text.decode(errors="replace") for text in texts.to_binary().to_pylist()]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks.take(find_keys(self.pairs, self.slots, left << 32 | right))

    def _rank_of_one(self, left: int, right: int) -> int:
        key = left << 32 | right
        index = self.pairs.searchsorted(key)
        return int(self.ranks[index]) if self.pairs[index] == key else _NO_MERGE

    def _merge_together(self, words: Ragged) -> Ragged:
        """Run vectorized BPE, merging one pair in every unfinished word on each pass."""
        symbols = self.byte_ids[words.values]
        word_indices = words.owners
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[run_offsets(word_indices)[1:] - 1] = _NO_MERGE
        final_symbols = [symbols[:0]]
        final_word_indices = [word_indices[:0]]
        while len(symbols):
            offsets = run_offsets(word_indices)
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_merges >> 32 != _NO_MERGE
            is_active = np.repeat(can_merge, np.diff(offsets))
            final_symbols.append(symbols[~is_active])
            final_word_indices.append(word_indices[~is_active])

            pos = best_merges[can_merge] & 0xFFFFFFFF
            symbols[pos] = self.merged[ranks[pos]]
            ranks[pos], is_active[pos + 1] = _NO_MERGE, False
            with_next = pos[pos + 2 < offsets[1:][can_merge]]
            with_prev = pos[pos > offsets[:-1][can_merge]]
            ranks[with_next] = self._rank(symbols[with_next], symbols[with_next + 2])
            ranks[with_prev - 1] = self._rank(
                symbols[with_prev - 1], symbols[with_prev]
            )
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            word_indices = word_indices[remaining]
            ranks = ranks[remaining]

        word_indices = np.concatenate(final_word_indices)
        ids = np.concatenate(final_symbols)[
            np.argsort(word_indices, kind="stable")
        ].astype(np.int32)
        return Ragged.from_lengths(ids, np.bincount(word_indices, minlength=len(words)))

    def _merge_long(self, word: np.ndarray) -> list[int]:
        ids = self.byte_ids[word]
        symbols, end = ids.tolist(), len(word)
        ranks = [*self._rank(ids[:-1], ids[1:]).tolist(), _NO_MERGE]
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            symbols[pos], symbols[right] = int(self.merged[rank]), -1
            ranks[pos] = ranks[right] = _NO_MERGE
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    ranks[left] = self._rank_of_one(
                        symbols[left], symbols[next_pos[left]]
                    )
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return [symbol for symbol in symbols if symbol >= 0]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its tokenizer file character: itself if visible, else U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]

"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Token ids are emitted as soon as the input prefix determines them. States with the same remaining
inputs and outputs are merged, so words share both prefixes and suffixes.

The file format is little-endian. The 64-bit section holds the arc count, the start state and the
arc keys (state and label). The 32-bit section that follows holds a hash table of the keys, the arc
targets, the output offsets and the output token ids. Lookups read the file in place, so all workers
on a machine share one memory-mapped copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np

from spanloom.llm.common.hashing import find_keys, hash_table_size, build_hash_table
from spanloom.llm.common.ragged import Ragged

MAX_WORD_BYTES = 64

_END_OF_WORD = 256
_N_LABELS = 257

Entry = tuple[bytes, tuple[int, ...]]


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build a serialized transducer from words of up to ``MAX_WORD_BYTES`` bytes and their ids."""
    # States are keyed by their (label, output, target) arcs. State 0 is the final state.
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth : depth + 1]):
            child_entries = list(group)
            prefix = _common_prefix([ids for _, ids in child_entries])
            target = build_state(child_entries, depth + 1, len(prefix)) if label else 0
            arcs.append(
                (label[0] if label else _END_OF_WORD, prefix[n_emitted:], target)
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start_state = build_state(
        sorted((word, tuple(ids)) for word, ids in lexicon.items()), 0, 0
    )
    keys = [
        state * _N_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, _, target in arcs]
    outputs = Ragged.from_lists([output for arcs in states for _, output, _ in arcs])
    head = np.array([len(keys), start_state, *keys], "<i8")
    tail = [
        build_hash_table(head[2:]),
        np.array(targets, np.int64),
        outputs.offsets,
        outputs.values,
    ]
    return head.tobytes() + np.concatenate(tail).astype("<i4").tobytes()


class Transducer:
    """A compiled transducer backed by a memory-mapped file."""

    def __init__(self, path: str):
        buffer = np.asarray(np.memmap(path, np.uint8, "r"))
        self.n_arcs, self._start = buffer[:16].view("<i8").tolist()
        self._keys = buffer[16 : 16 + 8 * self.n_arcs].view("<i8")
        self._slots, self._targets, offsets, ids = np.split(
            buffer[16 + 8 * self.n_arcs :].view("<i4"),
            np.cumsum([hash_table_size(self.n_arcs), self.n_arcs, self.n_arcs + 1]),
        )
        self._outputs = Ragged(ids, offsets)

    def look_up(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return a mask of the words in the lexicon and their token ids. Vectorized over words."""
        labels = Ragged.from_lengths(
            np.insert(words.values.astype(np.int16), words.offsets[1:], _END_OF_WORD),
            words.lengths + 1,
        )
        arcs_taken = np.zeros(len(labels.values), np.int32)
        is_known = np.zeros(len(words), dtype=bool)
        active_words = np.arange(len(words) if self.n_arcs else 0)
        positions = labels.offsets[active_words]
        states = np.full(len(active_words), self._start)
        while len(active_words):
            current_labels = labels.values.take(positions)
            arcs = find_keys(
                self._keys,
                self._slots,
                states.astype(np.int64) * _N_LABELS + current_labels,
            )
            has_arc = arcs >= 0
            is_word_end = current_labels == _END_OF_WORD
            arcs_taken[positions] = arcs
            is_known[active_words[has_arc & is_word_end]] = True
            remaining = np.flatnonzero(has_arc & ~is_word_end)
            active_words = active_words.take(remaining)
            positions = positions.take(remaining) + 1
            states = self._targets.take(arcs.take(remaining))

        paths = Ragged(arcs_taken, labels.offsets).take(is_known)
        return is_known, self._outputs.take(paths.values).joined(paths.offsets)


def _common_prefix(outputs: list[tuple[int, ...]]) -> tuple[int, ...]:
    min_output = min(outputs)
    max_output = max(outputs)
    for length, (left, right) in enumerate(zip(min_output, max_output)):
        if left != right:
            return min_output[:length]
    return min_output

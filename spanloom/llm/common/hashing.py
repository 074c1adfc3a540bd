"""Vectorized 64-bit hashing and hash tables, deterministic across processes."""

from __future__ import annotations

import numpy as np
import xxhash

from spanloom.llm.common.ragged import Ragged

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_sequences(sequences: Ragged) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each byte sequence."""
    hashes = map(
        xxhash.xxh3_64_intdigest, sequences.to_binary().to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64, len(sequences))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MULTIPLIER
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a big-endian integer, zero-padded at the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def leading_bytes(windows: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return the first ``n_bytes`` bytes (at most eight) of each :func:`sliding_uint64` window."""
    return windows >> np.uint64(64 - 8 * n_bytes) if n_bytes < 8 else windows


def hash_table_size(n_keys: int) -> int:
    """Return the :func:`build_hash_table` capacity: a power of two with load factor at most 1/4."""
    return 4 << n_keys.bit_length()


def build_hash_table(keys: np.ndarray) -> np.ndarray:
    """Build an open-addressing table of indices into distinct 64-bit keys; -1 marks empty slots."""
    table = np.full(hash_table_size(len(keys)), -1, np.int32)
    pending = np.arange(len(keys))
    slots = _initial_slots(keys, table)
    while len(pending):
        is_free = table[slots] < 0
        table[slots[is_free]] = pending[is_free]
        collided = table[slots] != pending
        pending = pending[collided]
        slots = (slots[collided] + 1) % len(table)
    return table


def find_keys(
    keys: np.ndarray, table: np.ndarray, lookup_keys: np.ndarray
) -> np.ndarray:
    """Probe a :func:`build_hash_table` table for each lookup key's index in ``keys``, or -1."""
    slots = _initial_slots(lookup_keys, table)
    indices = table.take(slots).astype(np.int64)
    probing = np.flatnonzero((indices >= 0) & (keys.take(indices) != lookup_keys))
    while len(probing):
        slots[probing] += 1
        indices[probing] = candidates = table.take(slots[probing], mode="wrap")
        probing = probing[
            (candidates >= 0) & (keys.take(candidates) != lookup_keys[probing])
        ]
    return indices


def _initial_slots(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    unused_bits = np.uint64(65 - len(table).bit_length())
    return (keys.view(np.uint64) * _MULTIPLIER >> unused_bits).view(np.int64)

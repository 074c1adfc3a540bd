"""NumPy routines for bucketing suffixes and radix sorting them within each bucket."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from spanloom.llm.common.hashing import sliding_uint64, leading_bytes, mix64
from spanloom.llm.common.ragged import Ragged, concat_ranges, is_run_start

_CHUNK_BYTES = 2**16
_PERIODIC_RUN = 1024


def split_runs_by_anchor(
    texts: Ragged, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Group adjacent suffixes of at least ``window`` bytes into runs that share an anchor.

    A suffix's anchor is its minimizer (Roberts et al., 2004): the minimum hash over the substrings
    of about ``window / 3`` bytes within its first window. Equal windows have equal anchors, and the
    anchor of a duplicate window always occurs in more than one run.

    Yields arrays of each run's anchor, text index, start offset in that text, and suffix count.
    """
    anchor_bytes = max(1, window // 3)
    if anchor_bytes > 8:
        anchor_bytes -= anchor_bytes % 8
    suffix_limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    bounds = np.concatenate([texts.offsets, suffix_limits])

    for base in range(0, len(texts.values) - window + 1, _CHUNK_BYTES):
        chunk = texts.values[base : base + _CHUNK_BYTES + window - 1]
        hashes = _substring_hashes(chunk, anchor_bytes)
        anchors = _sliding_minimum(hashes, window - anchor_bytes + 1)
        is_start = is_run_start(anchors)
        is_start[bounds[(bounds >= base) & (bounds < base + len(anchors))] - base] = (
            True
        )
        _split_periodic_runs(is_start, hashes[: len(anchors)] == anchors)

        starts = np.flatnonzero(is_start)
        counts = np.diff(starts, append=len(anchors))
        text_indices = np.searchsorted(texts.offsets, base + starts, "right") - 1
        valid = base + starts < suffix_limits[text_indices]
        positions = base + starts - texts.offsets[text_indices]
        yield anchors[starts[valid]], text_indices[valid], positions[valid], counts[
            valid
        ]


def find_first_occurrences(
    runs: Ragged, buckets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Find the first occurrence of each distinct window within each bucket.

    ``runs`` holds the bytes of each run, sorted by bucket and then by corpus position. Returns
    ranges of suffixes as arrays of run indices and of start and end offsets within each run.
    """
    counts = runs.lengths - window + 1
    suffixes = concat_ranges(runs.offsets[:-1], counts)
    is_start = is_run_start(np.repeat(buckets, counts))
    radix_sort(runs.values, suffixes, is_start, window)

    is_first = np.zeros(len(runs.values) + 1, dtype=bool)
    is_first[suffixes[is_start]] = True
    starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    run_indices = np.searchsorted(runs.offsets, starts, "right") - 1
    return (
        run_indices,
        starts - runs.offsets[run_indices],
        ends - runs.offsets[run_indices],
    )


def radix_sort(
    data: np.ndarray, suffixes: np.ndarray, is_start: np.ndarray, depth: int
) -> None:
    """Sort groups of ``suffixes`` of ``data`` by their first ``depth`` bytes, stably and in place.

    ``is_start`` marks the start of each group. Each pass reads the next 8-byte digit, most
    significant first, then sorts and splits the groups whose members differ in that digit. On
    return, each group contains exactly the occurrences of one substring of ``depth`` bytes.
    """
    digits = sliding_uint64(data)
    for offset in range(0, depth, 8):
        digit = leading_bytes(digits[offset:].take(suffixes), depth - offset)
        digit_changed = is_run_start(digit) & ~is_start
        if not digit_changed.any():
            continue
        group_ids = np.cumsum(is_start)
        needs_sort = np.zeros(group_ids[-1] + 1, dtype=bool)
        needs_sort[group_ids[digit_changed]] = True
        indices = np.flatnonzero(needs_sort.take(group_ids))
        order = indices[np.lexsort((digit[indices], group_ids[indices]))]
        suffixes[indices] = suffixes[order]
        is_start[indices] |= is_run_start(digit[order])


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    blocks = sliding_uint64(data)
    hashes = np.ones(len(data) - length + 1, np.uint64)
    for offset in range(0, length, 8):
        hashes = mix64(
            hashes + leading_bytes(blocks[offset:][: len(hashes)], length - offset)
        )
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_periodic_runs(is_start: np.ndarray, starts_with_anchor: np.ndarray) -> None:
    """Split each run where it first extends past an occurrence of its anchor, then at intervals.

    Only these runs can contain the same window twice or grow longer than a window.
    """
    candidates = np.flatnonzero(starts_with_anchor[:-1] & ~is_start[1:]) + 1
    if len(candidates):
        run_ids = np.searchsorted(np.flatnonzero(is_start), candidates)
        is_start[
            candidates[
                is_run_start(run_ids) | is_run_start(candidates // _PERIODIC_RUN)
            ]
        ] = True

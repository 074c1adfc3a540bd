"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from fractions import Fraction
from itertools import combinations, groupby

Texts = Mapping[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_base_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def shingles(text: str | None, size: int) -> frozenset:
    tokens = [word.encode().lower() for word in words(text)]
    starts = range(max(len(tokens) - size + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + size]) for start in starts)


def links(texts: Texts, shingle_size: int, threshold: float) -> set[tuple[int, int]]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in sorted(texts.items())
    }
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def is_similar(left: frozenset, right: frozenset) -> bool:
        min_size, max_size = sorted((len(left), len(right)))
        if not min_size or min_size * denominator < max_size * numerator:
            return False
        overlap = len(left & right)
        return overlap * denominator >= (min_size + max_size - overlap) * numerator

    return {
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    }


def find_connected_components(
    texts: Texts, shingle_size: int, threshold: float
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the minimum ID in its connected component."""
    neighbours = defaultdict(list)
    for left_id, right_id in links(texts, shingle_size, threshold):
        neighbours[left_id].append(right_id)
        neighbours[right_id].append(left_id)
    component_ids: dict[int, int] = {}
    for start in sorted(texts):
        stack = [start]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = start
                stack += neighbours[doc_id]
    return {
        doc_id: (len(shingles(text, shingle_size)), component_ids[doc_id])
        for doc_id, text in texts.items()
    }


def remove_repeated_passages(
    texts: Texts, window: int
) -> dict[int, tuple[int, list[dict], bytes]]:
    """Return each document's original byte length, removed spans and deduplicated bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                is_removed[start : start + window] = b"\x01" * window
            seen.add(data[start : start + window])
        runs = groupby(range(len(data)), is_removed.__getitem__)
        removed_runs = [list(run) for removed, run in runs if removed]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in removed_runs]
        deduplicated = bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )
        result[doc_id] = len(data), spans, deduplicated
    return result


def mix_targets(
    sizes: Mapping, weights: Mapping, budget_ratio: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources."""
    targets = dict.fromkeys(sizes, 0.0)
    budget, uncapped = budget_ratio * sum(sizes.values()), {
        name for name in sizes if weights[name]
    }
    while uncapped:
        total_weight = sum(weights[name] for name in uncapped)
        targets |= {name: budget * weights[name] / total_weight for name in uncapped}
        capped = {name for name in uncapped if targets[name] > max_epochs * sizes[name]}
        if not capped:
            break
        targets |= {name: max_epochs * sizes[name] for name in capped}
        budget -= sum(targets[name] for name in capped)
        uncapped -= capped
    return targets

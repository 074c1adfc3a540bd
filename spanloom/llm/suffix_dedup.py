"""Remove duplicate substrings with a depth-limited suffix sort.

Implements the exact-substring deduplication of Lee et al. (2022). Suffixes only need to be ordered
by their first ``window`` bytes, so a most-significant-digit radix sort can stop at that depth. Its
groups of equal suffixes are exactly the duplicate windows.

1. Partition suffixes by their window's anchor (minimizer). Adjacent suffixes share an anchor, so
   they are shuffled as one short run, initially without their bytes.
2. Skip any run that is alone in its bucket, since it needs no sorting. This covers most runs.
3. Fetch the bytes of the remaining runs and radix sort each bucket to find the first occurrence of
   every window. All other occurrences are duplicates.

Hashes are used only for bucketing. Window equality is always determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from spanloom.llm.common.documents import (
    long_id,
    deduplicate_by_id,
    text_bytes,
    unpack_with_text,
)
from spanloom.llm.common.ragged import Ragged
from spanloom.llm.common.relations import filter_duplicate_keys
from spanloom.llm.common.staging import stage_and_clean_up, stage
from spanloom.llm.common.tasks import rebatch_by_group, map_tasks, rebatch_by_size
from spanloom.llm.suffix_sort import split_runs_by_anchor, find_first_occurrences
from spanloom.operators.in_task import Batches, Columns

BUCKET_RUN_LIMIT = 4096

_MAX_CACHE_BYTES = 16 * 2**20


def find_repeats(
    documents: DataFrame, window: int = 100, bucket_limit: int = BUCKET_RUN_LIMIT
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``window`` bytes that also occurs earlier, either
    in a document with a smaller id or at a lower offset in the same document. Occurrences may
    overlap, never cross document boundaries, and are matched against the original input. Spans are
    maximal removed ranges with exclusive ends.

    Buckets with more than ``bucket_limit`` runs are split by the hash of the full window, which
    does not affect the result. Null texts are treated as empty, and texts shorter than the window
    are unchanged. Ids are handled as in :func:`deduplicate_by_id`, extra columns are ignored, and
    empty input returns an empty result.
    """
    return _remove_repeated_spans(
        deduplicate_by_id(documents), window, bucket_limit, whole_characters=False
    )


def remove_repeats(
    documents: DataFrame, window: int = 100, bucket_limit: int = BUCKET_RUN_LIMIT
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document, preserving all columns.

    Characters that partially overlap a span are also removed, and ``n_chars`` is recomputed.
    Documents reduced to only whitespace are dropped. Null and empty input texts are retained.
    """
    documents = deduplicate_by_id(documents)
    deduped = _remove_repeated_spans(
        documents, window, bucket_limit, whole_characters=True
    )
    metadata = struct("*").withField("text", col("text").isNotNull())
    changed = size("spans") > 0
    rewritten = deduped.join(
        documents.select(long_id(), metadata.alias("row")), "doc_id"
    ).select(
        "row",
        when(col("row.text"), col("kept").cast("string")).alias("text"),
        changed.alias("changed"),
    )
    remaining = rewritten.where(~col("changed") | col("text").rlike(r"\S"))
    return unpack_with_text(remaining, documents)


def _remove_repeated_spans(
    documents: DataFrame, window: int, bucket_limit: int, whole_characters: bool
) -> DataFrame:
    if window < 2:
        raise ValueError("the window must be at least 2 bytes")
    texts = documents.select(long_id(), text_bytes())
    colliding_runs = stage_and_clean_up(
        texts.sparkSession, partial(_find_colliding_runs, texts, window, bucket_limit)
    )

    # Both joins reuse the same shuffle of the texts.
    runs = map_tasks(
        texts.join(colliding_runs, "doc_id"),
        partial(_fetch_runs, window=window),
        "bucket long, doc_id long, start int, bytes binary",
    )
    first_occurrences = map_tasks(
        runs.repartition("bucket").sortWithinPartitions("bucket", "doc_id", "start"),
        partial(_sort_buckets, window=window),
        "doc_id long, edges array<int>",
    )
    # First-occurrence ranges lie within the colliding runs, so sorting the endpoints of both and
    # pairing them up gives the ranges of colliding suffixes that are not first occurrences.
    endpoints = (
        colliding_runs.select("doc_id", concat("runs.start", "runs.end").alias("edges"))
        .unionByName(first_occurrences)
        .groupBy("doc_id")
        .agg(flatten(collect_list("edges")).alias("edges"))
    )

    result_type = StructType.fromDDL(
        "n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    )
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def remove_spans(texts: pa.Array, endpoints: pa.Array) -> pa.Array:
        pairs = zip(texts, Ragged.from_arrow(endpoints).split())
        results = (
            _remove_spans_from_text(text.as_py(), bounds, window, whole_characters)
            for text, bounds in pairs
        )
        return pa.array(results, arrow_type, size=len(texts))

    empty_array = array().cast("array<int>")
    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
    result = remove_spans.asNondeterministic()("text", coalesce("edges", empty_array))
    return (
        texts.join(endpoints, "doc_id", "left")
        .select("doc_id", result.alias("result"))
        .select("doc_id", "result.*")
    )


def _find_colliding_runs(texts: DataFrame, window: int, bucket_limit: int) -> DataFrame:
    """Return each document's suffix ``runs`` that share a bucket with another run."""

    def extract_runs(batches: Batches) -> Iterator[Columns]:
        for chunk in rebatch_by_size(batches):
            doc_ids = chunk["doc_id"].to_numpy()
            data = Ragged.from_arrow(chunk["text"])
            for anchors, row_indices, starts, counts in split_runs_by_anchor(
                data, window
            ):
                yield {
                    "anchor": anchors,
                    "doc_id": doc_ids[row_indices],
                    "start": starts,
                    "end": starts + counts,
                }

    runs = stage(
        map_tasks(texts, extract_runs, "anchor long, doc_id long, start int, end int")
    )
    run = struct(
        "start", "end", "anchor", (col("occurrences") > bucket_limit).alias("is_hot")
    )
    return (
        filter_duplicate_keys(runs, "anchor")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(run)).alias("runs"))
    )


class _FirstOccurrenceCache:
    """Per-task cache of each byte string's earliest known location, cleared when full."""

    def __init__(self) -> None:
        self._places: dict[bytes, tuple[int, int]] = {}
        self._size = 0

    def admits(self, data: bytes, location: tuple[int, int]) -> bool:
        """Record ``location`` and return True, unless an earlier one is cached for ``data``."""
        if self._places.get(data, location) < location:
            return False
        if self._size > _MAX_CACHE_BYTES:
            self._places, self._size = {}, 0
        self._places[data] = location
        self._size += len(data)
        return True


def _fetch_runs(batches: Batches, window: int) -> Iterator[Columns]:
    """Yield the bytes of each colliding run, splitting runs in hot buckets into single windows.

    Bytes that the task has already emitted from an earlier location cannot contain a first
    occurrence and are skipped. Each bucket therefore receives about one copy of a passage per task,
    regardless of how often it repeats.
    """
    cache = _FirstOccurrenceCache()

    def emit_rows(
        doc_id: int, text: bytes, start: int, end: int, anchor: int, is_hot: bool
    ):
        data = text[start : end + window - 1]
        if not cache.admits(data, (doc_id, start)):
            return
        if not is_hot:
            yield anchor, doc_id, start, data
            return
        for position in range(start, end):
            data = text[position : position + window]
            if cache.admits(data, (doc_id, position)):
                yield xxhash.xxh3_64_intdigest(data) - 2**63, doc_id, position, data

    for chunk in rebatch_by_size(batches):
        doc_ids, texts = chunk["doc_id"].to_pylist(), chunk["text"].to_pylist()
        row_indices = np.repeat(np.arange(len(chunk)), chunk["runs"].value_lengths())
        fields = (
            np.asarray(field).tolist() for field in chunk["runs"].flatten().flatten()
        )
        rows = [
            row
            for row_index, *run in zip(row_indices.tolist(), *fields)
            for row in emit_rows(doc_ids[row_index], texts[row_index], *run)
        ]
        if rows:
            yield dict(zip(("bucket", "doc_id", "start", "bytes"), zip(*rows)))


def _sort_buckets(batches: Batches, window: int) -> Iterator[Columns]:
    """Yield the endpoints of each range of suffixes whose windows are first occurrences."""
    for chunk in rebatch_by_group(batches, "bucket", chunk_bytes=2**17):
        run_indices, starts, ends = find_first_occurrences(
            Ragged.from_arrow(chunk["bytes"]), chunk["bucket"].to_numpy(), window
        )
        bounds = (
            np.column_stack([starts, ends])
            + chunk["start"].to_numpy()[run_indices, None]
        )
        yield {
            "doc_id": chunk["doc_id"].take(run_indices),
            "edges": Ragged.from_lengths(
                bounds.ravel(), np.full(len(run_indices), 2)
            ).to_lists(),
        }


def _remove_spans_from_text(
    text: bytes, endpoints: np.ndarray, window: int, whole_characters: bool
) -> tuple:
    """Return the text length, the spans covered by duplicate windows and the remaining bytes."""
    sorted_endpoints = sorted(endpoints.tolist())
    spans: list[tuple[int, int]] = []
    for start, end in zip(sorted_endpoints[::2], sorted_endpoints[1::2]):
        if start == end:
            continue
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end + window - 1))

    bounds = [0, *(endpoint for span in spans for endpoint in span), len(text)]
    segments = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    if whole_characters and spans:
        segments = [segment.decode(errors="ignore").encode() for segment in segments]
    return len(text), spans, b"".join(segments)

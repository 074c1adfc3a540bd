"""Store token ids in Parquet list columns, with a layout optimized for selective reads.

``<path>/tokens`` has one row per document: ``shard``, ``doc_id``, ``offset``, ``n_tokens`` and
``ids``. Each file is one shard covering a sorted range of document ids, and ``offset`` is relative
to the start of the shard. ``<path>/shards`` holds each shard's start position in the global token
stream. It is written last, so its presence marks the store as complete.

Token ids are encoded and written once and never shuffled. Row groups and pages are small and
indexed, so predicate pushdown on ``doc_id`` or ``offset`` reads only a few pages, and column
pruning skips ``ids`` entirely when it is not selected.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, zeroifnull

from spanloom.llm.bpe.library import LibraryEncoder, token_lengths
from spanloom.llm.bpe.vocabulary import read_tokenizer
from spanloom.llm.common.documents import long_id, deduplicate_by_id, valid_text
from spanloom.llm.common.ragged import Ragged
from spanloom.llm.common.relations import prefix_sums
from spanloom.llm.common.tasks import map_tasks, rebatch_by_size
from spanloom.operators.in_task import Batches, Columns
from spanloom.operators.skew import skew_aware_join
from spanloom.sources.scratch import scratch_scope

_TOKENS_SCHEMA = "shard long, doc_id long, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard long, n_documents long, shard_tokens long, shard_start long"
_CHUNK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding for token ids, and size limits that bound the I/O to read one document."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            # Parquet v2 stores non-dictionary integer columns as bit-packed deltas.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 * 2**20,
            # Readers never filter on token ids, so skip their statistics.
            "parquet.column.statistics.enabled#ids.list.element": False,
            "parquet.size.statistics.enabled": False,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_tokens(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each document in full, append ``end_id``, and write a token store to a new ``path``.

    Null or empty text produces only ``end_id``. Document ids are handled as in
    :func:`deduplicate_by_id`, extra columns are ignored, and empty input produces an empty store.
    """
    spark = documents.sparkSession
    options = layout.options()
    tokenizer = read_tokenizer(tokenizer_path)
    # Workers keep broadcast values between tasks, so the encoder and its cache are reused.
    encoder_broadcast = spark.sparkContext.broadcast(
        {"arguments": (tokenizer, token_lengths(tokenizer))}
    )

    def encode_shard(batches: Batches) -> Iterator[Columns]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if "encoder" not in encoder_broadcast.value:
            encoder_broadcast.value["encoder"] = LibraryEncoder(
                *encoder_broadcast.value["arguments"]
            )
        shard, tokens_written = None, 0
        for chunk in rebatch_by_size(batches, chunk_bytes=_CHUNK_BYTES):
            shard = chunk["doc_id"][0].as_py() if shard is None else shard
            text_ids = encoder_broadcast.value["encoder"].encode(
                Ragged.from_arrow(chunk["text"])
            )
            ids = Ragged.from_lengths(
                np.insert(text_ids.values, text_ids.offsets[1:], end_id),
                text_ids.lengths + 1,
            )
            yield {
                "shard": np.full(len(chunk), shard),
                "doc_id": chunk["doc_id"],
                "offset": tokens_written + ids.offsets[:-1],
                "n_tokens": ids.lengths,
                "ids": ids.to_lists(),
            }
            tokens_written += len(ids.values)

    partitioned = (
        deduplicate_by_id(documents)
        .select(long_id(), "text")
        .repartitionByRange("doc_id")
    )
    texts = partitioned.sortWithinPartitions("doc_id").select("doc_id", valid_text())
    map_tasks(texts, encode_shard, _TOKENS_SCHEMA).write.options(**options).parquet(
        f"{path}/tokens"
    )

    shard_sizes = (
        _read_tokens_table(spark, path)
        .groupBy("shard")
        .agg(count("*").alias("n_documents"), F.sum("n_tokens").alias("shard_tokens"))
    )
    with scratch_scope(spark):
        shards = prefix_sums(shard_sizes, [], ["shard"], shard_start="shard_tokens")
        shards.write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` position, ``n_tokens`` and ``ids``."""
    return _with_start_positions(
        _read_tokens_table(spark, path), _read_shards_table(spark, path)
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the tokens at positions ``[start, end)`` as ``doc_id``, ``start`` and ``ids``.

    Documents that cross a range boundary are clipped. Only shards that overlap the range are
    read, and pages past ``end`` in the last shard are skipped.
    """
    shards = _read_shards_table(spark, path).filter(
        (col("shard_start") < end) & (col("shard_start") + col("shard_tokens") > start)
    )
    first_shard, last_shard, last_shard_start = shards.agg(
        F.min("shard"), F.max("shard"), zeroifnull(F.max("shard_start"))
    ).first()
    candidates = _read_tokens_table(spark, path).filter(
        col("shard").between(lit(first_shard), lit(last_shard))
        & ((col("shard") < lit(last_shard)) | (col("offset") < end - last_shard_start))
    )
    clipped_start = greatest("start", lit(start))
    length = least(col("start") + col("n_tokens"), lit(end)) - clipped_start
    ids = F.slice(
        "ids", (clipped_start - col("start") + 1).cast("int"), length.cast("int")
    )
    overlapping = _with_start_positions(candidates, shards).filter(length > 0)
    return overlapping.select("doc_id", clipped_start.alias("start"), ids.alias("ids"))


def _read_tokens_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _read_shards_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")


def _with_start_positions(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    return skew_aware_join(tokens, shards, ["shard"]).select(
        "doc_id", (col("shard_start") + col("offset")).alias("start"), "n_tokens", "ids"
    )

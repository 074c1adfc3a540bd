"""Encode and decode documents with a byte-level BPE tokenizer.

Spark counts the words in the corpus, and the most frequent are compiled with their token ids into
a transducer that every executor memory-maps. Other words fall back to exact BPE merging, so token
ids never depend on the lexicon's contents and a lexicon can be reused across corpora.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from spanloom.llm.bpe.pieces import expand_sequences, factorize_pieces, split_pieces
from spanloom.llm.bpe.transducer import MAX_WORD_BYTES, Transducer, compile_transducer
from spanloom.llm.bpe.vocabulary import Vocabulary, read_tokenizer
from spanloom.llm.common.artifacts import read_arrays, write_arrays
from spanloom.llm.common.documents import long_id, valid_text
from spanloom.llm.common.ragged import Ragged
from spanloom.llm.common.tasks import chunk_ranges, map_tasks, rebatch_by_size
from spanloom.operators.in_task import Batches, Columns

_CHUNK_BYTES = 2 * 2**20
_CHUNK_IDS = 2**19


@dataclass(frozen=True)
class Lexicon:
    """A tokenizer vocabulary and the serialized transducer compiled for it."""

    vocabulary: Vocabulary
    image: bytes


def compile_lexicon(
    documents: DataFrame, tokenizer_path: str | None = None, n_words: int = 100_000
) -> Lexicon:
    """Compile a lexicon from the special tokens and the ``n_words`` most frequent words.

    Words that occur only once are excluded. Frequency ties are broken by byte order.
    """
    vocabulary = Vocabulary.parse(read_tokenizer(tokenizer_path))
    frequent_words = (
        _count_words(documents, list(vocabulary.special))
        .filter((col("n") > 1) & (length("word") <= MAX_WORD_BYTES))
        .orderBy(desc("n"), "word")
        .limit(n_words)
        .toArrow()["word"]
        .combine_chunks()
    )
    ids = vocabulary.merge(Ragged.from_arrow(frequent_words)).to_lists()
    entries = dict(zip(frequent_words.to_pylist(), ids.to_pylist()))
    entries.update(
        {token: [token_id] for token, token_id in vocabulary.special.items()}
    )
    return Lexicon(vocabulary, compile_transducer(entries))


def write_lexicon(spark: SparkSession, lexicon: Lexicon, path: str) -> None:
    """Save a lexicon to a new file at ``path``, so later runs can skip the word count pass."""
    image = np.frombuffer(lexicon.image, np.uint8)
    write_arrays(
        spark,
        path,
        "lexicon",
        image=image,
        tokenizer=_vocabulary_digest(lexicon.vocabulary),
    )


def read_lexicon(
    spark: SparkSession, path: str, tokenizer_path: str | None = None
) -> Lexicon:
    """The lexicon that :func:`write_lexicon` wrote. One of another tokenizer is refused."""
    arrays = read_arrays(spark, path, "lexicon")
    vocabulary = Vocabulary.parse(read_tokenizer(tokenizer_path))
    if str(arrays["tokenizer"]) != _vocabulary_digest(vocabulary):
        raise ValueError(f"{path} was compiled for another tokenizer")
    return Lexicon(vocabulary, arrays["image"].tobytes())


def encode(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each row's ``doc_id`` and untruncated token ``ids``, matching the tokenizers library.

    Special tokens are not added, but any that appear literally in the text map to their ids. Null
    text yields an empty array. Duplicate rows and rows with a null id are encoded normally, extra
    columns are ignored, and empty input yields an empty result.
    """
    return _encode(documents, lexicon, and_decode=False)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from ``ids``, keeping special tokens.

    Null and unknown ids are skipped, a null array is treated as empty, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    broadcast_vocab = _broadcast_vocabulary(encoded.sparkSession, vocabulary)

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        vocabulary = Vocabulary(**broadcast_vocab.value)
        for batch in batches:
            for start, end in chunk_ranges(batch["ids"].offsets.to_numpy(), _CHUNK_IDS):
                id_lists = batch["ids"][start:end]
                ids = Ragged.from_lengths(
                    id_lists.flatten().fill_null(-1).to_numpy(),
                    id_lists.value_lengths().fill_null(0).to_numpy(),
                )
                yield {
                    "doc_id": batch["doc_id"][start:end],
                    "text": vocabulary.decode(ids),
                }

    ids_df = encoded.select(long_id(), col("ids").cast("array<int>"))
    return map_tasks(ids_df, decode_batches, "doc_id long, text string")


def round_trip(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the output of :func:`encode` plus the ``text`` that :func:`decode` would produce.

    Both steps run in one task, since chaining them would need two Python workers per core.
    """
    return _encode(documents, lexicon, and_decode=True)


def _encode(documents: DataFrame, lexicon: Lexicon, and_decode: bool) -> DataFrame:
    spark = documents.sparkSession
    file_name = _distribute_file(spark, lexicon.image)
    broadcast_vocab = _broadcast_vocabulary(spark, lexicon.vocabulary)

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        vocabulary = Vocabulary(**broadcast_vocab.value)
        transducer = Transducer(SparkFiles.get(file_name))
        for chunk in rebatch_by_size(batches, chunk_bytes=_CHUNK_BYTES):
            text_pieces, pieces = factorize_pieces(Ragged.from_arrow(chunk["text"]))
            piece_words, words = split_pieces(pieces, vocabulary.special)
            is_known, known_ids = transducer.look_up(words)
            word_token_ids = Ragged.interleave(
                is_known, known_ids, vocabulary.merge(words.take(~is_known))
            )
            ids = expand_sequences(
                text_pieces, expand_sequences(piece_words, word_token_ids)
            )
            decoded = {"text": vocabulary.decode(ids)} if and_decode else {}
            yield {"doc_id": chunk["doc_id"], "ids": ids.to_lists(), **decoded}

    schema = "doc_id long, ids array<int>" + (", text string" if and_decode else "")
    return map_tasks(documents.select(long_id(), valid_text()), encode_batches, schema)


def _count_words(documents: DataFrame, special_tokens: list[bytes]) -> DataFrame:
    def compute_partial_counts(batches: Batches) -> Iterator[Columns]:
        for chunk in rebatch_by_size(batches, chunk_bytes=_CHUNK_BYTES):
            text_pieces, pieces = factorize_pieces(Ragged.from_arrow(chunk["text"]))
            piece_words, words = split_pieces(pieces, special_tokens)
            counts = np.bincount(
                piece_words.values, np.bincount(text_pieces.values)[piece_words.owners]
            )
            yield {"word": words.to_binary(), "n": counts.astype(np.int64)}

    counts = map_tasks(
        documents.select(valid_text()), compute_partial_counts, "word binary, n long"
    )
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _vocabulary_digest(vocabulary: Vocabulary) -> str:
    """Return a SHA-256 digest of the tables and special tokens that determine token ids."""
    tables = (
        vocabulary.byte_ids,
        vocabulary.pairs,
        vocabulary.ranks,
        vocabulary.merged,
    )
    special_bytes = repr(sorted(vocabulary.special.items())).encode()
    return hashlib.sha256(
        np.concatenate(tables).astype("<i8").tobytes() + special_bytes
    ).hexdigest()


def _distribute_file(spark: SparkSession, content: bytes) -> str:
    """Distribute a file to all executors, including those added later, and return its name."""
    name = f"{hashlib.sha256(content).hexdigest()}.lexicon"
    if not any(uri.endswith(name) for uri in spark.sparkContext.listFiles):
        # The SparkFiles root directory exists for exactly as long as executors may fetch the file.
        source = Path(SparkFiles.getRootDirectory(), "lexicons", name)
        source.parent.mkdir(exist_ok=True)
        source.write_bytes(content)
        spark.sparkContext.addFile(str(source))
    return name


def _broadcast_vocabulary(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast only the fields, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(vars(vocabulary))

"""Queries that run each corpus operator on a full table and return a compact result."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from spanloom.llm import (
    jaccard_join,
    language_id,
    mixing,
    quality_classifier,
    quality_rules,
    suffix_dedup,
    token_store,
)
from spanloom.llm.ann.graph import build_index
from spanloom.llm.ann.search import search_to_recall
from spanloom.llm.bpe import codec
from spanloom.llm.common.ragged import Ragged
from spanloom.llm.common.tasks import map_tasks
from spanloom.llm.html.templates import extract_main_text
from spanloom.operators.in_task import Batches, Columns
from spanloom.sources.scratch import new_scratch_path

END_ID = 2
MIX = {"weights": (3, 1, 2), "budget_ratio": 1.5, "max_epochs": 2}


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict on all of them."""
    documents = read_corpus_table(spark, data_dir)
    model = language_id.fit_language_model(documents.filter(~_is_held_out()))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), *predictions.columns[1:]
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on 75% of the labels and score all documents.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    documents = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    model = quality_classifier.fit_quality_model(documents, labels)
    scored = quality_classifier.score_quality(
        documents, model, col("source"), col("lang")
    )
    return scored.withColumn("held_out", _is_held_out())


def store_tokens(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write token ids to the store, then read back each document's offset, length and checksum."""
    store = store or new_scratch_path(spark, "tokens")
    token_store.write_tokens(read_corpus_table(spark, data_dir), store, END_ID)

    def compute_checksums(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            token_arrays = Ragged.from_arrow(batch["ids"]).split()
            yield {
                **{name: batch[name] for name in ("doc_id", "start", "n_tokens")},
                "ids_crc32": [zlib.crc32(ids.astype("<u4")) for ids in token_arrays],
            }

    return map_tasks(
        token_store.read_tokens(spark, store),
        compute_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its character count."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words to sample per document for a mix 1.5 times the corpus size."""
    return mixing.plan_mix(read_corpus_table(spark, data_dir), **MIX)


def join_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at 0.9 Jaccard similarity on three-word shingles."""
    config = jaccard_join.SimilarityConfig(shingle_words=3, threshold=0.9)
    return jaccard_join.similarity_components(
        read_corpus_table(spark, data_dir), config
    )


def cut_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte windows and return each document's removal counts and output digest."""
    return suffix_dedup.find_repeats(
        read_corpus_table(spark, data_dir), window=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir)
    return codec.round_trip(documents, codec.compile_lexicon(documents)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main measurements, failed rules and standard policy decision."""
    ledger = quality_rules.write_ledger(read_corpus_table(spark, data_dir))
    base_failed = quality_rules.fails_any(col("failures"), quality_rules.BASE_RULES)
    return quality_rules.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        "failures",
        "policy",
    )


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20, excluding itself.

    The search is widened until it reaches 90% recall on a sample of 500 query vectors.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    return search_to_recall(build_index(embeddings), queries, k=20, exclude_self=True)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2

"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every result is written to the shared checkpoint directory and read back, so losing an executor
only reruns tasks of the current stage. All stages except the last preserve their input columns.

Rows with a null ``doc_id`` are dropped, and duplicate ids are resolved by keeping the row with
the greatest text value. Null and empty texts fail the quality rules. Other nulls and extra
columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from spanloom.llm import jaccard_join, mixing, quality_rules, suffix_dedup
from spanloom.llm.bpe import codec
from spanloom.llm.common.staging import stage_and_clean_up
from spanloom.llm.queries import MIX, read_corpus_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy."""
    return quality_rules.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.SimilarityConfig(5, 0.8)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier 100-byte substrings and drop documents that end up empty."""
    return suffix_dedup.remove_repeats(docs, window=100)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Repeated documents keep their id."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, **MIX))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row into ``doc_id``, ``n_tokens``, ``ids`` and a hash of the decoded text."""
    return codec.round_trip(docs, codec.compile_lexicon(docs)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, keeping only the final output."""

    def run_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir)
        for _, apply_stage in STAGES[:-1]:
            docs = stage_and_clean_up(spark, partial(apply_stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return stage_and_clean_up(spark, run_stages)

"""Tests for each corpus pipeline stage, and for every query on empty input tables."""

from collections import Counter

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spanloom.llm import queries
from spanloom.llm.common.staging import stage
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_edge_case_corpus,
    collect_rows,
)

pytestmark = pytest.mark.in_parallel

QUERIES = [
    corpus_pipeline.run,
    queries.find_neighbours,
    queries.join_similar,
    queries.extract_pages,
    queries.predict_languages,
    queries.score_quality,
    queries.store_tokens,
    queries.mix_sources,
    queries.cut_repeats,
    queries.encode_and_decode,
    queries.judge_by_rules,
]
# IDs of the edge-case documents that each stage is expected to drop.
DROPPED_IDS_BY_STAGE = {
    "quality_rules": {-1, 0, 1, 2, 3, 4, 8, 9},
    "near_duplicates": {6},
    "repeated_passages": {6},
    "source_mixing": {-1, 0, 1},
}


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in ("documents", "labels", "pages", "embeddings"):
        schema = ds.dataset(f"{data_dir}/{table}.parquet").schema
        pq.write_table(schema.empty_table(), output_dir / f"{table}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("name, apply_stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases(spark, name, apply_stage):
    documents = make_edge_case_corpus(spark)
    result = apply_stage(spark, documents, "")
    rows = collect_rows(result)
    if name in DROPPED_IDS_BY_STAGE:
        assert result.dtypes == documents.dtypes
        assert {
            row["doc_id"] for row in rows
        } == EDGE_CASE_TEXTS.keys() - DROPPED_IDS_BY_STAGE[name]
        assert {row[column] for row in rows for column in documents.columns[5:]} == {
            "extra"
        }
    else:
        assert len(rows) == documents.count()


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tokenizer):
    data_dir = sample_dir("sf0.001")
    stage_dfs = [queries.read_corpus_table(spark, data_dir)]
    for _, apply_stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage(apply_stage(spark, stage_dfs[-1], data_dir)))
    raw, filtered, deduplicated, cleaned = (
        collect_by_id(df, "text") for df in stage_dfs[:4]
    )

    assert filtered.items() < raw.items() and len(filtered) > 0.7 * len(raw)
    components = brute_force.find_connected_components(filtered, 5, 0.8)
    assert (
        deduplicated
        == {doc_id: filtered[doc_id] for _, doc_id in components.values()}
        != filtered
    )
    repeats = brute_force.remove_repeated_passages(deduplicated, 100)
    remaining_texts = {
        doc_id: kept_bytes.decode(errors="ignore")
        for doc_id, (_, _, kept_bytes) in repeats.items()
    }
    assert (
        cleaned
        == {doc_id: text for doc_id, text in remaining_texts.items() if text.strip()}
        != deduplicated
    )

    mixed_counts = Counter(
        (row["doc_id"], row["text"]) for row in collect_rows(stage_dfs[4])
    )
    n_words = sum(len(brute_force.words(text)) for _, text in mixed_counts.elements())
    assert n_words == pytest.approx(
        1.5 * len(brute_force.words(" ".join(cleaned.values()))), abs=10
    )
    encoded_rows = collect_rows(stage_dfs[5])
    assert (
        Counter((row["doc_id"], tokenizer.decode(row["ids"])) for row in encoded_rows)
        == mixed_counts
    )

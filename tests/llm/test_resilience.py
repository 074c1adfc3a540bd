"""Tests that task retries and data skew do not affect results."""

import pytest
from pyspark import TaskContext

from spanloom.llm import jaccard_join, mixing, suffix_dedup, token_store
from spanloom.llm.common.relations import filter_duplicate_keys
from spanloom.llm.common.staging import stage_and_clean_up, stage
from spanloom.sources.files import HadoopFileSystem
from spanloom.sources.scratch import new_scratch_path
from tests.llm.corpora import make_corpus, apply_random_edits, prose
from tests.support.compare import assert_same_rows
from tests.support.plans import get_final_plan

pytestmark = pytest.mark.in_parallel


def stored_tokens(documents):
    path = new_scratch_path(documents.sparkSession, "tokens")
    token_store.write_tokens(documents, path, end_id=2)
    return token_store.read_tokens(documents.sparkSession, path)


def planned_mix(documents):
    return mixing.plan_mix(documents, (1, 2), budget_ratio=0.7)


@pytest.mark.parametrize(
    "operator",
    [
        jaccard_join.similarity_components,
        suffix_dedup.find_repeats,
        planned_mix,
        stored_tokens,
    ],
)
def test_task_retries_do_not_change_results(spark, operator):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost the executor")

    texts = {
        doc_id: apply_random_edits(prose(doc_id % 7, 90), doc_id % 3, doc_id)
        for doc_id in range(40)
    }
    documents = make_corpus(
        spark, texts, source={doc_id: "ab"[doc_id % 2] for doc_id in texts}
    ).coalesce(2)
    flaky_df = documents.mapInArrow(fail_first_attempt, documents.schema)
    assert_same_rows(operator(flaky_df), operator(documents))


def test_hot_key_triggers_aqe_skew_join(spark, as_if_large, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "xxhash64(if(id % 3 = 0, 0, id)) AS token"
    )
    duplicates_df = filter_duplicate_keys(skewed_df, "token")
    assert "skew=true" in get_final_plan(duplicates_df)
    assert_same_rows(duplicates_df.groupBy("occurrences").count(), [(10_000, 10_000)])


def test_stage_and_clean_up_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(stage(spark.range(3)))
        return intermediate_dfs[0]

    assert stage_and_clean_up(spark, build).count() == 3
    assert not any(
        HadoopFileSystem(spark, path).exists(path)
        for path in intermediate_dfs[0].inputFiles()
    )

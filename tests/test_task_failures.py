"""Tests that retrying partially completed tasks neither loses nor duplicates rows."""

import pytest
from pyspark import TaskContext

from spanloom.operators import export, trees
from spanloom.sources.readers import Inputs
from spanloom.sources.scratch import stage
from spanloom.sources.span_store import span_store, write_span_log
from tests.support.compare import assert_same_rows


@pytest.fixture
def log(spark, awkward_dir):
    return Inputs(spark, awkward_dir).span_log


@pytest.fixture
def flaky_log(log):
    """Return the span log with each task's first attempt failing after it emits one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost the executor")

    return log.mapInArrow(fail_first_attempt, log.schema)


def test_staging_tolerates_task_retries(log, flaky_log):
    assert_same_rows(stage(flaky_log), log)


def test_store_append_tolerates_task_retries(spark, log, flaky_log, tmp_path):
    store = span_store(spark, str(tmp_path))
    write_span_log(flaky_log, store)
    assert_same_rows(store.read().drop("finish_month"), log)


def test_oversized_trace_splitting_tolerates_task_retries(log, flaky_log):
    assert_same_rows(
        trees.span_self_time(flaky_log, tree_limit=10), trees.span_self_time(log)
    )


def test_batch_numbering_tolerates_task_retries(log, flaky_log):
    def export_batches(spans_df, trace_limit: int):
        batches_df = export.export_trace_batches(spans_df, 4, trace_limit)
        return batches_df.select("traceId", "batch_num", "spans.id")

    assert_same_rows(export_batches(flaky_log, 6), export_batches(log, 1000))

"""Tests for versioned tables and scratch folders."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from spanloom.sources import scratch
from spanloom.sources.schemas import LONG, SchemaMismatch, build_schema
from spanloom.sources.tables import (
    ConcurrentModificationError,
    LoadId,
    MergeTable,
    Table,
    reset_table,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import count_shuffles


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens a new handle to the same table, simulating a separate job."""
    return lambda: Table(spark, str(tmp_path), build_schema(id=LONG))


def collect_ids(table: Table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_append_is_idempotent_per_load_id(spark, open_table):
    for row_id, load_id in enumerate(
        [LoadId("a", 0), LoadId("a", 1), LoadId("a", 1), LoadId("a", 0), LoadId("b", 0)]
    ):
        open_table().append(spark.range(row_id, row_id + 1), load_id)
    assert collect_ids(open_table()) == [0, 1, 4]


def test_failure_before_publish_leaves_table_unchanged(spark, open_table, monkeypatch):
    failing_table = open_table()
    failing_table.append(spark.range(2))
    monkeypatch.setattr(failing_table.files, "move", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_table.replace(spark.range(5, 7), load=LoadId("a"))
    assert collect_ids(open_table()) == [0, 1]
    open_table().replace(spark.range(5, 7), load=LoadId("a"))
    assert collect_ids(open_table()) == [5, 6]
    assert len(open_table().unused_folders()) == 2


def test_reads_have_snapshot_isolation(spark, open_table):
    table = open_table()
    table.append(spark.range(3))
    snapshot_df = table.read()
    table.truncate()
    assert (snapshot_df.count(), table.read().count()) == (3, 0)


def test_replace_preserves_concurrent_appends_and_rejects_conflicting_rewrites(
    spark, open_table
):
    table = open_table()
    original_folders = table.append(spark.range(1))
    open_table().append(spark.range(5, 6))
    table.replace(spark.range(1, 2), original_folders)
    assert collect_ids(table) == [1, 5]
    with pytest.raises(ConcurrentModificationError):
        open_table().replace(spark.range(2, 3), original_folders)


def test_current_returns_latest_version(open_table):
    table = open_table()
    for version in range(1, 20):
        table.publish({})
        assert open_table().current().number == version


def test_append_rejects_mismatched_schema(spark, open_table):
    with pytest.raises(SchemaMismatch, match="id: expected bigint, found int"):
        open_table().append(spark.range(1).selectExpr("int(id) AS id"))


def test_store_cannot_be_reopened_with_different_schema(spark, open_table, tmp_path):
    open_table().create()
    with pytest.raises(SchemaMismatch, match="different kind of store"):
        Table(spark, str(tmp_path), build_schema(other=LONG)).truncate()


def test_reset_creates_or_truncates_table_with_template_schema(
    spark, open_table, tmp_path
):
    for _ in range(2):
        table = reset_table(spark, str(tmp_path / "copy"), like=open_table())
        assert (table.read().dtypes, collect_ids(table)) == ([("id", "bigint")], [])
        table.append(spark.range(2))


def test_load_can_be_reapplied_after_reset(spark, open_table, tmp_path):
    for _ in range(2):
        table = reset_table(spark, str(tmp_path), like=open_table())
        table.append(spark.range(2), LoadId("nightly"))
        assert collect_ids(table) == [0, 1]


def test_empty_append_adds_no_folder(spark, open_table):
    assert open_table().append(spark.range(0), LoadId("a")) == []
    assert open_table().current().has_applied(LoadId("a"))


@pytest.mark.in_parallel
def test_folder_count_stays_bounded_over_many_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path), build_schema(id=LONG, part=LONG), ["part"])
    max_folders = 0
    for row_id in range(200):
        table.append(spark.sql(f"SELECT {row_id}L AS id, 0L AS part"))
        table.merge_small_folders(["id"])
        max_folders = max(max_folders, len(table.current().folders))
    assert max_folders <= 7 + 7 + 2
    assert collect_ids(table) == list(range(200))


@pytest.mark.in_parallel
def test_upsert_bounds_folder_count_and_keeps_one_row_per_key(spark, tmp_path):
    table = MergeTable(
        spark,
        str(tmp_path),
        build_schema(id=LONG, total=LONG),
        lambda df: df.groupBy("id").agg(F.sum("total").alias("total")),
    )
    for count in range(1, 8):
        assert table.upsert(
            spark.range(count).selectExpr("id", "1L AS total"), LoadId("a", count)
        )
        assert len(table.current().folders) == count.bit_count()
    assert not table.upsert(table.read(), LoadId("a", 7))
    expected = [(key, 7 - key) for key in range(7)]
    assert_same_rows(table.read(), expected)

    table.consolidate()
    assert count_shuffles(table.read()) == 0
    assert_same_rows(table.read_uncombined(), expected)


def test_scratch_scope_deletes_only_its_own_staged_files(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(scratch.stage(spark.range(1)))
    with scratch.scratch_scope(spark):
        inner_file = get_first_input_file(scratch.stage(spark.range(1)))
        assert inner_file.is_relative_to(urlparse(scratch.get_scratch_root(spark)).path)
    assert outer_file.exists() and not inner_file.exists()


def test_scratch_root_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(spark)

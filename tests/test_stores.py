"""Tests for the data persisted by the span, session and application span stores."""

import json
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from spanloom.functions.ids import span_id_from_hex, trace_id_from_hex
from spanloom.plans import applications, exports, stores
from spanloom.sources import app_span_store, node_logs, session_store, span_store
from spanloom.sources.readers import Inputs, read_span_log
from spanloom.sources.schemas import APP_SPANS, SchemaMismatch
from spanloom.sources.tables import LoadId, Table, VersionedFolder
from spanloom.sources.trace_store import TraceStore, set_up_store
from tests.support import rows
from tests.support.compare import assert_same_rows, normalize_rows
from tests.support.plans import count_shuffles


@pytest.fixture
def inputs(spark, awkward_dir) -> Inputs:
    return Inputs(spark, awkward_dir)


@pytest.fixture
def spans(spark, tmp_path) -> Table:
    return span_store.span_store(spark, str(tmp_path / "spans"))


def list_data_files(table: Table) -> list[Path]:
    return [Path(unquote(urlparse(uri).path)) for uri in table.read().inputFiles()]


def assert_files_sorted(table: Table, sort_columns: list[str]) -> None:
    for path in list_data_files(table):
        stored_rows = normalize_rows(
            pq.ParquetFile(path).read(sort_columns).select(sort_columns)
        )
        assert stored_rows == sorted(stored_rows)


def test_append_writes_sorted_month_partitions_and_preserves_existing_files(
    inputs, spans
):
    span_store.write_span_log(inputs.span_log, spans)
    initial_mtimes = {path: path.stat().st_mtime_ns for path in list_data_files(spans)}
    span_store.write_span_log(inputs.span_log, spans)

    assert (
        initial_mtimes.items()
        < {path: path.stat().st_mtime_ns for path in list_data_files(spans)}.items()
    )
    assert {path.parent.name for path in initial_mtimes} == {
        "finish_month=202502",
        "finish_month=202503",
    }
    assert_files_sorted(spans, span_store.ROW_ORDER)
    assert_same_rows(
        spans.read().drop("finish_month"), inputs.span_log.union(inputs.span_log)
    )


def test_rejects_input_that_violates_schema(spark, inputs, spans, tmp_path):
    log_df = inputs.span_log
    for invalid_df in (
        log_df.drop("hostname"),
        log_df.withColumn("extra", lit(1)),
        log_df.withColumn("span_id", lit(1)),
    ):
        with pytest.raises(SchemaMismatch):
            span_store.write_span_log(invalid_df, spans)
    with pytest.raises(Exception, match="must not hold nulls"):
        span_store.write_span_log(
            log_df.withColumn("hostname", expr("nullif(hostname, 'a')")), spans
        )
    log_df.drop("attribute").write.parquet(str(tmp_path / "partial"))
    with pytest.raises(SchemaMismatch, match="attribute"):
        read_span_log(spark, str(tmp_path / "partial"), check=True)
    assert spans.read().isEmpty()


def test_compaction_is_crash_safe_and_idempotent(inputs, spans, monkeypatch):
    spans.append(span_store.with_finish_month(inputs.span_log).repartition(6))
    initial_file_count = len(list_data_files(spans))
    distinct_rows = set(normalize_rows(spans.read()))

    span_store.compact_span_log(spans, [202502])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(spans, "publish", lambda *_: 1 / 0)
        span_store.compact_span_log(spans, [202503])
    assert set(normalize_rows(spans.read())) == distinct_rows

    for _ in range(2):
        span_store.compact_span_log(spans)
        assert_same_rows(spans.read(), distinct_rows)
    assert len(list_data_files(spans)) < initial_file_count
    assert_files_sorted(spans, span_store.ROW_ORDER)


def test_compaction_skips_unnecessary_rewrites(spark, spans):
    def append_spans(*span_ids: int) -> None:
        span_store.write_span_log(
            rows.make_df(spark, "span_log", map(rows.span, span_ids)), spans
        )

    append_spans(1, 1)
    span_store.compact_span_log(spans)
    compacted_files = list_data_files(spans)
    span_store.compact_span_log(spans)
    assert list_data_files(spans) == compacted_files

    append_spans(1, 2)
    append_spans(2)
    span_store.compact_span_log(spans, only_new=True)
    assert set(compacted_files) < set(list_data_files(spans))
    assert_same_rows(spans.read().select("span_id"), [(1,), (1,), (2,)])
    span_store.compact_span_log(spans)
    assert_same_rows(spans.read().select("span_id"), [(1,), (2,)])


def test_compaction_deduplicates_and_sorts_in_one_shuffle(spark, spans, monkeypatch):
    tagged = rows.span(1, attributes={"a": "1", "b": "2"})
    reordered = rows.span(1, attributes={"b": "2", "a": "1"})
    expected = [tagged, rows.span(1), rows.span(1, host="b"), rows.span(2, finish=5)]
    for batch in ([*expected, tagged], [reordered, *expected]):
        span_store.write_span_log(rows.make_df(spark, "span_log", batch), spans)
    shuffle_counts = []
    original_replace = spans.replace

    def count_shuffles_and_replace(compacted_df, *args, **kwargs):
        shuffle_counts.append(count_shuffles(compacted_df))
        original_replace(compacted_df, *args, **kwargs)

    monkeypatch.setattr(spans, "replace", count_shuffles_and_replace)
    span_store.compact_span_log(spans)
    assert_same_rows(
        spans.read().drop("finish_month"), rows.make_df(spark, "span_log", expected)
    )
    assert_files_sorted(spans, span_store.ROW_ORDER)
    assert shuffle_counts == [1]


def test_logs_and_query_index_are_compressed_with_zstd(spark, inputs, tmp_path):
    store = TraceStore(spark, str(tmp_path))
    store.append(inputs.span_log, inputs.query_log)
    for table in (store.spans, store.events, store.query_index.entries):
        columns = [
            pq.read_metadata(path).row_group(0).column(0)
            for path in list_data_files(table)
        ]
        assert {column.compression for column in columns} == {"ZSTD"}


def test_sessions_are_sharded_sorted_and_replaced(spark, inputs, tmp_path):
    table = session_store.session_store(spark, str(tmp_path))
    for _ in range(2):
        session_store.replace_sessions(inputs.user_sessions, table)
    assert_same_rows(
        table.read().drop(*session_store.PARTITION_COLUMNS), inputs.user_sessions
    )
    assert {path.parent.name for path in list_data_files(table)} == {
        "shard=1",
        "shard=2",
    }
    assert_files_sorted(table, session_store.SORT_COLUMNS)


def test_logs_of_hosts_outside_topology_are_not_read(inputs, tmp_path):
    node_logs.write_node_logs(inputs.span_log, str(tmp_path))
    (tmp_path / "node=host-retired").mkdir()
    # Deliberately corrupt file: any attempt to read it fails the test.
    (tmp_path / "node=host-retired" / "part.parquet").write_text("not a table")
    expected_count = inputs.span_log.join(inputs.topology, "hostname").count()
    assert (
        len(node_logs.union_shards(str(tmp_path), inputs.topology).collect())
        == expected_count
    )


def test_ingest_stores_or_quarantines_each_row_exactly_once(spark, inputs, tmp_path):
    root, raw_df = str(tmp_path), inputs.app_spans
    report = app_span_store.ingest_app_spans(raw_df, root, LoadId("upload"))
    assert app_span_store.ingest_app_spans(
        raw_df, root, LoadId("upload")
    ) == app_span_store.IngestReport(0, 0, 0)

    stored_df = app_span_store.app_span_store(spark, root).read()
    rejected_df = (
        app_span_store.quarantine_table(spark, root).read().filter("reason IS NOT NULL")
    )
    assert (report.spans, report.rejected) == (stored_df.count(), rejected_df.count())
    assert report.traces == stored_df.select("TraceId").distinct().count()
    assert report.rejected > 0 and report.spans + report.rejected == raw_df.count()


def test_tail_sampling_stores_exactly_the_sampled_traces(spark, inputs, tmp_path):
    sampled_df = applications.tail_sample_traces(spark, inputs.folder, str(tmp_path))
    expected_df = inputs.app_spans.join(sampled_df, "trace_id", "left_semi")
    assert_same_rows(Table(spark, str(tmp_path), APP_SPANS).read(), expected_df)


def test_span_export_round_trips(spark, inputs):
    restored_df = exports.export_spans(spark, inputs.folder).select(
        trace_id_from_hex("traceId"),
        span_id_from_hex("id"),
        span_id_from_hex("parentId"),
        "name",
        "timestamp",
        expr("timestamp + duration"),
    )
    assert_same_rows(
        restored_df, inputs.span_log.drop("finish_date", "attribute", "hostname")
    )


def test_each_batch_is_exported_as_one_json_line_with_sorted_spans(spark, tmp_path):
    span_rows = [rows.span(2**63, 0, 5), rows.span(9, 2**63, 5), rows.span(1, 9, 7)]
    data_dir = rows.write_tables(tmp_path, span_log=span_rows)
    exports.export_trace_batches(spark, data_dir, str(tmp_path / "out"), batch_size=2)
    lines = [
        line
        for path in (tmp_path / "out").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    batches = {
        document["batch_num"]: document["spans"] for document in map(json.loads, lines)
    }
    ids = {
        n: [(span["id"], span["parentId"]) for span in batch]
        for n, batch in batches.items()
    }
    assert ids == {
        1: [("0000000000000009", "8000000000000000"), ("8000000000000000", "")],
        2: [("0000000000000001", "0000000000000009")],
    }


def test_setup_with_missing_input_fails_before_truncating(spark, inputs, tmp_path):
    root = str(tmp_path / "store")
    loaded_count = set_up_store(inputs, root)["span_log"].count()
    rows.write_file(tmp_path / "incomplete" / "span_log.parquet", "span_log", [])
    with pytest.raises(Exception, match="query_log"):
        set_up_store(Inputs(spark, str(tmp_path / "incomplete")), root)
    assert span_store.span_store(spark, root).read().count() == loaded_count > 0


def test_compaction_handles_concurrent_folder_merge(spark, spans, monkeypatch):
    for span_id in (1, 1, 2):
        span_store.write_span_log(
            rows.make_df(spark, "span_log", [rows.span(span_id)]), spans
        )
    folders_to_merge = list(spans.current().folders)[-1:]
    original_publish = spans.publish

    def publish_after_concurrent_merge(*args):
        monkeypatch.undo()
        spans.replace(spans.read(folders_to_merge), folders_to_merge)
        original_publish(*args)

    monkeypatch.setattr(spans, "publish", publish_after_concurrent_merge)
    span_store.compact_span_log(spans)
    assert_same_rows(spans.read().select("span_id"), [(1,), (2,)])


@pytest.mark.parametrize("job", [stores.store_span_log, stores.ingest_app_spans])
def test_failed_load_job_reruns_without_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, caplog, job
):
    side_effects = iter([VersionedFolder.publish, lambda *_: 1 / 0])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            VersionedFolder, "publish", lambda *args: next(side_effects)(*args)
        )
        job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), job(spark, awkward_dir))
    assert caplog.text.count("skipped") == 1


def test_merge_trace_bounds_loads_new_folders_and_logs_skipped_ones(
    spark, tmp_path, caplog
):
    for name in ("monday", "tuesday", "monday"):
        assert "skipped" not in caplog.text
        folder = rows.write_tables(tmp_path / name, span_log=[rows.span(1)])
        bounds_df = stores.merge_trace_bounds(
            spark, folder, str(tmp_path / "store"), load_dates=[]
        )
    assert_same_rows(bounds_df.select("span_count"), [(2,)])
    assert "skipped" in caplog.text


def test_compacting_existing_store_does_not_ingest_input(spark, awkward_dir, spans):
    span_store.write_span_log(
        rows.make_df(spark, "span_log", [rows.span(1)] * 2), spans
    )
    report_df = stores.compact_span_log(spark, awkward_dir, spans.root)
    assert_same_rows(report_df.select("rows_before", "rows_after"), [(2, 1)])

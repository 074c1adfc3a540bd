"""Tests for the command-line interface."""

import subprocess
import sys
from datetime import date, datetime, timezone
from pathlib import Path

import spanloom
from spanloom import cli
from spanloom.conventions import ROOTS_VIEW
from spanloom.plans import dashboard
from spanloom.sources.span_store import span_store
from tests.support.compare import assert_same_rows
from tests.support.rows import span, write_file


def test_options_are_parsed_by_type():
    parse = cli.build_parser().parse_args
    assert parse(
        ["query_ids", "in", "--now", "2025-01-01T03:00+02:00"]
    ).now == datetime(2025, 1, 1, 1, tzinfo=timezone.utc)
    assert parse(["store_span_log", "in", "--load-dates", "2025-01-02"]).load_dates == [
        date(2025, 1, 2)
    ]
    args = parse(["match_spans", "in", "--with-tags", "url=/?a=1", "--matches-only"])
    assert (args.with_tags, args.matches_only) == ({"url": "/?a=1"}, True)


def test_job_writes_full_result(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        cli.main(["traced_query", awkward_dir, "--query-id", "p", "--output", output])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output), dashboard.traced_query(spark, awkward_dir, "p")
    )


def test_sql_prints_rows(spark, awkward_dir, capsys):
    sql = f"SELECT upper(query_id) FROM {ROOTS_VIEW} WHERE query_id = :id"
    assert cli.main(["sql", awkward_dir, sql, "--bind", "id=o'clock-report"]) == 0
    assert "O'CLOCK-REPORT" in capsys.readouterr().out


def test_follow_and_compact_maintain_span_store(spark, tmp_path):
    write_file(
        tmp_path / "span_log.parquet" / "first.parquet", "span_log", [span(1), span(1)]
    )
    store_path = str(tmp_path / "store")
    assert cli.main(["compact", store_path]) == 1
    assert cli.main(["follow", "span_log", str(tmp_path), store_path, "--once"]) == 0
    assert cli.main(["compact", store_path, "--months", "197001"]) == 0
    assert span_store(spark, store_path).read().count() == 1


def test_ingest_logs_insert_counts(spark, awkward_dir, tmp_path, caplog):
    assert cli.main(["ingest_app_spans", awkward_dir, "--store", str(tmp_path)]) == 0
    assert "spans=" in caplog.text and "traces=" in caplog.text


def test_error_is_reported_with_nonzero_exit_code(tmp_path):
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "spanloom",
            "ingest_app_spans",
            str(tmp_path / "missing"),
        ],
        cwd=Path(spanloom.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert "spanloom ingest_app_spans: AnalysisException" in result.stderr

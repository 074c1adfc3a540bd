"""Tests for streaming jobs under late data, restarts and failures."""

from contextlib import suppress
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from spanloom.functions.times import DAY_US, HOUR_US, SECOND_US
from spanloom.operators.dashboard import span_rate as batch_span_rate
from spanloom.plans import streams
from spanloom.plans.catalog import JOBS
from spanloom.plans.defaults import NOW
from spanloom.sources.app_span_store import quarantine_table
from spanloom.sources.readers import Inputs, read_stream
from spanloom.sources.schemas import INPUT_TABLES
from spanloom.sources.span_store import compact_span_log, span_store
from spanloom.sources.tables import MERGE_FAN_IN, VersionedFolder
from spanloom.streaming import bursts, ingest, links, span_rate, users
from spanloom.streaming.batches import for_each_batch
from spanloom.streaming.live import follow
from spanloom.streaming.replay import replay
from tests.support.compare import assert_same_rows, normalize_rows
from tests.support.rows import (
    app_span,
    at,
    event,
    query_span,
    span,
    user_session,
    write_file,
)


class StreamHarness:
    """Manage the file source directories and target store for a streaming test."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.store = str(base_dir / "store")
        self._numbers = count()
        for table in INPUT_TABLES:
            (self.inbox / f"{table}.parquet").mkdir(parents=True)

    def deliver(self, **tables: list[dict]) -> None:
        for table, rows in tables.items():
            write_file(
                self.inbox / f"{table}.parquet" / f"{next(self._numbers)}.parquet",
                table,
                rows,
            )

    def stream(self, table: str):
        return read_stream(
            self.spark, str(self.inbox / f"{table}.parquet"), INPUT_TABLES[table]
        )

    def run(self, job: str, **tables: list[dict]) -> None:
        """Write the input rows, then resume the job until all available data is processed."""
        self.deliver(**tables)
        follow(
            self.spark, job, str(self.inbox), self.store, flush_ms=None
        ).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize(
    "published", [False, True], ids=["before the write", "after the write"]
)
def test_failed_batch_is_counted_exactly_once_after_restart(
    spark, feed, monkeypatch, published
):
    feed.run("span_rate", span_log=[span(1)])
    original_publish = VersionedFolder.publish

    def failing_publish(*args):
        if published:
            original_publish(*args)
        raise OSError("lost the machine")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedFolder, "publish", failing_publish)
        feed.run("span_rate", span_log=[span(2), span(3)])
    feed.run("span_rate", span_log=[span(4)])
    assert_same_rows(span_rate.span_rate_table(spark, feed.store).read(), [(0, 4)])


def test_store_can_be_compacted_while_stream_is_running(spark, feed):
    query = follow(spark, "span_log", str(feed.inbox), feed.store, flush_ms=50)
    try:
        feed.deliver(span_log=[span(1), span(1)])
        query.processAllAvailable()
        compact_span_log(span_store(spark, feed.store))
        feed.deliver(span_log=[span(2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        span_store(spark, feed.store).read().select("span_id"), [(1,), (2,)]
    )


def test_batch_from_new_checkpoint_is_not_skipped_as_duplicate(spark, feed, tmp_path):
    feed.deliver(span_log=[span(1)])
    store = span_store(spark, feed.store)
    for checkpoint_name in ("first", "second"):
        ingest.stream_span_log(
            feed.stream("span_log"), store, str(tmp_path / checkpoint_name), None
        ).awaitTermination()
    assert store.read().count() == 2


def test_micro_batch_folders_are_merged_without_deduplication(spark, feed):
    query = follow(spark, "span_log", str(feed.inbox), feed.store, flush_ms=10)
    try:
        for _ in range(MERGE_FAN_IN + 1):
            feed.deliver(span_log=[span(1)])
            query.processAllAvailable()
    finally:
        query.stop()
    store = span_store(spark, feed.store)
    assert (len(store.current().folders), store.read().count()) == (2, MERGE_FAN_IN + 1)


def test_final_counts_are_immutable_and_late_spans_are_recorded(spark, feed):
    table = span_rate.FinalSpanRate(spark, feed.store)
    feed.run(
        "final_span_rate",
        span_log=[span(1, start=at(0)), *[span(2, start=at(1000))] * 2],
    )
    assert_same_rows(table.counts(), [(at(0) // 1000, 1)])

    late_spans = [span(3, start=at(1)), span(4, start=at(399.999))]
    on_time_spans = [span(5, start=at(400)), *[span(6, start=at(0) + 2 * HOUR_US)] * 2]
    feed.run("final_span_rate", span_log=late_spans + on_time_spans)
    final_counts = {0: 1, 400: 1, 1000: 2}
    assert_same_rows(
        table.counts(), [(at(second) // 1000, n) for second, n in final_counts.items()]
    )
    assert_same_rows(table.late_spans().select("span_id"), [(3,), (4,)])


def test_future_dated_spans_do_not_make_other_spans_late(spark, feed):
    near_future_span = span(1, start=at(0) + 28 * DAY_US)
    far_future_spans = [span(2, start=at(0) + 80_000 * DAY_US)] * 3
    feed.run("final_span_rate", span_log=[near_future_span, *far_future_spans])
    feed.run("final_span_rate", span_log=[span(3, start=at(0)), span(4, start=at(1))])
    feed.run(
        "final_span_rate", span_log=[span(5, start=at(900)), span(6, start=at(901))]
    )
    table = span_rate.FinalSpanRate(spark, feed.store)
    assert_same_rows(table.report().drop("t").groupBy().sum(), [(2, 0, 3, 3)])
    assert_same_rows(table.future_spans().select("span_id"), [(2,)] * 3)


@pytest.mark.in_parallel
@pytest.mark.parametrize("receipts", [False, True], ids=["span log", "receipts"])
def test_finalized_late_future_and_pending_counts_sum_to_input(
    spark, sample_dir, receipts
):
    inputs = Inputs(spark, sample_dir("sf0.01"))
    spans_df = inputs.span_receipts if receipts else inputs.span_log
    result_df = streams.stream_span_rate_watermarked(
        spark, inputs.folder, receipts=receipts
    )
    report = normalize_rows(result_df)
    assert_same_rows(
        [(t, sum(counts)) for t, *counts in report], batch_span_rate(spans_df)
    )
    finalized, late, future, pending = (
        sum(column) for column in list(zip(*report))[1:]
    )
    assert (
        0 < late < finalized / 19
        and 0 < pending < finalized / 19
        and bool(future) == receipts
    )


@pytest.fixture(scope="session")
def crashing_stores():
    """Inject one failure per table in stores named ``stop-before`` or ``stop-after``.

    The failure occurs before or after the second batch is published, respectively.
    """
    original_publish = VersionedFolder.publish
    failed_roots = set()

    def flaky_publish(table, add, drop=(), load=None, **kwargs):
        should_fail = (
            "/stop-" in table.root
            and load
            and load.number == 1
            and table.root not in failed_roots
        )
        if not (should_fail and "/stop-before" in table.root):
            original_publish(table, add, drop, load, **kwargs)
        if should_fail:
            failed_roots.add(table.root)
            raise OSError("lost the machine")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedFolder, "publish", flaky_publish)
        yield


@pytest.mark.in_parallel
@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_resumed_replay_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, crashing_stores, name
):
    def run_with_retries(store_dir: Path) -> tuple[int, list[tuple], int]:
        for retries in range(3):
            with suppress(StreamingQueryException):
                result = normalize_rows(JOBS[name](spark, awkward_dir, str(store_dir)))
                return (
                    retries,
                    result,
                    quarantine_table(spark, str(store_dir)).read().count(),
                )
        raise AssertionError("the job never finished")

    _, expected, expected_rejected_count = run_with_retries(tmp_path / "steady")
    for store_name, should_fail in (
        ("stop-before", True),
        ("stop-after", True),
        ("steady", False),
    ):
        retries, result, rejected_count = run_with_retries(tmp_path / store_name)
        assert (retries > 0, rejected_count) == (should_fail, expected_rejected_count)
        assert_same_rows(result, expected)


def test_query_link_is_updated_when_better_match_arrives(
    spark, as_if_large, feed, tmp_path
):
    def run_and_get_links(**tables: list[dict]) -> dict:
        feed.deliver(**tables)
        table = links.QueryLinks(spark, feed.store)
        input_streams = feed.stream("span_log"), feed.stream("query_log")
        links.stream_link_queries(
            *input_streams, table, str(tmp_path / "checkpoint"), None, NOW
        ).awaitTermination()
        return dict(normalize_rows(table.read().select("span_id", "initial_query_id")))

    first_span = query_span(1, "q", at(1))
    assert run_and_get_links(span_log=[first_span, first_span]) == {1: None}
    assert run_and_get_links(query_log=[event("q", "retry", at(900))]) == {1: "retry"}
    assert run_and_get_links(query_log=[event("q", "true", at(2))]) == {1: "true"}
    assert run_and_get_links(span_log=[first_span, query_span(2, "q", at(3))]) == {
        1: "true",
        2: "retry",
    }


def test_late_span_merges_two_bursts(spark, feed):
    def run_and_get_bursts(*start_times: int) -> list[tuple]:
        feed.run("bursts", span_log=[span(1, start=start) for start in start_times])
        bursts_df = bursts.bursts_table(spark, feed.store).read()
        return sorted(normalize_rows(bursts_df.select("first_start_us", "span_count")))

    gap = 30 * SECOND_US
    assert run_and_get_bursts(0, 2 * gap, 3 * gap + 1) == [
        (0, 1),
        (2 * gap, 1),
        (3 * gap + 1, 1),
    ]
    assert run_and_get_bursts(gap) == [(0, 3), (3 * gap + 1, 1)]


def test_upsert_keeps_highest_ranked_span_revision_with_its_attributes(spark, feed):
    revised = app_span(
        0xAB, duration_ns=9, span_attributes={"try": "2"}, status_message="timed out"
    )
    feed.run(
        "app_spans", app_spans=[{**revised, "span_id": revised["span_id"].upper()}]
    )
    feed.run(
        "app_spans",
        app_spans=[app_span(0xAB, duration_ns=5), app_span(2, duration_ns=-1)],
    )
    (row,) = ingest.current_app_spans(spark, feed.store).read().collect()
    assert (row.duration_ns, row.span_attributes, row.status_message) == (
        9,
        {"try": "2"},
        "timed out",
    )
    assert_same_rows(
        quarantine_table(spark, feed.store).read().select("reason"),
        [("negative duration_ns",)],
    )


def test_out_of_order_session_adds_clicks_without_replacing_latest(spark, feed):
    feed.run("users", user_sessions=[user_session("u", 10, 16, "Rat")])
    feed.run("users", user_sessions=[user_session("u", 5, 3, "Bat")])
    users_df = users.current_users(users.users_table(spark, feed.store))
    assert_same_rows(users_df.drop("last_created_at"), [("u", 2, 19, 16, "Rat", True)])


def test_replay_delivers_all_rows_in_arrival_order(spark, feed):
    for span_ids in ([1, 2, 3, 4], [5], [6, 7, 8, 9]):
        feed.deliver(span_log=[span(span_id) for span_id in span_ids])
    batches = []

    def start_query(stream, **options):
        def collect_batch(batch_df, _):
            batches.append(sorted(row.span_id for row in batch_df.collect()))

        return for_each_batch(stream, collect_batch, **options)

    replay([Inputs(spark, str(feed.inbox)).span_log], start_query, feed.store, "inbox")
    assert batches == [[1, 2, 3], [4, 5, 6], [7, 8, 9]]

    feed.deliver(span_log=[span(10)])
    with pytest.raises(ValueError, match="has changed"):
        replay(
            [Inputs(spark, str(feed.inbox)).span_log], start_query, feed.store, "inbox"
        )

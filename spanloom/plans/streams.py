"""Jobs that backfill a streaming table by replaying stored input through its stream.

Each stream is stopped and resumed between batches. Replays are idempotent: ``data_dir`` is added to
the store exactly once, and rerunning a job on the same store processes only the remaining input.
To process files as they arrive instead, use :func:`spanloom.streaming.live.follow`.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, size

from spanloom.functions.spans import duration_us, is_terminal_event, is_query
from spanloom.plans.defaults import NOW
from spanloom.sources.readers import Inputs
from spanloom.sources.scratch import new_scratch_path
from spanloom.sources.span_store import span_store
from spanloom.streaming import bursts, ingest, links, span_rate, users
from spanloom.streaming.replay import replay


def stream_span_log(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream spans into the span store and summarize the store by month and node."""
    table = span_store(spark, store or new_scratch_path(spark, "span-store"))
    job = partial(ingest.stream_span_log, store=table)
    replay([Inputs(spark, data_dir).span_log], job, table.root, data_dir)
    return (
        table.read()
        .groupBy("finish_month", "hostname")
        .agg(
            count("*").alias("span_count"),
            count_distinct("trace_id").alias("trace_count"),
            F.sum(size("attribute")).alias("attribute_count"),
            F.sum(duration_us()).alias("total_duration_us"),
        )
    )


def stream_span_rate(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally update span counts per five-second bucket, with no limit on lateness."""
    table = span_rate.span_rate_table(
        spark, store or new_scratch_path(spark, "span-rate")
    )
    start_times = Inputs(spark, data_dir).span_log.select("start_time_us")
    replay(
        [start_times],
        partial(span_rate.stream_span_rate, table=table),
        table.root,
        data_dir,
    )
    table.consolidate()
    return table.read()


def stream_span_rate_watermarked(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    lateness_s: int = span_rate.LATENESS_S,
    receipts: bool = False,
) -> DataFrame:
    """Emit each five-second bucket's final span count once, and report the spans not included.

    Per bucket ``t``, a span is in ``span_count`` if it was counted, in ``late_count`` if the bucket
    had closed, in ``future_count`` if its event time is after its arrival, else in ``open_count``.
    ``receipts`` reads the collector's span receipts, which record arrival times, instead of the log.
    """
    inputs = Inputs(spark, data_dir)
    columns = ["trace_id", "span_id", "hostname", "start_time_us"]
    spans = inputs.span_receipts if receipts else inputs.span_log.select(columns)
    table = span_rate.FinalSpanRate(
        spark, store or new_scratch_path(spark, "final-span-rate")
    )
    job = partial(
        span_rate.stream_span_rate_watermarked, table=table, lateness_s=lateness_s
    )
    replay([spans], job, table.root, data_dir)
    return table.report()


def stream_app_span_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert application spans, keeping one current row per span across duplicates and updates."""
    store = store or new_scratch_path(spark, "app-spans")
    job = partial(ingest.stream_app_span_upsert, root=store)
    replay([Inputs(spark, data_dir).app_spans], job, store, data_dir)
    table = ingest.current_app_spans(spark, store)
    table.consolidate()
    return table.read().select(
        "trace_id",
        "span_id",
        "parent_span_id",
        "service_name",
        "span_name",
        "started_at",
        "duration_ns",
        "ended_at",
        "finish_date",
        "status_code",
    )


def stream_link_queries(
    spark: SparkSession, data_dir: str, store: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Link query spans to their initial query while streaming the span log and query log."""
    inputs = Inputs(spark, data_dir)
    store = store or new_scratch_path(spark, "query-links")
    table = links.QueryLinks(spark, store)
    logs = [
        inputs.span_log.filter(is_query()),
        inputs.query_log.filter(is_terminal_event()),
    ]
    replay(
        logs, partial(links.stream_link_queries, links=table, now=now), store, data_dir
    )
    table.consolidate()
    return table.read()


def stream_trace_bursts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Sessionize incoming spans into bursts of activity per trace."""
    table = bursts.bursts_table(spark, store or new_scratch_path(spark, "bursts"))
    span_log = Inputs(spark, data_dir).span_log
    spans = span_log.select(
        "trace_id", "operation_name", "start_time_us", "finish_time_us"
    )
    replay(
        [spans], partial(bursts.stream_trace_bursts, table=table), table.root, data_dir
    )
    table.consolidate()
    return table.read()


def stream_users_by_last_session(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally update each user's total clicks and latest session as sessions arrive."""
    table = users.users_table(spark, store or new_scratch_path(spark, "users"))
    job = partial(users.stream_users_by_last_session, table=table)
    replay([Inputs(spark, data_dir).user_sessions], job, table.root, data_dir)
    table.consolidate()
    return users.current_users(table)

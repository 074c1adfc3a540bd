"""Start streaming jobs by name, using input folders as file sources."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from spanloom.sources.readers import Inputs, read_stream
from spanloom.sources.schemas import INPUT_TABLES
from spanloom.sources.span_store import span_store
from spanloom.streaming import bursts, ingest, links, span_rate, users
from spanloom.streaming.batches import FLUSH_INTERVAL_MS


@dataclass(frozen=True)
class LiveJob:
    """A streaming job definition: its start function, input tables and target factory."""

    start: Callable[..., StreamingQuery]
    tables: Sequence[str]
    open_target: Callable[[SparkSession, str], object]


LIVE_JOBS = {
    "span_log": LiveJob(ingest.stream_span_log, ["span_log"], span_store),
    "app_spans": LiveJob(
        ingest.stream_app_span_upsert, ["app_spans"], lambda _, root: root
    ),
    "span_rate": LiveJob(
        span_rate.stream_span_rate, ["span_log"], span_rate.span_rate_table
    ),
    "final_span_rate": LiveJob(
        span_rate.stream_span_rate_watermarked, ["span_log"], span_rate.FinalSpanRate
    ),
    "query_links": LiveJob(
        links.stream_link_queries, ["span_log", "query_log"], links.QueryLinks
    ),
    "bursts": LiveJob(bursts.stream_trace_bursts, ["span_log"], bursts.bursts_table),
    "users": LiveJob(
        users.stream_users_by_last_session, ["user_sessions"], users.users_table
    ),
}


def follow(
    spark: SparkSession,
    job_name: str,
    data_dir: str,
    store: str,
    flush_ms: int | None = FLUSH_INTERVAL_MS,
    max_bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the named job, streaming files from the table folders of ``data_dir`` into ``store``.

    The checkpoint is kept under ``store``, so repeating the call resumes a stopped job.
    """
    job = LIVE_JOBS[job_name]
    inputs = Inputs(spark, data_dir)
    streams = [
        read_stream(spark, inputs.path(table), INPUT_TABLES[table], max_bytes_per_batch)
        for table in job.tables
    ]
    target = job.open_target(spark, store)
    return job.start(
        *streams, target, checkpoint=f"{store}/_checkpoint", flush_ms=flush_ms
    )

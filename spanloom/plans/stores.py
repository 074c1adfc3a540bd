"""Jobs that load and maintain stored tables, then report on their contents.

Loads are idempotent and identified by ``load_id``, which defaults to ``data_dir``. An interrupted
job is therefore safe to rerun: loads that are already committed are skipped with a warning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, size, unix_micros

from spanloom.conventions import ROOTS_VIEW, SESSIONS_VIEW, SPANS_VIEW
from spanloom.functions.spans import duration_us
from spanloom.functions.times import utc_date
from spanloom.incremental import trace_bounds
from spanloom.incremental.root_index import RootIndex
from spanloom.operators.skew import union_all
from spanloom.operators.time_range import split_by_date
from spanloom.plans.defaults import NOW
from spanloom.session import setting, new_isolated_session
from spanloom.sources import app_span_store, node_logs, span_store
from spanloom.sources.readers import Inputs
from spanloom.sources.scratch import new_scratch_path
from spanloom.sources.tables import LoadId
from spanloom.sources.trace_store import TraceStore, set_up_store

LEAST_FLUSHES = 24
MOST_ROWS_PER_FLUSH = 100_000

DAILY_ACTIVITY_REPORT = f"""
    WITH activity (moment, shard, spans, roots, sessions, clicks) AS (
        SELECT Timestamp, Shard, 1, 0, 0, 0 FROM {SPANS_VIEW}
        UNION ALL SELECT Start, NULL, 0, 1, 0, 0 FROM {ROOTS_VIEW}
        UNION ALL SELECT created_at, NULL, 0, 0, 1, clicks FROM {SESSIONS_VIEW}
    )
    SELECT :stage AS stage,
           date_from_unix_date(int(floor(unix_seconds(moment) / 86400))) AS day,
           sum(spans) AS span_count,
           count(DISTINCT shard) AS shard_count,
           sum(roots) AS root_count,
           sum(sessions) AS session_count,
           sum(clicks) AS total_clicks
    FROM activity GROUP BY day
"""


def setup_trace_store(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    now: datetime = NOW,
    repeat: bool | None = None,
) -> DataFrame:
    """Set up the trace store and return the row count of each relation.

    ``repeat`` reruns the idempotent setup. It defaults to true only for trial runs (no ``store``).
    """
    repeat = store is None if repeat is None else repeat
    store = store or new_scratch_path(spark, "trace-store")
    inputs = Inputs(spark, data_dir, check=True)
    relations = set_up_store(inputs, store, now)
    if repeat:
        relations = set_up_store(inputs, store, now)
    return union_all(
        [
            df.agg(lit(name).alias("relation"), count("*").alias("row_count"))
            for name, df in relations.items()
        ]
    )


def query_trace_store(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    later_from: date = date(2025, 3, 5),
    now: datetime = NOW,
) -> DataFrame:
    """Report a trace store's daily activity after setup, after more spans, and once fully loaded.

    The reader is opened once and shares only the store's path with the writer.
    """
    inputs = Inputs(spark, data_dir)
    span_batches, event_batches, session_batches = (
        split_by_date(df, date_column, [later_from])
        for df, date_column in (
            (inputs.span_log, col("finish_date")),
            (inputs.query_log, col("event_date")),
            (inputs.user_sessions, utc_date(unix_micros("created_at"))),
        )
    )
    writer = TraceStore(spark, store or new_scratch_path(spark, "trace-store"))
    writer.set_up(
        span_batches[0], event_batches[0], inputs.topology, session_batches[0]
    )
    reader = TraceStore(new_isolated_session(spark), writer.root, now)

    batches_by_stage = {
        "setup": {},
        "spans": {"log": span_batches[1]},
        "all": {"query_log": event_batches[1], "sessions": session_batches[1]},
    }
    reports = []
    for stage, batches in batches_by_stage.items():
        writer.append(**batches)
        reports.append(reader.sql(DAILY_ACTIVITY_REPORT, stage=stage))
    return union_all(reports)


def store_span_log(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    load_dates: Sequence[date] = (date(2025, 2, 25),),
    load_id: str | None = None,
) -> DataFrame:
    """Append the span log to the span store and summarize the store by day and node.

    Each date in ``load_dates`` starts a new load.
    """
    table = span_store.span_store(spark, store or new_scratch_path(spark, "span-store"))
    span_log = Inputs(spark, data_dir, check=True).span_log
    for load_number, batch in enumerate(
        split_by_date(span_log, col("finish_date"), load_dates)
    ):
        span_store.write_span_log(
            batch, table, LoadId(load_id or data_dir, load_number)
        )
    return (
        table.read()
        .groupBy("finish_date", "hostname", "finish_month")
        .agg(
            count("*").alias("span_count"),
            count_distinct("trace_id").alias("trace_count"),
            F.sum(size("attribute")).alias("attribute_count"),
            F.min("start_time_us").alias("first_start_us"),
            F.max("finish_time_us").alias("last_finish_us"),
            F.max("span_id").alias("max_span_id"),
        )
    )


def compact_span_log(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    land: bool | None = None,
) -> DataFrame:
    """Compact a span store and compare its row counts before and after.

    ``land`` first appends the span log as small, unsorted files to simulate frequent flushes. It
    defaults to true only for trial runs (no ``store``).
    """
    table = span_store.span_store(spark, store or new_scratch_path(spark, "span-store"))
    if store is None if land is None else land:
        span_log = span_store.with_finish_month(Inputs(spark, data_dir).span_log)
        rows_per_file = min(span_log.count() // LEAST_FLUSHES + 1, MOST_ROWS_PER_FLUSH)
        with setting(spark, "spark.sql.files.maxRecordsPerFile", str(rows_per_file)):
            table.append(span_log, LoadId(data_dir))

    group_keys = ["finish_date", "hostname"]
    stats_before = (
        table.read().groupBy(*group_keys).agg(count("*").alias("rows_before"))
    )
    span_store.compact_span_log(table)
    stats_after = (
        table.read()
        .groupBy(*group_keys)
        .agg(
            count("*").alias("rows_after"),
            F.sum(duration_us()).alias("total_duration_us"),
        )
    )
    return stats_before.join(stats_after, group_keys, "full")


def union_node_logs(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write one span log per node and union the logs of the nodes in the topology."""
    inputs = Inputs(spark, data_dir)
    store = store or new_scratch_path(spark, "node-logs")
    node_logs.write_node_logs(inputs.span_log, store)
    return node_logs.union_shards(store, inputs.topology)


def union_replicas(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write one span log per node and union all logs, including nodes not in the topology."""
    store = store or new_scratch_path(spark, "node-logs")
    node_logs.write_node_logs(Inputs(spark, data_dir).span_log, store)
    return node_logs.union_replicas(spark, store)


def ingest_app_spans(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Validate the application spans, append them to their table, and return that table."""
    store = store or new_scratch_path(spark, "app-spans")
    raw_spans = Inputs(spark, data_dir, check=True).app_spans
    app_span_store.ingest_app_spans(raw_spans, store, LoadId(load_id or data_dir))
    return app_span_store.app_span_store(spark, store).read()


def merge_trace_bounds(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    load_dates: Sequence[date] = (date(2025, 2, 25), date(2025, 3, 1)),
    first_load: int = 1,
    load_id: str | None = None,
) -> DataFrame:
    """Merge the span log into the trace bounds table, in loads numbered from ``first_load``.

    A trial run (no ``store``) resubmits the last load, which is a no-op.
    """
    table = trace_bounds.trace_bounds_table(
        spark, store or new_scratch_path(spark, "trace-bounds")
    )
    batches = split_by_date(
        Inputs(spark, data_dir).span_log, col("finish_date"), load_dates
    )
    loads = list(enumerate(batches, first_load))
    for load_number, batch in loads if store else [*loads, loads[-1]]:
        trace_bounds.merge_trace_bounds(table, batch, load_number, load_id or data_dir)
    table.consolidate()
    return table.read()


def merge_root_index(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    later_spans_from: date = date(2025, 3, 6),
    later_events_from: date = date(2025, 3, 3),
    now: datetime = NOW,
    load_id: str | None = None,
) -> DataFrame:
    """Merge the span log and query log into the root index, in two loads.

    The query log lags behind the spans in the first load, so the second must retract some roots.
    A trial run (no ``store``) resubmits the second load, which is a no-op.
    """
    inputs = Inputs(spark, data_dir)
    index = RootIndex(spark, store or new_scratch_path(spark, "root-index"))
    span_batches = split_by_date(
        inputs.span_log, col("finish_date"), [later_spans_from]
    )
    event_batches = split_by_date(
        inputs.query_log, col("event_date"), [later_events_from]
    )
    for load_number in (0, 1) if store else (0, 1, 1):
        index.merge(
            span_batches[load_number],
            event_batches[load_number],
            LoadId(load_id or data_dir, load_number),
            now,
        )
    return index.read()

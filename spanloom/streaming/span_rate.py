"""Streaming span rate, either updated by upserts or finalized by a watermark."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    expr,
    greatest,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spanloom.functions.times import MILLISECOND_US, SECOND_US
from spanloom.operators.dashboard import RATE_STEP_SECONDS, rate_bucket, span_rate
from spanloom.sources.schemas import LONG, SPAN_ID, TEXT, build_schema
from spanloom.sources.scratch import stage
from spanloom.sources.tables import LoadId, MergeTable, Table
from spanloom.streaming.batches import FLUSH_INTERVAL_MS, for_each_batch

LATENESS_S = 600

# A start time that exceeds the span's arrival time by more than this indicates clock skew.
CLOCK_TOLERANCE_US = 60 * SECOND_US

# Minimum count and fraction of a batch's spans needed to advance the stream's event time.
QUORUM_SPANS, QUORUM_SHARE = 2, 0.01

SPAN_RATE = build_schema(t=LONG, span_count=LONG)

_SPAN_IDENTITY_FIELDS = {
    "trace_id": TEXT,
    "span_id": SPAN_ID,
    "hostname": TEXT,
    "start_time_us": LONG,
}
_COUNT_COLUMN_BY_STATE = {
    "final": "span_count",
    "late": "late_count",
    "future": "future_count",
    "open": "open_count",
}


def span_rate_table(spark: SparkSession, root: str) -> MergeTable:
    """Return the table that holds the current span count per time bucket."""
    return MergeTable(spark, root, SPAN_RATE, _sum_span_counts)


def _sum_span_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("t").agg(F.sum("span_count").alias("span_count"))


def stream_span_rate(
    spans: DataFrame,
    table: MergeTable,
    checkpoint: str,
    flush_ms: int | None = FLUSH_INTERVAL_MS,
    step_s: int = RATE_STEP_SECONDS,
) -> StreamingQuery:
    """Add each batch's counts to the table, accepting all late spans without in-memory state."""

    def upsert_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        table.upsert(span_rate(batch_df, step_s), load_id)

    return for_each_batch(spans, upsert_batch, checkpoint, flush_ms)


class FinalSpanRate(Table):
    """Tracks all received spans by ``state`` in a single table, so each batch commits atomically.

    ``final`` and ``open`` rows are bucket counts; ``late`` and ``future`` rows are single spans.
    One ``watermark`` row marks the earliest bucket that is still open.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = build_schema(
            t=LONG, span_count=LONG, **_SPAN_IDENTITY_FIELDS, state=TEXT
        )
        super().__init__(spark, root, schema, ["state"])

    def counts(self) -> DataFrame:
        """Return one span count per finalized bucket."""
        return self.read().filter("state = 'final'").select("t", "span_count")

    def late_spans(self) -> DataFrame:
        """Return the spans that arrived after their bucket was finalized."""
        return self.read().filter("state = 'late'").select("t", *_SPAN_IDENTITY_FIELDS)

    def future_spans(self) -> DataFrame:
        """Return the spans whose start time is well after their arrival time."""
        return (
            self.read().filter("state = 'future'").select("t", *_SPAN_IDENTITY_FIELDS)
        )

    def report(self) -> DataFrame:
        """Return the final, late, future-dated and open span counts for each bucket."""
        counts = (
            F.sum(when(col("state") == state, col("span_count")).otherwise(0)).alias(
                name
            )
            for state, name in _COUNT_COLUMN_BY_STATE.items()
        )
        return self.read().filter("state <> 'watermark'").groupBy("t").agg(*counts)

    def advance(
        self, batch_df: DataFrame, load_id: LoadId, step_s: int, lateness_s: int
    ) -> None:
        """Add a batch to the open buckets, advance the watermark and finalize buckets before it."""
        if self.skips(load_id):
            return
        partitions = self.partitions()
        open_dirs, watermark_dirs = (
            partitions.get(state, []) for state in ("open", "watermark")
        )
        watermark = self.read(watermark_dirs).agg(F.max("t")).first()[0]
        classified_df = stage(_classify_spans(batch_df, step_s, watermark))

        on_time_df = _sum_span_counts(classified_df.filter("state = 'open'"))
        if (quorum_bucket := _latest_quorum_bucket(on_time_df)) is not None:
            candidate = quorum_bucket - lateness_s * SECOND_US // MILLISECOND_US
            watermark = candidate if watermark is None else max(watermark, candidate)

        watermark_col = lit(watermark).cast("bigint")
        buckets_df = _sum_span_counts(
            on_time_df.union(self.read(open_dirs).select(SPAN_RATE.names))
        )
        output_df = classified_df.filter("state <> 'open'")
        for state_df in (
            buckets_df.withColumn(
                "state", when(col("t") < watermark_col, "final").otherwise("open")
            ),
            self.spark.range(1).select(
                watermark_col.alias("t"), expr("'watermark' AS state")
            ),
        ):
            output_df = output_df.unionByName(state_df, allowMissingColumns=True)
        self.replace(
            self.laid_out(output_df, ["t"]), open_dirs + watermark_dirs, load_id
        )
        self.merge_small_folders(["t"])


def stream_span_rate_watermarked(
    spans: DataFrame,
    table: FinalSpanRate,
    checkpoint: str,
    flush_ms: int | None = FLUSH_INTERVAL_MS,
    step_s: int = RATE_STEP_SECONDS,
    lateness_s: int = LATENESS_S,
) -> StreamingQuery:
    """Emit a bucket once event time is ``lateness_s`` past it, keeping only open buckets as state.

    Spark's built-in watermark tracks the maximum event time, so one skewed clock would make all
    other spans late. This watermark requires a quorum and ignores spans dated after their arrival
    time, which is ``received_at`` if the stream has that column and the batch timestamp otherwise.
    """
    advance = partial(table.advance, step_s=step_s, lateness_s=lateness_s)
    return for_each_batch(spans, advance, checkpoint, flush_ms)


def _classify_spans(spans: DataFrame, step_s: int, watermark: int | None) -> DataFrame:
    def col_or_default(name: str, default: Column) -> Column:
        return col(name) if name in spans.columns else default

    arrival_us = unix_micros(col_or_default("received_at", current_timestamp()))
    state = (
        when(col("start_time_us") > arrival_us + CLOCK_TOLERANCE_US, "future")
        .when(col("t") < lit(watermark), "late")
        .otherwise("open")
    )
    identity_cols = (
        col_or_default(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in _SPAN_IDENTITY_FIELDS.items()
    )
    return spans.withColumn("t", rate_bucket(step_s)).select(
        "t", expr("1L AS span_count"), *identity_cols, state.alias("state")
    )


def _latest_quorum_bucket(counts: DataFrame) -> int | None:
    """Return the latest bucket with a quorum at or after it. The window has one row per bucket."""
    cumulative_count = F.sum("span_count").over(Window.orderBy(desc("t")))
    total_count = F.sum("span_count").over(Window.partitionBy())
    has_quorum = cumulative_count >= greatest(
        lit(QUORUM_SPANS), total_count * QUORUM_SHARE
    )
    return (
        counts.select(when(has_quorum, col("t")).alias("t")).agg(F.max("t")).first()[0]
    )

"""Link query spans to their terminal events as both logs stream in.

A stream-stream join would need a watermark and could not update an emitted match. Instead, both
sides are stored in tables, and each micro-batch reprocesses only the query IDs it contains.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from spanloom.functions.spans import is_terminal_event
from spanloom.functions.times import utc_date
from spanloom.incremental.endings import (
    TERMINAL_EVENT_FIELDS,
    LINK_FIELDS,
    TerminalEventStore,
)
from spanloom.operators.linking import (
    join_end_event,
    get_query_spans,
    get_recent_finished_queries,
)
from spanloom.operators.skew import filter_by_keys
from spanloom.sources.schemas import DATE, LONG, SPAN_ID, TEXT, build_schema
from spanloom.sources.scratch import stage_with_metrics
from spanloom.sources.tables import LoadId, MergeTable
from spanloom.streaming.batches import FLUSH_INTERVAL_MS, for_each_batch

_SPAN_FIELDS = {
    "trace_id": TEXT,
    "span_id": SPAN_ID,
    "hostname": TEXT,
    "query_id": TEXT,
    "start_time_us": LONG,
}
_LINKS_SCHEMA = build_schema(**_SPAN_FIELDS, **LINK_FIELDS, link_day=DATE)


class QueryLinks:
    """Stores the current link for each distinct query span and the terminal events seen so far.

    Links are partitioned by terminal event date, with unlinked spans in the null partition, and
    indexed by query ID. A terminal event can only replace links with the same or a later event
    time, so older partitions are pruned.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._links = MergeTable(
            spark,
            f"{root}/links",
            _LINKS_SCHEMA,
            _select_best_links,
            ["link_day"],
            indexed=["query_id"],
        )
        self._endings = TerminalEventStore(spark, f"{root}/endings")

    def read(self) -> DataFrame:
        """Return one row per span; ``event_time`` and ``initial_query_id`` are null if unlinked."""
        return self._links.read().drop("link_day")

    def consolidate(self) -> None:
        """Compact the links table to exactly one row per span."""
        self._links.consolidate()

    def merge(
        self, batch: DataFrame, load: LoadId, now: datetime | None = None
    ) -> None:
        """Update the links from a batch produced by :func:`union_spans_and_end_events`."""
        if self._links.skips(load):
            return
        batch, metrics = stage_with_metrics(
            batch, event=F.min(unix_micros("event_time"))
        )
        min_event_time_us = lit(metrics["event"]).cast("bigint")
        new_spans = batch.filter("trace_id IS NOT NULL").select(*_SPAN_FIELDS)
        new_events = get_recent_finished_queries(batch, now).select(
            *TERMINAL_EVENT_FIELDS
        )
        candidate_events = new_events.unionByName(
            self._endings.candidates_for(new_spans, now)
        )
        self._endings.add(new_events, load)

        candidate_links = self._links.read_uncombined().filter(
            col("link_day").isNull() | (col("link_day") >= utc_date(min_event_time_us))
        )
        affected_spans = filter_by_keys(candidate_links, new_events, "query_id").select(
            *_SPAN_FIELDS
        )
        linked = join_end_event(
            affected_spans.unionByName(new_spans), candidate_events, list(LINK_FIELDS)
        )
        self._links.upsert(_with_link_day(linked), load)


def union_spans_and_end_events(spans: DataFrame, query_events: DataFrame) -> DataFrame:
    """Union query spans and terminal events into one batch or streaming DataFrame."""
    terminal_events = query_events.filter(is_terminal_event()).select(
        *TERMINAL_EVENT_FIELDS
    )
    return (
        get_query_spans(spans)
        .select(*_SPAN_FIELDS)
        .unionByName(terminal_events, allowMissingColumns=True)
    )


def stream_link_queries(
    spans: DataFrame,
    query_events: DataFrame,
    links: QueryLinks,
    checkpoint: str,
    flush_ms: int | None = FLUSH_INTERVAL_MS,
    now: datetime | None = None,
) -> StreamingQuery:
    """Stream updates into ``links``. A better match replaces the existing one, however late."""
    merge_batch = partial(links.merge, now=now)
    return for_each_batch(
        union_spans_and_end_events(spans, query_events),
        merge_batch,
        checkpoint,
        flush_ms,
    )


def _select_best_links(links: DataFrame) -> DataFrame:
    link = when(col("event_time").isNotNull(), struct(*LINK_FIELDS))
    return _with_link_day(
        links.groupBy(*_SPAN_FIELDS)
        .agg(F.min(link).alias("link"))
        .select(*_SPAN_FIELDS, "link.*")
    )


def _with_link_day(links: DataFrame) -> DataFrame:
    return links.withColumn("link_day", utc_date(unix_micros("event_time")))

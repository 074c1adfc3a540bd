"""Streaming ingestion of database spans and application spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import map_entries, map_from_entries, sort_array, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spanloom.operators.app_spans import get_rejected_app_spans, get_valid_app_spans
from spanloom.sources.app_span_store import quarantine_table
from spanloom.sources.schemas import APP_SPANS, DATE, TIMESTAMP, build_schema
from spanloom.sources.span_store import ROW_ORDER, write_span_log
from spanloom.sources.tables import LoadId, MergeTable, Table
from spanloom.streaming.batches import FLUSH_INTERVAL_MS, for_each_batch

CURRENT_APP_SPANS = StructType(
    [*APP_SPANS, *build_schema(ended_at=TIMESTAMP, finish_date=DATE)]
)

_SPAN_KEY = ["trace_id", "span_id"]
_MAP_COLUMNS = ["span_attributes", "resource_attributes"]

# The current revision of a span is the one that ranks highest by these columns.
_REVISION_ORDER = [
    "duration_ns",
    "status_code",
    "started_at",
    "service_name",
    "span_name",
    "parent_span_id",
]


def stream_span_log(
    spans: DataFrame,
    store: Table,
    checkpoint: str,
    flush_ms: int | None = FLUSH_INTERVAL_MS,
) -> StreamingQuery:
    """Append incoming spans to the span store, no matter how late they arrive.

    Small writes are merged incrementally to limit the number of folders. Duplicates remain until
    compaction, which can run concurrently with the stream.
    """

    def write_batch(batch: DataFrame, load: LoadId) -> None:
        write_span_log(batch, store, load)
        store.merge_small_folders(ROW_ORDER)

    return for_each_batch(spans, write_batch, checkpoint, flush_ms)


def current_app_spans(spark: SparkSession, root: str) -> MergeTable:
    """Open the table under ``root`` that holds the current revision of each application span."""
    return MergeTable(
        spark, f"{root}/current", CURRENT_APP_SPANS, _select_current_revisions
    )


def stream_app_span_upsert(
    raw: DataFrame, root: str, checkpoint: str, flush_ms: int | None = FLUSH_INTERVAL_MS
) -> StreamingQuery:
    """Upsert valid application spans and quarantine invalid ones with a rejection reason.

    Revisions are ranked by their content, so arrival order does not matter.
    """
    current_table = current_app_spans(raw.sparkSession, root)
    quarantine = quarantine_table(raw.sparkSession, root)

    def write_batch(batch: DataFrame, load: LoadId) -> None:
        quarantine.append(get_rejected_app_spans(batch), load)
        current_table.upsert(get_valid_app_spans(batch), load)
        quarantine.merge_small_folders(["reason"])

    return for_each_batch(raw, write_batch, checkpoint, flush_ms)


def _select_current_revisions(spans: DataFrame) -> DataFrame:
    """Return the highest-ranked revision of each span.

    Maps are not orderable, so they are converted to sorted entry arrays for use as tiebreakers.
    """
    orderable = spans.withColumns(
        {name: sort_array(map_entries(name)) for name in _MAP_COLUMNS}
    )
    tiebreak_columns = spans.drop(*_SPAN_KEY, *_REVISION_ORDER).columns
    return (
        orderable.groupBy(*_SPAN_KEY)
        .agg(F.max(struct(*_REVISION_ORDER, *tiebreak_columns)).alias("current"))
        .select(*_SPAN_KEY, "current.*")
        .withColumns({name: map_from_entries(name) for name in _MAP_COLUMNS})
    )

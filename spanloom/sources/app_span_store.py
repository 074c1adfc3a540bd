"""Storage for application spans, with a quarantine table for rejected rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.types import StructField, StructType

from spanloom.operators.app_spans import build_app_span_records, get_rejected_app_spans
from spanloom.session import run_concurrently
from spanloom.sources import schemas
from spanloom.sources.tables import LoadId, Table

logger = logging.getLogger(__name__)

APP_SPAN_RECORDS = schemas.build_schema(
    TraceId=schemas.TEXT,
    SpanId=schemas.TEXT,
    ParentSpanId=schemas.TEXT,
    ServiceName=schemas.TEXT,
    SpanName=schemas.TEXT,
    Timestamp=schemas.TIMESTAMP,
    Duration=schemas.LONG,
    Start=schemas.TIMESTAMP,
    End=schemas.TIMESTAMP,
    finish_date=schemas.DATE,
    SpanAttributes=schemas.ATTRIBUTES,
    ResourceAttributes=schemas.ATTRIBUTES,
    StatusCode=schemas.INT,
    StatusMessage=schemas.TEXT,
)

REJECTED_APP_SPANS = StructType(
    [*schemas.APP_SPANS, StructField("reason", schemas.TEXT)]
)


@dataclass(frozen=True)
class IngestReport:
    """Counts of ingested spans, distinct traces and rejected rows for one run."""

    spans: int
    traces: int
    rejected: int


def app_span_store(spark: SparkSession, root: str) -> Table:
    """Return the append-only application span table under ``root``, partitioned by finish date."""
    return Table(
        spark, f"{root}/spans", APP_SPAN_RECORDS, ["finish_date"], indexed=["TraceId"]
    )


def quarantine_table(spark: SparkSession, root: str) -> Table:
    """Return the table under ``root`` that holds raw rejected rows and their rejection reasons."""
    return Table(spark, f"{root}/quarantine", REJECTED_APP_SPANS)


def ingest_app_spans(
    raw_df: DataFrame, root: str, load_id: LoadId | None = None
) -> IngestReport:
    """Append valid rows to the span table and invalid rows to the quarantine table.

    Passing a ``load_id`` makes the writes idempotent, so a partially failed run is safe to retry.
    """
    schemas.require_schema(raw_df.schema, schemas.APP_SPANS)
    spark = raw_df.sparkSession

    def append_valid_rows() -> Row:
        table = app_span_store(spark, root)
        records_df = table.laid_out(build_app_span_records(raw_df), ["End"])
        inserted_df = table.read(table.append(records_df, load_id))
        return inserted_df.agg(count("*"), count_distinct("TraceId")).first()

    def quarantine_invalid_rows() -> int:
        table = quarantine_table(spark, root)
        return table.read(table.append(get_rejected_app_spans(raw_df), load_id)).count()

    (span_count, trace_count), rejected_count = run_concurrently(
        spark, [append_valid_rows, quarantine_invalid_rows]
    )
    report = IngestReport(span_count, trace_count, rejected_count)
    logger.info("ingested application spans into %s: %s", root, report)
    return report

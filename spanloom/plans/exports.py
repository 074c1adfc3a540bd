"""Jobs that export JSON for tracing backends and read the exported data back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, size
from pyspark.sql.types import StructType

from spanloom.operators import export
from spanloom.sources import sinks
from spanloom.sources.readers import Inputs
from spanloom.sources.scratch import new_scratch_path


def export_spans(
    spark: SparkSession, data_dir: str, store: str | None = None, pad_ids: bool = False
) -> DataFrame:
    """Export one JSON record per span, with hex IDs and times in microseconds."""
    records = export.export_spans(Inputs(spark, data_dir).span_log, pad_ids)
    return _write_and_read(records, store, sinks.EXPORTED_SPAN)


def export_spans_with_nodes(
    spark: SparkSession, data_dir: str, store: str | None = None, pad_ids: bool = False
) -> DataFrame:
    """Export one JSON record per span, with the node, shard and replica that logged it."""
    inputs = Inputs(spark, data_dir)
    records = export.export_spans_with_nodes(inputs.span_log, inputs.topology, pad_ids)
    return _write_and_read(records, store, sinks.EXPORTED_NODE_SPAN)


def export_trace_batches(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batch_size: int = export.SPANS_PER_DOCUMENT,
) -> DataFrame:
    """Export each trace in upload batches of up to ``batch_size`` spans and summarize each batch."""
    batches = export.export_trace_batches(Inputs(spark, data_dir).span_log, batch_size)
    first_span = element_at("spans", 1)
    last_span = element_at("spans", -1)
    return _write_and_read(batches, store, sinks.EXPORTED_TRACE_BATCH).select(
        "traceId",
        "batch_num",
        size("spans").alias("span_count"),
        first_span["id"].alias("first_id"),
        last_span["id"].alias("last_id"),
        first_span["timestamp"].alias("first_start_us"),
        last_span["timestamp"].alias("last_start_us"),
    )


def _write_and_read(
    records: DataFrame, output_dir: str | None, schema: StructType
) -> DataFrame:
    output_dir = output_dir or new_scratch_path(records.sparkSession, "export")
    sinks.write_export(records, output_dir)
    return sinks.read_export(records.sparkSession, output_dir, schema)

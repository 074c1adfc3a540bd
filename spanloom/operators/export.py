"""Convert spans to the record format that tracing backends accept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from spanloom.conventions import EXPORTED_SERVICE, THREAD_NUM
from spanloom.functions.ids import span_id_to_hex, trace_id_to_hex
from spanloom.functions.maps import get_or_empty
from spanloom.functions.spans import duration_us
from spanloom.functions.times import floor_div
from spanloom.operators.skew import (
    GROUP_ROW_LIMIT,
    with_row_number,
    split_oversized_groups,
    union_all,
)
from spanloom.operators.span_views import attach_topology

SPANS_PER_DOCUMENT = 1000


def export_spans(log: DataFrame, pad_ids: bool = False) -> DataFrame:
    """Return one export record per span, with hex ids and times in microseconds.

    Leading zero bytes are stripped from span ids unless ``pad_ids`` pads them to 16 digits. Root
    spans have an empty parent id.
    """
    return log.select(_record_fields(pad_ids))


def export_spans_with_nodes(
    log: DataFrame, topology: DataFrame, pad_ids: bool = False
) -> DataFrame:
    """Return :func:`export_spans` records with the host, shard and replica that logged each one."""
    return attach_topology(log, topology).select(
        *_record_fields(pad_ids), "hostname", "shard_num", "replica_num"
    )


def export_trace_batches(
    log: DataFrame,
    batch_size: int = SPANS_PER_DOCUMENT,
    trace_limit: int = GROUP_ROW_LIMIT,
) -> DataFrame:
    """Split each trace into batches of at most ``batch_size`` records, ordered by start time.

    Traces with more than ``trace_limit`` spans use distributed row numbering instead of a window.
    """
    partition_keys = ["traceId"]
    sort_keys = ["timestamp", "id"]
    regular, oversized = split_oversized_groups(log, ["trace_id"], trace_limit)
    position = (
        row_number().over(Window.partitionBy(*partition_keys).orderBy(*sort_keys)) - 1
    )
    numbered = [export_spans(regular, pad_ids=True).withColumn("position", position)]
    if oversized is not None:
        numbered.append(
            with_row_number(
                export_spans(oversized, pad_ids=True),
                partition_keys,
                sort_keys,
                "position",
            )
        )
    return union_all([_batch_records(records, batch_size) for records in numbered])


def _batch_records(records: DataFrame, batch_size: int) -> DataFrame:
    batch_num = (floor_div("position", batch_size) + 1).cast("int").alias("batch_num")
    indexed_record = struct(
        "position", struct(*records.drop("position").columns).alias("record")
    )
    return records.groupBy("traceId", batch_num).agg(
        sort_array(collect_list(indexed_record))["record"].alias("spans")
    )


def _record_fields(pad_ids: bool) -> list[Column]:
    parent_id = span_id_to_hex("parent_span_id", pad_ids)
    return [
        trace_id_to_hex("trace_id").alias("traceId"),
        when(col("parent_span_id") == 0, "").otherwise(parent_id).alias("parentId"),
        span_id_to_hex("span_id", pad_ids).alias("id"),
        col("operation_name").alias("name"),
        col("start_time_us").alias("timestamp"),
        duration_us().alias("duration"),
        struct(lit(EXPORTED_SERVICE).alias("serviceName")).alias("localEndpoint"),
        get_or_empty("attribute", THREAD_NUM).alias("thread_num"),
    ]

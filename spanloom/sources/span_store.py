"""The stored span log: partitioned by finish month, with files sorted by finish time."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    assert_true,
    col,
    expr,
    lit,
    map_entries,
    map_from_entries,
    row_number,
    sort_array,
)
from pyspark.sql.types import StructField, StructType

from spanloom.functions.times import year_month
from spanloom.sources.files import LOG_COMPRESSION
from spanloom.sources.readers import Inputs
from spanloom.sources.schemas import INT, SPAN_LOG, require_schema
from spanloom.sources.tables import (
    ConcurrentModificationError,
    LoadId,
    Table,
    find_table,
    is_compacted,
)

MONTH_COLUMN = "finish_month"
ROW_ORDER = ["finish_date", "finish_time_us", "trace_id"]


def span_store(spark: SparkSession, root: str) -> Table:
    """Open the span table. ``root`` may point to the table itself or to its trace store.

    The schema is the span log's columns plus ``finish_month``.
    """
    span_log_path = Inputs(spark, root).path("span_log")
    root = span_log_path if find_table(spark, span_log_path) else root
    schema = StructType([*SPAN_LOG, StructField(MONTH_COLUMN, INT)])
    return Table(
        spark,
        root,
        schema,
        [MONTH_COLUMN],
        indexed=["trace_id"],
        compression=LOG_COMPRESSION,
    )


def spans_finished_between(store: Table, start_date: date, end_date: date) -> DataFrame:
    """Read spans with a finish date in the inclusive range, pruning other month partitions."""
    partition_filter = col(MONTH_COLUMN).between(
        year_month(lit(start_date)), year_month(lit(end_date))
    )
    return (
        store.read()
        .filter(partition_filter & col("finish_date").between(start_date, end_date))
        .drop(MONTH_COLUMN)
    )


def with_finish_month(spans: DataFrame) -> DataFrame:
    """Add the ``finish_month`` partition column."""
    return spans.withColumn(MONTH_COLUMN, year_month("finish_date"))


def write_span_log(spans: DataFrame, store: Table, load: LoadId | None = None) -> None:
    """Append spans, rejecting the entire load if it has a schema mismatch or contains nulls.

    Rebalancing by day splits skewed partitions and coalesces small ones, which produces evenly
    sized files.
    """
    require_schema(spans.schema, SPAN_LOG)
    has_no_nulls = expr(" AND ".join(f"{name} IS NOT NULL" for name in SPAN_LOG.names))
    validated = spans.filter(
        assert_true(has_no_nulls, "the span log must not hold nulls").isNull()
    )
    rebalanced = with_finish_month(validated).hint("rebalance", "finish_date")
    store.append(rebalanced.sortWithinPartitions(MONTH_COLUMN, *ROW_ORDER), load)


def deduplicate_spans(spans: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, ignoring the order of attribute map entries.

    The window keys start with the table's sort columns, so input already partitioned by those
    columns needs no extra shuffle and the output is sorted for writing.
    """
    sort_columns = [
        name for name in (MONTH_COLUMN, *ROW_ORDER) if name in spans.columns
    ]
    dedup_window = Window.partitionBy(
        *sort_columns, *spans.drop(*sort_columns).columns
    ).orderBy(*ROW_ORDER)
    return (
        spans.withColumn("attribute", sort_array(map_entries("attribute")))
        .withColumn("_copy", row_number().over(dedup_window))
        .filter("_copy = 1")
        .drop("_copy")
        .withColumn("attribute", map_from_entries("attribute"))
    )


def compact_span_log(
    store: Table, months: Collection[int] | None = None, only_new: bool = False
) -> None:
    """Compact ``months`` (default: all) into large, globally sorted, deduplicated files.

    Each month is committed separately, so an interrupted job loses no data and resumes with the
    next month. Concurrent appends are preserved. Folders merged concurrently by a running stream
    are left for the next run.

    ``only_new`` compacts just the loads since the last compaction. This is cheap enough to run
    often, but duplicates of older rows remain until a full compaction.
    """
    for month, folders in sorted(store.partitions().items()):
        uncompacted = [folder for folder in folders if not is_compacted(folder)]
        to_compact = uncompacted if only_new else folders
        if (uncompacted or len(to_compact) > 1) and (
            months is None or int(month) in months
        ):
            _compact_folders(store, to_compact)


def _compact_folders(store: Table, folders: list[str]) -> None:
    while folders:
        spans = deduplicate_spans(store.read(folders).repartitionByRange(*ROW_ORDER))
        try:
            store.replace(
                spans.sortWithinPartitions(MONTH_COLUMN, *ROW_ORDER), folders, seal=True
            )
            return
        except ConcurrentModificationError:
            folders = [name for name in store.current().folders if name in folders]

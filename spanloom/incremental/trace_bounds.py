"""Incrementally maintained table of per-trace time bounds and span counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from spanloom.operators.traces import compute_trace_bounds
from spanloom.sources.schemas import INT, LONG, TEXT, build_schema
from spanloom.sources.tables import LoadId, MergeTable

TRACE_BOUNDS_SCHEMA = build_schema(
    trace_id=TEXT,
    first_start_us=LONG,
    last_finish_us=LONG,
    span_count=LONG,
    first_load=INT,
    last_load=INT,
)


def trace_bounds_table(spark: SparkSession, root: str) -> MergeTable:
    """Return the table with one row per trace: time bounds, span count, first and last load."""
    return MergeTable(spark, root, TRACE_BOUNDS_SCHEMA, _aggregate_bounds)


def merge_trace_bounds(
    table: MergeTable, span_log: DataFrame, load_number: int, source: str = "load"
) -> bool:
    """Upsert the trace bounds of one load from ``source``.

    Loads may arrive in any order. Return False if the load was already merged.
    """
    load_col = lit(load_number)
    bounds = compute_trace_bounds(span_log).withColumns(
        {"first_load": load_col, "last_load": load_col}
    )
    return table.upsert(bounds, LoadId(f"{source} {load_number}"))


def _aggregate_bounds(bounds: DataFrame) -> DataFrame:
    return bounds.groupBy("trace_id").agg(
        F.min("first_start_us").alias("first_start_us"),
        F.max("last_finish_us").alias("last_finish_us"),
        F.sum("span_count").alias("span_count"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )

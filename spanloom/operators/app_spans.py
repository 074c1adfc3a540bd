"""Validate application spans and union them with database spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    lower,
    timestamp_micros,
    unix_micros,
    when,
)

from spanloom.conventions import DATABASE_SERVICE, STATUS_FAILED
from spanloom.functions.ids import span_id_from_hex
from spanloom.functions.maps import has_null_value
from spanloom.functions.spans import duration_ms
from spanloom.functions.times import MICROSECOND_NS, MILLISECOND_NS, floor_div, utc_date
from spanloom.sources.schemas import APP_SPANS

ID_COLUMNS = ("trace_id", "span_id", "parent_span_id")

# Anchor with \z because $ would also accept a trailing newline.
_ID_PATTERNS = {
    "trace_id": r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
    "span_id": r"\A\p{XDigit}{16}\z",
    "parent_span_id": r"\A(\p{XDigit}{16})?\z",
}


def has_failed() -> Column:
    """Return whether an application span reports a failure; never null."""
    return col("status_code").eqNullSafe(STATUS_FAILED)


def rejection_reason() -> Column:
    """Return the first validation rule an application span violates, or null if it is valid."""
    rules = {f"null {name}": isnull(name) for name in APP_SPANS.names}
    for name in ("span_attributes", "resource_attributes"):
        rules[f"null value in {name}"] = has_null_value(name)
    for name, pattern in _ID_PATTERNS.items():
        rules[f"malformed {name}"] = ~col(name).rlike(pattern)
    rules["negative duration_ns"] = col("duration_ns") < 0
    return coalesce(
        *[when(is_violated, reason) for reason, is_violated in rules.items()]
    )


def get_rejected_app_spans(raw_spans: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with a ``reason`` column added."""
    return raw_spans.withColumn("reason", rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def get_valid_app_spans(raw_spans: DataFrame) -> DataFrame:
    """Return valid rows with lowercase ids, microsecond-precision ``ended_at`` and its UTC date."""
    end_us = unix_micros("started_at") + floor_div("duration_ns", MICROSECOND_NS)
    return raw_spans.filter(rejection_reason().isNull()).withColumns(
        {
            **{name: lower(name) for name in ID_COLUMNS},
            "ended_at": timestamp_micros(end_us),
            "finish_date": utc_date(end_us),
        }
    )


def build_app_span_records(raw_spans: DataFrame) -> DataFrame:
    """Map valid rows to the application span table schema; ``Duration`` is in nanoseconds."""
    return get_valid_app_spans(raw_spans).selectExpr(
        "trace_id AS TraceId",
        "span_id AS SpanId",
        "parent_span_id AS ParentSpanId",
        "service_name AS ServiceName",
        "span_name AS SpanName",
        "started_at AS Timestamp",
        "duration_ns AS Duration",
        "started_at AS Start",
        "ended_at AS `End`",
        "finish_date",
        "span_attributes AS SpanAttributes",
        "resource_attributes AS ResourceAttributes",
        "status_code AS StatusCode",
        "status_message AS StatusMessage",
    )


def with_numeric_ids(valid_spans: DataFrame) -> DataFrame:
    """Convert validated hex span ids to numbers to match the span log; 0 means no parent."""
    return valid_spans.withColumns(
        {name: span_id_from_hex(name) for name in ("span_id", "parent_span_id")}
    )


def unify_spans(app_spans: DataFrame, log: DataFrame) -> DataFrame:
    """Union valid application spans and all database spans under a common schema.

    Durations are in milliseconds. Database spans have no status, so ``failed`` is false for them.
    """
    id_columns = list(ID_COLUMNS)
    application = with_numeric_ids(get_valid_app_spans(app_spans)).select(
        lit("app").alias("source"),
        *id_columns,
        "service_name",
        "span_name",
        unix_micros("started_at").alias("start_time_us"),
        (col("duration_ns") / MILLISECOND_NS).alias("duration_ms"),
        has_failed().alias("failed"),
    )
    database = log.select(
        lit("db").alias("source"),
        *id_columns,
        lit(DATABASE_SERVICE).alias("service_name"),
        col("operation_name").alias("span_name"),
        "start_time_us",
        duration_ms().alias("duration_ms"),
        lit(False).alias("failed"),
    )
    return application.unionByName(database)

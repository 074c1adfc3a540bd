"""Explicit schemas for the input tables. Schemas are never inferred from files."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
SPAN_ID = DecimalType(20, 0)
ATTRIBUTES = MapType(TEXT, TEXT)


class SchemaMismatch(ValueError):
    """Raised when input columns or types do not match the expected schema."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SPAN_LOG = build_schema(
    trace_id=TEXT,
    span_id=SPAN_ID,
    parent_span_id=SPAN_ID,
    operation_name=TEXT,
    start_time_us=LONG,
    finish_time_us=LONG,
    finish_date=DATE,
    attribute=ATTRIBUTES,
    hostname=TEXT,
)

QUERY_LOG = build_schema(
    query_id=TEXT,
    initial_query_id=TEXT,
    event_time=TIMESTAMP,
    event_date=DATE,
    type=INT,
    hostname=TEXT,
    event_time_microseconds=TIMESTAMP,
)

APP_SPANS = build_schema(
    trace_id=TEXT,
    span_id=TEXT,
    parent_span_id=TEXT,
    service_name=TEXT,
    span_name=TEXT,
    started_at=TIMESTAMP,
    duration_ns=LONG,
    span_attributes=ATTRIBUTES,
    resource_attributes=ATTRIBUTES,
    status_code=INT,
    status_message=TEXT,
)

CLIENT_REQUESTS = build_schema(
    request_id=LONG, received_at=TIMESTAMP, client_name=TEXT, traceparent=TEXT
)

USER_SESSIONS = build_schema(
    app=TEXT,
    user_id=TEXT,
    created_at=TIMESTAMP,
    platform=TEXT,
    clicks=LONG,
    session_id=TEXT,
)

TOPOLOGY = build_schema(
    hostname=TEXT, shard_num=INT, replica_num=INT, shard=TEXT, replica=TEXT
)

SPAN_RECEIPTS = build_schema(
    trace_id=TEXT, hostname=TEXT, start_time_us=LONG, received_at=TIMESTAMP
)

INPUT_TABLES = {
    "span_log": SPAN_LOG,
    "query_log": QUERY_LOG,
    "app_spans": APP_SPANS,
    "client_requests": CLIENT_REQUESTS,
    "user_sessions": USER_SESSIONS,
    "topology": TOPOLOGY,
    "span_receipts": SPAN_RECEIPTS,
}


def require_schema(actual: StructType, expected: StructType) -> None:
    """Raise :class:`SchemaMismatch` if column names or types differ, ignoring column order."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    mismatches = [
        f"{name}: expected {expected_types.get(name, 'no such column')}, found {actual_types.get(name, 'nothing')}"
        for name in {**expected_types, **actual_types}
        if actual_types.get(name) != expected_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))

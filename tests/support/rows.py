"""Input row builders. All values here and in the tests that use them are synthetic."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanloom import conventions
from spanloom.functions.times import EPOCH, SECOND_US, epoch_us
from spanloom.plans.defaults import NOW
from spanloom.sources.schemas import INPUT_TABLES

NOW_US = epoch_us(NOW)


def at(seconds: float) -> int:
    """Return epoch microseconds for an offset in seconds from one hour before ``NOW``."""
    return NOW_US + round((seconds - 3600) * SECOND_US)


def micros_to_datetime(micros: int) -> datetime:
    """Convert epoch microseconds to a naive UTC datetime, as used in result comparisons."""
    return (EPOCH + timedelta(microseconds=micros)).replace(tzinfo=None)


def trace(number: int) -> str:
    return str(uuid.UUID(int=number))


def span(
    span_id: int,
    parent: int = 0,
    start: int = 0,
    finish: int | None = None,
    name: str = "step",
    host: str = "a",
    in_trace: int = 1,
    attributes: dict[str, str] | None = None,
) -> dict:
    finish = start + 1000 if finish is None else finish
    return {
        "trace_id": trace(in_trace),
        "span_id": Decimal(span_id),
        "parent_span_id": Decimal(parent),
        "operation_name": name,
        "start_time_us": start,
        "finish_time_us": finish,
        "finish_date": micros_to_datetime(finish).date(),
        "attribute": attributes or {},
        "hostname": host,
    }


def query_span(
    span_id: int, query_id: str, start: int, attributes=None, **kwargs
) -> dict:
    attributes = {conventions.QUERY_ID: query_id, **(attributes or {})}
    return span(span_id, start=start, name="query", attributes=attributes, **kwargs)


def event(
    query_id: str, initial_id: str, time_us: int, kind: int = 2, host: str = "a"
) -> dict:
    return {
        "query_id": query_id,
        "initial_query_id": initial_id,
        "event_time": micros_to_datetime(time_us).replace(microsecond=0),
        "event_date": micros_to_datetime(time_us).date(),
        "type": kind,
        "hostname": host,
        "event_time_microseconds": micros_to_datetime(time_us),
    }


def app_span(
    number: int, parent: int = 0, service: str = "shop", in_trace: int = 1, **overrides
) -> dict:
    return {
        "trace_id": trace(in_trace),
        "span_id": f"{number:016x}",
        "parent_span_id": f"{parent:016x}" if parent else "",
        "service_name": service,
        "span_name": "serve",
        "started_at": micros_to_datetime(at(0)),
        "duration_ns": 1_000_000,
        "span_attributes": {},
        "resource_attributes": {},
        "status_code": 0,
        "status_message": "",
        **overrides,
    }


def user_session(
    user_id: str,
    offset_seconds: int,
    clicks: int,
    platform: str,
    number: int = 1,
    app="Red",
) -> dict:
    return {
        "app": app,
        "user_id": user_id,
        "created_at": micros_to_datetime(at(offset_seconds)),
        "platform": platform,
        "clicks": clicks,
        "session_id": trace(number),
    }


def node(host: str, shard_num: int, shard: str = "01", replica: str = "01") -> dict:
    return {
        "hostname": host,
        "shard_num": shard_num,
        "replica_num": 1,
        "shard": shard,
        "replica": replica,
    }


def arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from rows using the given input table's schema."""
    return spark.createDataFrame(
        arrow_table(rows, INPUT_TABLES[table]), INPUT_TABLES[table]
    )


def write_file(path: Path, table: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, INPUT_TABLES[table]), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables, empty unless rows are provided, and return the directory path."""
    for table in INPUT_TABLES:
        write_file(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)

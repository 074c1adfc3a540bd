"""Helpers for comparing query results across engines, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spanloom.sources.schemas import INPUT_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def normalize_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Convert rows to tuples, with timestamps as naive UTC and maps as sorted entries."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*map(_normalize_column, table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float rounding error."""
    actual, expected = (
        sorted(
            normalize_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for have, want in zip(actual, expected):
        assert have == want or all(
            map(_is_close, have, want)
        ), f"got {have}, expected {want}"
        assert len(have) == len(want)
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, numeric column types and rows."""
    assert (
        actual.column_names == expected.column_names
    ), f"got columns {actual.column_names}"
    for have, want in zip(actual.schema, expected.schema):
        if (
            pa.types.is_integer(want.type)
            or pa.types.is_floating(want.type)
            or pa.types.is_decimal(want.type)
        ):
            assert (
                have.type == want.type
            ), f"{have.name} is {have.type}, expected {want.type}"
    assert_same_rows(normalize_rows(actual), normalize_rows(expected))


def _normalize_column(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us")).to_pylist()
    if pa.types.is_nested(column.type):
        return [_normalize_value(value, column.type) for value in column.to_pylist()]
    return column.to_pylist()


def _normalize_value(value, data_type: pa.DataType):
    if value is None or not pa.types.is_nested(data_type):
        return value
    if pa.types.is_map(data_type):
        return tuple(sorted(value))
    if pa.types.is_struct(data_type):
        return tuple(
            _normalize_value(value[field.name], field.type) for field in data_type
        )
    return tuple(_normalize_value(item, data_type.value_type) for item in value)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, repr(value) if isinstance(value, tuple) else value)
        for value in row
    )


def _is_close(have, want) -> bool:
    if isinstance(have, float) and isinstance(want, float):
        return math.isclose(have, want, rel_tol=1e-14)
    return have == want

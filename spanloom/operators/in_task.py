"""Apply vectorized transforms to many small groups at once inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import spanloom

# Pickle task code by value so executors need numpy and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(spanloom)

_CHUNK_ROWS = 50_000

Columns = Mapping[str, Any]
BatchTransform = Callable[[pa.RecordBatch], Iterable[Columns]]
Batches = Iterable[pa.RecordBatch]


def map_group_batches(
    df: DataFrame,
    keys: Sequence[str],
    transform: BatchTransform,
    schema: str,
    sort_keys: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` to batches of complete groups and return its output as a DataFrame.

    The ``keys`` must be non-null and every group must be small. Each group is sorted by
    ``sort_keys``. A batch holds thousands of groups, avoiding the per-group overhead of
    ``applyInArrow``.
    """
    grouped = df.repartition(*keys).sortWithinPartitions(*keys, *sort_keys)
    return _map_chunks(grouped, partial(whole_groups, keys=keys), transform, schema)


def map_sorted_batches(
    df: DataFrame,
    sort_keys: Sequence[str],
    run_rows: int,
    transform: BatchTransform,
    schema: str,
) -> DataFrame:
    """Sort by ``sort_keys`` and apply ``transform`` to batches of at most ``run_rows`` rows."""
    return _map_chunks(
        df.orderBy(*sort_keys), partial(runs, run_rows=run_rows), transform, schema
    )


def _map_chunks(
    df: DataFrame,
    rebatch: Callable[[Batches], Batches],
    transform: BatchTransform,
    schema: str,
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for chunk in rebatch(batches):
            for columns in transform(chunk):
                yield pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def runs(batches: Batches, run_rows: int) -> Batches:
    """Rebatch the input to ``run_rows`` rows per batch; the last batch may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= run_rows:
            chunk = pa.concat_batches(buffer)
            yield chunk.slice(0, run_rows)
            buffer = [chunk.slice(run_rows)]
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def whole_groups(
    batches: Batches, keys: Sequence[str], chunk_rows: int = _CHUNK_ROWS
) -> Batches:
    """Rebatch input sorted by ``keys`` so that no group is split across batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= chunk_rows:
            chunk = pa.concat_batches(buffer)
            group_ids = assign_group_ids(chunk, keys)
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            if last_group_start:
                yield chunk.slice(0, last_group_start)
            buffer = [chunk.slice(last_group_start)]
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def assign_group_ids(chunk: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a zero-based group id per row, shared by consecutive rows with equal keys."""
    key_changed = np.zeros(len(chunk), dtype=bool)
    for key in keys:
        key_changed[1:] |= pc.not_equal(chunk[key][1:], chunk[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.cumsum(key_changed)


def codes(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode non-null values and return the indices and the dictionary."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

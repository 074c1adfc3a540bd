"""Run vectorized code inside Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanloom.llm.common.ragged import lengths_to_offsets, run_offsets
from spanloom.operators.in_task import Batches, Columns

CHUNK_BYTES = 2**20


def map_tasks(
    df: DataFrame, partition_fn: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's batches and return its output as a DataFrame."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in partition_fn(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)
        # Release memory now: the worker may be idle during later steps in which the JVM needs it.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def rebatch_by_size(
    batches: Batches, column: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches to at most ``chunk_bytes`` of ``column``. A larger value gets its own batch."""
    for batch in batches:
        for start, end in chunk_ranges(
            lengths_to_offsets(pc.binary_length(batch[column]).to_numpy()), chunk_bytes
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Batches, key: str, chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Resize batches sorted by a numeric key to about ``chunk_bytes`` without splitting groups."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        starts = run_offsets(combined[key].to_numpy())[:-1]
        for first, last in chunk_ranges(
            starts, chunk_bytes * len(combined) // combined.nbytes
        ):
            yield combined.slice(starts[first], starts[last] - starts[first])
        pending = [combined.slice(starts[-1])]
    yield from pending


def chunk_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges whose ``offsets`` span at most ``limit``, or a single oversized item."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end

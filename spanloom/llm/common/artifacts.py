"""Store fixed-size models as a single file of named arrays on any Spark-supported file system."""

from __future__ import annotations

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from spanloom.sources.files import HadoopFileSystem


def write_arrays(
    spark: SparkSession, path: str, kind: str, **arrays: ArrayLike
) -> None:
    """Atomically write the arrays to ``path``, which must not already exist."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, kind=kind, **arrays)
    HadoopFileSystem(spark, path).create(path, buffer.getvalue())


def read_arrays(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    """Load a file's arrays and validate its ``kind``. Pickle is disabled, so no code can run."""
    arrays = dict(
        np.load(
            io.BytesIO(HadoopFileSystem(spark, path).read(path)), allow_pickle=False
        )
    )
    if str(arrays.pop("kind", "")) != kind:
        raise ValueError(f"{path} holds no {kind}")
    return arrays

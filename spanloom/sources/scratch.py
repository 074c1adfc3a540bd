"""Intermediate tables staged in the cluster's shared checkpoint directory.

Staging truncates lineage, survives executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from spanloom.sources.files import HadoopFileSystem

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="spanloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    path = f"{get_scratch_root(spark)}/spanloom/{prefix}-{uuid.uuid4().hex}"
    if (scoped_paths := _scoped_folders.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the paths allocated by :func:`new_scratch_path` inside the block.

    DataFrames built in the block may read from those paths, so consume them before it exits.
    """
    scoped_paths: list[str] = []
    token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scoped_paths:
            HadoopFileSystem(spark, path).remove(path)


def stage(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` as Parquet with the given writer ``options`` and read them back."""
    return _write_and_read(
        rows, new_scratch_path(rows.sparkSession, "stage"), **options
    )


def stage_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``rows`` uncompressed, so the returned file size reflects the raw data size."""
    path = new_scratch_path(rows.sparkSession, "stage")
    staged = _write_and_read(
        rows, path, compression="none", **{"parquet.enable.dictionary": "false"}
    )
    return staged, HadoopFileSystem(rows.sparkSession, path).size(path)


def stage_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and evaluate the named aggregates over the staged table."""
    staged = stage(rows)
    return staged, dict(zip(metrics, staged.agg(*metrics.values()).first()))


def _write_and_read(rows: DataFrame, output_path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(output_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_path)

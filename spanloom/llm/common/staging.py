"""Staging tables for steps whose intermediate data is about as large as the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spanloom.session import setting
from spanloom.sources.scratch import new_scratch_path, scratch_scope


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df``, by default in the checkpoint directory, and release its shuffle files."""
    return _write(df, path or new_scratch_path(df.sparkSession, "stage"))


def stage_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build`` and delete any intermediate tables it staged."""
    path = new_scratch_path(spark, "stage")
    with scratch_scope(spark):
        return _write(build(), path)


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with (
        # Shuffle files would otherwise remain until the plan is garbage collected.
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m"),
    ):
        df.write.option("parquet.block.size", 32 * 2**20).parquet(path)
    return spark.read.schema(df.schema).parquet(path)

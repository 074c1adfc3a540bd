"""Helpers for inspecting Spark physical plans and execution metrics."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession

from spanloom.session import setting


def get_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final adaptive query execution (AQE) plan."""
    df.collect()
    return get_plan(df).split("== Initial Plan ==")[0]


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_plan(df)))


def scan_details(df: DataFrame, label: str) -> str:
    """Return all scan lines with the given label, such as ``PushedFilters`` or ``ReadSchema``."""
    return "\n".join(
        re.findall(rf"^{label}: .*", get_plan(df, "formatted"), re.MULTILINE)
    )


def count_jobs_started(spark: SparkSession, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted by a test")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the bytes read from Hadoop file systems during the action (local mode only)."""

    def get_total_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    bytes_before = get_total_bytes_read()
    # Parquet fetches data pages with vectored reads, which the statistics do not count.
    with setting(spark, "parquet.hadoop.vectored.io.enabled", "false"):
        action()
    return get_total_bytes_read() - bytes_before

"""Relational operations that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, zeroifnull

from spanloom.llm.common.staging import stage
from spanloom.operators.skew import broadcast_if_small, skew_aware_join


def lookup_by_hash(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like :func:`skew_aware_join` on an already hashed ``key``, without adding a second hash.

    Adding the sign as a join key is enough to force dedicated shuffles, in which Spark can split
    a hot key.
    """
    left, right = (side.withColumn("_sign", col(key) < 0) for side in (df, table))
    return left.join(right, [key, "_sign"], how).drop("_sign")


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return rows whose hash ``key`` occurs more than once, with the count as ``occurrences``.

    ``df`` is read twice. The count is partially aggregated before the shuffle and a skewed join
    can be split, whereas a window would send all rows for a key to one task.
    """
    counts_df = df.groupBy(key).agg(count("*").alias("occurrences"))
    return lookup_by_hash(df, counts_df.filter("occurrences > 1"), key)


def prefix_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **sum_columns: str
) -> DataFrame:
    """Add exclusive prefix sums per group. ``sum_columns`` maps output names to input columns.

    Range partitioning splits the groups into evenly sized ranges. A row's result is its prefix sum
    within its range plus the totals of the preceding ranges (at most one per shuffle partition).
    The ``keys`` must not be null, and ``order_by`` must have no ties. ``df`` is read twice.
    """
    partitioned_df = stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy(*keys, "_range").agg(
        *(F.sum(column).alias(name) for name, column in sum_columns.items())
    )
    preceding_ranges, preceding_rows = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (
            Window.partitionBy(*keys).orderBy("_range"),
            Window.partitionBy(*keys, "_range").orderBy(*order_by),
        )
    )
    offsets_df = totals_df.withColumns(
        {name: zeroifnull(F.sum(name).over(preceding_ranges)) for name in sum_columns}
    )
    sum_exprs = {
        name: col(name) + zeroifnull(F.sum(column).over(preceding_rows))
        for name, column in sum_columns.items()
    }
    joined_df = skew_aware_join(
        partitioned_df, broadcast_if_small(offsets_df), [*keys, "_range"]
    )
    return joined_df.withColumns(sum_exprs).select(*df.columns, *sum_columns)

"""Join, ranking and partitioning utilities for skewed data."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from spanloom.sources.scratch import stage, stage_with_size

# Maximum group size for a single task. Larger groups are distributed across tasks.
GROUP_ROW_LIMIT = 100_000

# Target average number of rows per partition when repartitioning by group.
TARGET_PARTITION_ROWS = 100_000

BROADCAST_LIMIT_BYTES = 32 * 2**20
SKEW_HASH_BUCKETS = 2**16
IN_LIST_LIMIT = 4096
RANKING_SALT_BUCKETS = 256


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def skew_aware_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a table with few rows per key, allowing Spark to split the hot keys of ``df``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides were shuffled for
    the join itself and nothing downstream relies on its partitioning. A side that was just
    aggregated on the same keys silently disables this optimization. Adding the key hash as a join
    key forces dedicated shuffles, and lets the join sort by an integer instead of by long strings.
    """
    key_hash = xxhash64(*keys)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(table.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Stage ``df`` and add a broadcast hint if its size is at most ``limit_bytes``.

    Deciding before the join is planned avoids shuffling the large side, which AQE would already
    have started to do. Above the limit the join shuffles as usual.
    """
    staged_df, size_bytes = stage_with_size(df)
    return broadcast(staged_df) if size_bytes <= limit_bytes else staged_df


class KeySet:
    """The set of keys in ``keys_df``, used to filter a much larger table.

    Uses an IN filter, a broadcast join or a shuffle join depending on the number of keys. Keys are
    stored as 64-bit hashes, so use it only where false positives from collisions are acceptable.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        keys: Sequence[str],
        in_list_limit: int = IN_LIST_LIMIT,
    ):
        self._hash = xxhash64(*keys)
        hashes = keys_df.select(self._hash.alias("_hash"))
        head_rows = hashes.take(in_list_limit + 1)
        self._listed = sorted({row["_hash"] for row in head_rows})
        self._table = (
            broadcast_if_small(hashes.distinct())
            if len(head_rows) > in_list_limit
            else None
        )

    def __bool__(self) -> bool:
        return bool(self._listed)

    def flag(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is in the set."""
        hashed_df = df.withColumn("_hash", self._hash)
        if self._table is not None:
            hashed_df = skew_aware_join(
                hashed_df,
                self._table.withColumn(output_col, lit(True)),
                ["_hash"],
                "left",
            )
            is_member = col(output_col).isNotNull()
        elif self._listed:
            is_member = expr(
                f"_hash IN ({', '.join(f'{value}L' for value in self._listed)})"
            )
        else:
            is_member = lit(False)
        return hashed_df.select(*df.columns, is_member.alias(output_col))

    def select(self, df: DataFrame, inside: bool = True) -> DataFrame:
        """Return rows whose key is in the set, or not in the set if ``inside`` is False."""
        return self.flag(df, "_inside").filter(col("_inside") == inside).drop("_inside")


def materialize(df: DataFrame, row_limit: int = IN_LIST_LIMIT) -> DataFrame:
    """Materialize ``df`` for reuse: in memory up to ``row_limit`` rows, otherwise by staging it."""
    head_rows = df.limit(row_limit + 1).toArrow()
    if len(head_rows) > row_limit:
        return stage(df)
    return df.sparkSession.createDataFrame(head_rows, df.schema)


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    column: str,
    in_list_limit: int = IN_LIST_LIMIT,
    besides: Column | None = None,
) -> DataFrame:
    """Return rows whose string ``column`` value is in ``keys_df``, or that satisfy ``besides``.

    A short key list becomes an IN filter, which is pushed down to Parquet statistics, dictionaries
    and Bloom filters. A longer list is staged and joined.
    """
    besides = lit(False) if besides is None else besides
    non_null_keys = keys_df.select(column).filter(col(column).isNotNull())
    head_rows = non_null_keys.take(in_list_limit + 1)
    if len(head_rows) > in_list_limit:
        lookup_df = broadcast_if_small(
            non_null_keys.distinct().withColumn("_wanted", lit(True))
        )
        matched_df = skew_aware_join(df, lookup_df, [column], "left").filter(
            col("_wanted") | besides
        )
        return matched_df.select(df.columns)
    # A single SQL expression is much faster to build than thousands of literal columns.
    in_list = ", ".join(sorted({_to_sql_literal(value) for (value,) in head_rows}))
    return df.filter(expr(f"{column} IN ({in_list})" if in_list else "false") | besides)


def _to_sql_literal(value: str) -> str:
    """Render a string as a SQL literal, hex-encoding values that might need escaping."""
    is_safe = re.fullmatch(r"[\w-]*", value, re.ASCII)
    return f"'{value}'" if is_safe else f"CAST(X'{value.encode().hex()}' AS STRING)"


def split_oversized_groups(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``limit`` rows and oversized groups (None if empty).

    This costs one pass over the key columns. A hash collision can only move a small group to the
    oversized side, which handles groups of any size.
    """
    oversized_keys = KeySet(
        df.groupBy(*keys).count().filter(col("count") > limit), keys
    )
    if not oversized_keys:
        return df, None
    return oversized_keys.select(df, inside=False), oversized_keys.select(df)


def split_oversized_buckets(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split like :func:`split_oversized_groups`, for keys with cardinality near the row count.

    Counting per key would need hash tables that grow with the input, so rows are counted in a
    fixed number of hash buckets instead. Small groups that share a bucket with a large group are
    also treated as oversized.
    """
    bucketed_df = df.withColumn(
        "_bucket", pmod(xxhash64(*keys), lit(SKEW_HASH_BUCKETS))
    )
    regular_df, oversized_df = split_oversized_groups(bucketed_df, ["_bucket"], limit)
    return regular_df.drop("_bucket"), (
        None if oversized_df is None else oversized_df.drop("_bucket")
    )


def repartition_by_group(
    df: DataFrame, keys: Sequence[str], target_rows: int = TARGET_PARTITION_ROWS
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to average at most ``target_rows`` rows each.

    By default, Spark creates a fixed number of partitions and coalesces them by compressed size,
    which is a fraction of the memory that sorts and hash tables over them need. Counting the rows
    costs one pass, but scales the number of tasks with the input instead of their size.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(ceil(df.count() / target_rows), parallelism), *keys)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group in ascending ``order_by`` order, ranked from 1.

    Rows are first ranked within salt buckets, which bounds the input to the final ranking. This is
    exact because any row in a group's top ``n`` is also in the top ``n`` of its bucket.
    """

    def keep_top_n(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *salt_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    return keep_top_n(
        keep_top_n(df, pmod(xxhash64(*order_by), lit(RANKING_SALT_BUCKETS)))
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, in ascending ``order_by`` order.

    Range partitioning spreads groups across evenly sized partitions. A row's number is its position
    in its group within the partition, plus the group's row count in earlier partitions. Ties are
    broken by an id that is staged first, so a retried task sends every row to the same position.
    """
    sort_cols = [*keys, *order_by, "_tie"]
    sorted_df = stage(
        stage(df.withColumn("_tie", monotonically_increasing_id()))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_run": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(*keys, "_run").agg(
        count("*").alias("_size"), F.min("_place").alias("_first")
    )
    preceding_rows = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_run")
    ) - col("_size")
    offsets = partition_stats.select(
        *keys, "_run", (preceding_rows - col("_first")).alias("_offset")
    )
    return skew_aware_join(
        sorted_df, broadcast_if_small(offsets), [*keys, "_run"]
    ).select(*df.columns, (col("_place") + col("_offset")).alias(output_col))

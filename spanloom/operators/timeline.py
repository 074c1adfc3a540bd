"""Skew-resistant ordered scans that avoid sending all rows for a key to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, call_function, expr, lit

_WITHIN_BUCKET_DESC_WINDOW = """
    PARTITION BY _hash, _key, _slice ORDER BY _time DESC, _event DESC NULLS LAST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
"""
_LATER_BUCKETS_WINDOW = """
    PARTITION BY _hash, _key ORDER BY _slice DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
"""


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    value: Column,
    agg_func: Callable[[str], Column],
    *,
    name: str,
    slice_width: int,
    keep: Column | None = None,
) -> DataFrame:
    """Add column ``name``, a running aggregate of ``value`` per key that excludes the current row.

    If ``keep`` is given, only matching rows are returned, but all rows are still aggregated.

    ``df`` must have one row per key and integer position, so ``slice_width`` bounds the number of
    rows per key in each position bucket. Buckets are scanned independently. Each is seeded with a
    row that aggregates the preceding buckets, and only per-bucket aggregates go through the
    per-key window. ``agg_func`` must be able to merge its own partial results (e.g. sum, min, max).
    """
    bucketed = df.withColumns(
        {
            "_position": position,
            "_slice": call_function("div", position, lit(slice_width)),
            "_value": value,
            "_keep": lit(True) if keep is None else keep,
        }
    )

    def running_aggregate(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(asc_nulls_first(order_col))
        return agg_func("_value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    seeds = (
        bucketed.groupBy(*keys, "_slice")
        .agg(agg_func("_value").alias("_value"), F.max("_keep").alias("_needed"))
        .withColumn("_value", running_aggregate(keys, "_slice"))
        .filter("_needed AND _value IS NOT NULL")
        .drop("_needed")
    )
    return (
        bucketed.unionByName(seeds, allowMissingColumns=True)
        .withColumn(name, running_aggregate([*keys, "_slice"], "_position"))
        .filter("_keep")
        .select(*df.columns, name)
    )


def join_asof_forward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time: Column,
    value_cols: Sequence[str],
    *,
    slice_width: int,
) -> DataFrame:
    """Forward as-of left join: match each left row to the earliest right row at or after it.

    Adds ``value_cols`` from the matched row. Times must be integers. Ties between right rows are
    broken by the smallest ``value_cols``. Every left row appears once, with nulls if unmatched.

    Both sides are shuffled once, by key and time bucket, so a hot key is spread across buckets.
    Each bucket is scanned in descending time order. Rows with no match in their own bucket fall
    back to the earliest right row of a later bucket, backfilled through one summary row per
    bucket. The plan is lazy and independent of input size. All columns of ``left`` are shuffled,
    so pass only those that are needed.
    """
    key_sql, payload_sql, value_sql = (
        ", ".join(f"`{name}`" for name in names)
        for names in (
            keys,
            [name for name in left.columns if name not in keys],
            value_cols,
        )
    )
    # Both key columns are non-nullable and the payload is packed into a struct, so the optimizer
    # cannot filter or prune the summary branch differently, and both branches reuse one shuffle.
    common_exprs = [
        f"xxhash64({key_sql}) AS _hash",
        f"struct({key_sql}) AS _key",
        "_time",
    ]
    common_exprs.append(f"coalesce(_time div {slice_width}, {-(2**63)}) AS _slice")
    left_rows = left.withColumn("_time", left_time).selectExpr(
        *common_exprs, f"struct({payload_sql}) AS _row"
    )
    right_rows = right.withColumn("_time", right_time).filter("_time IS NOT NULL")
    right_rows = right_rows.selectExpr(
        *common_exprs, f"struct(_time, {value_sql}) AS _event"
    )

    scanned = left_rows.unionByName(right_rows, allowMissingColumns=True).selectExpr(
        "*",
        f"last(_event) IGNORE NULLS OVER ({_WITHIN_BUCKET_DESC_WINDOW}) AS _nearby",
        f"count(_row) OVER ({_WITHIN_BUCKET_DESC_WINDOW}) AS _asked",
    )
    bucket_keys = ["_hash", "_key", "_slice"]
    fallback_matches = (
        scanned.groupBy(*bucket_keys)
        .agg(expr("min(_event) AS _first"), expr("max(_asked) > 0 AS _needed"))
        .selectExpr(
            *bucket_keys,
            "_needed",
            f"min(_first) OVER ({_LATER_BUCKETS_WINDOW}) AS _carried",
        )
        .filter("_needed AND _carried IS NOT NULL")
    )
    return (
        scanned.filter("_row IS NOT NULL")
        .join(fallback_matches.hint("merge"), bucket_keys, "left")
        .selectExpr(
            *[
                f"{'_key' if name in keys else '_row'}.`{name}`"
                for name in left.columns
            ],
            *[
                f"coalesce(_nearby, _carried).`{name}` AS `{name}`"
                for name in value_cols
            ],
        )
    )

"""Exact quantiles per group, without sorting or collecting an entire group."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from spanloom.operators.skew import GROUP_ROW_LIMIT, broadcast_if_small, skew_aware_join
from spanloom.operators.timeline import aggregate_preceding

# Bins per factor of e. Relative bin width is under 1%, and 64-bit integers need 11,200 bins.
_BINS_PER_LOG_UNIT = 128
_NULL_BIN = -(2**31)

AggregateSpec = tuple[Callable[[Column | str], Column], Column]


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    aggregations: Mapping[str, AggregateSpec] | None = None,
    max_bin_rows: int = GROUP_ROW_LIMIT,
) -> DataFrame:
    """Return one row per group of non-null ``keys``, with a column for each of ``percentiles``.

    Uses the nearest-rank method: the p-th percentile of n integers is the ceil(p * n / 100)-th
    smallest, ignoring nulls. ``aggregations`` adds extra aggregates, such as ``(F.sum, column)``.
    Each function must be able to merge its own partial results.

    The first pass builds a logarithmic histogram per group to find each percentile's bin and its
    rank within that bin. The second pass ranks the distinct values in those bins only, bucketing
    by value if a bin exceeds ``max_bin_rows``. ``df`` is read twice, so stage it first if it is
    expensive to compute.
    """
    aggregations = aggregations or {}
    signed_log = signum(value_col) * log1p(F.abs(col(value_col).cast("double")))
    binned = df.withColumn(
        "_bin", coalesce(floor(signed_log * _BINS_PER_LOG_UNIT), lit(_NULL_BIN))
    )
    target_bins = broadcast_if_small(
        _locate_quantile_bins(binned, keys, value_col, percentiles, aggregations)
    )

    partition_keys = [*keys, "_percent"]
    value_counts = (
        skew_aware_join(
            binned.select(*keys, "_bin", value_col), target_bins, [*keys, "_bin"]
        )
        .groupBy(*target_bins.columns, value_col)
        .count()
    )
    if target_bins.filter(col("_size") > max_bin_rows).isEmpty():
        preceding_count = F.sum("count").over(
            Window.partitionBy(*partition_keys).orderBy(value_col)
        ) - col("count")
        ranked = value_counts.repartition(*keys).withColumn("_below", preceding_count)
    else:
        ranked = aggregate_preceding(
            value_counts,
            partition_keys,
            col(value_col),
            col("count"),
            F.sum,
            name="_below",
            slice_width=max_bin_rows,
        )

    def build_quantile_col(percentile: int) -> Column:
        reaches_rank = expr(
            f"_percent = {percentile} AND coalesce(_below, 0) + count >= _rank"
        )
        return F.min(when(reaches_rank, col(value_col)))

    quantile_cols = [
        build_quantile_col(percentile).alias(name)
        for name, percentile in percentiles.items()
    ]
    return ranked.groupBy(*keys, *aggregations).agg(*quantile_cols)


def _locate_quantile_bins(
    binned: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    aggregations: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Return the bin, the rank within it and the group aggregates for each group and percentile."""
    histogram = binned.groupBy(*keys, "_bin").agg(
        count(value_col).alias("_size"),
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        ],
    )
    group_window = Window.partitionBy(*keys)
    return (
        histogram.withColumns(
            {
                "_before": F.sum("_size").over(group_window.orderBy("_bin"))
                - col("_size"),
                "_all": F.sum("_size").over(group_window),
                **{
                    name: agg_func(name).over(group_window)
                    for name, (agg_func, _) in aggregations.items()
                },
            }
        )
        .withColumn("_percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn(
            "_rank", expr("greatest((_all * _percent + 99) div 100, 1) - _before")
        )
        .filter("_rank BETWEEN 1 AND _size OR _all = 0")
        .select(*keys, "_bin", "_size", "_percent", "_rank", *aggregations)
    )

"""Time-range filters. Both bounds are inclusive, matching dashboard time ranges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spanloom.functions.times import MILLISECOND_US, epoch_us, timestamp_lit


def filter_by_time_range(
    df: DataFrame, column: str, start: datetime, end: datetime
) -> DataFrame:
    """Return rows whose timestamp ``column`` is between ``start`` and ``end``."""
    return df.filter(col(column).between(timestamp_lit(start), timestamp_lit(end)))


def filter_spans_by_start_time(
    log: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return logged spans whose start time, floored to milliseconds as in the views, is in range.

    Rounding is applied to the bounds instead of the stored column, so the predicate can be pushed
    down to Parquet statistics.
    """
    start_ms = -(-epoch_us(start) // MILLISECOND_US)
    end_ms = epoch_us(end) // MILLISECOND_US
    return log.filter(
        col("start_time_us").between(
            start_ms * MILLISECOND_US, (end_ms + 1) * MILLISECOND_US - 1
        )
    )


def split_by_date(
    df: DataFrame, date_col: Column, split_dates: Sequence[date]
) -> list[DataFrame]:
    """Split ``df`` into consecutive date ranges, starting a new one at each of ``split_dates``.

    Rows with a null date go to the last range.
    """
    splits = []
    for split_date in sorted(split_dates):
        splits.append(df.filter(date_col < split_date))
        df = df.filter((date_col >= split_date) | date_col.isNull())
    return [*splits, df]

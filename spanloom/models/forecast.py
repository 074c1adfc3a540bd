"""Forecast each node's hourly span volume for capacity planning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from spanloom.functions.times import HOUR_US, epoch_us, floor_div
from spanloom.operators.nodes import count_spans_by_hour
from spanloom.sources.scratch import stage_with_metrics

DAY_HOURS = 24
WEEK_HOURS = 7 * DAY_HOURS

# Exponential decay factor: each week's weight relative to the following week.
WEEKLY_DECAY = 0.5


def forecast_span_rate(
    log: DataFrame, start: datetime, hours: int = WEEK_HOURS
) -> DataFrame:
    """Return forecast and actual span counts for every known node and each hour from ``start``.

    The forecast is the node's level times day-of-week and hour-of-day factors, fitted on spans
    before ``start`` with recent weeks weighted more heavily. Seasonal factors are pooled across
    all nodes because a single node's hourly counts are too bursty to estimate seasonality.
    """
    if epoch_us(start) % HOUR_US:
        raise ValueError(f"the forecast must start on a whole hour, got {start}")
    offset = floor_div(unix_micros("hour_start") - epoch_us(start), HOUR_US)
    counts, metrics = stage_with_metrics(
        count_spans_by_hour(log).withColumn("offset", offset), first=F.min("offset")
    )
    exposure = _exposure(-(metrics["first"] or 0))
    history = counts.filter("offset < 0").withColumn(
        "weighted",
        col("span_count") * F.pow(WEEKLY_DECAY, -1 - floor_div("offset", WEEK_HOURS)),
    )

    # Safe to collect: at most one row per hour of the week.
    volume = dict(history.groupBy(_hour_of_week()).agg(F.sum("weighted")).collect())
    seasonality = _weekly_seasonality(
        [volume.get(hour, 0.0) for hour in range(WEEK_HOURS)], exposure
    )
    seasonal_exposure = (
        sum(factor * weight for factor, weight in zip(seasonality, exposure)) or 1.0
    )

    levels = history.groupBy("hostname").agg(
        (F.sum("weighted") / seasonal_exposure).alias("level")
    )
    grid = levels.withColumn("offset", explode(expr(f"sequence(0L, {hours - 1}L)")))
    return grid.join(counts, ["hostname", "offset"], "left").select(
        "hostname",
        timestamp_micros(col("offset") * HOUR_US + epoch_us(start)).alias("hour_start"),
        coalesce("span_count", lit(0)).alias("actual_count"),
        (col("level") * get(lit(seasonality), _hour_of_week())).alias("forecast"),
    )


def _hour_of_week() -> Column:
    return pmod("offset", lit(WEEK_HOURS)).cast("int")


def _exposure(history_hours: int) -> list[float]:
    """Return the decay-weighted number of times each hour of the week occurs in the history."""
    week_counts = [
        max(history_hours + hour, 0) // WEEK_HOURS for hour in range(WEEK_HOURS)
    ]
    return [(1 - WEEKLY_DECAY**count) / (1 - WEEKLY_DECAY) for count in week_counts]


def _weekly_seasonality(volume: list[float], exposure: list[float]) -> list[float]:
    """Return day factor times hour factor for each hour of the week; unobserved factors are 1."""
    if not sum(volume):
        return [1.0] * WEEK_HOURS
    overall_rate = sum(volume) / sum(exposure)

    def factor(hours: slice) -> float:
        return (
            sum(volume[hours]) / sum(exposure[hours]) / overall_rate
            if sum(exposure[hours])
            else 1.0
        )

    day_factors = [
        factor(slice(start, start + DAY_HOURS))
        for start in range(0, WEEK_HOURS, DAY_HOURS)
    ]
    hour_factors = [factor(slice(hour, None, DAY_HOURS)) for hour in range(DAY_HOURS)]
    return [
        day_factor * hour_factor
        for day_factor in day_factors
        for hour_factor in hour_factors
    ]

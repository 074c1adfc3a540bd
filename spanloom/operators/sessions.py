"""Synthetic session data generation and per-user aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    lit,
    lpad,
    struct,
    timestamp_micros,
)

from spanloom.functions.times import SECOND_US, epoch_us, floor_div

# Parameters for the synthetic session table.
GENERATED_ROWS = 10_000_000
GENERATED_APPS = ("Orange", "Melon", "Red", "Blue")
GENERATED_USER_PREFIX = "UID: "
GENERATED_USER_DIGITS = 8
GENERATED_USERS = 20_000_000
GENERATED_FROM = datetime(2021, 10, 1, 10, 11, 12, tzinfo=timezone.utc)
GENERATED_PER_SECOND = 300
GENERATED_PLATFORMS = ("Bat", "Mice", "Rat")
GENERATED_PLATFORM_OFFSET = 14
GENERATED_CLICK_VALUES = 17

# Filter values that the sample query applies to each user's latest session.
SAMPLE_CLICKS = 16
SAMPLE_PLATFORM = "Rat"

# A user's latest session is the row that sorts last by these columns.
RECENCY_ORDER = ("created_at", "session_id", "clicks", "platform")


def build_sessions(spark: SparkSession, num_rows: int = GENERATED_ROWS) -> DataFrame:
    """Generate a session table for load tests. Only ``session_id`` is nondeterministic."""
    row_id = col("id")
    user_number = lpad(
        (row_id % GENERATED_USERS).cast("string"), GENERATED_USER_DIGITS, "0"
    )
    elapsed_us = floor_div(row_id, GENERATED_PER_SECOND) * SECOND_US
    return spark.range(num_rows).select(
        _round_robin_label(GENERATED_APPS, row_id).alias("app"),
        concat(lit(GENERATED_USER_PREFIX), user_number).alias("user_id"),
        timestamp_micros(elapsed_us + epoch_us(GENERATED_FROM)).alias("created_at"),
        _round_robin_label(
            GENERATED_PLATFORMS, row_id + GENERATED_PLATFORM_OFFSET
        ).alias("platform"),
        (row_id % GENERATED_CLICK_VALUES).alias("clicks"),
        expr("uuid()").alias("session_id"),
    )


def _round_robin_label(labels: Sequence[str], index: Column) -> Column:
    return get(lit(list(labels)), (index % len(labels)).cast("int"))


def clicks_per_user(sessions: DataFrame) -> DataFrame:
    """Sum each user's clicks across all apps and sessions."""
    return sessions.groupBy("user_id").agg(F.sum("clicks").alias("total_clicks"))


def to_user_activity(sessions: DataFrame) -> DataFrame:
    """Map each session to a partial user aggregate for :func:`combine_user_activity` to merge."""
    return sessions.select(
        "user_id",
        lit(1).cast("bigint").alias("session_count"),
        col("clicks").alias("total_clicks"),
        struct(*RECENCY_ORDER).alias("latest"),
    )


def combine_user_activity(activity: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per user, with totals and the latest session struct."""
    return activity.groupBy("user_id").agg(
        F.sum("session_count").alias("session_count"),
        F.sum("total_clicks").alias("total_clicks"),
        F.max("latest").alias("latest"),
    )


def latest_session_is(clicks: int, platform: str) -> Column:
    """Check whether a user aggregate's latest session matches ``clicks`` and ``platform``."""
    return (col("latest.clicks") == clicks) & (col("latest.platform") == platform)


def users_by_last_session(
    sessions: DataFrame, clicks: int = SAMPLE_CLICKS, platform: str = SAMPLE_PLATFORM
) -> DataFrame:
    """Sum clicks across all sessions for each user whose latest session matches both filters."""
    users = combine_user_activity(to_user_activity(sessions))
    return users.filter(latest_session_is(clicks, platform)).select(
        "user_id", "total_clicks"
    )

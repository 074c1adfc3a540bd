"""Jobs that load and analyze user sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from spanloom.operators import sessions, sketches
from spanloom.sources.readers import Inputs
from spanloom.sources.schemas import USER_SESSIONS
from spanloom.sources.scratch import new_scratch_path
from spanloom.sources.session_store import (
    DEFAULT_NUM_SHARDS,
    replace_sessions,
    session_store,
    write_sessions,
)


def build_sessions(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    count: int | None = None,
) -> DataFrame:
    """Write synthetic rows to the session table. ``count`` defaults to the input row count."""
    if count is None:
        count = Inputs(spark, data_dir).user_sessions.count()
    table = session_store(spark, store or new_scratch_path(spark, "sessions"))
    write_sessions(sessions.build_sessions(spark, count), table)
    return table.read().select(USER_SESSIONS.names)


def load_sessions(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    shards: int = DEFAULT_NUM_SHARDS,
) -> DataFrame:
    """Overwrite the sharded session table and return a summary by month and app.

    ``split_users`` counts users whose sessions for one app span multiple shards, and should be 0.
    """
    table = session_store(spark, store or new_scratch_path(spark, "sessions"))
    replace_sessions(Inputs(spark, data_dir, check=True).user_sessions, table, shards)
    monthly_df = (
        table.read()
        .groupBy("created_month", "app", "user_id")
        .agg(
            F.count("*").alias("session_count"),
            F.sum("clicks").alias("total_clicks"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            F.min("shard").alias("least_shard"),
            F.max("shard").alias("greatest_shard"),
        )
    )
    user_window = Window.partitionBy("app", "user_id")
    is_split = F.min("least_shard").over(user_window) != F.max("greatest_shard").over(
        user_window
    )
    return (
        monthly_df.withColumn("is_split", is_split)
        .groupBy("created_month", "app")
        .agg(
            F.sum("session_count").alias("session_count"),
            F.count("*").alias("user_count"),
            F.sum("total_clicks").alias("total_clicks"),
            F.min("first_created_at").alias("first_created_at"),
            F.max("last_created_at").alias("last_created_at"),
            count_if("is_split").alias("split_users"),
        )
    )


def clicks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's total clicks across all sessions."""
    return sessions.clicks_per_user(Inputs(spark, data_dir).user_sessions)


def users_by_last_session(
    spark: SparkSession,
    data_dir: str,
    clicks: int = sessions.SAMPLE_CLICKS,
    platform: str = sessions.SAMPLE_PLATFORM,
) -> DataFrame:
    """Return total clicks for users whose latest session matches ``clicks`` and ``platform``."""
    return sessions.users_by_last_session(
        Inputs(spark, data_dir).user_sessions, clicks, platform
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each app and day."""
    return sketches.approx_active_users(Inputs(spark, data_dir).user_sessions)

"""Incrementally update each user's totals and latest session from a stream of sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spanloom.operators import sessions
from spanloom.sources.schemas import LONG, TEXT, USER_SESSIONS, build_schema
from spanloom.sources.tables import MergeTable
from spanloom.streaming.batches import FLUSH_INTERVAL_MS, for_each_batch

USER_ACTIVITY = build_schema(
    user_id=TEXT,
    session_count=LONG,
    total_clicks=LONG,
    latest=StructType([USER_SESSIONS[name] for name in sessions.RECENCY_ORDER]),
)


def users_table(spark: SparkSession, root: str) -> MergeTable:
    """Return the table that holds one activity summary per user."""
    return MergeTable(spark, root, USER_ACTIVITY, sessions.combine_user_activity)


def stream_users_by_last_session(
    arriving: DataFrame,
    table: MergeTable,
    checkpoint: str,
    flush_ms: int | None = FLUSH_INTERVAL_MS,
) -> StreamingQuery:
    """Upsert sessions into the summaries. A late-arriving older session updates only the totals."""
    return for_each_batch(
        sessions.to_user_activity(arriving), table.upsert, checkpoint, flush_ms
    )


def current_users(
    table: MergeTable,
    clicks: int = sessions.SAMPLE_CLICKS,
    platform: str = sessions.SAMPLE_PLATFORM,
) -> DataFrame:
    """Return user totals and latest sessions, flagging matches on ``clicks`` and ``platform``."""
    return table.read().select(
        "user_id",
        "session_count",
        "total_clicks",
        *[
            col(f"latest.{name}").alias(f"last_{name}")
            for name in ("created_at", "clicks", "platform")
        ],
        sessions.latest_session_is(clicks, platform).alias("is_match"),
    )

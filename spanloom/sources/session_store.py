"""The stored session table: sharded by app and user, partitioned by month, and sorted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, unix_micros, xxhash64
from pyspark.sql.types import StructField, StructType

from spanloom.functions.times import year_month, utc_date
from spanloom.sources.schemas import INT, USER_SESSIONS, require_schema
from spanloom.sources.tables import LoadId, Table

DEFAULT_NUM_SHARDS = 2
PARTITION_COLUMNS = ["created_month", "shard"]
SORT_COLUMNS = ["app", "user_id", "session_id", "created_at"]


def session_store(spark: SparkSession, root: str) -> Table:
    """Open the session table at ``root``: session columns plus ``created_month`` and ``shard``."""
    schema = StructType(
        [*USER_SESSIONS, *(StructField(name, INT) for name in PARTITION_COLUMNS)]
    )
    return Table(spark, root, schema, PARTITION_COLUMNS)


def shard_sessions(
    sessions: DataFrame, num_shards: int = DEFAULT_NUM_SHARDS
) -> DataFrame:
    """Add a 1-based ``shard`` column by hashing ``app`` and ``user_id``."""
    shard = pmod(xxhash64("app", "user_id"), lit(num_shards)) + 1
    return sessions.withColumn("shard", shard.cast("int"))


def write_sessions(
    sessions: DataFrame,
    store: Table,
    num_shards: int = DEFAULT_NUM_SHARDS,
    load: LoadId | None = None,
) -> None:
    """Append sessions. All loads into a table must use the same number of shards."""
    store.append(_partition_and_sort(sessions, num_shards), load)


def replace_sessions(
    sessions: DataFrame, store: Table, num_shards: int = DEFAULT_NUM_SHARDS
) -> None:
    """Create or replace the table with these sessions."""
    store.replace(_partition_and_sort(sessions, num_shards))


def _partition_and_sort(sessions: DataFrame, num_shards: int) -> DataFrame:
    """Rebalance and sort sessions for writing.

    Shards are partition folders rather than buckets, so they do not limit task parallelism.
    """
    require_schema(sessions.schema, USER_SESSIONS)
    month = year_month(utc_date(unix_micros("created_at")))
    return (
        shard_sessions(sessions.withColumn("created_month", month), num_shards)
        .hint("rebalance", *PARTITION_COLUMNS, "app")
        .sortWithinPartitions(*PARTITION_COLUMNS, *SORT_COLUMNS)
    )

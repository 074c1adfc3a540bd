"""Terminal query events, stored so that late-arriving spans can be joined to them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from spanloom.functions.times import utc_date
from spanloom.operators.linking import get_recent_finished_queries
from spanloom.operators.skew import filter_by_keys
from spanloom.sources.schemas import DATE, INT, TEXT, TIMESTAMP, build_schema
from spanloom.sources.tables import LoadId, Table

LINK_FIELDS = {"event_time": TIMESTAMP, "initial_query_id": TEXT}
TERMINAL_EVENT_FIELDS = {
    "query_id": TEXT,
    "hostname": TEXT,
    **LINK_FIELDS,
    "event_date": DATE,
    "type": INT,
}


class TerminalEventStore:
    """Terminal events, partitioned by UTC day and indexed by query id for selective reads."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = Table(
            spark,
            root,
            build_schema(**TERMINAL_EVENT_FIELDS, day=DATE),
            ["day"],
            ["query_id"],
        )

    def add(self, events: DataFrame, load_id: LoadId) -> None:
        dated_events = events.select(
            *TERMINAL_EVENT_FIELDS, utc_date(unix_micros("event_time")).alias("day")
        )
        self._table.append(self._table.laid_out(dated_events, ["query_id"]), load_id)
        self._table.merge_small_folders(["query_id"])

    def candidates_for(self, queries: DataFrame, now: datetime | None) -> DataFrame:
        """Return recent events matching the query ids, at or after the earliest query start."""
        min_start_us = lit(queries.agg(F.min("start_time_us")).first()[0]).cast(
            "bigint"
        )
        recent_events = get_recent_finished_queries(self._table.read(), now).filter(
            (col("day") >= utc_date(min_start_us))
            & (col("event_time") >= timestamp_micros(min_start_us))
        )
        return filter_by_keys(recent_events, queries, "query_id").select(
            *TERMINAL_EVENT_FIELDS
        )

"""Query log reports: fan-out, hung queries and outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from spanloom import conventions
from spanloom.functions.spans import is_child_query, is_terminal_event
from spanloom.functions.times import (
    MINUTE_US,
    SECOND_US,
    epoch_us,
    floor_div,
    timestamp_lit,
)
from spanloom.operators.linking import EVENT_TIME_MICROS_COL, QUERY_KEY
from spanloom.operators.span_views import attach_topology
from spanloom.operators.timeline import aggregate_preceding

UNKNOWN_TOPOLOGY_LABEL = "unknown"

_OUTCOMES = {
    "started": conventions.QUERY_STARTED,
    "finished": conventions.QUERY_FINISHED,
    "failed_before_start": conventions.QUERY_FAILED_BEFORE_START,
    "failed_running": conventions.QUERY_FAILED_RUNNING,
}


def query_fanout(query_log: DataFrame) -> DataFrame:
    """Summarize child queries, their hosts and failures, and the outcome per user-issued query."""
    end_events = query_log.filter(is_terminal_event())
    child_queries = (
        end_events.filter(is_child_query())
        .groupBy("initial_query_id", *QUERY_KEY)
        .agg(
            bool_or(col("type") > conventions.QUERY_FINISHED).alias("failed"),
            F.min(EVENT_TIME_MICROS_COL).alias("first_end"),
            F.max(EVENT_TIME_MICROS_COL).alias("last_end"),
        )
    )
    fanout_stats = child_queries.groupBy("initial_query_id").agg(
        count("*").alias("child_queries"),
        count_distinct("hostname").alias("child_hosts"),
        count_if("failed").alias("failed_children"),
        F.min("first_end").alias("first_child_end"),
        F.max("last_end").alias("last_child_end"),
    )
    outcomes = end_events.groupBy(col("query_id").alias("initial_query_id")).agg(
        F.max(struct(EVENT_TIME_MICROS_COL, "type"))["type"].alias("root_end_type")
    )
    return fanout_stats.join(outcomes, "initial_query_id", "left")


def unfinished_queries(query_log: DataFrame, now: datetime) -> DataFrame:
    """Return query starts with no end event before the id is reused on that node, or by ``now``.

    Only the next event timestamp for the same query key is checked. The query is unfinished if
    that timestamp has a start event, or if there are no later events.
    """
    event_flags = (
        query_log.filter(col(EVENT_TIME_MICROS_COL) <= timestamp_lit(now))
        .groupBy(*QUERY_KEY, unix_micros(EVENT_TIME_MICROS_COL).alias("time_us"))
        .agg(
            bool_or(~is_terminal_event()).alias("starts"),
            bool_or(is_terminal_event()).alias("ends"),
        )
    )
    start_events = aggregate_preceding(
        event_flags,
        QUERY_KEY,
        -col("time_us"),
        struct("time_us", "starts"),
        F.min,
        name="following",
        slice_width=MINUTE_US,
        keep=~col("ends"),
    )
    open_until_us = coalesce("following.time_us", lit(epoch_us(now)))
    return start_events.filter("following IS NULL OR following.starts").select(
        "hostname",
        "query_id",
        timestamp_micros("time_us").alias("started_at"),
        timestamp_micros("following.time_us").alias("next_start_at"),
        floor_div(open_until_us - col("time_us"), SECOND_US).alias("open_seconds"),
    )


def query_outcomes_by_shard(query_log: DataFrame, topology: DataFrame) -> DataFrame:
    """Count distinct starts, finishes and failures per day, shard and replica, with subtotals.

    ``grain`` gives each row's aggregation level: ``replica``, ``shard``, ``day`` or ``all``.
    """
    host_counts = query_log.distinct().groupBy("event_date", "hostname", "type").count()
    with_topology = attach_topology(host_counts, topology).fillna(
        UNKNOWN_TOPOLOGY_LABEL, ["shard", "replica"]
    )
    count_cols = [
        expr(f"coalesce(sum(count) FILTER (WHERE type = {code}), 0) AS {name}")
        for name, code in _OUTCOMES.items()
    ]
    grain = (
        when(col("replica").isNotNull(), "replica")
        .when(col("shard").isNotNull(), "shard")
        .when(col("event_date").isNotNull(), "day")
        .otherwise("all")
    )
    failed_count = col("failed_before_start") + col("failed_running")
    keys = ["event_date", "shard", "replica"]
    subtotals = with_topology.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        *count_cols
    )
    return subtotals.unionByName(
        with_topology.agg(*count_cols), allowMissingColumns=True
    ).select(
        grain.alias("grain"),
        *keys,
        *_OUTCOMES,
        try_divide(failed_count, failed_count + col("finished")).alias("failure_rate"),
    )

"""Database node reports: load, concurrency, stragglers and clock skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from spanloom.conventions import REMOTE_CALL_OPERATION, SERVER_ADDRESS
from spanloom.functions.spans import duration_us, is_query
from spanloom.functions.times import MINUTE_US, utc_hour
from spanloom.operators.quantiles import exact_quantiles
from spanloom.operators.skew import GROUP_ROW_LIMIT
from spanloom.operators.span_graph import (
    ParentLookup,
    to_keyed_spans,
    deduplicate_spans,
    per_trace,
)
from spanloom.operators.timeline import aggregate_preceding
from spanloom.sources.scratch import stage

TRAILING_HOURS = 24


def count_spans_by_hour(log: DataFrame) -> DataFrame:
    """Count spans per host and UTC start hour. Hours with no spans are omitted."""
    return log.groupBy("hostname", utc_hour("start_time_us").alias("hour_start")).agg(
        count("*").alias("span_count")
    )


def node_hourly_load(log: DataFrame, topology: DataFrame) -> DataFrame:
    """Count spans per configured node and hour of the log, zero-filled to expose inactive nodes.

    ``trailing_mean`` covers the preceding 24 hours, and ``silent_hours`` counts consecutive hours
    with no spans. The window functions process one row per hour, regardless of span volume.
    """
    hourly_counts = stage(count_spans_by_hour(log))
    hours = hourly_counts.selectExpr(
        "sequence(min(hour_start), max(hour_start), INTERVAL 1 HOUR)"
    ).scalar()
    host_hours = topology.select("hostname", hours.alias("hours")).select(
        "hostname", explode("hours").alias("hour_start")
    )
    host_window = Window.partitionBy("hostname").orderBy("hour_start")
    trailing_window = host_window.rowsBetween(-TRAILING_HOURS, -1)
    last_active_hour = F.max(expr("if(span_count > 0, hour_number, 0)")).over(
        host_window
    )
    return (
        host_hours.join(hourly_counts, ["hostname", "hour_start"], "left")
        .fillna(0, ["span_count"])
        .withColumn("hour_number", row_number().over(host_window).cast("bigint"))
        .select(
            "hostname",
            "hour_start",
            "span_count",
            avg("span_count").over(trailing_window).alias("trailing_mean"),
            (col("hour_number") - last_active_hour).alias("silent_hours"),
        )
    )


def node_query_concurrency(log: DataFrame) -> DataFrame:
    """Compute the number of query starts and the peak concurrency at any start, per node and hour.

    Concurrency is a running sum of starts minus finishes, which avoids a self-join.
    """
    query_runs = (
        log.filter(is_query() & (duration_us() > 0))
        .select("hostname", "trace_id", "span_id", "start_time_us", "finish_time_us")
        .distinct()
    )
    deltas = (
        query_runs.selectExpr(
            "hostname",
            "stack(2, start_time_us, 1, finish_time_us, -1) AS (time_us, step)",
        )
        .groupBy("hostname", "time_us")
        .agg(F.sum("step").alias("change"), expr("count_if(step > 0) AS started"))
    )
    concurrency = aggregate_preceding(
        deltas,
        ["hostname"],
        col("time_us"),
        col("change"),
        F.sum,
        name="before",
        slice_width=MINUTE_US,
        keep=col("started") > 0,
    ).withColumn("running", expr("coalesce(before, 0) + change"))
    return concurrency.groupBy("hostname", utc_hour("time_us").alias("hour_start")).agg(
        F.sum("started").alias("runs_started"),
        F.max("running").alias("peak_running"),
        max_by("time_us", struct("running", -col("time_us"))).alias("peak_at_us"),
    )


def node_stragglers(log: DataFrame) -> DataFrame:
    """Report how often each peer responded last in a parent span's fan-out, and by how much.

    Calls are pre-aggregated to one response per peer, so each window partition holds at most one
    row per host.
    """
    responses = (
        log.filter(
            (col("operation_name") == REMOTE_CALL_OPERATION)
            & (col("parent_span_id") != 0)
        )
        .withColumn("peer", col("attribute")[SERVER_ADDRESS])
        .filter("peer <> ''")
        .groupBy("trace_id", "parent_span_id", "peer")
        .agg(F.max("finish_time_us").alias("answered_us"))
    )
    latest_first_window = Window.partitionBy("trace_id", "parent_span_id").orderBy(
        desc("answered_us"), "peer"
    )
    ranked = responses.withColumns(
        {
            "is_last": row_number().over(latest_first_window) == 1,
            "lead_us": col("answered_us")
            - lead("answered_us").over(latest_first_window),
        }
    )
    lag_us = expr("if(is_last, lead_us, 0)")
    return (
        ranked.filter("NOT is_last OR lead_us IS NOT NULL")
        .groupBy("peer")
        .agg(
            count("*").alias("fanouts"),
            count_if("is_last").alias("times_last"),
            F.sum(lag_us).alias("total_lag_us"),
            F.max(lag_us).alias("max_lag_us"),
        )
    )


def node_call_skew(log: DataFrame, trace_limit: int = GROUP_ROW_LIMIT) -> DataFrame:
    """Compute the call count and median span midpoint offset per parent and child host.

    Remote work tends to be centered within its call, so the offset estimates how far ahead the
    child's clock is. ``outside_count`` counts children that start before or end after their parent.
    """
    calls = stage(per_trace(to_keyed_spans(log), _get_cross_host_calls, trace_limit))
    keys = ["parent_host", "child_host"]
    aggregations = {
        "call_count": (F.sum, lit(1)),
        "outside_count": (F.sum, expr("int(outside)")),
    }
    return exact_quantiles(
        calls, keys, "twice_offset", {"twice_median": 50}, aggregations
    ).select(*keys, *aggregations, (col("twice_median") / 2).alias("median_offset_us"))


def _get_cross_host_calls(rows: DataFrame, ask_parent: ParentLookup) -> DataFrame:
    parent_fields = struct("hostname", "start_time_us", "finish_time_us")
    start_offset = expr("start_time_us - parent.start_time_us")
    finish_offset = expr("finish_time_us - parent.finish_time_us")
    return (
        ask_parent(deduplicate_spans(rows), F.max, parent_fields)
        .filter("hostname <> parent.hostname")
        .select(
            col("parent.hostname").alias("parent_host"),
            col("hostname").alias("child_host"),
            ((start_offset < 0) | (finish_offset > 0)).alias("outside"),
            (start_offset + finish_offset).alias("twice_offset"),
        )
    )

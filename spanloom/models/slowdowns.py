"""Detect periods of anomalous latency and rank their likely root causes.

Spans are first aggregated by hour, and all later steps use those aggregates. Latency is compared
on a log scale with the baseline for the same workload, service and host. Candidate causes are
scored on span self time, so a service that only waits on a slow downstream call is not flagged.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    expr,
    lag,
    least,
    lit,
    log1p,
    max_by,
    row_number,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from spanloom import conventions
from spanloom.functions.maps import get_or_empty
from spanloom.functions.spans import busy_us
from spanloom.functions.text import fingerprint
from spanloom.functions.times import HOUR_US, MILLISECOND_US, floor_div
from spanloom.operators.app_spans import (
    has_failed,
    get_valid_app_spans,
    with_numeric_ids,
)
from spanloom.operators.services import service_reach
from spanloom.operators.skew import skew_aware_join
from spanloom.operators.span_graph import to_keyed_spans
from spanloom.operators.span_views import attach_topology
from spanloom.operators.trees.self_time import with_self_time
from spanloom.sources.scratch import stage

# The slowdown ratio the detector is tuned for, and the log-likelihood ratio that raises an alarm.
MIN_SLOWDOWN = 1.3
ALARM_THRESHOLD = 8.0

# Minimum slowdown, in standard errors, for a cause to be reported.
MIN_SCORE = 2.0

# Number of unit pseudo-observations in the variance prior, so tiny samples don't look significant.
_PRIOR_STEPS = 5

_WORKLOAD_KEYS = ["service", "operation_name", "workload", "hostname"]
_CAUSE_KEYS = ["service", "cause_kind", "cause"]
_PERIOD_KEYS = ["affected_service", "first_hour", "last_hour"]


def rank_slowdown_causes(
    app_spans: DataFrame, log: DataFrame, query_log: DataFrame, topology: DataFrame
) -> DataFrame:
    """For each service slowdown, rank the candidate causes that also slowed, most likely first.

    Candidates are the services, releases, nodes, data shards and operations of the affected
    service, its downstream services and the database. ``slowdown`` is a candidate's self time in
    the period relative to its baseline, ``score`` is that change in standard errors, ``excess_ms``
    is the added time, and ``failed_count`` counts its failed spans or queries in the period.
    """
    hourly_stats = stage(
        attach_topology(_aggregate_hourly_latency(app_spans, log, query_log), topology)
    )
    slow_hours = stage(_find_slowdown_hours(hourly_stats))
    service_slow_hours = slow_hours.selectExpr("affected_service AS service", "hour")
    baseline = skew_aware_join(
        hourly_stats, service_slow_hours, ["service", "hour"], "left_anti"
    )
    series = _build_hourly_series(
        _explode_by_candidate(_add_residuals(hourly_stats, baseline, "log_self"))
    )

    downstream = service_reach(app_spans).selectExpr(
        "upstream_service AS affected_service", "downstream_service AS service"
    )
    self_and_db = explode(array("affected_service", lit(conventions.DATABASE_SERVICE)))
    related = (
        slow_hours.select("affected_service", self_and_db.alias("service"))
        .union(downstream)
        .distinct()
    )
    candidates = (
        series.join(slow_hours.join(related, "affected_service"), ["service", "hour"])
        .groupBy(*_PERIOD_KEYS, *_CAUSE_KEYS, "variance")
        .agg(*_residual_aggregates())
        .withColumn("score", expr("residual * sqrt(weight / variance)"))
    )
    rank_window = Window.partitionBy(*_PERIOD_KEYS).orderBy(
        F.round("score", 6).desc(), *_CAUSE_KEYS
    )
    return (
        candidates.filter(col("score") >= MIN_SCORE)
        .withColumn("cause_rank", row_number().over(rank_window))
        .select(
            "affected_service",
            timestamp_micros(col("first_hour") * HOUR_US).alias("period_start"),
            timestamp_micros((col("last_hour") + 1) * HOUR_US).alias("period_end"),
            "cause_rank",
            "cause_kind",
            "cause",
            "span_count",
            "failed_count",
            exp("residual").alias("slowdown"),
            (expr("self_us * (1 - exp(-residual))") / MILLISECOND_US).alias(
                "excess_ms"
            ),
            "score",
        )
    )


def _aggregate_hourly_latency(
    app_spans: DataFrame, log: DataFrame, query_log: DataFrame
) -> DataFrame:
    """Compute mean log latencies per hour, workload and release.

    Spans within a trace are correlated, so each group's ``weight`` is its distinct trace count.
    """
    application = (
        with_numeric_ids(get_valid_app_spans(app_spans))
        .filter(col("service_name") != conventions.TEST_LOAD_SERVICE)
        .withColumns(
            {
                "service": col("service_name"),
                "release": get_or_empty(
                    "resource_attributes", conventions.SERVICE_VERSION
                ),
                "workload": lit(0),
                "failed": has_failed(),
                "operation_name": col("span_name"),
                "hostname": lit(""),
                "start_time_us": unix_micros("started_at"),
                "finish_time_us": unix_micros("ended_at"),
            }
        )
    )
    db_columns = {"service": lit(conventions.DATABASE_SERVICE), "release": lit("")}
    attributes = col("attribute")
    workload = xxhash64(
        fingerprint(attributes[conventions.STATEMENT]), attributes[conventions.TABLE]
    )
    database = log.withColumns(
        {**db_columns, "workload": workload, "failed": lit(False)}
    )

    extra_columns = ["service", "release", "workload", "failed"]
    spans = with_self_time(
        to_keyed_spans(application, extra_columns).union(
            to_keyed_spans(database, extra_columns)
        )
    )
    hour = floor_div("start_time_us", HOUR_US).alias("hour")
    hourly_stats = spans.groupBy(*_WORKLOAD_KEYS, "release", hour).agg(
        count("*").alias("span_count"),
        count_if("failed").alias("failed_count"),
        count_distinct("trace_id").alias("weight"),
        F.sum("self_us").alias("self_us"),
        avg(log1p("self_us")).alias("log_self"),
        avg(log1p(busy_us())).alias("log_duration"),
    )
    failed_queries = (
        query_log.filter(col("type") > conventions.QUERY_FINISHED)
        .distinct()
        .groupBy(
            "hostname", floor_div(unix_micros("event_time"), HOUR_US).alias("hour")
        )
        .agg(count("*").alias("failed_count"))
        .withColumns({**db_columns, "operation_name": lit(conventions.QUERY_OPERATION)})
    )
    return hourly_stats.unionByName(failed_queries, allowMissingColumns=True)


def _weighted_mean(column: str) -> Column:
    return expr(f"sum({column} * weight) / sum(if({column} IS NULL, NULL, weight))")


def _residual_aggregates() -> list[Column]:
    totals = [
        F.sum(name).alias(name)
        for name in ("weight", "span_count", "failed_count", "self_us")
    ]
    return [_weighted_mean("residual").alias("residual"), *totals]


def _add_residuals(
    hourly_stats: DataFrame, baseline: DataFrame, metric: str
) -> DataFrame:
    """Add ``residual``: ``metric`` minus the same workload's weighted mean in ``baseline``."""
    baseline_means = baseline.groupBy(*_WORKLOAD_KEYS).agg(
        _weighted_mean(metric).alias("usual")
    )
    return skew_aware_join(
        hourly_stats, baseline_means, _WORKLOAD_KEYS, "left"
    ).withColumn("residual", col(metric) - col("usual"))


def _explode_by_candidate(hourly_stats: DataFrame) -> DataFrame:
    """Explode each hourly aggregate into one row per applicable candidate cause."""
    causes_sql = """map(
        'service', service,
        'release', service || ' ' || nullif(release, ''),
        'operation', service || ' ' || operation_name,
        'node', nullif(hostname, ''),
        'shard', shard)"""
    exploded = hourly_stats.select(
        "*", explode(expr(causes_sql)).alias("cause_kind", "cause")
    )
    return exploded.filter("cause IS NOT NULL")


def _build_hourly_series(hourly_stats: DataFrame) -> DataFrame:
    """Compute each candidate's hourly residual and its ``variance`` per unit of weight.

    Variance is estimated from differences between successive hours, so it is robust to level
    shifts and captures any correlation among the candidate's aggregates. It is pooled across a
    service's releases, so a new release is scored against the noise of earlier ones.
    """
    time_window = Window.partitionBy(*_CAUSE_KEYS).orderBy("hour")
    pool_window = Window.partitionBy(
        "service", "cause_kind", expr("if(cause_kind = 'release', '', cause)")
    )
    diff = col("residual") - lag("residual").over(time_window)
    variance_scale = 1 / col("weight") + 1 / lag("weight").over(time_window)
    sum_squares = coalesce(F.sum("square").over(pool_window), lit(0.0))
    return (
        hourly_stats.groupBy(*_CAUSE_KEYS, "hour")
        .agg(*_residual_aggregates())
        .dropna(subset="residual")
        .withColumn("square", diff * diff / variance_scale)
        .withColumn(
            "variance",
            (sum_squares + _PRIOR_STEPS)
            / (count("square").over(pool_window) + _PRIOR_STEPS),
        )
    )


def _find_slowdown_hours(hourly_stats: DataFrame) -> DataFrame:
    """Return each service's slow hours, merging adjacent or overlapping alarms into one period."""
    end_to_end = _add_residuals(hourly_stats, hourly_stats, "log_duration").withColumns(
        {"cause_kind": lit("end to end"), "cause": col("service")}
    )
    residuals = _explode_by_candidate(
        _add_residuals(hourly_stats, hourly_stats, "log_self")
    ).unionByName(end_to_end)
    alarm_hours = (
        _detect_cusum_alarms(_build_hourly_series(residuals))
        .selectExpr(
            "service AS affected_service",
            "explode(sequence(first_hour, last_hour)) AS hour",
        )
        .distinct()
    )
    period_id = col("hour") - row_number().over(
        Window.partitionBy("affected_service").orderBy("hour")
    )
    period_window = Window.partitionBy("affected_service", "run")
    return alarm_hours.withColumn("run", period_id).select(
        "affected_service",
        "hour",
        F.min("hour").over(period_window).alias("first_hour"),
        F.max("hour").over(period_window).alias("last_hour"),
    )


def _detect_cusum_alarms(series: DataFrame) -> DataFrame:
    """Run Page's CUSUM test, which detects both brief severe and sustained mild slowdowns.

    An alarm lasts from the hour the statistic starts rising to the hour it peaks.
    """
    shift = math.log(MIN_SLOWDOWN)
    log_likelihood_ratio = (
        shift * col("weight") * (col("residual") - shift / 2) / col("variance")
    )
    running_window = Window.partitionBy(*_CAUSE_KEYS).orderBy("hour")
    return (
        series.withColumn("total", F.sum(log_likelihood_ratio).over(running_window))
        .withColumn("trough", least(F.min("total").over(running_window), lit(0.0)))
        .filter("total > trough")
        .groupBy(*_CAUSE_KEYS, "trough")
        .agg(
            F.min("hour").alias("first_hour"),
            max_by("hour", "total").alias("last_hour"),
            F.max("total").alias("peak"),
        )
        .filter(col("peak") - col("trough") >= ALARM_THRESHOLD)
    )

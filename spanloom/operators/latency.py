"""Latency metrics for operations, SQL statements and services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_micros,
)

from spanloom.conventions import SERVICE_VERSION, TEST_LOAD_SERVICE
from spanloom.functions.maps import get_or_empty
from spanloom.functions.spans import duration_us, is_query, statement
from spanloom.functions.text import fingerprint
from spanloom.functions.times import MILLISECOND_NS, utc_hour
from spanloom.operators.app_spans import has_failed
from spanloom.operators.quantiles import exact_quantiles
from spanloom.operators.skew import broadcast_if_small, skew_aware_join

PERCENTILES = {"p50_us": 50, "p95_us": 95, "p99_us": 99}


def operation_latency(log: DataFrame) -> DataFrame:
    """Compute exact duration percentiles per operation and host.

    Each operation also gets a rollup row across all hosts, with a null ``hostname``. Spans with a
    negative duration are ignored.
    """
    spans = (
        _filter_valid_durations(log)
        .withColumn("all_hosts", explode(lit([False, True])))
        .withColumn("hostname", expr("if(all_hosts, '', hostname)"))
    )
    aggregations = {
        "span_count": (F.sum, lit(1)),
        "total_us": (F.sum, col("duration_us")),
        "max_us": (F.max, col("duration_us")),
    }
    keys = ["operation_name", "all_hosts", "hostname"]
    return exact_quantiles(
        spans, keys, "duration_us", PERCENTILES, aggregations
    ).select(
        "operation_name",
        expr("if(all_hosts, NULL, hostname) AS hostname"),
        "span_count",
        "total_us",
        *PERCENTILES,
        "max_us",
    )


def approx_latency_quantiles(log: DataFrame, sketch_size: int = 2000) -> DataFrame:
    """Estimate duration percentiles per operation and day in a single pass.

    Daily KLL sketches are also merged into a rollup row per operation, with a null ``finish_date``.
    At the default sketch size, the normalized rank error is about 0.15%, and estimates may vary by
    that much between runs.
    """
    keys = ["operation_name", "finish_date"]
    sketches = (
        _filter_valid_durations(log)
        .groupBy(*keys)
        .agg(
            count("*").alias("span_count"),
            kll_sketch_agg_bigint("duration_us", sketch_size).alias("sketch"),
        )
        .groupingSets([keys, keys[:1]], *keys)
        .agg(
            F.sum("span_count").alias("span_count"),
            kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"),
        )
    )
    quantile_cols = [
        kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100)).alias(name)
        for name, percentile in PERCENTILES.items()
    ]
    return sketches.select(*keys, "span_count", *quantile_cols)


def _filter_valid_durations(log: DataFrame) -> DataFrame:
    return log.withColumn("duration_us", duration_us()).filter("duration_us >= 0")


def statement_fingerprints(log: DataFrame) -> DataFrame:
    """Aggregate query counts and durations by fingerprint (the statement without its literals).

    Identical statements are pre-aggregated, so each distinct one is fingerprinted only once.
    """
    statement_stats = (
        log.filter(is_query())
        .groupBy(statement().alias("statement"))
        .agg(
            count("*").alias("query_count"),
            F.sum(duration_us()).alias("total_us"),
            F.max(duration_us()).alias("max_us"),
        )
    )
    return statement_stats.groupBy(fingerprint("statement").alias("fingerprint")).agg(
        F.sum("query_count").alias("query_count"),
        count("*").alias("statement_count"),
        F.sum("total_us").alias("total_us"),
        F.max("max_us").alias("max_us"),
    )


def service_health_series(app_spans: DataFrame) -> DataFrame:
    """Compute hourly span and failure counts, mean and exact p95 latency per service version.

    The load-test service is excluded. Spans with a null or negative duration are included in the
    counts but not in the latency metrics.
    """
    spans = app_spans.filter(
        (col("service_name") != TEST_LOAD_SERVICE) & col("started_at").isNotNull()
    ).select(
        "service_name",
        get_or_empty("resource_attributes", SERVICE_VERSION).alias("version"),
        utc_hour(unix_micros("started_at")).alias("hour_start"),
        has_failed().cast("int").alias("failed"),
        expr("if(duration_ns >= 0, duration_ns, NULL) AS duration_ns"),
    )
    aggregations = {
        "span_count": (F.sum, lit(1)),
        "failed_count": (F.sum, col("failed")),
        "timed_count": (F.sum, expr("int(duration_ns IS NOT NULL)")),
        "total_ns": (F.sum, col("duration_ns").cast("decimal(19,0)")),
    }
    keys = ["service_name", "version", "hour_start"]
    return exact_quantiles(
        spans, keys, "duration_ns", {"p95_ns": 95}, aggregations
    ).select(
        *keys,
        "span_count",
        "failed_count",
        (expr("try_divide(double(total_ns), timed_count)") / MILLISECOND_NS).alias(
            "mean_ms"
        ),
        (col("p95_ns") / MILLISECOND_NS).alias("p95_ms"),
    )


def latency_anomalies(
    app_spans: DataFrame, threshold: float = 10, min_spans: int = 10
) -> DataFrame:
    """Return spans more than ``threshold`` median absolute deviations above the median duration.

    Medians are exact and computed per service and operation. Groups with fewer than ``min_spans``
    spans are skipped.
    """
    keys = ["service_name", "span_name"]
    spans = (
        app_spans.dropna(subset=keys)
        .filter("duration_ns >= 0")
        .select("trace_id", "span_id", *keys, "duration_ns")
    )
    medians = exact_quantiles(
        spans, keys, "duration_ns", {"median_ns": 50}, {"span_count": (F.sum, lit(1))}
    ).filter(col("span_count") >= min_spans)
    deviations = skew_aware_join(spans, broadcast_if_small(medians), keys).withColumn(
        "deviation_ns", expr("abs(duration_ns - median_ns)")
    )
    baselines = exact_quantiles(
        deviations, [*keys, "median_ns"], "deviation_ns", {"mad_ns": 50}
    )
    return (
        skew_aware_join(spans, broadcast_if_small(baselines), keys)
        .withColumn("score", expr("(duration_ns - median_ns) / greatest(mad_ns, 1)"))
        .filter(col("score") > threshold)
        .select(*spans.columns, "median_ns", "mad_ns", "score")
    )

"""Span attribute analysis: profiling, heavy hitters and tags correlated with failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_intersect,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    map_entries,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from spanloom.conventions import HTTP_STATUS_CODE
from spanloom.operators.app_spans import has_failed
from spanloom.operators.skew import union_all
from spanloom.sources.scratch import stage_with_metrics

TAG_BUCKETS = 2**14
PATTERN_TAGS = ["tag_1", "tag_2", "tag_3"]


def attribute_catalog(log: DataFrame, app_spans: DataFrame) -> DataFrame:
    """Profile each attribute key per source: entry count, cardinality, maximum length and top value.

    Null and empty values are counted as blank entries and excluded from the value statistics.
    """
    attribute_sources = {
        "db": (log, "attribute"),
        "app_span": (app_spans, "span_attributes"),
        "app_resource": (app_spans, "resource_attributes"),
    }
    entries = union_all(
        [
            df.select(lit(source).alias("source"), explode(column))
            for source, (df, column) in attribute_sources.items()
        ]
    )
    value_counts = entries.groupBy(
        "source", "key", expr("nullif(value, '') AS value")
    ).count()
    most_frequent = F.min(
        when(col("value").isNotNull(), struct(-col("count"), "value", "count"))
    )
    return value_counts.groupBy("source", col("key").alias("attribute_key")).agg(
        F.sum("count").alias("entry_count"),
        expr("sum(if(value IS NULL, count, 0)) AS blank_count"),
        count("value").alias("value_count"),
        F.max(octet_length("value")).alias("max_bytes"),
        most_frequent["value"].alias("top_value"),
        most_frequent["count"].alias("top_count"),
    )


def find_heavy_hitter_tags(
    log: DataFrame, one_row_in: int = 500, buckets: int = TAG_BUCKETS
) -> DataFrame:
    """Find trace ids and attribute values that occur in at least ``1 / one_row_in`` of all rows.

    The first pass counts items in a fixed number of hash buckets. A bucket's count is an upper
    bound for each of its items, so the second pass only counts items in the few heavy buckets.
    There are no false negatives, and the reported counts are exact.
    """
    trace_ids = log.selectExpr("'trace_id' AS field", "trace_id AS field_value")
    attributes = log.select(explode("attribute")).selectExpr(
        "'attribute.' || key AS field", "value AS field_value"
    )
    items = trace_ids.unionByName(attributes).withColumn(
        "bucket", pmod(xxhash64("field", "field_value"), lit(buckets))
    )

    bucket_counts, metrics = stage_with_metrics(
        items.groupBy("bucket").agg(
            count("*").alias("count"), expr("count_if(field = 'trace_id') AS row_count")
        ),
        total_rows=F.sum("row_count"),
    )
    total_rows = lit(metrics["total_rows"]).cast("bigint")
    is_heavy_hitter = col("count") * one_row_in >= total_rows
    # Safe to broadcast: at most ``buckets`` rows, regardless of the log size.
    heavy_buckets = broadcast(bucket_counts.filter(is_heavy_hitter).select("bucket"))
    return (
        items.join(heavy_buckets, "bucket", "left_semi")
        .groupBy("field", "field_value")
        .count()
        .filter(is_heavy_hitter)
        .withColumnRenamed("count", "count_estimate")
        .withColumn("total_rows", total_rows)
    )


def failure_tag_patterns(
    app_spans: DataFrame,
    min_failures: int = 3,
    min_failure_percent: int = 1,
    min_lift: int = 2,
) -> DataFrame:
    """Find sets of one to three ``key=value`` tags associated with an elevated failure rate.

    A pattern must cover at least ``min_failures`` failures and ``min_failure_percent`` percent of
    all failures, with a failure rate at least ``min_lift`` times the overall rate. Every tag in a
    pattern must meet the support thresholds by itself, so infrequent tags are removed before
    combinations are generated (Apriori pruning).
    """
    agg_exprs = [F.sum(name).alias(name) for name in ("span_count", "failed_count")]
    tag_sets, metrics = stage_with_metrics(
        _count_by_tag_set(app_spans),
        spans=F.sum("span_count"),
        failures=F.sum("failed_count"),
    )
    total_spans, total_failures = (
        lit(metrics[name]).cast("decimal(19,0)") for name in ("spans", "failures")
    )
    failed_count = col("failed_count")
    is_frequent = (failed_count >= min_failures) & (
        failed_count * 100 >= total_failures * min_failure_percent
    )

    # The list size is bounded by 100 / min_failure_percent times the mean tags per failed span.
    frequent_tags = (
        tag_sets.filter(failed_count > 0)
        .withColumn("tag", explode("tags"))
        .groupBy("tag")
        .agg(*agg_exprs)
        .filter(is_frequent)
        .agg(collect_list("tag"))
        .scalar()
    )
    candidates = (
        tag_sets.withColumn("tags", sort_array(array_intersect(frequent_tags, "tags")))
        .groupBy("tags")
        .agg(*agg_exprs)
    )
    return (
        _explode_tag_subsets(candidates)
        .groupBy(*PATTERN_TAGS)
        .agg(*agg_exprs)
        .filter(
            is_frequent
            & (
                failed_count * total_spans
                >= col("span_count") * total_failures * min_lift
            )
        )
        .withColumn(
            "lift",
            (failed_count / col("span_count"))
            / (total_failures.cast("double") / total_spans),
        )
    )


def _count_by_tag_set(app_spans: DataFrame) -> DataFrame:
    """Count spans and failures per distinct tag list.

    The HTTP status code is excluded because it only restates the outcome.
    """
    entries = flatten(
        array_compact(
            array(map_entries("span_attributes"), map_entries("resource_attributes"))
        )
    )
    tag_entries = F.filter(
        entries, lambda e: e["value"].isNotNull() & (e["key"] != HTTP_STATUS_CODE)
    )
    tags = transform(tag_entries, lambda e: concat_ws("=", e["key"], e["value"]))
    return (
        app_spans.filter("status_code IS NOT NULL")
        .groupBy(tags.alias("tags"))
        .agg(
            count("*").alias("span_count"), count_if(has_failed()).alias("failed_count")
        )
    )


def _explode_tag_subsets(df: DataFrame) -> DataFrame:
    """Explode the sorted ``tags`` into one row per non-empty subset that fits ``PATTERN_TAGS``."""
    for index, tag_col in enumerate(PATTERN_TAGS):
        candidate_tags = array_append("tags", "") if index else col("tags")
        df = (
            df.select("*", posexplode(candidate_tags).alias("taken", tag_col))
            .withColumn("tags", expr("slice(tags, taken + 2, size(tags))"))
            .drop("taken")
        )
    return df

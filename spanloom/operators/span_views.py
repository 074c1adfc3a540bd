"""The main span view for dashboards and SQL users, and its lightweight variants."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_contains_key, timestamp_micros, when

from spanloom import conventions
from spanloom.functions.maps import get_or_empty, with_entries
from spanloom.functions.spans import duration_ms, duration_us, is_child_query
from spanloom.functions.times import MILLISECOND_US, SECOND_US, millisecond_timestamp
from spanloom.operators.linking import (
    EVENT_TIME_SECONDS_COL,
    link_queries,
    get_recent_finished_queries,
    root_spans,
)

Views = Mapping[str, DataFrame]

# Per-session callbacks that rebuild store-backed views from the store's current state.
_view_providers: dict[SparkSession, Callable[[], Views]] = {}


def attach_topology(df: DataFrame, topology: DataFrame) -> DataFrame:
    """Left-join each host's shard and replica; hosts missing from the topology get nulls.

    There is no broadcast hint because Spark auto-broadcasts the topology based on its file size.
    """
    return df.join(topology, "hostname", "left")


def normalize_spans(
    log: DataFrame,
    query_log: DataFrame,
    topology: DataFrame | None = None,
    now: datetime | None = None,
    time_col: str = EVENT_TIME_SECONDS_COL,
) -> DataFrame:
    """Build the main span view, linking child queries to their initial query.

    Returns one row per logged span. Timestamps are floored to milliseconds, while ``Duration`` is
    in fractional milliseconds. ``Shard`` is null if no topology is given.
    """
    linked_spans = link_queries(
        log, get_recent_finished_queries(query_log, now), time_col
    )
    if topology is None:
        enriched_spans = linked_spans.withColumn("shard_num", lit(None))
    else:
        enriched_spans = attach_topology(linked_spans, topology)
    return enriched_spans.select(
        *_identity_columns(),
        millisecond_timestamp("start_time_us").alias("Timestamp"),
        millisecond_timestamp("finish_time_us").alias("FinishTimestamp"),
        col("finish_date").alias("FinishDate"),
        duration_ms().alias("Duration"),
        *_attribute_columns(enriched_resource_attributes()),
        *_node_columns(),
    )


def enriched_resource_attributes() -> Column:
    """Extend a linked span's attributes with its node address and a child query's initial query id."""
    child_query_attrs = _resource_attributes(
        {conventions.INITIAL_QUERY_ID: "initial_query_id"}
    )
    return when(is_child_query(), child_query_attrs).otherwise(_resource_attributes())


def root_queries(spans: DataFrame) -> DataFrame:
    """Build the index of user-issued queries: query spans without an initial query id attribute.

    Spans whose initial query id is an empty string are excluded too. Rows are not aggregated, so a
    reused query id has one row per execution.
    """
    is_root = (col("SpanName") == conventions.QUERY_OPERATION) & ~map_contains_key(
        "ResourceAttributes", conventions.INITIAL_QUERY_ID
    )
    return spans.filter(is_root).select(
        "Replica",
        "TraceId",
        get_or_empty("SpanAttributes", conventions.QUERY_ID).alias("query_id"),
        get_or_empty("SpanAttributes", conventions.STATEMENT).alias("query"),
        col("Timestamp").alias("Start"),
        col("FinishTimestamp").alias("End"),
    )


def root_index(
    log: DataFrame, query_log: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Build the :func:`root_queries` index directly from the logs, without shuffling map columns."""
    finished_queries = get_recent_finished_queries(query_log, now)
    return to_root_index_rows(
        root_spans(log, finished_queries, ["trace_id", "query", "finish_time_us"])
    )


def to_root_index_rows(roots: DataFrame) -> DataFrame:
    """Project root spans to the root index schema."""
    return roots.select(
        col("hostname").alias("Replica"),
        col("trace_id").alias("TraceId"),
        "query_id",
        "query",
        millisecond_timestamp("start_time_us").alias("Start"),
        millisecond_timestamp("finish_time_us").alias("End"),
    )


def spans_unlinked(log: DataFrame, topology: DataFrame) -> DataFrame:
    """Build the cluster-wide span view without a query log, with a microsecond ``Timestamp``."""
    return _build_cluster_span_view(log, topology, timestamp_micros("start_time_us"))


def spans_epoch_millis(log: DataFrame, topology: DataFrame) -> DataFrame:
    """Build the cluster-wide span view with ``Timestamp`` in fractional epoch milliseconds."""
    return _build_cluster_span_view(
        log, topology, col("start_time_us") / MILLISECOND_US
    )


def spans_epoch_seconds(log: DataFrame, topology: DataFrame) -> DataFrame:
    """Build a span view in fractional seconds, with data shard and replica as resource attributes."""
    topology_attrs = {
        conventions.SERVER_SHARD: "shard",
        conventions.SERVER_REPLICA: "replica",
    }
    resource_attrs = when(
        col("shard").isNotNull(), _resource_attributes(topology_attrs)
    ).otherwise(_resource_attributes())
    return attach_topology(log, topology).select(
        *_identity_columns(),
        (col("start_time_us") / SECOND_US).alias("Timestamp"),
        (duration_us() / SECOND_US).alias("Duration"),
        *_attribute_columns(resource_attrs),
    )


def build_span_views(spans: DataFrame) -> Views:
    """Return the main span view and its root index, keyed by SQL view name."""
    return {conventions.SPANS_VIEW: spans, conventions.ROOTS_VIEW: root_queries(spans)}


def register_views(spark: SparkSession, views: Views | Callable[[], Views]) -> None:
    """Register temporary views, replacing existing definitions.

    If ``views`` is a callable, the views are refreshed on every :func:`query_views` call.
    """
    _view_providers.pop(spark, None)
    if callable(views):
        _view_providers[spark] = views
        views = views()
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def query_views(spark: SparkSession, sql: str, /, **params: Any) -> DataFrame:
    """Run a parameterized query over the registered views. Parameters are never parsed as SQL.

    Use ``:name`` for a value and ``IDENTIFIER(:name)`` for a view name.
    """
    if spark in _view_providers:
        register_views(spark, _view_providers[spark])
    return spark.sql(sql, args=params)


def _build_cluster_span_view(
    log: DataFrame, topology: DataFrame, timestamp: Column
) -> DataFrame:
    return attach_topology(log, topology).select(
        *_identity_columns(),
        timestamp.alias("Timestamp"),
        duration_ms().alias("Duration"),
        *_attribute_columns(_resource_attributes()),
        *_node_columns(),
    )


def _resource_attributes(extra_attrs: dict[str, str] | None = None) -> Column:
    return with_entries(
        "attribute", {conventions.SERVER_ADDRESS: "hostname", **(extra_attrs or {})}
    )


def _identity_columns() -> list[Column]:
    return [
        col("trace_id").alias("TraceId"),
        col("span_id").alias("SpanId"),
        col("parent_span_id").alias("ParentSpanId"),
        lit(conventions.DATABASE_SERVICE).alias("ServiceName"),
        col("operation_name").alias("SpanName"),
    ]


def _attribute_columns(resource_attrs: Column) -> list[Column]:
    return [
        col("attribute").alias("SpanAttributes"),
        resource_attrs.alias("ResourceAttributes"),
    ]


def _node_columns() -> list[Column]:
    return [
        col("hostname").alias("Hostname"),
        col("shard_num").cast("string").alias("Shard"),
        col("hostname").alias("Replica"),
    ]

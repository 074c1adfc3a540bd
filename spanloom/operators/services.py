"""Service dependency analysis and error origin attribution."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    struct,
    when,
)

from spanloom.functions.spans import busy_us, is_query
from spanloom.functions.text import ascii_lower
from spanloom.operators.app_spans import (
    ID_COLUMNS,
    has_failed,
    get_valid_app_spans,
    with_numeric_ids,
)
from spanloom.operators.in_task import (
    Columns,
    codes,
    assign_group_ids,
    map_group_batches,
)
from spanloom.operators.skew import (
    GROUP_ROW_LIMIT,
    skew_aware_join,
    split_oversized_groups,
)
from spanloom.operators.span_graph import SPAN_KEY, ParentLookup, per_trace, with_keys
from spanloom.sources.scratch import stage, stage_with_metrics

_CALL_KEY = ["parent_service", "child_service"]
_SERVICE_PAIR = ["upstream_service", "downstream_service"]
_REACH_SCHEMA = "upstream_service string, downstream_service string, min_steps int, trace_count long"


def service_dependencies(
    unified_spans: DataFrame, trace_limit: int = GROUP_ROW_LIMIT
) -> DataFrame:
    """Count calls, failed calls and traces for each direct caller-callee service pair.

    ``unified_spans`` holds application and database spans in one schema. Duplicate rows count once.
    """
    spans = with_keys(unified_spans).select(
        *SPAN_KEY, "parent_key", "service_name", "failed"
    )
    return (
        per_trace(spans, _count_calls_per_trace, trace_limit)
        .groupBy(*_CALL_KEY)
        .agg(
            F.sum("call_count").alias("call_count"),
            F.sum("failed_count").alias("failed_count"),
            count("*").alias("trace_count"),
        )
    )


def _count_calls_per_trace(spans: DataFrame, ask_parent: ParentLookup) -> DataFrame:
    """Count cross-service calls and failures per trace and service pair.

    Rows that share a span id may have different service names, so a parent can have several.
    """
    return (
        ask_parent(spans, collect_set, col("service_name"))
        .withColumn("parent_service", explode("parent"))
        .withColumnRenamed("service_name", "child_service")
        .where("parent_service <> child_service")
        .groupBy(*SPAN_KEY, *_CALL_KEY)
        .agg(bool_or("failed").alias("failed"))
        .groupBy("trace_id", *_CALL_KEY)
        .agg(count("*").alias("call_count"), count_if("failed").alias("failed_count"))
    )


def database_load_by_endpoint(app_spans: DataFrame, log: DataFrame) -> DataFrame:
    """Aggregate trace count, query count and query time per entry endpoint.

    A trace's entry span is its earliest valid application span without a parent. All its queries,
    including child queries, are attributed to that span's service and name even if intermediate
    spans are missing. Traces without an entry span are grouped into one row with null names.
    Duplicate rows count once.
    """
    endpoint_cols = ["service_name", "span_name"]
    root_spans = app_spans.where(col("parent_span_id").isin("", "0" * 16))
    entry_spans = (
        with_numeric_ids(get_valid_app_spans(root_spans))
        .groupBy("trace_id")
        .agg(F.min(struct("started_at", "span_id", *endpoint_cols)).alias("entry"))
    )
    load_per_trace = (
        log.where(is_query())
        .groupBy("trace_id", "span_id")
        .agg(F.max(busy_us()).alias("query_us"))
        .groupBy("trace_id")
        .agg(count("*").alias("queries"), F.sum("query_us").alias("query_us"))
    )
    return (
        load_per_trace.join(entry_spans, "trace_id", "left")
        .groupBy(*(col("entry")[name].alias(name) for name in endpoint_cols))
        .agg(
            count("*").alias("trace_count"),
            F.sum("queries").alias("query_count"),
            F.sum("query_us").alias("total_query_us"),
            F.max("queries").alias("max_trace_queries"),
        )
    )


def error_origins(app_spans: DataFrame) -> DataFrame:
    """Count failed spans and error origins (failed spans with no failed child) per service."""
    failed_spans = _lowercase_ids(
        app_spans.where(has_failed()).dropna(
            subset=["trace_id", "span_id", "service_name"]
        )
    )
    parents_with_failed_child = (
        failed_spans.where("parent_span_id NOT IN ('', span_id)")
        .selectExpr("trace_id", "parent_span_id AS span_id", "true AS passed_on")
        .distinct()
    )
    spans = failed_spans.select("trace_id", "span_id", "service_name").distinct()
    origin_trace_id = when(col("passed_on").isNull(), col("trace_id"))
    return (
        skew_aware_join(
            spans, parents_with_failed_child, ["trace_id", "span_id"], "left"
        )
        .groupBy("service_name")
        .agg(
            count("*").alias("failed_spans"),
            count(origin_trace_id).alias("origin_spans"),
            count_distinct(origin_trace_id).alias("origin_traces"),
        )
    )


def service_reach(
    app_spans: DataFrame, trace_limit: int = GROUP_ROW_LIMIT
) -> DataFrame:
    """Find the services reachable from each service within a trace, with the minimum hop count.

    Span ids may repeat with different parents and form cycles, so a trace is a general graph. Each
    span id tracks only the shortest distance to each upstream service, never a list of ancestors.
    Traces with more than ``trace_limit`` rows are traversed with joins instead of within a task.
    """
    spans = _lowercase_ids(
        app_spans.where("trace_id <> '' AND span_id <> '' AND service_name <> ''")
    )
    regular_df, oversized_df = split_oversized_groups(
        spans.select(*ID_COLUMNS, "service_name").fillna(""), ["trace_id"], trace_limit
    )
    pairs = map_group_batches(
        regular_df, ["trace_id"], _compute_reach_in_task, _REACH_SCHEMA
    )
    if oversized_df is not None:
        pairs = pairs.unionByName(
            _compute_reach_with_joins(stage(oversized_df.distinct()))
        )
    return (
        pairs.where("upstream_service <> downstream_service")
        .groupBy(*_SERVICE_PAIR)
        .agg(
            F.min("min_steps").alias("min_steps"),
            F.sum("trace_count").alias("trace_count"),
        )
    )


def _lowercase_ids(app_spans: DataFrame) -> DataFrame:
    return app_spans.withColumns({name: ascii_lower(name) for name in ID_COLUMNS})


def _compute_reach_in_task(chunk: pa.RecordBatch) -> Iterator[Columns]:
    """Run a multi-source breadth-first search from every service of every trace in the batch."""
    trace = assign_group_ids(chunk, ["trace_id"])
    id_codes, unique_ids = codes(
        pa.concat_arrays([chunk["span_id"], chunk["parent_span_id"]])
    )
    span, parent = id_codes.reshape(2, -1) + trace * len(unique_ids)
    service, service_names = codes(chunk["service_name"])
    edges = pd.DataFrame(
        {"trace": trace, "span": span, "parent": parent, "service": service}
    )
    edges = edges.drop_duplicates().sort_values("parent", ignore_index=True)
    span, parent, service = (
        edges[name].to_numpy() for name in ("span", "parent", "service")
    )

    # A state is a (span, upstream service) pair. Each is expanded once, at its shortest distance.
    visited: set[int] = set()
    edges_by_level, upstreams_by_level = [], []
    states = span * len(service_names) + service
    while frontier := set(states.tolist()) - visited:
        visited |= frontier
        frontier_spans, upstream = np.divmod(
            np.fromiter(frontier, np.int64), len(service_names)
        )
        offsets = parent.searchsorted(frontier_spans)
        counts = parent.searchsorted(frontier_spans, "right") - offsets
        children = (offsets - counts.cumsum() + counts).repeat(counts) + np.arange(
            counts.sum()
        )
        edges_by_level.append(children)
        upstreams_by_level.append(upstream.repeat(counts))
        states = span[children] * len(service_names) + upstreams_by_level[-1]

    steps = np.arange(1, len(upstreams_by_level) + 1).repeat(
        [len(level) for level in upstreams_by_level]
    )
    pairs = (
        edges[["trace", "service"]]
        .take(np.concatenate(edges_by_level))
        .assign(upstream=np.concatenate(upstreams_by_level), steps=steps)
        .groupby(["upstream", "service"], as_index=False)
        .agg(min_steps=("steps", "min"), trace_count=("trace", "nunique"))
    )
    yield {
        "upstream_service": service_names.take(pairs["upstream"].to_numpy()),
        "downstream_service": service_names.take(pairs["service"].to_numpy()),
        "min_steps": pairs["min_steps"].to_numpy(),
        "trace_count": pairs["trace_count"].to_numpy(),
    }


def _compute_reach_with_joins(spans: DataFrame) -> DataFrame:
    """Compute shortest distances by relaxing parent edges until convergence.

    Each span id also has one shortcut to an ancestor that doubles in length on every iteration
    (pointer jumping), so the number of iterations is logarithmic in the trace depth.
    """
    span_key = ["trace_id", "span_id"]
    parent_key = ["trace_id", "parent_span_id"]

    def rekey_as_parent(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("span_id", "parent_span_id")

    edges = spans.selectExpr(*ID_COLUMNS, "1L AS length")
    shortcuts = edges.groupBy(*span_key, "length").agg(
        F.max("parent_span_id").alias("parent_span_id")
    )
    distances = spans.selectExpr(
        *span_key, "service_name AS upstream_service", "0L AS steps"
    )
    previous_metrics = None
    while True:
        candidates = skew_aware_join(
            edges.unionByName(shortcuts), rekey_as_parent(distances), parent_key
        ).selectExpr(*span_key, "upstream_service", "steps + length AS steps")
        distances, metrics = stage_with_metrics(
            distances.unionByName(candidates)
            .groupBy(*span_key, "upstream_service")
            .agg(F.min("steps").alias("steps")),
            known=count("*"),
            total_steps=F.sum("steps"),
            longest=F.max("steps"),
        )
        if metrics == previous_metrics:
            break
        previous_metrics = metrics
        next_hops = shortcuts.selectExpr(
            *span_key, "parent_span_id AS beyond", "length AS further"
        )
        shortcuts = stage(
            skew_aware_join(shortcuts, rekey_as_parent(next_hops), parent_key)
            .where(col("length") <= metrics["longest"])
            .selectExpr(
                *span_key, "beyond AS parent_span_id", "length + further AS length"
            )
        )

    return (
        skew_aware_join(spans, rekey_as_parent(distances), parent_key)
        .groupBy("upstream_service", col("service_name").alias("downstream_service"))
        .agg(
            expr("int(min(steps) + 1) AS min_steps"),
            count_distinct("trace_id").alias("trace_count"),
        )
    )

"""Compute connected components and use them to group related traces."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from spanloom.functions.spans import is_child_query
from spanloom.operators.in_task import Columns, codes, map_group_batches
from spanloom.operators.query_traces import extract_trace_query_ids
from spanloom.operators.skew import GROUP_ROW_LIMIT, skew_aware_join
from spanloom.sources.scratch import stage


def linked_trace_groups(
    log: DataFrame, query_log: DataFrame, edge_limit: int = GROUP_ROW_LIMIT
) -> DataFrame:
    """Group traces that are transitively linked through query ids.

    A trace is linked to the query ids its spans reference, and a query to its initial query. The
    group id is the minimum trace id in the group.
    """
    trace_node = concat(lit("t"), "trace_id")
    query_node, initial_node = (
        concat(lit("q"), name) for name in ("query_id", "initial_query_id")
    )
    trace_edges = extract_trace_query_ids(log).select(
        trace_node.alias("one"), query_node.alias("other")
    )
    query_edges = query_log.filter(is_child_query() & (col("query_id") != "")).select(
        query_node.alias("one"), initial_node.alias("other")
    )
    labels = connected_components(trace_edges.unionByName(query_edges), edge_limit)

    traces = log.select("trace_id").distinct().withColumn("node", trace_node)
    members = stage(
        traces.join(labels, "node", "left").select(
            "trace_id", coalesce("label", "node").alias("label")
        )
    )
    groups = members.groupBy("label").agg(
        F.min("trace_id").alias("group_id"), count("*").alias("group_size")
    )
    return skew_aware_join(members, groups, ["label"]).drop("label")


def connected_components(
    edges: DataFrame, edge_limit: int = GROUP_ROW_LIMIT
) -> DataFrame:
    """Return a component ``label`` for each ``node`` of the undirected edges (``one``, ``other``).

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the minimum hash. This shrinks the graph by a constant factor per iteration
    regardless of its diameter, using only aggregations and joins. Once at most ``edge_limit``
    edges remain, the rest of the graph is labelled in a single task.
    """
    remaining_edges = stage(edges.distinct())
    mappings = []
    for iteration in itertools.count():
        mappings.append(stage(_find_min_neighbours(remaining_edges, iteration)))
        remaining_edges = stage(_contract_edges(remaining_edges, mappings[-1]))
        if remaining_edges.count() <= edge_limit:
            break

    single_group = remaining_edges.withColumn("group", lit(0))
    node_type = edges.schema["one"].dataType.simpleString()
    labels = map_group_batches(
        single_group,
        ["group"],
        _label_components_in_task,
        f"node {node_type}, label {node_type}",
    )
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        labels = skew_aware_join(mapping, final_labels, ["label"], "left").select(
            "node", coalesce("final", "label").alias("label")
        )
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("label")
        )
        for endpoint in ("one", "other")
    ]
    candidates = edges.select(
        explode(array("one", "other")).alias("node"),
        least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["label"].alias("label"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        joined = skew_aware_join(
            edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("label", endpoint)
    return (
        edges.filter("one <> other")
        .selectExpr("least(one, other) AS one", "greatest(one, other) AS other")
        .distinct()
    )


def _label_components_in_task(edges: pa.RecordBatch) -> Iterator[Columns]:
    """Label components in memory by min-label hooking and pointer jumping until convergence."""
    endpoints, nodes = codes(pa.concat_arrays([edges["one"], edges["other"]]))
    src, dst = endpoints.reshape(2, -1)
    labels = np.arange(len(nodes))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    yield {"node": nodes, "label": nodes.take(labels)}

"""Span logs partitioned by node and read as a single table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat,
    lit,
    url_encode,
)
from pyspark.sql.types import StructField, StructType

from spanloom.sources.schemas import SPAN_LOG, TEXT, require_schema


def write_node_logs(spans_df: DataFrame, root: str) -> None:
    """Append each span, with all its columns, to its ``node=host-<hostname>`` partition."""
    require_schema(spans_df.schema, SPAN_LOG)
    partitioned_df = spans_df.withColumn("node", _node_partition_value()).hint(
        "rebalance", "node"
    )
    partitioned_df.write.mode("append").partitionBy("node").parquet(root)


def union_replicas(spark: SparkSession, root: str) -> DataFrame:
    """Read the logs of all nodes under ``root``, configured or not, without deduplicating."""
    return _read_node_logs(spark, root).drop("node")


def union_shards(root: str, topology_df: DataFrame) -> DataFrame:
    """Read the logs of the configured nodes and add each node's ``shard_num``.

    Uses a single scan, pruning the partitions of hosts that are not in ``topology_df``.
    A configured host with no log contributes no rows.
    """
    configured_nodes = topology_df.agg(collect_list(_node_partition_value())).scalar()
    return (
        _read_node_logs(topology_df.sparkSession, root)
        .filter(array_contains(configured_nodes, col("node")))
        .join(topology_df, "hostname")
        .select(*SPAN_LOG.names, "shard_num")
    )


def _node_partition_value() -> Column:
    """Encode the hostname as a non-empty partition value that is safe on any file system."""
    return concat(lit("host-"), url_encode("hostname"))


def _read_node_logs(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(
        StructType([*SPAN_LOG, StructField("node", TEXT)])
    ).parquet(root)

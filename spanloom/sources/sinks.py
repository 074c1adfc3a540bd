"""JSON exports, published snapshots and the no-op sink."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from spanloom.session import run_concurrently
from spanloom.sources.files import LOG_COMPRESSION
from spanloom.sources.schemas import INT, LONG, TEXT, build_schema
from spanloom.sources.tables import VersionedFolder

EXPORTED_SPAN = build_schema(
    traceId=TEXT,
    parentId=TEXT,
    id=TEXT,
    name=TEXT,
    timestamp=LONG,
    duration=LONG,
    localEndpoint=build_schema(serviceName=TEXT),
    thread_num=TEXT,
)

EXPORTED_NODE_SPAN = StructType(
    [*EXPORTED_SPAN, *build_schema(hostname=TEXT, shard_num=INT, replica_num=INT)]
)

EXPORTED_TRACE_BATCH = build_schema(
    traceId=TEXT, batch_num=INT, spans=ArrayType(EXPORTED_SPAN)
)


def write_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines to ``path``, which must not already exist."""
    df.write.json(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON export, failing on malformed records instead of returning rows of nulls."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def publish_snapshot(
    spark: SparkSession, root: str, datasets: Mapping[str, DataFrame]
) -> None:
    """Write each dataset to its own folder, then atomically replace the previous snapshot."""
    store = VersionedFolder(spark, root)
    draft = store.draft()
    write_tasks = [
        partial(
            df.write.parquet,
            f"{store.root}/{draft}/{name}",
            compression=LOG_COMPRESSION,
        )
        for name, df in datasets.items()
    ]
    run_concurrently(spark, write_tasks)
    store.publish(
        {f"{draft}/{name}": 1 for name in datasets}, drop=store.current().folders
    )


def read_snapshot(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Return the datasets in the latest committed snapshot, keyed by name."""
    store = VersionedFolder(spark, root)
    return {
        folder.rpartition("/")[2]: spark.read.parquet(f"{store.root}/{folder}")
        for folder in store.current().folders
    }


def write_noop(df: DataFrame) -> None:
    """Force full evaluation of ``df`` and discard the output."""
    df.write.format("noop").mode("append").save()

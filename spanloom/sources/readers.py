"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spanloom.sources import schemas
from spanloom.sources.files import HadoopFileSystem
from spanloom.sources.tables import find_table


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    check: bool = False,
    folders: Collection[str] | None = None,
) -> DataFrame:
    """Read Parquet files or a stored table with an explicit schema.

    A stored table is read at its latest version, or at the snapshot defined by ``folders``.

    Spark fills missing columns with nulls. ``check`` first validates all Parquet footers
    against the schema and raises on a mismatch.
    """
    if stored_table := find_table(spark, path):
        matching_fields = [
            field for field in stored_table.schema if field.name in schema.names
        ]
        schemas.require_schema(StructType(matching_fields), schema)
        return stored_table.read(folders).select(schema.names)
    if check:
        schemas.require_schema(
            spark.read.parquet(path, mergeSchema=True).schema, schema
        )
    return spark.read.schema(schema).parquet(path)


def read_span_log(spark: SparkSession, path: str, check: bool = False) -> DataFrame:
    """Read the span log, which has one row per finished span on a database node."""
    return read_table(spark, path, schemas.SPAN_LOG, check)


def read_query_log(spark: SparkSession, path: str, check: bool = False) -> DataFrame:
    """Read the query log, which has one row per query start, finish or failure on a node."""
    return read_table(spark, path, schemas.QUERY_LOG, check)


def read_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories.

    ``max_bytes_per_batch`` splits a backlog across multiple micro-batches.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(input_dir)


@dataclass
class Inputs:
    """The input tables in one folder, each a file, a folder or a store named ``<name>.parquet``.

    A table's files are listed on first access, so all readers of one ``Inputs`` see the same
    snapshot of the table even while new files arrive.
    """

    spark: SparkSession
    folder: str
    check: bool = False

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def span_folders(self) -> list[str] | None:
        """The folders in the ``span_log`` snapshot, or ``None`` if it is not a store."""
        stored_table = find_table(self.spark, self.path("span_log"))
        return list(stored_table.current().folders) if stored_table else None

    @cached_property
    def span_log(self) -> DataFrame:
        path = self.path("span_log")
        return read_table(
            self.spark, path, schemas.SPAN_LOG, self.check, self.span_folders
        )

    @cached_property
    def query_log(self) -> DataFrame:
        return read_query_log(self.spark, self.path("query_log"), self.check)

    @cached_property
    def app_spans(self) -> DataFrame:
        return self._read("app_spans", schemas.APP_SPANS)

    @cached_property
    def client_requests(self) -> DataFrame:
        return self._read("client_requests", schemas.CLIENT_REQUESTS)

    @cached_property
    def user_sessions(self) -> DataFrame:
        return self._read("user_sessions", schemas.USER_SESSIONS)

    @cached_property
    def topology(self) -> DataFrame:
        return self._read("topology", schemas.TOPOLOGY)

    @cached_property
    def span_receipts(self) -> DataFrame:
        return self._read("span_receipts", schemas.SPAN_RECEIPTS)

    def has(self, table: str) -> bool:
        return HadoopFileSystem(self.spark, self.folder).exists(self.path(table))

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.path(table), schema, self.check)

"""Parquet tables with atomic, idempotent writes.

Spark writes each change to a new folder. The change is then committed with a small version file
listing the table's active folders and applied loads. A job that fails before committing leaves the
table unchanged, and a resubmitted load is skipped. Files are never overwritten or deleted, so
readers get snapshot isolation.

Concurrent writers are safe on file systems where renaming onto an existing file fails, such as
HDFS. Elsewhere, simultaneous commits can cause lost updates.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract, url_decode
from pyspark.sql.types import StructField, StructType

from spanloom.sources.files import HadoopFileSystem
from spanloom.sources.schemas import TEXT, SchemaMismatch, require_schema

logger = logging.getLogger(__name__)

# Number of appended folders in the same size tier that triggers a merge.
MERGE_FAN_IN = 8

_WRITE_COLUMN = "write"
_COMPACTED_PREFIX = "sealed-"
_INDEXED_ROW_GROUP_BYTES = 16 * 2**20
# Candidate sizes halve from 1 MB down to 1 kB, so small files get small Bloom filters.
_BLOOM_FILTER_SIZES = 11
_WRITE_BYTES = 32 * 2**10


class ConcurrentModificationError(RuntimeError):
    """Another job replaced data that this change was computed from."""


@dataclass(frozen=True)
class LoadId:
    """Idempotency key for a load. Numbers increase within a source, like streaming batch IDs."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """Metadata for one version of a store.

    ``folders`` maps each active folder, oldest first, to the number of writes merged into it.
    ``loads`` maps each source to the number of its last applied load.
    ``columns`` is the schema that the store was created with, if it has one.
    """

    number: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    columns: str = ""

    def has_applied(self, load: LoadId | None) -> bool:
        return load is not None and self.loads.get(load.source, -1) >= load.number


class VersionedFolder:
    """A folder whose subfolders are committed through numbered version files."""

    def __init__(self, spark: SparkSession, root: str, columns: str = ""):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self._version = Version(columns=columns)

    def current(self) -> Version:
        """Return the latest version, using exponential search to avoid a directory listing."""
        number, step = self._version.number, 1
        while step:
            if self.files.exists(self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._version.number:
            latest = Version(
                **json.loads(self.files.read_text(self._version_file(number)))
            )
            if latest.columns != self._version.columns:
                raise SchemaMismatch(
                    f"{self.root} is a different kind of store: {latest.columns}"
                )
            self._version = latest
        return self._version

    def skips(self, load: LoadId | None) -> bool:
        """Return whether the load was already applied, logging a warning if so."""
        if applied := self.current().has_applied(load):
            logger.warning("skipped %s, which %s already holds", load, self.root)
        return applied

    def draft(self, prefix: str = "") -> str:
        """Return a unique subfolder name. Readers do not see the folder until it is committed."""
        return f"{_WRITE_COLUMN}={prefix}{uuid.uuid4().hex}"

    def publish(
        self,
        add: Mapping[str, int],
        drop: Collection[str] = (),
        load: LoadId | None = None,
        forget_loads: bool = False,
    ) -> None:
        """Atomically add and drop folders, retrying if another writer commits first."""
        while not (base := self.current()).has_applied(load):
            if not set(drop) <= base.folders.keys():
                raise ConcurrentModificationError(
                    f"{self.root} was rewritten by another job"
                )
            retained = {
                name: write_count
                for name, write_count in base.folders.items()
                if name not in drop
            }
            loads = {} if forget_loads else base.loads
            loads = {**loads, load.source: load.number} if load else loads
            version = Version(base.number + 1, {**retained, **add}, loads, base.columns)
            path = self._version_file(version.number)
            try:
                self.files.create_text(path, json.dumps(asdict(version)))
            except FileExistsError:
                if self.files.exists(path):
                    continue
                raise
            self._version = version
            return

    def unused_folders(self) -> list[str]:
        """Return the paths of write folders not referenced by the latest version.

        They are safe to delete once no job is writing or reading an older version.
        """
        active_folders = {name.split("/")[0] for name in self.current().folders}
        write_folders = [
            name
            for name in self.files.names(self.root)
            if name.startswith(_WRITE_COLUMN)
        ]
        return [
            f"{self.root}/{name}"
            for name in write_folders
            if name not in active_folders
        ]

    def _version_file(self, number: int) -> str:
        return _version_file(self.root, number)


class Table(VersionedFolder):
    """A table with a declared schema, which includes its partition columns.

    The ``indexed`` columns get Bloom filters, so point lookups can skip non-matching row groups.
    ``compression`` overrides the session's codec for new files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        indexed: Sequence[str] = (),
        compression: str | None = None,
    ):
        super().__init__(spark, root, schema.simpleString())
        self.schema = schema
        self.partition_by = list(partition_by)
        self.indexed = list(indexed)
        self.compression = compression

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, or only the given folders."""
        folders = self.current().folders if folders is None else folders
        if not folders:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        read_schema = StructType([*self.schema, StructField(_WRITE_COLUMN, TEXT)])
        reader = self.spark.read.schema(read_schema).option("basePath", self.root)
        paths = [f"{self.root}/{name}" for name in folders]
        return reader.parquet(*paths).select(self.schema.names)

    def read_with_folder(self, folders: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but add each row's source ``folder``. Requires at least one folder."""
        folder_pattern = f"{_WRITE_COLUMN}=[^/]+" + (
            "/[^/]+" if self.partition_by else ""
        )
        folder = regexp_extract("_metadata.file_path", f".*/({folder_pattern})/", 1)
        return Table.read(self, folders).withColumn("folder", url_decode(folder))

    def partitions(self) -> dict[str, list[str]]:
        """Group the active folders by the value of the first partition column."""
        folders_by_partition: dict[str, list[str]] = {}
        for name in self.current().folders:
            folders_by_partition.setdefault(name.rpartition("=")[2], []).append(name)
        return folders_by_partition

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.current().number:
            self.publish({})

    def truncate(self) -> None:
        """Remove all rows and clear the load history, so earlier loads can be reapplied."""
        self.publish({}, drop=self.current().folders, forget_loads=True)

    def append(self, rows: DataFrame, load: LoadId | None = None) -> list[str]:
        """Append rows and return the new folders."""
        return self.replace(rows, folders=(), load=load)

    def replace(
        self,
        rows: DataFrame,
        folders: Collection[str] | None = None,
        load: LoadId | None = None,
        seal: bool = False,
    ) -> list[str]:
        """Replace ``folders`` (default: all) with ``rows`` and return the new folders.

        ``seal`` marks the new folders as compacted; see :func:`is_compacted`.
        """
        if self.skips(load):
            return []
        version = self.current()
        folders = version.folders if folders is None else folders
        write_count = sum(version.folders.get(name, 0) for name in folders)
        new_folders = self._write(rows, _COMPACTED_PREFIX if seal else "")
        self.publish(
            dict.fromkeys(new_folders, max(write_count // max(len(new_folders), 1), 1)),
            folders,
            load,
        )
        return new_folders

    def laid_out(self, rows: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        """Rebalance rows into evenly sized partitions and sort each one for writing."""
        ordering = [*self.partition_by, *sort_columns]
        return rows.hint("rebalance", *self.partition_by).sortWithinPartitions(
            *ordering
        )

    def merge_small_folders(self, sort_columns: Sequence[str]) -> None:
        """Merge each partition's uncompacted folders once a size tier reaches ``MERGE_FAN_IN``.

        The data is unchanged. When called after each of n appends, this rewrites a row about
        log8(n) times and leaves at most seven folders per tier. It stops on a conflicting rewrite.
        """
        with suppress(ConcurrentModificationError):
            while to_merge := self._mergeable_folders():
                self.replace(self.laid_out(self.read(to_merge), sort_columns), to_merge)

    def _mergeable_folders(self) -> list[str]:
        folders_by_tier: dict[tuple[str, int], list[str]] = {}
        for name, write_count in self.current().folders.items():
            tier = (write_count.bit_length() - 1) // (MERGE_FAN_IN.bit_length() - 1)
            if not is_compacted(name):
                folders_by_tier.setdefault((name.partition("/")[2], tier), []).append(
                    name
                )
        return next(
            (names for names in folders_by_tier.values() if len(names) >= MERGE_FAN_IN),
            [],
        )

    def _write(self, rows: DataFrame, prefix: str = "") -> list[str]:
        """Write rows without committing them and return the non-empty folders."""
        require_schema(rows.schema, self.schema)
        draft = self.draft(prefix)
        writer = rows.write.partitionBy(*self.partition_by)
        for column in self.indexed:
            writer.option(f"parquet.bloom.filter.enabled#{column}", True)
            writer.option(
                f"parquet.bloom.filter.candidates.number#{column}", _BLOOM_FILTER_SIZES
            )
        if self.indexed:
            writer.option("parquet.bloom.filter.adaptive.enabled", True)
            writer.option("parquet.block.size", _INDEXED_ROW_GROUP_BYTES)
        writer.parquet(f"{self.root}/{draft}", compression=self.compression)
        if not self.partition_by:
            return [] if self.read([draft]).isEmpty() else [draft]
        entries = self.files.names(f"{self.root}/{draft}")
        return [f"{draft}/{name}" for name in entries if "=" in name]


class MergeTable(Table):
    """A merge-on-read table with one row per key, resolved by an associative ``combine`` function.

    ``combine`` reduces rows of the table's schema to one per key. An upsert merges the new rows
    only with folders whose write count is at most the total of all newer writes, like carries in a
    binary counter. After n writes there are about log2(n) folders and each row has been rewritten
    at most that many times, which avoids a full table rewrite per upsert. Large writes are
    weighted by size, so small upserts after a backfill do not rewrite it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        indexed: Sequence[str] = (),
    ):
        super().__init__(spark, root, schema, partition_by, indexed)
        self.combine = combine

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Return the current row for each key."""
        folders = self.current().folders if folders is None else folders
        rows = super().read(folders)
        return (
            self.combine(rows).select(self.schema.names)
            if len(_group_by_write(folders)) > 1
            else rows
        )

    def read_uncombined(self) -> DataFrame:
        """Read the unmerged rows, avoiding a shuffle. A key may have one row in each folder."""
        return super().read()

    def upsert(self, rows: DataFrame, load: LoadId | None = None) -> bool:
        """Insert new keys and update existing ones. Return False for an already applied load."""
        if self.skips(load):
            return False
        folders = self.current().folders
        to_merge = []
        merged_writes = 1
        candidates = []
        cumulative_writes = 1
        for group in reversed(_group_by_write(folders)):
            write_count = folders[group[0]]
            candidates = candidates + group
            if write_count <= cumulative_writes:
                to_merge = candidates
                merged_writes = cumulative_writes + write_count
            cumulative_writes += write_count
        if to_merge:
            rows = rows.unionByName(super().read(to_merge))
        new_folders = self._write(self.combine(rows))
        size_bytes = sum(self.files.size(f"{self.root}/{name}") for name in new_folders)
        self.publish(
            dict.fromkeys(new_folders, max(merged_writes, size_bytes // _WRITE_BYTES)),
            to_merge,
            load,
        )
        return True

    def consolidate(self) -> None:
        """Compact to exactly one row per key, so reads are plain scans until the next upsert."""
        folders = self.current().folders
        write_counts = [folders[group[0]] for group in _group_by_write(folders)]
        if len(write_counts) > 1:
            self.publish(
                dict.fromkeys(self._write(self.read(folders)), sum(write_counts)),
                folders,
            )


def find_table(spark: SparkSession, root: str) -> Table | None:
    """Open the table at ``root`` for reading with its stored schema, or return None if absent."""
    fs = HadoopFileSystem(spark, root)
    first_version_path = _version_file(root, 1)
    if not fs.exists(first_version_path):
        return None
    schema_ddl = json.loads(fs.read_text(first_version_path))["columns"]
    return Table(spark, root, StructType.fromDDL(schema_ddl or "struct<>"))


def reset_table(spark: SparkSession, root: str, like: Table) -> Table:
    """Create or truncate the table at ``root``, using the schema and partitioning of ``like``."""
    table = Table(spark, root, like.schema, like.partition_by)
    table.create()
    table.truncate()
    return table


def is_compacted(folder: str) -> bool:
    """Return whether a folder is compaction output, which small-folder merges skip."""
    return folder.startswith(f"{_WRITE_COLUMN}={_COMPACTED_PREFIX}")


def _group_by_write(folders: Collection[str]) -> list[list[str]]:
    """Group folders by the write that produced them, preserving order."""
    folders_by_write: dict[str, list[str]] = {}
    for name in folders:
        folders_by_write.setdefault(name.partition("/")[0], []).append(name)
    return list(folders_by_write.values())


def _version_file(root: str, number: int) -> str:
    return f"{root}/_versions/{number:012d}.json"

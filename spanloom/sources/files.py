"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Logs consist largely of random hex IDs, which compress poorly with Snappy, the default codec.
LOG_COMPRESSION = "zstd"


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the entry names in a folder, non-recursively and in sorted order."""
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"cannot move {source} to {target}")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        return self.read(path).decode()

    def read(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically, failing if ``path`` already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

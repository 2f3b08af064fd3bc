"""Directory listing and small control file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    size: int
    modified: int


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._system.isDirectory(self._path)

    def entries(self) -> list[Entry]:
        """List the directory's entries sorted by name, excluding those Spark treats as hidden."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        all_entries = (
            Entry(
                status.getPath().getName(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in statuses
        )
        return sorted(
            entry for entry in all_entries if not entry.name.startswith(("_", "."))
        )

    def read_bytes(self, name: str) -> bytes:
        """Read the small file ``name`` into memory."""
        stream = self._system.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create the small file ``name``, failing if it already exists."""
        temp_path = self._hadoop_path(self._path, f"_draft-{uuid4().hex}")
        target = self._hadoop_path(self._path, name)
        self.rewrite(temp_path.getName(), text.encode())
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(f"{target.toString()} was written by another job")

    def rewrite(self, name: str, content: bytes) -> None:
        """Create or overwrite the small file ``name`` with ``content``."""
        stream = self._system.create(self._hadoop_path(self._path, name), True)
        try:
            stream.write(content)
        finally:
            stream.close()


def first_bytes(spark: SparkSession, size: int, file: str) -> bytes:
    """Read the first ``size`` bytes of a file, decompressing it based on its extension."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = hadoop.fs.Path(file)
    stream = path.getFileSystem(hadoop_conf).open(path)
    try:
        if codec := hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(
            path
        ):
            stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def partition_name(spark: SparkSession, column: str, value: object) -> str:
    """Return the directory name that Spark uses for a partition value."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return catalog_utils.getPartitionPathString(
        column, None if value is None else str(value)
    )


class Journal:
    """Append-only log of numbered JSON files, where the latest record holds a job's progress.

    The latest record is loaded on initialization. Appending fails if another job has appended
    since then (optimistic concurrency), so progress is never recorded on top of stale state.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._number = 0
        self.latest: dict[str, Any] = {}
        if entries := self._folder.entries():
            self._number = int(entries[-1].name.removesuffix(".json"))
            self.latest = json.loads(self._folder.read_bytes(entries[-1].name))

    def append(self, record: dict[str, Any]) -> None:
        """Durably write ``record`` as the latest entry."""
        text = json.dumps(record, indent=2)
        self._folder.create_text(f"{self._number + 1:012d}.json", text)
        self._number += 1
        self.latest = json.loads(text)

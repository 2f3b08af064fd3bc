"""A Parquet table with atomic commits across its parts."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimcast.sources.folders import Folder, Journal
from claimcast.sources.writers import write_partitioned


class StoredTable:
    """A table of named parts (Parquet directories), with a journal tracking the current ones.

    Every write goes to a new directory, which becomes visible only after :meth:`commit`. A failed
    job therefore leaves the previous version readable, and concurrent readers are unaffected.
    Nothing is deleted: :meth:`superseded` lists the paths that a retention policy may remove.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self._journal = Journal(spark, f"{root}/journal")

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata that jobs use to track their progress."""
        return self._journal.latest.get("notes", {})

    def parts(self, prefix: str = "") -> dict[str, str]:
        """Return the directory of each current part whose name starts with ``prefix``."""
        current_parts = self._journal.latest.get("parts", {})
        return {
            name: folder
            for name, folder in current_parts.items()
            if name.startswith(prefix)
        }

    def read(self, prefix: str = "") -> DataFrame:
        """Read the current parts whose names start with ``prefix``."""
        paths = [f"{self.root}/data/{folder}" for folder in self.parts(prefix).values()]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame) -> str:
        """Stage ``df`` in a new directory and return its name for :meth:`commit`."""
        folder = uuid4().hex
        df.write.parquet(f"{self.root}/data/{folder}")
        return folder

    def write_split(self, df: DataFrame, partition_expr: Column) -> dict[str, str]:
        """Stage ``df`` in one pass and return the directory of each ``partition_expr`` value."""
        folder = uuid4().hex
        path = f"{self.root}/data/{folder}"
        write_partitioned(df.withColumn("zone", partition_expr), "zone", path)
        partition_dirs = [entry.name for entry in Folder(self.spark, path).entries()]
        return {
            name.removeprefix("zone="): f"{folder}/{name}" for name in partition_dirs
        }

    def commit(self, changes: Mapping[str, str | None], **notes: Any) -> None:
        """Atomically point the named parts at new directories, dropping any set to ``None``."""
        parts = {
            name: folder
            for name, folder in {**self.parts(), **changes}.items()
            if folder
        }
        self._journal.append({"parts": parts, "notes": {**self.notes, **notes}})

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``df``."""
        self.commit({**dict.fromkeys(self.parts()), "all": self.write(df)}, **notes)

    def superseded(self) -> list[str]:
        """List unreferenced data directories. Call only while no job is writing."""
        referenced_dirs = {folder.partition("/")[0] for folder in self.parts().values()}
        entries = Folder(self.spark, f"{self.root}/data").entries()
        return [
            f"{self.root}/data/{entry.name}"
            for entry in entries
            if entry.name not in referenced_dirs
        ]

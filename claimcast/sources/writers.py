"""Partitioned writes that use concurrent output file writers to avoid a sort."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 100


class _ConcurrentWritersOverride:
    """Reference-counted override that enables concurrent file writers until all writes finish."""

    def __init__(self) -> None:
        self._lock = Lock()
        self._writes = 0
        self._undo = ExitStack()

    @contextmanager
    def allowed(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            if int(spark.conf.get(CONCURRENT_WRITERS_SETTING)) <= 0:
                spark.conf.set(CONCURRENT_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS)
                self._undo.callback(spark.conf.unset, CONCURRENT_WRITERS_SETTING)
            self._writes += 1
        try:
            yield
        finally:
            with self._lock:
                self._writes -= 1
                if not self._writes:
                    self._undo.close()


_concurrent_writers_override = _ConcurrentWritersOverride()


def write_partitioned(
    df: DataFrame,
    partition_column: str,
    path: str,
    file_format: str = "parquet",
    **options: str | int,
) -> None:
    """Write ``df`` to ``path`` in one pass, partitioned by ``partition_column``.

    By default Spark buffers and sorts each task's rows before writing. Here each task keeps one
    file open per value instead, so ``partition_column`` should have low cardinality. A task falls
    back to sorting its remaining rows once it reaches 100 distinct values, or the session's
    ``spark.sql.maxConcurrentOutputFileWriters`` if set.
    """
    with _concurrent_writers_override.allowed(df.sparkSession):
        df.write.partitionBy(partition_column).save(path, file_format, **options)

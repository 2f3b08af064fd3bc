"""Shared file source, checkpointing and table sink for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from claimcast.config import DEFAULT_CONFIG, ForecastConfig
from claimcast.sources.csv_files import group_files_by_line_ending
from claimcast.sources.folders import Folder
from claimcast.sources.formats import read_options
from claimcast.sources.schemas import INPUT_SCHEMAS
from claimcast.sources.stored_table import StoredTable
from claimcast.sources.warehouse import (
    CATALOG,
    Warehouse,
    conform_to_schema,
    csv_schema,
    resolve_input_schema,
)


def stream_input(
    warehouse: Warehouse, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read table ``name`` as a stream with its declared schema.

    Unless ``files_per_batch`` is set, each batch reads up to 1 GiB per shuffle partition.
    A stream supports only one line separator. Line breaks in CSV values are preserved exactly if
    files exist at startup and all use the same line ending; later files must then use it too.
    """
    spark = warehouse.spark
    location = warehouse.locate(name)
    file_format = warehouse.file_format
    if files_per_batch is None:
        rate_limit = {
            "maxBytesPerTrigger": int(spark.conf.get("spark.sql.shuffle.partitions"))
            << 30
        }
    else:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    # By default Spark ignores files modified over a week before the newest file it has seen.
    reader = spark.readStream.options(
        **read_options(file_format), **rate_limit, maxFileAge="36500d"
    )
    if file_format == CATALOG:
        return conform_to_schema(reader.table(location), name)

    folder = Folder(spark, location)
    if folder.exists() and not folder.entries():
        schema = INPUT_SCHEMAS[name].full
    elif file_format == "csv":
        schema = csv_schema(spark, name, location)
        if (
            len(files_by_line_ending := group_files_by_line_ending(spark, location))
            == 1
        ):
            reader = reader.option("lineSep", *files_by_line_ending)
    else:
        schema = resolve_input_schema(name, warehouse[name].columns)
    if not folder.exists():
        # The file source accepts a single file only as a glob pattern.
        location = f"{location[:-1]}[{location[-1]}]"
    stream = reader.load(
        location, file_format, schema, mode="FAILFAST", enforceSchema=False
    )
    return conform_to_schema(stream, name)


class LiveTable(ABC):
    """A table stored under ``root`` and updated by streaming one input of ``warehouse``.

    The checkpoint is stored in the same directory, so a restarted job resumes where it stopped.
    Spark then replays the in-flight batch, so :meth:`absorb` must be idempotent.
    All other inputs are assumed to be complete at startup.
    """

    source: ClassVar[str]
    schema: ClassVar[str]
    output_mode: ClassVar[str]

    def __init__(
        self, warehouse: Warehouse, root: str, config: ForecastConfig = DEFAULT_CONFIG
    ) -> None:
        self.warehouse = warehouse
        self.root = root
        self.config = config
        self.table = StoredTable(warehouse.spark, root, self.schema)

    @abstractmethod
    def summarize(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations to the input."""

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored table with one micro-batch of :meth:`summarize`'s output."""

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval like ``"5 minutes"``, or ``availableNow``."""
        stream = stream_input(self.warehouse, self.source, files_per_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.summarize(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self.absorb)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process the files that have arrived since the last checkpoint and return the table."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.read()

    def accumulate(
        self, totals: DataFrame, measures: Sequence[str], batch_id: int
    ) -> None:
        """Add one batch's ``measures`` to the stored totals, keyed by all other columns.

        The batch ID is committed with the new totals, so a replayed batch is not double-counted.
        Each stored row records the last batch that updated it in ``last_batch``.
        """
        if batch_id == self.table.notes.get("batch_id"):
            # A replayed batch must still be evaluated, or the state store would not be updated.
            totals.write.format("noop").mode("append").save()
            return
        merged = (
            self.table.read()
            .unionByName(totals.withColumn("last_batch", lit(batch_id)))
            .groupBy(*(name for name in totals.columns if name not in measures))
            .agg(
                *(F.sum(name).alias(name) for name in measures),
                F.max("last_batch").alias("last_batch"),
            )
        )
        self.table.replace(merged, batch_id=batch_id)

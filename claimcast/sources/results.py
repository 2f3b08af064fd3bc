"""Read and write results partitioned by run, as ``fc_month=<date>/segment=<name>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from claimcast.sources.folders import Folder, partition_name
from claimcast.sources.formats import read_options, write_options
from claimcast.sources.schemas import RUN_KEY
from claimcast.sources.workspace import scratch_path


def write_results(
    result: DataFrame, runs: DataFrame, path: str, file_format: str = "csv"
) -> None:
    """Write one file per run in ``runs``, overwriting only those runs' partitions.

    A run with no rows gets an empty file (header only in CSV). Rows are sorted by all columns,
    from left to right.
    """
    run_window = Window.partitionBy(*RUN_KEY)
    is_placeholder = col("blank").isNotNull()
    placeholders = runs.select(*RUN_KEY, lit(True).alias("blank"))
    # Results are small, so file-open latency dominates the write. Parallelize it across all cores.
    num_partitions = result.sparkSession.sparkContext.defaultParallelism
    # Dynamic overwrite only replaces partitions that have rows, so empty runs get a placeholder.
    observation = Observation()
    output_df = (
        placeholders.unionByName(result, allowMissingColumns=True)
        .repartition(num_partitions, *RUN_KEY)
        .withColumn(
            "stays",
            bool_or(is_placeholder).over(run_window)
            & (is_placeholder == bool_and(is_placeholder).over(run_window)),
        )
        .filter("stays")
        .observe(
            observation,
            collect_set(when(is_placeholder, struct(*RUN_KEY))).alias("empty_runs"),
        )
        .drop("blank", "stays")
    )
    (
        output_df.sortWithinPartitions(*output_df.columns)
        .write.partitionBy(*RUN_KEY)
        .options(**write_options(file_format), partitionOverwriteMode="dynamic")
        .save(path, file_format, "overwrite")
    )
    if not runs.isEmpty() and (empty_runs := observation.get["empty_runs"]):
        _write_empty_results(output_df.drop(*RUN_KEY), empty_runs, path, file_format)


def _write_empty_results(
    df: DataFrame, runs: list[Row], path: str, file_format: str
) -> None:
    """Overwrite the placeholder file of each run in ``runs`` with a file that has no records."""
    spark = df.sparkSession
    content = f"{','.join(df.columns)}\n".encode()
    if file_format != "csv":
        template_path = scratch_path(spark, "empty-result")
        df.limit(0).write.save(template_path, file_format, **write_options(file_format))
        content = Folder(spark, template_path).read_bytes(
            Folder(spark, template_path).entries()[0].name
        )
    for run in runs:
        partition_dirs = (
            partition_name(spark, column, value) for column, value in zip(RUN_KEY, run)
        )
        folder = Folder(spark, "/".join([path, *partition_dirs]))
        for file in folder.entries():
            folder.rewrite(file.name, content)


def read_results(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read the output of :func:`write_results`. Filtering on the run key prunes partitions."""
    df = spark.read.options(**read_options(file_format), mode="FAILFAST").load(
        path, file_format, schema, enforceSchema=False
    )
    value_columns = [name for name in schema.names if name not in RUN_KEY]
    # An interrupted write may have left a placeholder row. Partition paths do not distinguish an
    # empty segment from a null one, and segments are never null.
    return (
        df.dropna(how="all", subset=value_columns)
        .withColumn("segment", coalesce("segment", lit("")))
        .select(*schema.names)
    )

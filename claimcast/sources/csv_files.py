"""CSV reader with per-file line ending detection.

When Spark auto-detects the line ending, it also normalizes it inside quoted values. Values are
preserved only with an explicit ``lineSep``, so it is detected from each file's header.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimcast.sources.folders import Folder, first_bytes
from claimcast.sources.formats import read_options

_HEADER_BYTES = 1 << 14
_MAX_CONCURRENT_FILES = 16


def read_csv(
    spark: SparkSession, location: str, schema: StructType, **options: str
) -> DataFrame:
    """Read RFC 4180 files whose header matches ``schema``, preserving embedded line breaks."""
    options = {**read_options("csv"), **options, "enforceSchema": "false"}

    def read_files(
        paths: str | list[str], line_sep: str, **extra_options: str
    ) -> DataFrame:
        return spark.read.load(
            paths, "csv", schema, lineSep=line_sep, **options, **extra_options
        )

    groups = group_files_by_line_ending(spark, location)
    if len(groups) == 1:
        return read_files(location, *groups)
    path_options = {"basePath": location} if Folder(spark, location).exists() else {}
    dfs = (
        read_files(list(map(literal_path, files)), sep, **path_options)
        for sep, files in groups.items()
    )
    return reduce(DataFrame.unionByName, dfs)


def read_csv_header(spark: SparkSession, location: str) -> list[str]:
    """Return the column names from the first non-empty file at ``location``."""
    samples = (
        first_bytes(spark, _HEADER_BYTES, file)
        for file in list_data_files(spark, location)
    )
    lines = (
        line.decode("utf-8-sig")
        for sample in samples
        for line in sample.splitlines()
        if line
    )
    return next(csv.reader(lines), [])


def group_files_by_line_ending(
    spark: SparkSession, location: str
) -> dict[str, list[str]]:
    """Group the files at ``location`` by their first line ending."""
    files = list_data_files(spark, location)
    groups = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        for file, sample in zip(
            files, pool.map(partial(first_bytes, spark, _HEADER_BYTES), files)
        ):
            match = re.search(rb"\r\n|\n|\r", sample)
            groups[match[0].decode() if match else "\n"].append(file)
    return groups


def list_data_files(spark: SparkSession, location: str) -> list[str]:
    """List the files Spark would read for a file, directory or glob. Raise if there are none."""
    files = sorted(map(unquote, spark.read.text(location).inputFiles()))
    if not files:
        raise FileNotFoundError(f"there are no files at {location}")
    return files


def literal_path(file: str) -> str:
    """Escape glob metacharacters so that the path matches only this file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)

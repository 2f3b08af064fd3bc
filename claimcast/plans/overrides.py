"""Manual overrides: a selected reporting pattern and reruns of individual perils."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from claimcast.operators.development import pattern_for_runs
from claimcast.plans.forecast import Forecast
from claimcast.sources.formats import write_options
from claimcast.sources.results import read_results, write_results
from claimcast.sources.schemas import STAGE_SCHEMAS
from claimcast.sources.sheets import load_pattern

_log = logging.getLogger(__name__)

_REVISED_RUNOFF = StructType(
    [*STAGE_SCHEMAS["runoff"], StructField("revision", IntegerType())]
)


def use_selected_pattern(forecast: Forecast, path: str, rejects_path: str) -> None:
    """Override the reporting pattern of every run with the CSV file at ``path``.

    Rejected lines are appended to a CSV report with their verdict, and their count is logged.
    """
    lines = load_pattern(forecast.warehouse.spark, path)
    is_accepted = col("verdict") == "accepted"
    if rejected_count := lines.filter(~is_accepted).count():
        rejected = lines.filter(~is_accepted).withColumn("source", lit(path))
        rejected.write.options(**write_options("csv")).csv(rejects_path, mode="append")
        _log.warning(
            "%d line(s) of %s were rejected; see %s", rejected_count, path, rejects_path
        )
    forecast.pattern = pattern_for_runs(lines.filter(is_accepted), forecast.runs)
    forecast.overrides["pattern"] = path


def publish_runoff(forecast: Forecast, path: str, revision: int) -> None:
    """Write the run-off with a revision number, overwriting the partitions of the same runs."""
    write_results(
        forecast.runoff.withColumn("revision", lit(revision)), forecast.runs, path
    )


def read_published_runoff(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published run-off for each run, including its revision number."""
    return read_results(spark, path, _REVISED_RUNOFF)

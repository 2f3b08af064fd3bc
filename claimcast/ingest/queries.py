"""Ingestion queries that read directly from a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcast.ingest.history import ClaimHistory
from claimcast.options import DEFAULTS, Options


def claim_history_merge(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Merge new claim snapshots into the history table and return all versions."""
    history = ClaimHistory(spark, options.store_path(spark, "claim-history"))
    history.merge(options.warehouse(spark, data_dir)["claims"])
    return history.versions()

"""Entry points that run each streaming job over the files currently in a warehouse.

Given the ``store`` of an earlier call, a job processes only the files that have arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcast.options import DEFAULTS, Options
from claimcast.streaming.claims import ClaimRegister, NoticeWindows
from claimcast.streaming.counts import ClaimCounts, Ultimates
from claimcast.streaming.exposure import EarnedExposure, PoliciesInForce
from claimcast.streaming.live_table import LiveTable


def _catch_up_live_table(
    table_cls: type[LiveTable], spark: SparkSession, data_dir: str, options: Options
) -> DataFrame:
    store_path = options.store_path(spark, table_cls.__name__)
    return table_cls(
        options.warehouse(spark, data_dir), store_path, options.config
    ).catch_up()


def stream_claim_counts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Count non-catastrophe claims by snapshot, segment, accident month and report month."""
    return _catch_up_live_table(ClaimCounts, spark, data_dir, options)


def stream_ultimates_refresh(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return each run's ultimates, refreshed whenever its snapshot receives new rows."""
    return _catch_up_live_table(Ultimates, spark, data_dir, options)


def stream_claim_register(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the latest record per claim from overlapping, late and duplicate snapshot rows."""
    return _catch_up_live_table(ClaimRegister, spark, data_dir, options)


def stream_notice_windows(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Count first notices in sliding seven-day windows to reveal spikes before month end."""
    return _catch_up_live_table(NoticeWindows, spark, data_dir, options)


def stream_policies_in_force(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute policies in force per state and month, including back-dated movements."""
    return _catch_up_live_table(PoliciesInForce, spark, data_dir, options)


def stream_earned_exposure(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute earned exposure and expense load per snapshot, accounting month and state."""
    return _catch_up_live_table(EarnedExposure, spark, data_dir, options)

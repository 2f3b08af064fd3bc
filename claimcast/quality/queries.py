"""Query entry points for running the data quality checks against a warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from claimcast.operators.claims import (
    code_claims,
    add_coding_claim_key,
    normalize_claim_key,
)
from claimcast.operators.exposure import LOAD_KEY
from claimcast.operators.runs import filter_snapshots
from claimcast.options import DEFAULTS, Options
from claimcast.quality import lookups, readiness, restatements, suspects


def run_readiness(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Report each requested run's dates and horizon, and whether its snapshots and plan exist."""
    forecast = options.forecast(spark, data_dir)
    premiums = filter_snapshots(forecast.warehouse["premiums"], forecast.dates)
    return readiness.run_readiness(
        forecast.runs,
        forecast.snapshot_claims,
        premiums,
        forecast.warehouse["finance_plan"],
    )


def lookup_key_audit(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Report duplicate lookup keys and the join fan-out they cause in claims and premiums."""
    warehouse = options.warehouse(spark, data_dir)
    claims = normalize_claim_key(warehouse["claims"], options.config.padded_sources)
    perils = warehouse["peril_map"].withColumnRenamed("raw_peril", "peril")
    join_specs = [
        (
            "cat_coding",
            add_coding_claim_key(warehouse["cat_coding"]),
            claims,
            ["claim_key"],
        ),
        ("peril_map", perils, claims, ["peril"]),
        ("expense_loads", warehouse["expense_loads"], warehouse["premiums"], LOAD_KEY),
    ]
    return reduce(
        DataFrame.union, (lookups.find_duplicate_keys(*spec) for spec in join_specs)
    )


def unmatched_reference_report(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Count claim and premium rows with no matching peril, expense load or policy, per snapshot."""
    warehouse = options.warehouse(spark, data_dir)
    perils = warehouse["peril_map"].withColumnRenamed("raw_peril", "peril")
    join_specs = [
        ("claim_peril", perils, warehouse["claims"], ["peril"]),
        ("claim_policy", warehouse["policies"], warehouse["claims"], ["policy_id"]),
        ("premium_load", warehouse["expense_loads"], warehouse["premiums"], LOAD_KEY),
        ("premium_policy", warehouse["policies"], warehouse["premiums"], ["policy_id"]),
    ]
    return reduce(
        DataFrame.union, (lookups.unmatched_keys(*spec) for spec in join_specs)
    )


def claim_key_trim_audit(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Find padded claim numbers coded differently in the pattern stage than in other stages."""
    warehouse = options.warehouse(spark, data_dir)
    return lookups.claim_key_trim_audit(
        warehouse["claims"], warehouse["cat_coding"], options.config.padded_sources
    )


def peril_mapping_reconciliation(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Reconcile claim peril groups with the peril map, since the forecast uses both."""
    warehouse = options.warehouse(spark, data_dir)
    return lookups.peril_mapping_reconciliation(
        warehouse["claims"], warehouse["peril_map"]
    )


def claims_snapshot_rollforward(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Break down the change in claim count and incurred loss between consecutive snapshots."""
    return restatements.claims_snapshot_rollforward(
        options.warehouse(spark, data_dir)["claims"]
    )


def snapshot_completeness(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the share of late-arriving claims in each snapshot's latest month."""
    return restatements.snapshot_completeness(
        options.warehouse(spark, data_dir)["claims"]
    )


def premium_restatements(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Find policies whose closed accounting months changed between premium snapshots."""
    return restatements.premium_restatements(
        options.warehouse(spark, data_dir)["premiums"]
    )


def claims_without_exposure(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Find claims that inflate frequency because their policy has no exposure that month."""
    warehouse = options.warehouse(spark, data_dir)
    coded = code_claims(warehouse["claims"], warehouse["cat_coding"], options.config)
    return suspects.claims_without_exposure(
        coded, warehouse["premiums"], options.config.excluded_carriers
    )


def duplicate_claim_groups(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Find losses that appear to be reported under multiple claim numbers."""
    return suspects.duplicate_claim_groups(options.warehouse(spark, data_dir)["claims"])

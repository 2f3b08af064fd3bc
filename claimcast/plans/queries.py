"""Query entry points for running the forecast and its steps against a warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from claimcast.operators import claims, exposure, runs
from claimcast.options import DEFAULTS, Options
from claimcast.plans.job import ForecastJob
from claimcast.sources.schemas import RUN_KEY


def _build_job(spark: SparkSession, data_dir: str, options: Options) -> ForecastJob:
    output = options.store_path(spark, "forecast")
    return ForecastJob(
        options.warehouse(spark, data_dir), output, options.runs, options.config
    )


def claim_forecast(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Forecast low, mid and high monthly claim counts per run without writing any stage."""
    return options.forecast(spark, data_dir).projection


def claim_forecast_all_runs(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write all four stages for every requested run and summarize the stored output per run."""
    job = _build_job(spark, data_dir, options)
    job.run()
    return job.summary()


def reporting_pattern(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write and return the incremental and cumulative share of claims reported per lag month."""
    return _build_job(spark, data_dir, options).run(through="pattern")


def ultimate_claim_counts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write and return ultimate counts per recent accident month, using the stored pattern."""
    return _build_job(spark, data_dir, options).run(through="ultimates")


def runoff_projection(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write and return late-reported claims per future month, using the two upstream stages."""
    return _build_job(spark, data_dir, options).run(through="runoff")


def aligned_forecast(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Forecast on a single claim population, with zero-claim months and totals for all months."""
    aligned_options = replace(options, config=options.config.aligned())
    projection = aligned_options.forecast(spark, data_dir).projection
    return projection.drop(
        *(name for name in projection.columns if "nonlagged" in name)
    )


def scenario_grid(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return every run supported by the snapshots and the peril map, with its horizon."""
    warehouse = options.warehouse(spark, data_dir)
    supported = runs.supported_runs(warehouse["claims"], warehouse["peril_map"])
    return runs.resolve_runs(supported, options.config).drop("forecast_start")


def coded_claims(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return all claim rows with their normalized key, recoded loss date and catastrophe flag."""
    warehouse = options.warehouse(spark, data_dir)
    return claims.code_claims(
        warehouse["claims"], warehouse["cat_coding"], options.config
    ).select(
        "date_knowledge",
        "tbl_source",
        "claim_number",
        "claim_key",
        "peril",
        "peril_group",
        "claim_count",
        "loss_date",
        "accident_month",
        "report_month",
        "lag_month",
        "cat",
    )


def run_claims(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the individual claim rows included in each run."""
    forecast = options.forecast(spark, data_dir)
    cat_coding = forecast.warehouse["cat_coding"]
    peril_map = forecast.warehouse["peril_map"]
    coded = claims.code_claims(forecast.snapshot_claims, cat_coding, options.config)
    return claims.select_for_runs(
        claims.filter_non_catastrophe(coded), forecast.runs, peril_map
    ).select(
        *RUN_KEY,
        "date_knowledge",
        "tbl_source",
        "claim_number",
        "peril",
        "claim_count",
        "accident_month",
        "report_month",
        "lag_month",
    )


def lag_distribution(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the untruncated reporting lag distribution, for review before choosing a horizon."""
    return options.forecast(spark, data_dir).lag_distribution


def reported_by_accident_month(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return claims reported to date for each accident month within the horizon."""
    return options.forecast(spark, data_dir).reported


def runoff_cells(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the run-off audit trail: late-reported claims by accident month and report month."""
    return options.forecast(spark, data_dir).cells


def same_month_claims(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return claims reported in their accident month, over the full history."""
    return options.forecast(spark, data_dir).same_month


def enriched_premiums(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Enrich eligible premium rows with the expense load and the policy's first effective date."""
    warehouse = options.warehouse(spark, data_dir)
    return exposure.enrich_premiums(
        warehouse["premiums"],
        warehouse["expense_loads"],
        warehouse["policies"],
        warehouse["policy_groups"],
        options.config.excluded_carriers,
    ).select(
        "date_knowledge",
        "policy_id",
        "accounting_month",
        *exposure.LOAD_KEY,
        "earned_base",
        "earned_exposure",
        "expense_load_digital",
        "date_first_effective",
    )


def premium_exposure_rollup(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Sum twelve premium, fee, exposure and expense measures per snapshot and accounting month."""
    warehouse = options.warehouse(spark, data_dir)
    eligible = exposure.filter_eligible_premiums(
        warehouse["premiums"], options.config.excluded_carriers
    )
    return exposure.premium_exposure_rollup(eligible, warehouse["expense_loads"])


def policies_in_force(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return monthly net policy movement and policies in force, up to each forecast date."""
    return options.forecast(spark, data_dir).in_force


def reported_frequency(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return same-month claims per unit of earned exposure and per policy in force, by month."""
    return options.forecast(spark, data_dir).frequency


def frequency_stats(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return each run's frequency level and monthly variability over the experience period."""
    return options.forecast(spark, data_dir).frequency_stats


def nonlagged_projection(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Project low, mid and high same-month claim counts from planned policy counts."""
    return options.forecast(spark, data_dir).nonlagged

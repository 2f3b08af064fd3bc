"""Query entry points that run the actuarial analyses against a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimcast.analysis import (
    attribution,
    backtests,
    catastrophes,
    experience,
    horizons,
    outlook,
    portfolio,
    profitability,
    reserving,
    storms,
)
from claimcast.operators.claims import claim_totals, code_claims, select_for_runs
from claimcast.operators.exposure import (
    filter_eligible_premiums,
    premium_exposure_rollup,
)
from claimcast.operators.frequency import parse_plan
from claimcast.options import DEFAULTS, Options
from claimcast.sources.stored_table import StoredTable
from claimcast.sources.warehouse import Warehouse
from claimcast.sources.workspace import materialize


def _load_coded_claims(warehouse: Warehouse, options: Options) -> DataFrame:
    return code_claims(
        warehouse["claims"], warehouse["cat_coding"], options.config, compact=True
    )


def _load_counted_premiums(warehouse: Warehouse, options: Options) -> DataFrame:
    return filter_eligible_premiums(
        warehouse["premiums"], options.config.excluded_carriers
    )


def claim_count_triangle(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return each run's incremental and cumulative claims by accident month and reporting lag."""
    forecast = options.forecast(spark, data_dir)
    return reserving.claim_count_triangle(forecast.run_claims, forecast.runs)


def chain_ladder_ultimates(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate chain-ladder ultimates, accounting for lags not yet observed in immature months."""
    forecast = options.forecast(spark, data_dir)
    triangle = reserving.claim_count_triangle(forecast.run_claims, forecast.runs)
    return reserving.chain_ladder_ultimates(triangle, forecast.runs)


def chain_ladder_standard_error(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the standard error of each accident month's chain-ladder ultimate."""
    forecast = options.forecast(spark, data_dir)
    triangle = reserving.claim_count_triangle(forecast.run_claims, forecast.runs)
    return reserving.chain_ladder_standard_error(triangle, forecast.runs)


def exposure_based_ultimates(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate unreported claims from exposure for more stable ultimates in immature months."""
    forecast = options.forecast(spark, data_dir)
    return reserving.exposure_based_ultimates(
        forecast.ultimates, forecast.monthly_exposure
    )


def ultimate_revisions(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the change in each accident month's ultimate between consecutive forecast dates."""
    return reserving.ultimate_revisions(options.forecast(spark, data_dir).ultimates)


def emergence_horizon_review(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute each run's share of claims beyond the horizon and its p95 and p99 reporting lags."""
    forecast = options.forecast(spark, data_dir)
    return horizons.emergence_horizon_review(forecast.lag_distribution, forecast.runs)


def horizon_sensitivity(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute each run's ultimates and run-off for alternative horizons and rounding offsets."""
    forecast = options.forecast(spark, data_dir)
    return horizons.horizon_sensitivity(
        forecast.lag_distribution, forecast.run_claims, forecast.runs
    )


def approx_report_delay_quantiles(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the median and upper percentiles of days from loss to first notice."""
    return horizons.report_delay_quantiles(options.warehouse(spark, data_dir)["claims"])


def rolling_frequency(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute trailing 12-month frequency and its yearly change to assess the experience period."""
    return experience.rolling_frequency(options.forecast(spark, data_dir).experience)


def frequency_seasonality(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute a seasonal index of claim frequency for each calendar month."""
    forecast = options.forecast(spark, data_dir)
    return experience.frequency_seasonality(
        forecast.frequency, forecast.config.experience_start
    )


def frequency_by_market(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute same-month claim frequency by state and product, with subtotals."""
    forecast = options.forecast(spark, data_dir)
    return experience.compute_market_subtotals(
        experience.aggregate_market_experience(forecast)
    )


def frequency_by_tenure(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute claim frequency for new and renewal business, by years since the first term began."""
    return experience.frequency_by_tenure(options.forecast(spark, data_dir))


def forecast_with_future_lags(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Extend the mid forecast with late reports of future losses, which it otherwise omits."""
    return outlook.build_full_outlook(options.forecast(spark, data_dir))


def forecast_change_attribution(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Decompose the change between consecutive forecasts into five additive effects."""
    return attribution.attribute_forecast_changes(options.forecast(spark, data_dir))


def forecast_backtest(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compare historical forecasts with reported claims for months complete at ``as_of``."""
    forecast = options.forecast(spark, data_dir, backtest=True)
    until = options.open_month
    return backtests.forecast_backtest(
        forecast.projection, forecast.actual_claims, until
    )


def forecast_method_accuracy(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Evaluate the established and aligned methods' accuracy for months complete at ``as_of``."""
    forecast = options.forecast(spark, data_dir, backtest=True)
    methods = {"established": forecast, "aligned": forecast.aligned()}
    outlooks = {
        name: materialize(outlook.build_full_outlook(method))
        for name, method in methods.items()
    }
    return backtests.compute_method_accuracy(
        outlooks, forecast.actual_claims, options.open_month
    )


def runoff_actual_vs_expected(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compare the late-reported claims expected by historical runs with actuals at ``as_of``."""
    forecast = options.forecast(spark, data_dir, backtest=True)
    until = options.open_month
    return backtests.runoff_actual_vs_expected(
        forecast.cells, forecast.actual_claims, until
    )


def plan_vs_actual_pif(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compare planned and actual policies in force for months complete at ``as_of``."""
    warehouse = options.warehouse(spark, data_dir)
    plan = parse_plan(warehouse["finance_plan"])
    return backtests.plan_vs_actual_pif(
        plan, warehouse["policy_movements"], options.open_month
    )


def severity_from_loss_ratio(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the average cost per claim implied by the actuarial loss ratio picks."""
    forecast = options.forecast(spark, data_dir)
    return profitability.severity_from_loss_ratio(
        forecast.ultimates,
        forecast.monthly_premiums,
        forecast.warehouse["loss_ratio_picks"],
    )


def unreported_loss_reserve(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Value each accident month's unreported claims at the run's average closed claim cost."""
    forecast = options.forecast(spark, data_dir)
    costs = forecast.claims_for_runs(
        profitability.aggregate_closed_claim_costs(forecast.coded_claims)
    )
    return profitability.unreported_loss_reserve(forecast.ultimates, costs)


def accident_month_loss_ratio(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute loss ratios (with and without catastrophes) and expense ratios on earned premium."""
    warehouse = options.warehouse(spark, data_dir)
    eligible_premiums = _load_counted_premiums(warehouse, options)
    rollup = premium_exposure_rollup(eligible_premiums, warehouse["expense_loads"])
    return profitability.accident_month_loss_ratio(
        _load_coded_claims(warehouse, options), rollup
    )


def unearned_premium_by_policy(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute each policy's monthly unearned base premium balance in the ``as_of`` snapshot."""
    premiums = options.warehouse(spark, data_dir).snapshot("premiums", options.as_of)
    return profitability.unearned_premium_by_policy(premiums)


def top_claiming_policy_groups(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return each run's top ten policy groups by claim count, to show claim concentration."""
    forecast = options.forecast(spark, data_dir)
    policy_totals = claim_totals(
        forecast.coded_claims, "date_knowledge", "peril", "policy_id"
    )
    claims = select_for_runs(
        policy_totals, forecast.runs, forecast.warehouse["peril_map"]
    )
    return portfolio.top_claiming_policy_groups(claims, forecast.warehouse["policies"])


def policy_retention_cohorts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute retention rates for each monthly cohort of policy groups, up to ``as_of``."""
    warehouse = options.warehouse(spark, data_dir)
    return portfolio.policy_retention_cohorts(
        warehouse["policies"], warehouse["policy_groups"], options.as_of
    )


def approx_exposed_policies(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Store monthly sketches and estimate distinct exposed policies by month, year and snapshot."""
    eligible_premiums = _load_counted_premiums(
        options.warehouse(spark, data_dir), options
    )
    sketches = portfolio.build_exposed_policy_sketches(eligible_premiums)
    sketch_table = StoredTable(
        spark, options.store_path(spark, "policy-sketches"), sketches.schema
    )
    sketch_table.replace(sketches)
    return portfolio.estimate_exposed_policies(sketch_table.read())


def cat_rule_impact(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Count claims per catastrophe rule, and those whose flag or loss month changed on review."""
    coded_claims = _load_coded_claims(options.warehouse(spark, data_dir), options)
    return catastrophes.cat_rule_impact(coded_claims, options.config.cat_perils)


def catastrophe_event_summary(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Summarize the catastrophe claims excluded from the forecast, per event and snapshot."""
    coded_claims = _load_coded_claims(options.warehouse(spark, data_dir), options)
    return catastrophes.catastrophe_event_summary(coded_claims)


def storm_clusters(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Cluster the weather claims in the ``as_of`` snapshot into storms."""
    claims = options.warehouse(spark, data_dir).snapshot("claims", options.as_of)
    return storms.storm_clusters(claims.filter(col("peril_group") == "Weather"))

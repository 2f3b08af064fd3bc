"""Entry points for fitting and scoring the models on warehouse data.

``as_of`` selects the snapshot. Models train on data before ``split`` and score the rest.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimcast.analysis.experience import aggregate_market_experience
from claimcast.analysis.reserving import claim_count_triangle
from claimcast.models import (
    claims,
    descriptions,
    frequency,
    intervals,
    policies,
    reporting,
    seasonality,
)
from claimcast.operators.claims import claim_totals, code_claims
from claimcast.operators.exposure import filter_eligible_premiums
from claimcast.options import DEFAULTS, Options
from claimcast.sources.warehouse import Warehouse


def _load_coded_claims(
    warehouse: Warehouse, options: Options, compact: bool = False
) -> DataFrame:
    snapshot = warehouse.snapshot("claims", options.as_of)
    return code_claims(snapshot, warehouse["cat_coding"], options.config, compact)


def _load_policy_experience(warehouse: Warehouse, options: Options) -> DataFrame:
    premiums = warehouse.snapshot("premiums", options.as_of)
    return policies.policy_experience(
        warehouse["policies"],
        _load_coded_claims(warehouse, options, compact=True),
        filter_eligible_premiums(premiums, options.config.excluded_carriers),
        warehouse["expense_loads"],
    )


def reporting_curve_fit(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Fit a smooth reporting curve per run to fill missing lags and estimate a tail factor."""
    forecast = options.forecast(spark, data_dir)
    triangle = claim_count_triangle(forecast.run_claims, forecast.runs)
    return reporting.reporting_curve_fit(triangle, forecast.runs)


def pattern_bootstrap_error(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Bootstrap the sampling error of each run's cumulative reporting shares."""
    forecast = options.forecast(spark, data_dir)
    weighted = forecast.coded_claims.withColumn("weight", col("claim_count")).filter(
        "weight > 0"
    )
    totals = claim_totals(weighted, "date_knowledge", "peril", "lag_month", "weight")
    return reporting.pattern_bootstrap_error(
        forecast.claims_for_runs(totals), forecast.runs
    )


def frequency_trend_forecast(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Project each run's frequency a year ahead using an exponential trend instead of the mean."""
    forecast = options.forecast(spark, data_dir)
    return frequency.frequency_trend_forecast(
        forecast.frequency, forecast.config.experience_start
    )


def frequency_relativities(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate the separate effects of state and product on each run's claim frequency."""
    markets = aggregate_market_experience(options.forecast(spark, data_dir))
    return frequency.frequency_relativities(markets)


def shock_adjusted_seasonal_forecast(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Forecast frequency and same-month claims with seasonality and trend, excluding shocks."""
    forecast = options.forecast(spark, data_dir)
    return seasonality.seasonal_forecast(forecast.frequency, forecast.plan)


def forecast_prediction_intervals(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute calibrated 80% and 95% intervals for reported claims in each forecast month."""
    return intervals.prediction_intervals(options.forecast(spark, data_dir))


def policy_experience_rating(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate market claim rates and a credibility-weighted experience factor per policy."""
    experience = _load_policy_experience(options.warehouse(spark, data_dir), options)
    return policies.experience_rating(experience)


def policy_frequency_model(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULTS,
    split: date = date(2020, 4, 1),
) -> DataFrame:
    """Predict claim counts for newer policies from state, product and year built."""
    experience = _load_policy_experience(options.warehouse(spark, data_dir), options)
    return policies.policy_frequency_scores(experience, split)


def late_report_model(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULTS,
    split: date = date(2020, 4, 1),
) -> DataFrame:
    """Predict the probability that each recent claim is reported after its month of loss."""
    coded_claims = _load_coded_claims(options.warehouse(spark, data_dir), options)
    return claims.late_report_scores(coded_claims, split)


def claim_severity_model(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULTS,
    split: date = date(2020, 4, 1),
) -> DataFrame:
    """Predict the severity of each recent claim, so that counts can be converted to losses."""
    coded_claims = _load_coded_claims(options.warehouse(spark, data_dir), options)
    return claims.severity_scores(coded_claims, split)


def cat_coding_model(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULTS,
    split: datetime = datetime(2020, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict the probability that each claim is coded as a catastrophe at its next review."""
    warehouse = options.warehouse(spark, data_dir)
    return claims.catastrophe_scores(
        warehouse.snapshot("claims", options.as_of),
        warehouse["cat_coding"],
        split,
        options.store_path(spark, "catastrophe-model"),
        options.config,
    )


def unmapped_peril_suggestions(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULTS,
    split: date = date(2020, 10, 1),
) -> DataFrame:
    """Suggest a segment from the description for recent claims and those with unmapped perils."""
    warehouse = options.warehouse(spark, data_dir)
    snapshot = warehouse.snapshot("claims", options.as_of)
    return descriptions.segment_suggestions(snapshot, warehouse["peril_map"], split)

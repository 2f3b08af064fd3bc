"""Prediction intervals for the number of claims reported in each future month.

Intervals are centered on the mid forecast including all late reports, since actual counts include
them too. Losses misdated into the future are not developed, because the frequency forecast already
covers those months. The variance is the sum of three independent components:

* Chance: Poisson process variance of the claim count.
* Frequency: month-to-month overdispersion, estimation error in the mean, and any historical trend
  that a constant mean does not capture.
* Pattern: sampling error in the ratio of late to same-month reports.

Interval width is then calibrated by backtesting the segment on earlier warehouse snapshots, using
only months that are complete in the run's own snapshot. This captures unmodeled error, such as
deviations from plan. The backtests run whether or not those forecasts were requested, so a run
has the same intervals in every job.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    regr_slope,
    regr_sxx,
    sqrt,
    var_samp,
    when,
)

from claimcast.analysis.outlook import build_full_outlook
from claimcast.functions.months import date_array, month_start, months_apart
from claimcast.functions.numbers import zero_if_null, safe_divide, sum_or_zero
from claimcast.operators.runs import get_forecast_start_dates, scenario_grid
from claimcast.plans.forecast import Forecast
from claimcast.sources.schemas import RUN_KEY
from claimcast.sources.workspace import materialize

# Prior weight of the modeled error during calibration, in equivalent backtested months.
_MODEL_PRIOR_WEIGHT = 12
# Kept low because the standard error is itself estimated from a few years of correlated months.
_DEGREES_OF_FREEDOM = 8
_ERROR_COMPONENTS = ["chance_error", "frequency_error", "pattern_error"]


def prediction_intervals(
    forecast: Forecast, levels: Sequence[int] = (80, 95)
) -> DataFrame:
    """Compute expected claims, error components, and ``low_<level>`` and ``high_<level>`` bounds.

    Returns one row per run and future plan month with a positive forecast.
    """
    start_dates = get_forecast_start_dates(forecast.warehouse["claims"])
    backtest_dates = [
        day for day in start_dates if day < max(forecast.dates, default=day)
    ]
    requested_runs = forecast.runs.select(*RUN_KEY)
    backtest_runs = scenario_grid(requested_runs, fc_month=date_array(backtest_dates))
    extended = Forecast(
        forecast.warehouse, requested_runs.union(backtest_runs), forecast.config
    )
    extended.frequency = materialize(extended.frequency)
    extended.ultimates = extended.ultimates.filter(col("accident_month_age") >= 0)
    modeled_errors = materialize(_compute_modeled_errors(extended))
    calibration = _compute_calibration_factors(
        modeled_errors.filter(col("fc_month").isin(backtest_dates)), extended
    )

    factor = coalesce("calibration_factor", lit(1.0))
    std_error = factor * sqrt("variance")
    expected = col("expected_claims")
    bounds = (
        _gamma_quantile(expected, std_error, 0.5 + sign * level / 200).alias(
            f"{name}_{level}"
        )
        for level in levels
        for name, sign in (("low", -1), ("high", 1))
    )
    return (
        modeled_errors.join(requested_runs, RUN_KEY)
        .join(calibration, RUN_KEY, "left")
        .select(
            *RUN_KEY,
            "report_month",
            "expected_claims",
            *_ERROR_COMPONENTS,
            factor.alias("calibration_factor"),
            std_error.alias("standard_error"),
            *bounds,
        )
    )


def _estimate_frequency_variance(frequency: DataFrame, start_date: date) -> DataFrame:
    """Estimate each run's relative variance in future monthly frequency and in monthly drift."""
    rate = col("reported_freq_pif")
    month_offset = months_apart("fc_month", "report_month")
    mean, num_months = avg(rate), count(rate)
    poisson_variance = F.abs(mean) * avg(1 / col("pif"))
    variance = greatest(var_samp(rate), poisson_variance)
    squared_drift = regr_slope(rate, month_offset) ** 2 - safe_divide(
        variance, regr_sxx(rate, month_offset)
    )
    return (
        frequency.filter((col("report_month") >= start_date) & (col("pif") > 0))
        .groupBy(*RUN_KEY)
        .agg(
            safe_divide(
                variance - poisson_variance + variance / num_months, mean**2
            ).alias("level_variance"),
            safe_divide(greatest(squared_drift, lit(0.0)), mean**2).alias(
                "drift_variance"
            ),
            avg(month_offset).alias("center"),
        )
    )


def _compute_modeled_errors(forecast: Forecast) -> DataFrame:
    def inverse_count(lag_filter: Column) -> Column:
        return 1 / greatest(F.sum(when(lag_filter, col("claim_count"))), lit(1.0))

    lag = col("lag_month")
    ratio_variance = inverse_count(lag == 0) + inverse_count(
        lag.between(1, col("horizon"))
    )
    pattern_variance = (
        forecast.lag_distribution.join(forecast.runs, RUN_KEY)
        .groupBy(*RUN_KEY)
        .agg(ratio_variance.alias("ratio_variance"))
    )
    expected = col("total_claims")
    runoff = col("runoff_claims")
    months_from_center = months_apart("fc_month", "report_month") - col("center")
    frequency_variance = zero_if_null(
        col("level_variance") + col("drift_variance") * months_from_center**2
    )
    late_claims = F.abs(runoff + col("future_lag_claims"))
    return (
        build_full_outlook(forecast)
        .filter(expected > 0)
        .join(
            _estimate_frequency_variance(
                forecast.frequency, forecast.config.experience_start
            ),
            RUN_KEY,
        )
        .join(pattern_variance, RUN_KEY)
        .select(
            *RUN_KEY,
            "report_month",
            expected.alias("expected_claims"),
            sqrt(expected).alias("chance_error"),
            (F.abs(expected - runoff) * sqrt(frequency_variance)).alias(
                "frequency_error"
            ),
            (late_claims * sqrt("ratio_variance")).alias("pattern_error"),
        )
        .withColumn(
            "variance", sum(col(component) ** 2 for component in _ERROR_COMPONENTS)
        )
    )


def _compute_calibration_factors(
    modeled_errors: DataFrame, forecast: Forecast
) -> DataFrame:
    """Compute each run's root mean square of standardized backtest residuals, shrunk toward 1."""
    actuals = forecast.run_claims.groupBy(*RUN_KEY, "report_month").agg(
        sum_or_zero("claim_count").alias("actual_claims")
    )
    squared_residual = (
        zero_if_null("actual_claims") - col("expected_claims")
    ) ** 2 / col("variance")
    mean_square = (F.sum(squared_residual) + _MODEL_PRIOR_WEIGHT) / (
        count(squared_residual) + _MODEL_PRIOR_WEIGHT
    )
    return (
        scenario_grid(modeled_errors, fc_month=date_array(forecast.dates))
        .filter(col("report_month") < month_start("fc_month"))
        .join(actuals, [*RUN_KEY, "report_month"], "left")
        .groupBy(*RUN_KEY)
        .agg(sqrt(mean_square).alias("calibration_factor"))
    )


def _gamma_quantile(mean: Column, std_error: Column, probability: float) -> Column:
    """Approximate a gamma quantile (Wilson-Hilferty) with a Student's t tail correction.

    The gamma distribution is right-skewed and non-negative, which suits count data.
    """
    z_score = NormalDist().inv_cdf(probability)
    t_score = z_score + (z_score**3 + z_score) / (4 * _DEGREES_OF_FREEDOM)
    # Cap sigma because the cubic is non-monotonic when the mean is far below the standard error.
    sigma = least(std_error / mean / 3, lit(abs(t_score) / 2))
    return mean * greatest(1 - sigma**2 + t_score * sigma, lit(0.0)) ** 3

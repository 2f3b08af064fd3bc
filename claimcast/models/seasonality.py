"""Model monthly frequency as level, trend and seasonality, excluding shocks such as a lockdown.

A shock is a window of consecutive months that deviates significantly from the model. The most
significant shock is excluded and the model refitted until none remain. Each run is fitted in a
separate task from one row per month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, day, element_at, lit

from claimcast.functions.months import month_start, months_apart
from claimcast.models.optimize import LossExpansion, minimize
from claimcast.sources.schemas import RUN_KEY

# Log-scale prior standard deviations for the level, the annual trend, and the annual and semiannual
# sine and cosine terms. These shrink the fit towards a constant frequency when data is sparse.
_PRIOR_STDDEVS = np.array([1000.0, 0.05, 0.15, 0.15, 0.04, 0.04])
# Minimum relative standard deviation of monthly frequency, in addition to Poisson variation.
_MIN_NOISE_STDDEV = 0.02
# Median of the chi-square distribution with one degree of freedom.
_CHI_SQUARE_MEDIAN = 0.455

_SHOCK_Z_THRESHOLD = 3.0
_TOLERANCE = 1e-6

_MODEL_SCHEMA = """
    fc_month date, segment string, months_used bigint, months_discounted bigint,
    shock_months string, level double, annual_trend_factor double, seasonal_indices array<double>
"""


def seasonal_forecast(
    frequency: DataFrame,
    plan: DataFrame,
    known_shocks: Sequence[tuple[date, date]] = (),
    max_shock_months: int = 6,
    max_excluded_fraction: float = 1 / 3,
) -> DataFrame:
    """Forecast each run's frequency and same-month claims for every upcoming plan month.

    Args:
        frequency: Each run's ``reported_claims`` and ``pif`` by ``accounting_month``.
        plan: Planned ``pif`` by ``fc_month`` and ``report_month``; duplicate months are averaged.
        known_shocks: Inclusive start and end months of periods that are always excluded.
        max_shock_months: Maximum length of a single detected shock, in months.
        max_excluded_fraction: Shock detection stops before the fraction of excluded months
            would exceed this limit.

    ``shock_months`` lists the excluded months. Runs with no claims are omitted. A fit that does
    not converge fails the job.
    """
    month = col("accounting_month")
    is_known_shock = lit(False)
    for start, end in known_shocks:
        is_known_shock |= month.between(start, end)
    models = (
        frequency.where(month == month_start(month))
        .where((col("pif") > 0) & (col("reported_claims") >= 0))
        .select(
            *RUN_KEY,
            month,
            "reported_claims",
            "pif",
            months_apart("fc_month", month).alias("elapsed"),
            is_known_shock.alias("known_shock"),
        )
        .groupBy(*RUN_KEY)
        .applyInPandas(
            lambda run: _fit_run(run, max_shock_months, max_excluded_fraction),
            _MODEL_SCHEMA,
        )
    )
    months_ahead = months_apart("fc_month", "report_month")
    monthly_plan = (
        plan.where((day("report_month") == 1) & (months_ahead >= 0))
        .groupBy("fc_month", "report_month")
        .agg(avg("pif").alias("pif"))
    )
    seasonal_index = element_at("seasonal_indices", F.month("report_month"))
    predicted = (
        col("level") * F.pow("annual_trend_factor", months_ahead / 12) * seasonal_index
    )
    return models.join(monthly_plan, "fc_month").select(
        *RUN_KEY,
        "report_month",
        "months_used",
        "months_discounted",
        "shock_months",
        "annual_trend_factor",
        seasonal_index.alias("seasonal_index"),
        predicted.alias("predicted_frequency"),
        "pif",
        (predicted * col("pif")).alias("predicted_claims"),
    )


def _fourier_terms(calendar_month: np.ndarray) -> np.ndarray:
    angle = 2 * np.pi * calendar_month / 12
    return np.column_stack(
        [trig_fn(n * angle) for n in (1, 2) for trig_fn in (np.sin, np.cos)]
    )


def _fit_run(
    history: pd.DataFrame, max_shock_months: int, max_excluded_fraction: float
) -> pd.DataFrame:
    history = history.sort_values("elapsed", ignore_index=True)
    claims, pif = (history[name].to_numpy(float) for name in ("reported_claims", "pif"))
    inlier_mask = ~history["known_shock"].to_numpy()
    if not claims[inlier_mask].any():
        return pd.DataFrame()
    elapsed = history["elapsed"].to_numpy()
    calendar_month = elapsed + history["fc_month"].iat[0].month
    design = np.column_stack(
        [np.ones(len(history)), elapsed / 12, _fourier_terms(calendar_month)]
    )
    offsets = elapsed - elapsed[:, None]
    window_masks = np.vstack(
        [(offsets >= 0) & (offsets <= n) for n in range(max_shock_months)]
    )

    while True:
        coefficients, dispersion = fit_counts(
            design[inlier_mask], claims[inlier_mask], pif[inlier_mask]
        )
        expected = pif * np.exp(design @ coefficients)
        weight = inlier_mask / (1 / expected + dispersion)
        z_scores = _shock_z_scores(design, claims / expected - 1, weight, window_masks)
        remaining_mask = inlier_mask & ~window_masks[z_scores.argmax()]
        insufficient_data = (
            remaining_mask.mean() < 1 - max_excluded_fraction
            or not claims[remaining_mask].any()
        )
        if z_scores.max() < _SHOCK_Z_THRESHOLD or insufficient_data:
            break
        inlier_mask = remaining_mask

    seasonal_factors = np.exp(_fourier_terms(np.arange(1, 13)) @ coefficients[2:])
    return history.loc[:0, RUN_KEY].assign(
        months_used=inlier_mask.sum(),
        months_discounted=(~inlier_mask).sum(),
        shock_months=" ".join(
            f"{month:%Y-%m}" for month in history["accounting_month"][~inlier_mask]
        ),
        level=np.exp(coefficients[0]) * seasonal_factors.mean(),
        annual_trend_factor=np.exp(coefficients[1]),
        seasonal_indices=[seasonal_factors / seasonal_factors.mean()],
    )


def fit_counts(
    design: np.ndarray, claims: np.ndarray, pif: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a log-linear negative binomial model and return its coefficients and dispersion.

    The dispersion is the relative variance in excess of Poisson variation. It is estimated from
    the median residual so that shocks do not inflate it. Without it, every month of a large book
    would be flagged as a shock. The coefficients and dispersion depend on each other, and
    fixed-point iteration can oscillate indefinitely, so the dispersion is found by bisection.
    """
    coefficients = np.zeros(design.shape[1])
    coefficients[0] = np.log(claims.sum() / pif.sum())
    dispersion = low = _MIN_NOISE_STDDEV**2
    high = np.inf

    def negative_binomial_loss(params: np.ndarray) -> LossExpansion:
        score = design @ params
        prior_grad = params / _PRIOR_STDDEVS**2
        expected = pif * np.exp(score)
        variance_ratio = 1 + dispersion * expected
        loss = (
            (claims + 1 / dispersion) @ np.log1p(dispersion * expected)
            - claims @ score
            + prior_grad @ params / 2
        )
        score_grad = (expected - claims) / variance_ratio
        score_hess = expected * (1 + dispersion * claims) / variance_ratio**2
        return (
            loss,
            score_grad @ design + prior_grad,
            score_hess @ design**2 + _PRIOR_STDDEVS**-2,
        )

    while True:
        coefficients = minimize(negative_binomial_loss, coefficients, _TOLERANCE)
        expected = pif * np.exp(design @ coefficients)
        implied_dispersion = np.median(
            (claims / expected - 1) ** 2 / _CHI_SQUARE_MEDIAN - 1 / expected
        )
        low, high = (
            (dispersion, high) if implied_dispersion > dispersion else (low, dispersion)
        )
        if high - low <= _TOLERANCE * low:
            return coefficients, dispersion
        dispersion = min(4 * low, (low + high) / 2)


def _shock_z_scores(
    design: np.ndarray,
    residual: np.ndarray,
    weight: np.ndarray,
    window_masks: np.ndarray,
) -> np.ndarray:
    """Return the absolute z-score of each window's deviation from the fit.

    This is a score test for a level shift in the window, adjusted for the fitted coefficients.
    """
    weighted_design = design * weight[:, None]
    covariance = np.linalg.inv(weighted_design.T @ design + np.diag(_PRIOR_STDDEVS**-2))
    cross_information = window_masks @ weighted_design
    variance = window_masks @ weight - (
        (cross_information @ covariance) * cross_information
    ).sum(axis=1)
    return np.abs(window_masks @ (weight * residual)) / np.sqrt(np.maximum(variance, 1))

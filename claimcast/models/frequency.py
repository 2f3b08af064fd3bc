"""Claim frequency models: a time trend, and relativities by state and product."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    exp,
    lit,
    log,
    regr_intercept,
    regr_slope,
)

from claimcast.functions.months import month_start, months_apart
from claimcast.operators.runs import scenario_grid
from claimcast.sources.schemas import RUN_KEY

# Relative and absolute (claim count) convergence tolerances. A marginal total may meet either one.
_MARGIN_SHARE, _MARGIN_CLAIMS = 0.0005, 0.005


def frequency_trend_forecast(
    frequency: DataFrame, start_date: date, months_ahead: int = 12
) -> DataFrame:
    """Extrapolate each run's least-squares exponential trend in claim frequency per policy."""
    month_offset = months_apart("fc_month", "report_month")
    log_frequency = log("reported_freq_pif")
    trends = (
        frequency.where(
            (col("report_month") >= start_date) & (col("reported_freq_pif") > 0)
        )
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("months_used"),
            regr_intercept(log_frequency, month_offset).alias("intercept"),
            regr_slope(log_frequency, month_offset).alias("slope"),
        )
        .where(col("months_used") >= 2)
    )
    return scenario_grid(trends, ahead=range(months_ahead)).select(
        *RUN_KEY,
        add_months(month_start("fc_month"), "ahead").alias("report_month"),
        "months_used",
        exp(12 * col("slope")).alias("annual_trend_factor"),
        exp(col("intercept") + col("slope") * col("ahead")).alias(
            "predicted_frequency"
        ),
    )


def frequency_relativities(
    markets: DataFrame, max_sweeps: int = 1_000_000
) -> DataFrame:
    """Fit state frequencies and product factors that match the claim totals by state and product.

    Applies the method of marginal totals (Bailey, 1963) to one row per state and product. Product
    factors are normalized to an exposure-weighted mean of 1 per run. The fit converges when every
    marginal total is within 0.05% or 0.005 claims of its observed value. The job fails if this
    takes more than ``max_sweeps`` iterations.
    """
    cells = markets.dropna(subset=["state", "product"]).where(
        (col("earned_exposure") > 0) & (col("reported_claims") >= 0)
    )
    cells = cells.select(
        *RUN_KEY, "state", "product", "reported_claims", "earned_exposure"
    )
    output_columns = dict.fromkeys(
        ["state_frequency", "product_factor", "fitted_claims"], lit(0.0)
    )
    return cells.groupBy(*RUN_KEY).applyInPandas(
        lambda pdf: _fit_marginal_totals(pdf, max_sweeps),
        cells.withColumns(output_columns).schema,
    )


def _fit_marginal_totals(cells: pd.DataFrame, max_sweeps: int) -> pd.DataFrame:
    state_ids, product_ids = (
        cells[name].factorize()[0] for name in ("state", "product")
    )
    claims, exposure = cells[["reported_claims", "earned_exposure"]].to_numpy(float).T

    def compute_multipliers(group_ids: np.ndarray, base: np.ndarray) -> np.ndarray:
        """Return per-cell multipliers that scale ``base`` to each group's observed claim total."""
        observed_totals = np.bincount(group_ids, claims)
        base_totals = np.bincount(group_ids, base)
        return (observed_totals / np.where(base_totals > 0, base_totals, 1))[group_ids]

    factor = np.ones(len(cells))
    state_totals = np.bincount(state_ids, claims)
    for _ in range(max_sweeps):
        frequency = compute_multipliers(state_ids, exposure * factor)
        factor = compute_multipliers(product_ids, exposure * frequency)
        # Product totals match exactly after the last update, so only check the state totals.
        abs_errors = np.abs(
            np.bincount(state_ids, exposure * frequency * factor) - state_totals
        )
        if (
            abs_errors <= np.maximum(_MARGIN_SHARE * state_totals, _MARGIN_CLAIMS)
        ).all():
            break
    else:
        raise ArithmeticError(f"the margins were not met in {max_sweeps} sweeps")
    scale = np.average(factor, weights=exposure) or 1.0
    return cells.assign(
        state_frequency=frequency * scale,
        product_factor=factor / scale,
        fitted_claims=exposure * frequency * factor,
    )

"""Synthetic insurance portfolio with a long snapshot history, sampled from known distributions."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from claimcast import Warehouse
from tests.builders import make_claim, month, movement, make_premium, make_warehouse

# Per segment: (monthly claims per policy, relative monthly noise on top of Poisson variation).
_SEGMENTS = {"Steady": (0.02, 0.03), "Stormy": (0.01, 0.35), "Thin": (0.0006, 0.0)}
_LAG_SHARES = np.array([0.7, 0.2, 0.1])
_MONTHS = range(-24, 84)
_MONTHS_PLANNED = 3


def simulate_portfolio(spark: SparkSession) -> tuple[Warehouse, pd.DataFrame]:
    """Return a warehouse with 84 monthly runs, and actual claims by segment and report month."""
    rng = np.random.default_rng(0)
    pif = {n: 20_000 + 100 * n for n in _MONTHS}
    triangle_cells = []
    for segment, (rate, noise) in _SEGMENTS.items():
        for n in _MONTHS:
            counts = rng.poisson(pif[n] * rate * rng.lognormal(0, noise) * _LAG_SHARES)
            triangle_cells += [
                (segment, n, lag, float(count)) for lag, count in enumerate(counts)
            ]
    run_months = range(_MONTHS.stop)
    snapshot_fields = {
        run_month: {"date_knowledge": month(run_month) - timedelta(days=1)}
        for run_month in run_months
    }
    warehouse = make_warehouse(
        spark,
        claims=[
            make_claim(
                -1 - n,
                lag,
                peril=name,
                peril_group=name,
                claim_count=count,
                **snapshot_fields[run_month],
            )
            for run_month in run_months
            for name, n, lag, count in triangle_cells
            if n + lag < run_month
        ],
        premiums=[
            make_premium(-1 - n, **snapshot_fields[run_month])
            for run_month in run_months
            for n in pif
            if n < run_month
        ],
        policy_movements=[movement(-1 - n, pif[n] - pif.get(n - 1, 0)) for n in pif],
        finance_plan=[
            {
                "plan_month": month(run_month),
                "report_month": str(month(n)),
                "pif": str(round(pif[n] * rng.normal(1, 0.02))),
            }
            for run_month in run_months
            for n in pif
            if 0 <= n - run_month < _MONTHS_PLANNED
        ],
        peril_map=[{"raw_peril": name, "mapped_peril": name} for name in _SEGMENTS],
        forecast_runs=[
            {"fc_month": month(run_month), "segment": name}
            for run_month in run_months
            for name in _SEGMENTS
        ],
    )
    reported_claims = pd.DataFrame(
        [(segment, month(n + lag), count) for segment, n, lag, count in triangle_cells],
        columns=["segment", "report_month", "actual_claims"],
    )
    return (
        warehouse,
        reported_claims.groupby(["segment", "report_month"], as_index=False).sum(),
    )

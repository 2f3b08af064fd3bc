"""Tests for analyses that cannot be compared directly with a reference SQL query."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from claimcast.analysis import queries
from claimcast.analysis.attribution import attribute_forecast_changes
from claimcast.crosscheck import load_sql_statements
from tests.builders import (
    make_claim,
    month,
    movement,
    make_plan_line,
    make_premium,
    make_forecast,
)
from tests.compare import run_sql

EFFECTS = ["new_claims", "recoding", "pattern", "frequency", "plan"]


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_policy_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = run_sql(
        load_sql_statements()["exact_exposed_policies"], data_dir
    ).to_pylist()
    estimates = {
        row[:3]: row
        for row in queries.approx_exposed_policies(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for exact in exact_rows:
        estimate = estimates[
            exact["date_knowledge"], exact["level"], exact["period_start"]
        ]
        assert estimate.row_count == exact["row_count"]
        assert estimate.policy_count == pytest.approx(
            exact["policy_count"], rel=0.05, abs=2
        )


def test_attribution_effects_reconcile_consecutive_forecasts(spark, sample_dir):
    attribution = queries.forecast_change_attribution(spark, sample_dir).toPandas()
    effects = attribution[[f"{name}_effect" for name in EFFECTS]]
    np.testing.assert_allclose(
        effects.sum(axis=1), attribution["total_change"], atol=1e-9
    )
    assert not effects[attribution["fc_month"] == date(2021, 4, 21)].to_numpy().any()

    published = run_sql(
        load_sql_statements()["forecast_with_future_lags"], sample_dir
    ).to_pandas()
    expected = published.set_index(["fc_month", "segment", "report_month"]).eval(
        "nonlagged_claims + runoff_claims"
    )
    for date_col, claims_col in (
        ("previous_fc_month", "previous_claims"),
        ("fc_month", "current_claims"),
    ):
        actual = attribution.set_index([date_col, "segment", "report_month"])[
            claims_col
        ]
        np.testing.assert_allclose(actual, expected[actual.index])


def test_each_input_change_is_attributed_to_matching_effect(spark):
    february = date(2021, 2, 28)
    # Half of all claims are reported at lag 0 and half at lag 2.
    history = [
        make_claim(20, 2, claim_number="1", claim_count=100.0),
        make_claim(20, 1, claim_count=0.0),
    ]
    recent = make_claim(1, claim_number="2", claim_count=100.0)
    unreported_fields = {"date_first_notice_of_loss": None, "claim_count": 10.0}
    unreported = make_claim(1, claim_number="3", **unreported_fields)
    later_claims = {
        "new_claims": [
            unreported,
            make_claim(1, claim_number="4", **unreported_fields),
        ],
        "recoding": [{**unreported, "cat_code": "K1"}],
        "pattern": [unreported, make_claim(20, 2, claim_number="5", claim_count=200.0)],
        "frequency": [
            unreported,
            make_claim(24, claim_number="6", peril_group=None, claim_count=300.0),
        ],
    }
    rows = []
    for segment, changes in later_claims.items():
        prior_rows = [
            {**row, "date_knowledge": february}
            for row in (*history, recent, unreported)
        ]
        for row in (*prior_rows, *history, recent, *changes):
            group = row["peril_group"] and segment
            rows.append(
                {**row, "tbl_source": segment, "peril": segment, "peril_group": group}
            )

    forecast = make_forecast(
        spark,
        claims=rows,
        peril_map=[{"raw_peril": name, "mapped_peril": name} for name in later_claims],
        forecast_runs=[
            {"fc_month": month(n), "segment": s} for n in (-1, 0) for s in later_claims
        ],
        premiums=[
            make_premium(1),
            make_premium(24),
            make_premium(1, date_knowledge=february),
        ],
        policy_movements=[movement(24, 1000), movement(1, 0)],
        finance_plan=[
            {**make_plan_line(0, 1000), "plan_month": month(-1)},
            make_plan_line(0, 1500),
        ],
    )
    effects_by_segment = {
        row.segment: [round(row[f"{name}_effect"], 6) for name in EFFECTS]
        for row in attribute_forecast_changes(forecast).collect()
    }
    assert effects_by_segment == {
        "new_claims": [10, 0, 0, 0, 50],
        "recoding": [0, -10, 0, 0, 50],
        "pattern": [0, 0, 220, 0, 50],
        "frequency": [0, 0, 0, 100, 100],
    }

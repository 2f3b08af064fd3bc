"""Tests for analyses and data quality checks using small, hand-calculated examples."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from claimcast.analysis import (
    backtests,
    experience,
    horizons,
    outlook,
    portfolio,
    profitability,
    reserving,
)
from claimcast.operators.claims import code_claims
from claimcast.operators.development import SHARE
from claimcast.operators.exposure import premium_exposure_rollup
from claimcast.quality import restatements, suspects
from tests.builders import (
    SNAPSHOT,
    make_claim,
    month,
    make_premium,
    make_run_df,
    make_forecast,
    table,
    values,
)

FEBRUARY = date(2021, 2, 28)


@pytest.fixture(scope="module")
def two_month_horizon(spark):
    return make_run_df(spark, "horizon int", [(2,)])


@pytest.fixture(scope="module")
def triangle(spark, two_month_horizon):
    """Build the cumulative triangle 100 150 180 / 100 250 260 / 200 400 / 50 (factors 2, 1.1)."""
    increments = {3: [100, 50, 30, 999], 2: [100, 150, 10], 1: [200, 200], 0: [50]}
    claims = make_run_df(
        spark,
        "date_knowledge date, accident_month date, lag_month int, claim_count double",
        [
            (SNAPSHOT, month(-1 - age), lag, count)
            for age, row in increments.items()
            for lag, count in enumerate(row)
        ],
    )
    return reserving.claim_count_triangle(claims, two_month_horizon)


def test_chain_ladder_ultimates(triangle, two_month_horizon):
    result = reserving.chain_ladder_ultimates(triangle, two_month_horizon)
    ultimates = [
        claims for _, claims in values(result, "accident_month", "ultimate_claims")
    ]
    assert ultimates == pytest.approx([180, 260, 440, 110])


def test_chain_ladder_standard_error(triangle, two_month_horizon):
    first_variance = (100 * 0.5**2 + 100 * 0.5**2 + 0) / 2
    second_variance = 150 * 0.1**2 + 250 * 0.06**2
    one_step_rel_mse = second_variance / 1.1**2 * (1 / 400 + 1 / 400)
    two_step_rel_mse = first_variance / 2**2 * (1 / 50 + 1 / 400)
    two_step_rel_mse += second_variance / 1.1**2 * (1 / 100 + 1 / 400)
    result = reserving.chain_ladder_standard_error(triangle, two_month_horizon)
    errors = [error for _, error in values(result, "accident_month", "standard_error")]
    assert errors == pytest.approx(
        [0, 0, 440 * one_step_rel_mse**0.5, 110 * two_step_rel_mse**0.5]
    )


def test_lag_percentile_threshold_is_inclusive(spark, two_month_horizon):
    lags = make_run_df(
        spark, "lag_month int, claim_count double", [(0, 57), (7, 3), (None, 40)]
    )
    review = horizons.emergence_horizon_review(lags, two_month_horizon)
    assert values(review, "claim_count", "tail_share", "lag_95", "lag_99") == [
        (60, 0.05, 0, 7)
    ]


def test_outlook_includes_late_reports_of_future_losses(spark):
    planned = [(month(0), 100), (month(1), 200), (month(3), 100)]
    nonlagged = make_run_df(
        spark, "report_month date, nonlagged_claims double", planned
    )
    pattern = make_run_df(
        spark, f"lag_month int, {SHARE} double", [(0, 0.5), (1, 0.375), (2, 0.125)]
    )
    runoff = make_run_df(
        spark, "report_month date, claim_count_projection double", [(month(0), 7)]
    )
    result = outlook.with_late_reports(nonlagged, pattern, runoff)
    assert values(result, "report_month", "future_lag_claims", "total_claims") == [
        (month(0), 0, 107),
        (month(1), 75, 275),
        (month(3), 50, 150),
    ]


def test_retention_counts_overlapping_terms_once_and_excludes_lapses(spark):
    terms = [
        (date(2020, 11, 15), date(2021, 1, 31)),
        (date(2020, 12, 1), date(2021, 1, 1)),
        (date(2021, 3, 31), None),
        (None, None),
    ]
    policies = [
        {
            "policy_id": policy_id,
            "policy_group_id": 1,
            "date_effective": start,
            "date_end": end,
        }
        for policy_id, (start, end) in enumerate(terms)
    ]
    groups = [
        {"policy_group_id": n, "date_first_effective": date(2020, 11, 15)}
        for n in (1, 2)
    ]
    cohorts = portfolio.policy_retention_cohorts(
        table(spark, "policies", policies),
        table(spark, "policy_groups", groups),
        SNAPSHOT,
    )
    assert values(cohorts, "months_since", "retention") == list(
        enumerate([0.5, 0.5, 0, 0, 0.5])
    )


def test_duplicate_groups_are_transitive_and_require_two_distinct_claims(spark):
    losses = [(1, "a"), (4, "a"), (7, "b"), (11, "c"), (11, "c"), (12, "c")]
    location = {"policy_id": 1, "grid_x": 0, "grid_y": 0}
    rows = [
        make_claim(claim_number=number, date_of_loss=month(-1, day), **location)
        for day, number in losses
    ]
    groups = suspects.duplicate_claim_groups(table(spark, "claims", rows))
    assert values(
        groups, "first_loss_date", "last_loss_date", "claim_total", "source_total"
    ) == [(month(-1, 1), month(-1, 7), 2, 1)]


def test_claims_without_exposure_are_classified_by_reason(spark):
    claims = table(
        spark,
        "claims",
        [make_claim(policy_id=policy_id) for policy_id in (None, 1, 2, 3, 4)],
    )
    ledger = [
        make_premium(2, policy_id=1),
        make_premium(policy_id=2, carrier="out"),
        make_premium(policy_id=3),
        make_premium(policy_id=3, earned_exposure=Decimal(-1)),
        make_premium(policy_id=4, earned_exposure=Decimal("0.000000001")),
    ]
    result = suspects.claims_without_exposure(
        code_claims(claims, table(spark, "cat_coding", [])),
        table(spark, "premiums", ledger),
        ["out"],
    )
    reasons = [reason for _, reason in values(result, "policy_id", "reason")]
    assert reasons == ["no_policy", "no_premium_row", "excluded_carrier", "no_exposure"]


def test_restatements_only_include_closed_months_with_changed_totals(spark):
    half_amounts = {"earned_base": Decimal("0.5"), "earned_exposure": Decimal("0.5")}
    ledger = [
        make_premium(policy_id=1, date_knowledge=FEBRUARY),
        make_premium(policy_id=1, **half_amounts),
        make_premium(policy_id=1, **half_amounts),
        make_premium(0, policy_id=1),
        make_premium(policy_id=2, date_knowledge=FEBRUARY, earned_base=None),
    ]
    changes = restatements.premium_restatements(table(spark, "premiums", ledger))
    assert [tuple(row) for row in changes.collect()] == [
        (SNAPSHOT, 2, month(-2), FEBRUARY, 0, -1)
    ]


def test_restatements_are_detected_across_years_of_snapshots(spark):
    ledger = [
        make_premium(40, date_knowledge=month(-n), earned_base=Decimal(n * n))
        for n in range(30)
    ]
    changes = restatements.premium_restatements(table(spark, "premiums", ledger))
    assert values(
        changes, "date_knowledge", "previous_knowledge", "earned_base_change"
    ) == [(month(-n), month(-n - 1), -2 * n - 1) for n in reversed(range(29))]


def test_severity_is_derived_from_loss_ratio_picks(spark):
    # 16 of 20 claims have lag 0, so March's 8 develop to 10. Each row earns base + 1 - 1 - 1.
    picks = [
        (-1, "Water", 0.4),
        (-1, "Water", 0.4),
        (-1, "Water", 0.7),
        (-1, "Water", None),
    ]
    forecast = make_forecast(
        spark,
        claims=[
            make_claim(0, claim_count=8.0),
            make_claim(1, claim_count=8.0),
            make_claim(1, 1, claim_count=4.0),
        ],
        premiums=[make_premium(0, earned_base=Decimal(1001))] * 2 + [make_premium(1)],
        loss_ratio_picks=[
            {"accident_month": month(offset), "segment": segment, "loss_ratio": pick}
            for offset, segment, pick in [*picks, (-2, "water", 0.9)]
        ],
    )
    result = profitability.severity_from_loss_ratio(
        forecast.ultimates,
        forecast.monthly_premiums,
        forecast.warehouse["loss_ratio_picks"],
    )
    february, march = values(result, "earned_premium", "ultimate_loss", "severity")
    assert february == (0, None, None)
    assert march[0] == 2000 and march[1:] == pytest.approx((1000, 100))


def test_reserve_is_zero_for_future_dated_losses(spark):
    # Of 100 claims, 1 has lag -1 and 79 have lag 0, so March's 40 develop to 50 (10 unreported).
    closed_fields = {"claim_status": "closed", "total_incurred": Decimal(6000)}
    claims = [
        make_claim(-1, -1),
        make_claim(0, claim_count=40.0),
        make_claim(1, claim_count=39.0),
    ]
    forecast = make_forecast(
        spark, claims=[*claims, make_claim(1, 1, claim_count=20.0, **closed_fields)]
    )
    costs = forecast.claims_for_runs(
        profitability.aggregate_closed_claim_costs(forecast.coded_claims)
    )
    result = profitability.unreported_loss_reserve(forecast.ultimates, costs)
    assert values(result, "accident_month", "future_dated", "reserve") == [
        (month(-2), False, 0),
        (month(-1), False, pytest.approx(10 * 300)),
        (month(0), True, 0),
    ]


def test_missing_share_is_null_for_latest_snapshot(spark):
    previous = [
        make_claim(claim_number=number, date_knowledge=FEBRUARY) for number in "abc"
    ]
    latest = [make_claim(claim_number=number) for number in "abcd"] + [
        make_claim(0, claim_number="e")
    ]
    result = restatements.snapshot_completeness(
        table(spark, "claims", previous + latest)
    )
    actual = values(
        result, "date_knowledge", "follow_up_days", "notified_claims", "missing_share"
    )
    assert actual == [(FEBRUARY, 31, 4, 0.25), (SNAPSHOT, 0, 1, None)]


def test_unreported_claims_are_estimated_from_exposure(spark):
    # Expected frequency is 20 / (60 + 0.8 * 50) = 0.2. March (exposure 50) is 20% unreported.
    forecast = make_forecast(
        spark,
        claims=[make_claim(0)] * 4 + [make_claim(1)] * 12 + [make_claim(1, lag=1)] * 4,
        premiums=[
            make_premium(0, earned_exposure=Decimal(50)),
            make_premium(1, earned_exposure=Decimal(60)),
        ],
    )
    result = reserving.exposure_based_ultimates(
        forecast.ultimates, forecast.monthly_exposure
    )
    assert values(result, "expected_frequency") == pytest.approx([0.2, 0.2])
    assert values(result, "ultimate_claims") == pytest.approx([4 + 0.2 * 10, 16])


def test_rolling_frequency_uses_fewer_months_when_window_has_gaps(spark):
    rows = [
        (month(-13), 1, 10),
        (month(-12), 3, 10),
        (month(-2), 2, None),
        (month(-1), 7, 30),
    ]
    schema = "accounting_month date, reported_claims double, earned_exposure double"
    result = experience.rolling_frequency(make_run_df(spark, schema, rows))
    assert values(
        result, "accounting_month", "months_used", "frequency", "year_on_year"
    ) == [
        (month(-13), 1, 1 / 10, None),
        (month(-12), 2, 4 / 20, None),
        (month(-2), 3, 6 / 20, None),
        (month(-1), 3, 12 / 40, pytest.approx(3)),
    ]


def test_tenure_increments_at_twelfth_month_boundary(spark):
    forecast = make_forecast(
        spark,
        policies=[{"policy_id": 1, "policy_group_id": 9}],
        policy_groups=[
            {"policy_group_id": 9, "date_first_effective": date(2020, 3, 31)}
        ],
        claims=[
            make_claim(0, policy_id=1),
            make_claim(1, 1, policy_id=1),
            make_claim(13, policy_id=1),
            make_claim(),
        ],
        premiums=[
            make_premium(age, earned_exposure=Decimal(2)) for age in (-1, 0, 1, 12)
        ],
    )
    assert values(
        experience.frequency_by_tenure(forecast), "tenure_years", "frequency"
    ) == [
        (None, None),
        (-1, None),
        (0, 1 / 4),
        (1, 1 / 2),
    ]


def test_loss_and_expense_ratios_use_premium_of_elapsed_months(spark):
    forecast = make_forecast(
        spark,
        claims=[
            make_claim(claim_count=0.5, total_incurred=Decimal(50)),
            make_claim(peril="hail", total_incurred=Decimal(100)),
        ],
        premiums=[
            make_premium(earned_base=Decimal(201), earned_exposure=Decimal(2)),
            make_premium(-1),
        ],
        expense_loads=[{**make_premium(), "expense_load_digital": Decimal(10)}],
    )
    rollup = premium_exposure_rollup(
        forecast.ledger, forecast.warehouse["expense_loads"]
    )
    result = profitability.accident_month_loss_ratio(forecast.coded_claims, rollup)
    ratios = values(result, "noncat_loss_ratio", "total_loss_ratio", "expense_ratio")
    assert ratios == [(50 / 200, 150 / 200, 20 / 200)]


def test_rollforward_assigns_first_matching_movement_type(spark):
    before = [("gone", 1, 10), ("split", 1, 10), ("dearer", 1, 10), ("same", 1, 10)]
    after = [
        ("new", 1, 5),
        ("split", 0.5, 30),
        ("dearer", 1, 20),
        *[("same", 0.5, 5)] * 2,
    ]
    rows = [
        make_claim(
            claim_number=number,
            date_knowledge=snapshot,
            claim_count=count,
            total_incurred=Decimal(cost),
        )
        for snapshot, claims in ((FEBRUARY, before), (SNAPSHOT, after))
        for number, count, cost in claims
    ]
    result = restatements.claims_snapshot_rollforward(table(spark, "claims", rows))
    assert values(result, "movement", *result.columns[3:]) == [
        ("added", 1, 0, 1, 0, 5),
        ("removed", 1, 1, 0, 10, 0),
        ("revalued", 1, 1, 1, 10, 20),
        ("reweighted", 1, 1, 0.5, 10, 30),
        ("unchanged", 1, 1, 1, 10, 10),
    ]


def test_method_accuracy_uses_complete_months_common_to_all_methods(spark):
    schema = "report_month date, nonlagged_claims double, runoff_claims double, total_claims double"
    common_rows = [(month(0), 80, 10, 90), (month(1), 70, 10, 130), (month(3), 1, 1, 2)]
    outlooks = {
        "long": make_run_df(spark, schema, [*common_rows, (month(2), 1, 1, 2)]),
        "short": make_run_df(spark, schema, common_rows),
    }
    actual_rows = [(month(n), 100) for n in range(4)]
    actual = make_run_df(spark, "report_month date, claim_count double", actual_rows)
    result = backtests.compute_method_accuracy(outlooks, actual, until=month(3)).filter(
        "method = 'long'"
    )
    assert values(result, "future_lags", "months_tested", "bias", "absolute_error") == [
        (False, 2, -30 / 200, 30 / 200),
        (True, 2, 20 / 200, 40 / 200),
    ]

"""Tests for the forecast's business rules, each using a minimal dataset."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from claimcast import Forecast, ForecastConfig, Warehouse, request_runs
from claimcast.operators import claims, development, exposure
from claimcast.operators.development import CUMULATIVE_SHARE, SHARE
from claimcast.operators.runs import resolve_runs
from tests.builders import (
    RUN,
    SNAPSHOT,
    make_claim,
    month,
    movement,
    make_plan_line,
    make_premium,
    make_run_df,
    make_forecast,
    table,
    values,
)
from tests.compare import assert_same_rows


def coded(spark, claim_rows, reviews=()):
    coding = table(spark, "cat_coding", reviews)
    return claims.code_claims(table(spark, "claims", claim_rows), coding)


def test_horizon_lookup_by_segment_is_case_sensitive(spark):
    runs = resolve_runs(
        request_runs(spark, ["2020-03-31"], ["Water", "water", "Water"])
    )
    assert values(runs, "segment", "horizon", "valuation_date") == [
        ("Water", 12, date(2020, 2, 29)),
        ("water", 18, date(2020, 2, 29)),
    ]


@pytest.mark.parametrize(
    "text", ["2021-4-7", "20210407", "2021-02-30", "07/04/2021", ""]
)
def test_malformed_forecast_date_is_rejected(spark, text):
    with pytest.raises(ValueError):
        request_runs(spark, [text], ["Water"])


def test_lag_counts_month_boundaries_not_days(spark):
    rows = [
        make_claim(
            date_of_loss=date(2021, 1, 1), date_first_notice_of_loss=date(2021, 1, 31)
        ),
        make_claim(
            date_of_loss=date(2021, 1, 31), date_first_notice_of_loss=date(2021, 2, 1)
        ),
    ]
    assert [
        lag for _, lag in values(coded(spark, rows), "date_of_loss", "lag_month")
    ] == [0, 1]


@pytest.mark.parametrize(("zero_trim", "key"), [("leading", "1200"), ("both", "12")])
def test_claim_key_trims_zeros_only_for_padded_sources(spark, zero_trim, key):
    rows = [
        make_claim(claim_number="001200", tbl_source=source)
        for source in ("padded", "other", None)
    ]
    normalized = claims.normalize_claim_key(
        table(spark, "claims", rows), ["padded"], zero_trim
    )
    assert values(normalized, "claim_key") == ["001200", "001200", key]


def test_catastrophe_rules_apply_in_order(spark):
    rows = [
        make_claim(claim_number="1", peril="wind", cat_code="K1"),
        make_claim(claim_number="2"),
        make_claim(claim_number="3", peril="hail"),
        make_claim(claim_number="4", peril="Wind"),
        make_claim(claim_number="5", cat_code=""),
        make_claim(claim_number="A-6", peril=None),
    ]
    decisions = {1: False, 2: True, 3: None}
    reviews = [
        {"claim_number": number, "cat_ind": flag} for number, flag in decisions.items()
    ]
    flags = values(coded(spark, rows, reviews), "claim_number", "cat")
    assert "".join(flag for _, flag in flags) == "NYYNYN"


def test_duplicate_reviews_and_mappings_fan_out_claims(spark):
    forecast = make_forecast(
        spark,
        claims=[make_claim(claim_count=0.5)],
        cat_coding=[{"claim_number": 1}] * 3,
        peril_map=[{"raw_peril": "water", "mapped_peril": "Water"}] * 2,
    )
    assert values(forecast.reported, "claim_count") == [3]
    assert values(forecast.lag_distribution, "claim_count") == [1.5]


@pytest.mark.parametrize(
    ("config", "lags"),
    [
        (ForecastConfig(), [2]),
        (ForecastConfig(pattern_zero_trim="leading"), [1, 2]),
        (ForecastConfig().aligned(), [1]),
    ],
)
def test_pattern_uses_separate_claim_selection_unless_aligned(spark, config, lags):
    forecast = make_forecast(
        spark,
        config,
        claims=[
            make_claim(3, lag=1, claim_number="001200", tbl_source="tpa_padded"),
            make_claim(4, lag=2, peril="unmapped"),
        ],
        cat_coding=[{"claim_number": 12, "cat_ind": True}],
    )
    assert values(forecast.lag_distribution, "lag_month") == lags
    assert values(forecast.reported, "accident_month_age") == [3]


def test_pattern_keeps_negative_lags_and_drops_null_and_beyond_horizon_lags(spark):
    rows = [
        make_claim(lag=-1),
        make_claim(lag=0),
        make_claim(20, lag=13),
        make_claim(date_first_notice_of_loss=None),
    ]
    forecast = make_forecast(spark, claims=rows)
    assert (
        values(forecast.lag_distribution, "percent_reported_by_lag_month") == [0.25] * 4
    )
    shares = values(forecast.pattern, "lag_month", SHARE, CUMULATIVE_SHARE)
    assert shares == [(-1, 0.5, 0.5), (0, 0.5, 1)]


def test_age_missing_from_pattern_has_null_ultimate_and_zero_runoff(spark):
    forecast = make_forecast(
        spark, claims=[make_claim(1, lag=0), make_claim(20, lag=2)]
    )
    assert values(forecast.ultimates, "accident_month_age", "ultimate_claim_count") == [
        (1, None)
    ]
    assert values(forecast.runoff, "report_month", "claim_count_projection") == [
        (month(0), 0)
    ]


def test_ultimates_round_half_to_even(spark):
    rows = [
        make_claim(0, claim_count=2.5),
        make_claim(1, claim_count=3.5),
        make_claim(20, 1, claim_count=0),
    ]
    forecast = make_forecast(spark, claims=rows)
    assert values(forecast.ultimates, "ultimate_claim_count") == [2, 4]


def test_runoff_cells_round_up_from_four_tenths(spark):
    ultimates = make_run_df(
        spark, "accident_month date, ultimate_claim_count double", [(month(-1), 1.0)]
    )
    pattern = make_run_df(
        spark, f"lag_month int, {SHARE} double", [(0, 0.21), (1, 0.39), (2, 0.4)]
    )
    cells = development.runoff_cells(ultimates, pattern, 0.6)
    assert values(cells, "lag_month", "claim_count_projection") == [(1, 0), (2, 1)]


def test_null_component_excludes_ledger_row_from_affected_measure_only(spark):
    rows = [
        make_premium(),
        make_premium(written_base=None),
        make_premium(carrier=None),
        make_premium(carrier="out"),
    ]
    eligible = exposure.filter_eligible_premiums(
        table(spark, "premiums", rows), ["out"]
    )
    totals = exposure.premium_exposure_rollup(
        eligible, table(spark, "expense_loads", [])
    ).first()
    assert totals.written_prem_inc_ebsl_inc_pol_fees == 3
    assert totals.earned_prem_inc_ebsl_inc_pol_fees == 6
    assert (totals.earned_exposure, totals.earned_expense_load) == (2, None)


def test_config_supports_empty_collections(spark):
    config = ForecastConfig(
        horizons={}, padded_sources=(), cat_perils=(), excluded_carriers=()
    )
    forecast = make_forecast(
        spark,
        config,
        claims=[make_claim(peril="wind")],
        premiums=[make_premium(carrier="ostrevane"), make_premium(carrier=None)],
    )
    assert values(forecast.lag_distribution, "claim_count") == [1]
    assert values(forecast.monthly_exposure, "earned_exposure") == [1]


@pytest.mark.parametrize(("pinned", "exposures"), [(None, [2, 1]), (SNAPSHOT, [1, 1])])
def test_premium_snapshot_follows_forecast_date_unless_pinned(spark, pinned, exposures):
    forecast = make_forecast(
        spark,
        ForecastConfig(premium_snapshot=pinned),
        forecast_runs=[RUN, {**RUN, "fc_month": date(2021, 3, 7)}],
        premiums=[
            make_premium(),
            make_premium(date_knowledge=date(2021, 2, 28), earned_exposure=Decimal(2)),
        ],
    )
    exposure_by_date = values(forecast.experience, "fc_month", "earned_exposure")
    assert [earned for _, earned in exposure_by_date] == exposures


HISTORY = {
    "claims": [make_claim(2), make_claim(1, claim_count=9.0)],
    "premiums": [make_premium(2), make_premium(1), make_premium(0)],
    "policy_movements": [movement(2, 100), movement(1, 200), movement(0, 0)],
    "finance_plan": [make_plan_line(0, 1000)],
}


@pytest.mark.parametrize(
    ("keep", "months", "mean"), [(False, 2, 0.02), (True, 3, 0.04 / 3)]
)
def test_frequency_averages_monthly_ratios_and_respects_keep_zero_months(
    spark, keep, months, mean
):
    forecast = make_forecast(spark, ForecastConfig(keep_zero_months=keep), **HISTORY)
    stats = forecast.frequency_stats.first()
    assert (stats.months_used, stats.avg_reported_freq_pif) == pytest.approx(
        (months, mean)
    )


@pytest.mark.parametrize(("fill", "total"), [(False, None), (True, 20)])
def test_total_is_null_after_runoff_ends_unless_filled(spark, fill, total):
    row = make_forecast(
        spark, ForecastConfig(fill_runoff=fill), **HISTORY
    ).projection.first()
    assert row.claim_count_projection_nonlagged_mid == 20
    assert row.claim_count_projection_mid == total


def test_single_month_gives_mid_estimate_with_null_bounds(spark):
    row = make_forecast(
        spark, **{**HISTORY, "claims": [make_claim(2)]}
    ).nonlagged.first()
    assert tuple(row)[-3:] == (None, 10, None)


def test_projection_is_independent_of_other_runs_and_partitioning(spark, sample_dir):
    warehouse = Warehouse(spark, sample_dir)
    batched = Forecast(warehouse).projection.filter(
        "fc_month = '2021-02-09' AND segment = 'Fire'"
    )
    repartitioned = Warehouse(
        spark, sample_dir, claims=warehouse["claims"].repartition(5)
    )
    standalone = Forecast(
        repartitioned, request_runs(spark, ["2021-02-09"], ["Fire"])
    ).projection
    assert_same_rows(standalone, batched)


def test_config_is_parsed_from_toml_and_validated():
    config = ForecastConfig.from_toml(
        'cat_perils = ["quake"]\nexperience_start = 2020-01-01\nhorizons = { Fire = 6 }'
    )
    expected = ForecastConfig(
        {"Fire": 6}, cat_perils=("quake",), experience_start=date(2020, 1, 1)
    )
    assert config == expected
    with pytest.raises(ValueError, match="pattern_zero_trim"):
        ForecastConfig.from_toml('pattern_zero_trim = "trailing"')
    for bad_toml in (
        'pattern_segment_source = "x"',
        "default_horizon = -1",
        "rounding_offset = 1",
    ):
        with pytest.raises(ValueError):
            ForecastConfig.from_toml(bad_toml)

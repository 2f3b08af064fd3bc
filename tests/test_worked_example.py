"""Check each stage of an April 2021 water claims forecast against known results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from claimcast.operators import development, frequency
from claimcast.operators.runs import resolve_runs
from tests.builders import RUN, SNAPSHOT, month, make_run_df, table, values

# Claim counts at lags of 0 to 12 months.
CLAIMS_BY_LAG = [6946 + 5 / 6, 1209, 187, 74, 45, 37.5, 19, 21, 5, 10, 1, 7, 9]
# Reported and ultimate claim counts for accident months aged 0 to 12.
REPORTED = [381, 333, 429, 404, 370, 414, 396, 446, 486, 429, 414, 367, 368]
ULTIMATES = [470, 350, 441, 411, 375, 418, 398, 448, 488, 430, 415, 367, 368]
# Expected late-reported claim counts from April 2021 to March 2022.
RUNOFF = [85, 21, 12, 9, 6, 4, 3, 1, 2, 1, 0, 1]
# Same-month claims, earned exposure and policies in force from January 2019 to March 2021.
EXPERIENCE = [
    (81, "2387.657534164", 32082),
    (108.5, "2524.043835270", 37320),
    (102.5, "3357.474751345", 45295),
    (78, "3949.640886361", 54782),
    (143, "4907.550011740", 65123),
    (159, "5572.416894536", 74548),
    (187, "6610.227180136", 84310),
    (187, "7393.881442642", 93431),
    (192, "7873.753605018", 101711),
    (190, "8878.302941835", 110864),
    (205, "9373.036283056", 119798),
    (207, "10413.823347561", 128270),
    (258, "11097.111474474", 136149),
    (266, "11007.052542212", 143894),
    (300, "12490.197177614", 152969),
    (285, "12810.878973000", 160752),
    (333, "13728.535225969", 166021),
    (349, "13780.595546179", 171511),
    (394, "14688.551068472", 176915),
    (364, "15109.419371651", 181742),
    (322, "15035.958156322", 186329),
    (341, "15907.448394001", 190731),
    (289, "15742.736348523", 194850),
    (343, "16640.254339876", 199275),
    (355, "16904.933295094", 203339),
    (280, "15651.685206710", 207646),
    (381, "17769.405444856", 214286),
]
MEAN_PER_POLICY = 0.0019234974309977444


@pytest.fixture(scope="module")
def runs(spark):
    return resolve_runs(table(spark, "forecast_runs", [RUN]))


@pytest.fixture(scope="module")
def pattern(spark, runs):
    distribution_df = make_run_df(
        spark, "lag_month int, claim_count double", enumerate(CLAIMS_BY_LAG)
    )
    return development.select_pattern(distribution_df, runs)


@pytest.fixture(scope="module")
def ultimates(spark, runs, pattern):
    claims_df = make_run_df(
        spark,
        "date_knowledge date, accident_month date, claim_count double",
        [(SNAPSHOT, month(-1 - age), count) for age, count in enumerate(REPORTED)],
    )
    reported_df = development.reported_by_accident_month(claims_df, runs)
    return development.ultimate_counts(reported_df, pattern)


@pytest.fixture(scope="module")
def stats(spark, runs):
    experience_df = make_run_df(
        spark,
        """accounting_month date, report_month date, target_month date,
        reported_claims double, earned_exposure decimal(38,9), pif bigint""",
        [
            (*[month(offset)] * 3, claims, Decimal(exposure), pif)
            for offset, (claims, exposure, pif) in enumerate(
                EXPERIENCE, -len(EXPERIENCE)
            )
        ],
    )
    frequency_df = frequency.reported_frequency(
        experience_df.drop("pif"), experience_df
    )
    return frequency.frequency_stats(frequency_df, runs, date(2019, 1, 1))


def test_development_pattern(pattern):
    rows = values(pattern, "lag_month", development.SHARE, development.CUMULATIVE_SHARE)
    assert rows[0] == pytest.approx(
        (0, 0.8104728941432683, 0.8104728941432683), abs=1e-12
    )
    assert rows[1] == pytest.approx(
        (1, 0.14105156723963602, 0.9515244613829044), abs=1e-12
    )
    assert rows[12][1] == pytest.approx(0.0010500116667962979, abs=1e-12)
    assert rows[12][2] == 1


def test_ultimate_claim_counts(ultimates):
    counts_by_age = values(ultimates, "accident_month_age", "ultimate_claim_count")
    assert counts_by_age == list(enumerate(ULTIMATES))


def test_runoff_by_report_month(ultimates, pattern):
    runoff_df = development.runoff_by_report_month(
        development.runoff_cells(ultimates, pattern, 0.6)
    )
    expected = [(month(offset), claims) for offset, claims in enumerate(RUNOFF)]
    assert values(runoff_df, "report_month", "claim_count_projection") == expected


def test_frequency_statistics(stats):
    expected = (
        27,
        0.024529828502317805,
        0.005300517039361083,
        MEAN_PER_POLICY,
        3.347917413e-4,
    )
    assert tuple(stats.first())[2:] == pytest.approx(expected, rel=1e-9)


def test_first_forecast_month(spark, stats):
    plan_rows = [(month(0), 420.4886455622916 / MEAN_PER_POLICY)]
    plan_df = make_run_df(spark, "report_month date, pif double", plan_rows).drop(
        "segment"
    )
    runoff_df = make_run_df(
        spark, "report_month date, claim_count_projection double", [(month(0), 85)]
    )
    result_df = frequency.final_projection(
        frequency.nonlagged_projection(plan_df, stats), runoff_df
    )
    expected = (
        347.300919,
        420.488646,
        493.676372,
        85,
        432.300919,
        505.488646,
        578.676372,
    )
    assert tuple(result_df.first())[3:] == pytest.approx(expected, rel=1e-5)

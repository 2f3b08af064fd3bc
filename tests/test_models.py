"""Validate fitted models against their defining equations, grid search, or holdout data."""

from __future__ import annotations

from datetime import UTC, date, datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, when

from claimcast import Forecast, Options, Warehouse, request_runs
from claimcast.crosscheck import load_sql_statements
from claimcast.models import claims, queries
from claimcast.models.descriptions import segment_suggestions
from claimcast.models.frequency import frequency_relativities
from claimcast.models.intervals import prediction_intervals
from claimcast.models.optimize import minimize
from claimcast.models.policies import experience_rating
from claimcast.models.reporting import pattern_bootstrap_error
from claimcast.models.scorecard import Scorecard, fit_scorecard
from claimcast.models.seasonality import fit_counts, seasonal_forecast
from tests.builders import (
    SNAPSHOT,
    make_claim,
    make_df,
    month,
    make_run_df,
    table,
    values,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.metrics import area_under_roc, gamma_deviance, poisson_deviance
from tests.simulated import simulate_portfolio

STATEMENTS = load_sql_statements()
RUN_KEY = ["fc_month", "segment"]


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(STATEMENTS[name], data_dir).to_pandas()


def check_scored_rows(result, name: str, data_dir: str) -> pd.DataFrame:
    """Compare all but the last column with the reference holdout set; return the training set."""
    holdout_sql = (
        f"SELECT * EXCLUDE (teaches) FROM ({STATEMENTS[name]}) WHERE NOT teaches"
    )
    assert_matches_sql(result.drop(result.columns[-1]), holdout_sql, data_dir)
    return run_reference_sql(name, data_dir).query("teaches")


@pytest.mark.parametrize(
    ("tables", "least"), [("sample_dir", 0.66), ("large_dir", 0.73)]
)
def test_late_report_model_meets_auc_threshold(spark, request, tables, least):
    data_dir = request.getfixturevalue(tables)
    result = queries.late_report_model(spark, data_dir)
    check_scored_rows(result, "late_report_cases", data_dir)
    scored = result.toPandas()
    assert area_under_roc(scored["is_late"], scored["late_probability"]) >= least


@pytest.mark.parametrize(
    ("tables", "least"), [("sample_dir", 0.6), ("large_dir", 0.77)]
)
def test_cat_coding_model_meets_auc_threshold(spark, request, tables, least):
    data_dir = request.getfixturevalue(tables)
    result = queries.cat_coding_model(spark, data_dir)
    check_scored_rows(result, "catastrophe_cases", data_dir)
    scored = result.toPandas().dropna(subset="cat_ind")
    assert area_under_roc(scored["cat_ind"], scored["cat_probability"]) >= least


@pytest.mark.parametrize(("tables", "most"), [("sample_dir", 1), ("large_dir", 0.88)])
def test_severity_model_beats_mean_baseline(spark, request, tables, most):
    data_dir = request.getfixturevalue(tables)
    result = queries.claim_severity_model(spark, data_dir)
    mean = check_scored_rows(result, "severity_cases", data_dir)[
        "actual_severity"
    ].mean()
    scored = result.toPandas().dropna(subset="actual_severity")
    actual = scored["actual_severity"]
    expected = scored["expected_severity"]
    assert gamma_deviance(actual, expected) <= most * gamma_deviance(actual, mean)


@pytest.mark.parametrize(
    ("tables", "most"), [("sample_dir", 1.01), ("large_dir", 0.98)]
)
def test_policy_frequency_model_beats_pooled_baseline(spark, request, tables, most):
    data_dir = request.getfixturevalue(tables)
    result = queries.policy_frequency_model(spark, data_dir)
    training = check_scored_rows(result, "policy_frequency_cases", data_dir)
    rate = training["claim_count"].sum() / float(training["earned_exposure"].sum())
    scored = result.toPandas()
    pooled = poisson_deviance(
        scored["claim_count"], rate * scored["earned_exposure"].astype(float)
    )
    assert (
        poisson_deviance(scored["claim_count"], scored["expected_claims"])
        <= most * pooled
    )


def test_segment_suggestions_meet_accuracy_threshold(spark, sample_dir):
    result = queries.unmapped_peril_suggestions(spark, sample_dir)
    check_scored_rows(result, "description_cases", sample_dir)
    mapped = result.toPandas().dropna(subset="mapped_segment")
    assert (mapped["suggested_segment"] == mapped["mapped_segment"]).mean() >= 0.78


def test_segment_suggestions_normalize_text_without_truncating(spark):
    # These descriptions are synthetic test data.
    train_texts = {"water": "Pipe leaked 漏水", "fire": "Stove caught flames"}
    test_texts = ["  PIPE LEAKED ", "漏水", "the " * 9000 + "flames", "?!"]
    rows = [
        make_claim(20, peril=peril, loss_description=text)
        for peril, text in train_texts.items()
    ]
    for i, text in enumerate(test_texts):
        rows.append(make_claim(claim_number=str(i), peril=None, loss_description=text))
    peril_map = [
        {"raw_peril": peril, "mapped_peril": peril.title()} for peril in train_texts
    ]
    result = segment_suggestions(
        table(spark, "claims", rows),
        table(spark, "peril_map", peril_map),
        date(2020, 10, 1),
    )
    suggested = [
        segment for _, segment in values(result, "claim_number", "suggested_segment")
    ]
    assert suggested[:3] == ["Water", "Water", "Fire"]
    assert suggested[3] in ("Water", "Fire")


def test_catastrophe_model_does_not_leak_future_coding(spark, sample_dir, tmp_path):
    warehouse = Warehouse(spark, sample_dir)
    cutoff = datetime(2020, 10, 1, tzinfo=UTC)
    snapshot = warehouse.snapshot("claims", SNAPSHOT)
    coding = warehouse["cat_coding"]
    altered_coding = coding.withColumns(
        {
            "cat_ind": col("cat_ind") != (col("coded_at") >= cutoff),
            "recoded_loss_date": lit(SNAPSHOT),
        }
    )
    original_scores, altered_scores = (
        claims.catastrophe_scores(snapshot, coding_df, cutoff, f"{tmp_path}/{n}")
        for n, coding_df in enumerate((coding, altered_coding))
    )
    assert_same_rows(original_scores.drop("cat_ind"), altered_scores.drop("cat_ind"))


@pytest.mark.parametrize("family", ["poisson", "gamma", "binomial"])
def test_scorecard_recovers_strong_effects_with_large_weights(spark, tmp_path, family):
    true_model = Scorecard(
        family, -1.0, {"kind": {"a": -6.0, "b": 1.0, "<null>": 5.0}}, {"size": 0.7}
    )
    train_df = make_df(
        spark, "kind string, size int", product(["a", "b", None], range(-3, 4))
    )
    weight = lit(1e9)
    rates = true_model.predict(train_df, "rate")
    fitted = fit_scorecard(
        rates, family, col("rate") * weight, ["kind"], ["size"], weight
    )
    fitted.save(spark, str(tmp_path))
    test_df = train_df.union(make_df(spark, "kind string, size int", [("new", 0)]))
    scored = Scorecard.load(spark, str(tmp_path)).predict(
        true_model.predict(test_df, "rate"), "fitted"
    )
    np.testing.assert_allclose(
        *np.transpose(values(scored, "rate", "fitted")), rtol=1e-3
    )


def test_scorecard_fits_high_cardinality_feature(spark):
    rate = when(col("id") % 2 == 0, 0.1).otherwise(0.9)
    weight = when(col("id") < 600, 1e7).otherwise(1000)
    train_df = spark.range(5000).withColumns({"state": col("id") % 7, "rate": rate})
    model = fit_scorecard(
        train_df, "binomial", rate * weight, ["id", "state"], [], weight, 3.0
    )
    pairs = values(model.predict(train_df, "fitted"), "rate", "fitted")
    np.testing.assert_allclose(*np.transpose(pairs), atol=1e-3)


def test_minimize_raises_on_non_convergence():
    with pytest.raises(ArithmeticError, match="did not settle"):
        minimize(lambda point: (point.sum(), np.ones(2), np.ones(2)), np.zeros(2), 1e-6)


@pytest.mark.parametrize(
    ("family", "outcome"), [("poisson", 0), ("binomial", 0), ("binomial", 1)]
)
def test_scorecard_stays_finite_for_constant_outcome(spark, family, outcome):
    df = spark.range(3)
    model = fit_scorecard(df, family, lit(outcome), ["id"], [])
    assert 0 < model.predict(df, "fitted").first().fitted < 1


def check_rating_equations(rated: pd.DataFrame) -> None:
    exposure = rated["earned_exposure"].astype(float)
    expected = rated["market_frequency"] * exposure
    factor = rated["experience_factor"]
    np.testing.assert_allclose(
        factor, (rated["claim_count"] + 3) / (expected + 3), rtol=1e-12
    )
    markets = rated.assign(fitted=expected * factor).groupby(
        ["state", "product"], dropna=False
    )
    np.testing.assert_allclose(
        markets["fitted"].sum(), markets["claim_count"].sum(), rtol=1e-9
    )
    np.testing.assert_allclose(markets["experience_factor"].mean(), 1, rtol=1e-9)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_experience_rating_solves_both_equations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rated = queries.policy_experience_rating(spark, data_dir).toPandas()
    experience = run_reference_sql("policy_experience", data_dir)
    merged = rated.merge(experience, on=["policy_id", "claim_count", "earned_exposure"])
    assert len(merged) == len(rated) == len(experience)
    check_rating_equations(merged)


def test_experience_rating_converges_with_skewed_exposure(spark):
    rows = [
        (0, None, "a", 1e7, 5e7),
        (1, None, "a", 1e-6, 2.0),
        (2, None, "a", 0.5, 0.0),
    ]
    rows += [(3, "TX", None, 1.0, 0.0), (4, "TX", None, 9.0, 0.0)]
    measures_ddl = "earned_exposure double, claim_count double"
    policies = make_df(
        spark, f"policy_id int, state string, product string, {measures_ddl}", rows
    )
    markets = policies.select("policy_id", "state", "product")
    check_rating_equations(
        experience_rating(policies).join(markets, "policy_id").toPandas()
    )


def check_margins(cells: pd.DataFrame) -> None:
    rate = cells["state_frequency"] * cells["product_factor"]
    np.testing.assert_allclose(
        cells["fitted_claims"], rate * cells["earned_exposure"].map(float)
    )
    for margin, factor in (("state", "state_frequency"), ("product", "product_factor")):
        groups = cells.groupby([*RUN_KEY, margin])
        fitted = groups["fitted_claims"].sum()
        reported = groups["reported_claims"].sum()
        assert ((fitted - reported).abs() <= np.maximum(0.001 * reported, 0.01)).all()
        assert (groups[factor].nunique() == 1).all() and (cells[factor] >= 0).all()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_relativities_match_marginal_totals(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cells = queries.frequency_relativities(spark, data_dir).toPandas()
    markets = run_reference_sql("frequency_by_market", data_dir).dropna(
        subset=["state", "product"]
    )
    assert len(cells) == len(
        markets.query("earned_exposure > 0 and reported_claims >= 0")
    )
    check_margins(cells)


def test_relativities_approximate_margins_without_finite_solution(spark):
    rows = [("TX", "a", 9, 1), ("TX", "b", 0, 1), ("CA", "b", 9, 1), ("NM", "c", 0, 1)]
    schema = (
        "state string, product string, reported_claims double, earned_exposure double"
    )
    check_margins(frequency_relativities(make_run_df(spark, schema, rows)).toPandas())
    with pytest.raises(PythonException, match="margins were not met"):
        frequency_relativities(
            make_run_df(spark, schema, rows), max_sweeps=20
        ).collect()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_reporting_curve_fit_maximizes_likelihood(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fits = {
        row[:2]: row for row in queries.reporting_curve_fit(spark, data_dir).collect()
    }
    triangle = run_reference_sql("claim_count_triangle", data_dir)
    triangle["last"] = triangle.groupby([*RUN_KEY, "accident_month"])[
        "lag_month"
    ].transform("max")

    def log_likelihood(cells, shape, scale):
        shape, scale = np.asarray(shape)[..., None], np.asarray(scale)[..., None]
        lag = cells["lag_month"].to_numpy()
        max_lag = cells["last"].to_numpy()
        start, end, cutoff = ((x / scale) ** shape for x in (lag, lag + 1, max_lag + 1))
        probability = (end - start) / (1 + start) / (1 + end) * (1 + cutoff) / cutoff
        return np.log(probability) @ cells["incremental_claims"].to_numpy()

    for run, run_cells in triangle.groupby(RUN_KEY):
        cells = run_cells.query("incremental_claims > 0")
        if (
            run_cells["incremental_claims"].min() < 0
            or cells["lag_month"].nunique() < 3
        ):
            assert run not in fits
            continue
        fit = fits.pop(run)
        assert fit.log_likelihood == pytest.approx(
            log_likelihood(cells, fit.shape, fit.scale)
        )
        perturbations = np.linspace(0.99, 1.01, 21)
        shapes = np.r_[np.geomspace(0.1, 10, 60), fit.shape * perturbations].clip(
            0.1, 10
        )
        scales = np.r_[np.geomspace(0.001, 100, 60), fit.scale * perturbations].clip(
            0.001, 100
        )
        assert (
            log_likelihood(cells, shapes[:, None], scales).max()
            <= fit.log_likelihood + 1e-7
        )
        tail_start = 13 if fit.segment == "Water" else 19
        assert fit.tail_factor == pytest.approx(
            1 + (fit.scale / tail_start) ** fit.shape
        )
    assert not fits


def test_bootstrap_matches_analytic_standard_error(spark, sample_dir):
    rows = run_reference_sql("claims_of_runs", sample_dir).query(
        "claim_count > 0 and lag_month <= horizon"
    )
    runs = dict(iter(rows.groupby(RUN_KEY)))
    result = queries.pattern_bootstrap_error(spark, sample_dir).collect()
    assert len(result) == len(rows.groupby([*RUN_KEY, "lag_month"]))
    for row in result:
        weight = runs[row[:2]]["claim_count"]
        is_reported = runs[row[:2]]["lag_month"] <= row.lag_month
        share = weight[is_reported].sum() / weight.sum()
        std_error = np.linalg.norm(weight * (is_reported - share)) / weight.sum()
        assert row.cumulative_share == pytest.approx(share)
        assert 0 <= row.share_low <= row.share_high <= 1
        if min(is_reported.sum(), (~is_reported).sum()) >= 30:
            assert row.standard_error == pytest.approx(std_error, rel=0.2)
            assert row.share_low == pytest.approx(
                share - 1.645 * std_error, abs=0.7 * std_error
            )
            assert row.share_high == pytest.approx(
                share + 1.645 * std_error, abs=0.7 * std_error
            )


def test_bootstrap_preserves_per_row_weights(spark):
    def bootstrap_first_lag(weight_groups):
        df = make_run_df(
            spark, "lag_month int, weight double, row_count long", weight_groups
        )
        runs = make_run_df(spark, "horizon int", [(12,)])
        return (
            pattern_bootstrap_error(df, runs, 4000, lots=16)
            .orderBy("lag_month")
            .first()
        )

    # In three draws, P(no lag-0 row) = 1/27 and P(one lag-0 row, with the lower weight) = 3/27.
    similar = bootstrap_first_lag([(0, 1.001, 1), (0, 1.009, 1), (1, 1.0, 1)])
    assert similar.share_low == pytest.approx(1.001 / 3.001, rel=1e-9)

    weights = np.random.default_rng(1).lognormal(size=3000)
    is_reported = np.arange(3000) < 2000
    varied = bootstrap_first_lag(
        [(int(not flag), weight, 1) for flag, weight in zip(is_reported, weights)]
    )
    std_error = (
        np.linalg.norm(weights * (is_reported - varied.cumulative_share))
        / weights.sum()
    )
    assert varied.standard_error == pytest.approx(std_error, rel=0.05)


def test_single_run_intervals_match_full_batch(spark, sample_dir):
    options = Options(runs=request_runs(spark, ["2021-04-07"], ["Water"]))
    single_run = queries.forecast_prediction_intervals(spark, sample_dir, options)
    expected = queries.forecast_prediction_intervals(spark, sample_dir).join(
        options.runs, RUN_KEY
    )
    assert_same_rows(single_run, expected)
    assert single_run.first().calibration_factor != 1


def test_interval_coverage_per_segment_on_holdout_portfolio(spark):
    warehouse, actual = simulate_portfolio(spark)
    backtest = prediction_intervals(Forecast(warehouse)).toPandas().merge(actual)
    assert backtest["segment"].nunique() == 3
    for _, months in backtest.groupby("segment"):
        assert len(months) > 200
        assert 0.70 <= months.eval("low_80 <= actual_claims <= high_80").mean() <= 0.92
        assert months.eval("low_95 <= actual_claims <= high_95").mean() >= 0.92


def test_interval_coverage_is_near_nominal_in_backtest(spark, large_dir):
    intervals = queries.forecast_prediction_intervals(spark, large_dir).toPandas()
    bounds = intervals[
        ["low_95", "low_80", "expected_claims", "high_80", "high_95"]
    ].to_numpy()
    assert (np.diff(bounds) >= 0).all() and (bounds >= 0).all()

    actual = run_reference_sql("forecast_backtest", large_dir).drop_duplicates(
        [*RUN_KEY, "report_month"]
    )
    backtest = intervals.merge(actual, on=[*RUN_KEY, "report_month"])
    assert len(backtest) > 100
    assert 0.70 <= backtest.eval("low_80 <= actual_claims <= high_80").mean() <= 0.90
    assert backtest.eval("low_95 <= actual_claims <= high_95").mean() >= 0.88
    # With 23 months per segment, a true 95% interval has a 1 in 40 chance of missing more than 3.
    missed = ~backtest.eval("low_95 <= actual_claims <= high_95")
    assert missed.groupby(backtest["segment"]).sum().max() <= 3


@pytest.mark.parametrize("rate", [0.00002, 0.002, 200.0])
def test_seasonal_fit_dispersion_converges_to_fixed_point(rate):
    rng = np.random.default_rng(1)
    pif = np.full(30, 1e4)
    for _ in range(30):
        design = np.column_stack([np.ones(30), rng.normal(size=(30, 5))])
        counts = rng.poisson(pif * rate * rng.lognormal(0, 0.5, 30)) + np.eye(30)[0]
        coefficients, dispersion = fit_counts(design, counts, pif)
        expected = pif * np.exp(design @ coefficients)
        implied_dispersion = np.median(
            (counts / expected - 1) ** 2 / 0.455 - 1 / expected
        )
        assert dispersion == pytest.approx(max(implied_dispersion, 0.02**2), rel=1e-3)


def test_seasonal_forecast_beats_mean_baseline_in_backtest(spark, large_dir):
    predicted = queries.shock_adjusted_seasonal_forecast(spark, large_dir).toPandas()
    observed = run_reference_sql("reported_frequency", large_dir)
    observed = observed[observed["fc_month"] == date(2021, 4, 7)].drop(
        columns="fc_month"
    )
    backtest = (
        predicted.drop(columns="pif")
        .merge(observed, on=["segment", "report_month"])
        .merge(run_reference_sql("frequency_stats", large_dir), on=RUN_KEY)
    )
    seasonal_deviance, baseline_deviance = (
        poisson_deviance(
            backtest["reported_claims"], backtest["pif"] * backtest[rate_col]
        )
        for rate_col in ("predicted_frequency", "avg_reported_freq_pif")
    )
    assert seasonal_deviance < 0.8 * baseline_deviance


@pytest.mark.parametrize(
    ("drop", "known"), [(0.5, []), (0.99, [(date(2020, 3, 1), date(2020, 5, 1))])]
)
def test_seasonal_forecast_excludes_shock_and_recovers_seasonality(spark, drop, known):
    def rate(offset):
        return (
            0.02
            * 1.05 ** (offset / 12)
            * np.exp(0.2 * np.cos(month(offset).month * np.pi / 6))
        )

    history = [
        (month(n), 1e6 * rate(n) * (drop if -13 <= n <= -11 else 1), 10**6)
        for n in range(-48, 0)
    ]
    frequency = make_run_df(
        spark, "accounting_month date, reported_claims double, pif long", history
    )
    plan = make_run_df(
        spark, "report_month date, pif double", [(month(n), 1.0) for n in range(12)]
    )
    result = (
        seasonal_forecast(frequency, plan, known).orderBy("report_month").toPandas()
    )
    assert set(result["shock_months"]) == {"2020-03 2020-04 2020-05"}
    np.testing.assert_allclose(
        result["predicted_claims"], list(map(rate, range(12))), rtol=0.005
    )

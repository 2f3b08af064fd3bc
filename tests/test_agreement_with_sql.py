"""Test that every query with a SQL equivalent matches its DuckDB reference statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimcast.catalog import discover_queries
from claimcast.crosscheck import load_sql_statements
from tests.compare import assert_matches_sql, assert_same_table, run_sql

QUERIES = discover_queries()
STATEMENTS = load_sql_statements()
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected tests' queries concurrently, since each one leaves most cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    tests = (test for test in request.session.items if "outcomes" in test.fixturenames)
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, fixture_name): pool.submit(
                run_query, name, request.getfixturevalue(fixture_name)
            )
            for name, fixture_name in cases
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_query_matches_sql(outcomes, request, tables, name):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(tables))
    assert_same_table(outcomes[name, tables].result(), expected)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "claim_forecast",
        "run_claims",
        "enriched_premiums",
        "frequency_by_tenure",
        "top_claiming_policy_groups",
        "claims_without_exposure",
        "duplicate_claim_groups",
    ],
)
def test_query_matches_sql_without_broadcast_joins(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), STATEMENTS[name], sample_dir)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("name", ["duplicate_claim_groups", "premium_restatements"])
def test_query_matches_sql_without_aqe_or_ansi_mode(
    spark, configure, awkward_dir, name
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.ansi.enabled", "false")
    assert_matches_sql(QUERIES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)


@pytest.mark.parametrize("name", ["runoff_projection", "stream_notice_windows"])
def test_query_matches_sql_in_another_time_zone(spark, configure, awkward_dir, name):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_matches_sql(QUERIES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_queries_without_sql_return_only_finite_values(outcomes, tables, name):
    rows = outcomes[name, tables].result().to_pylist()
    float_values = [
        value for row in rows for value in row.values() if isinstance(value, float)
    ]
    assert all(abs(value) < float("inf") for value in float_values)
    assert bool(rows) == (tables == "awkward_dir")

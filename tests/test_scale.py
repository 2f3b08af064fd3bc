"""Test the query plan properties that determine scalability on a large cluster."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, spark_partition_id

from claimcast import Forecast, Warehouse, request_runs
from claimcast.analysis.experience import frequency_by_tenure
from claimcast.catalog import discover_queries
from claimcast.operators.claims import explode_compact_rows, monthly_claims
from claimcast.operators.exposure import enrich_premiums
from claimcast.operators.joins import lookup_join, prefilter
from claimcast.operators.partitions import repartition_with_salt
from claimcast.quality.restatements import premium_restatements
from tests.builders import (
    SNAPSHOT,
    make_claim,
    month,
    make_premium,
    make_forecast,
    table,
    values,
)
from tests.compare import assert_same_rows


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def find_parquet_scans(df, table_name: str) -> list[str]:
    nodes = get_query_plan(df).split("\n\n")
    return [
        node
        for node in nodes
        if "Scan parquet" in node and f"{table_name}.parquet" in node
    ]


@pytest.mark.parametrize(
    "name",
    [
        "claim_forecast",
        "scenario_grid",
        "policies_in_force",
        "plan_vs_actual_pif",
        "horizon_sensitivity",
        "chain_ladder_standard_error",
        "policy_retention_cohorts",
        "premium_restatements",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(spark, sample_dir, name):
    plan = get_query_plan(discover_queries()[name](spark, sample_dir))
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|SinglePartition", plan
    )


def test_large_tables_are_scanned_once_with_pushdown_and_column_pruning(
    spark, sample_dir
):
    warehouse = Warehouse(spark, sample_dir)
    forecast = Forecast(
        warehouse, request_runs(spark, ["2021-04-07"], ["Water", "Fire"])
    )
    (claims_scan,) = find_parquet_scans(
        monthly_claims(forecast.snapshot_claims, warehouse["cat_coding"]), "claims"
    )
    (premiums_scan,) = find_parquet_scans(forecast.projection, "premiums")
    assert not find_parquet_scans(forecast.projection, "claims")
    assert len(find_parquet_scans(forecast.projection, "policy_movements")) == 1
    for scan in (claims_scan, premiums_scan):
        assert "EqualTo(date_knowledge,2021-03-31)" in scan
        assert not re.search("loss_description|written_|policy_id", scan)


def test_partition_pruning_skips_other_snapshots(spark, sample_dir, tmp_path):
    unpartitioned = Warehouse(spark, sample_dir)
    unpartitioned["claims"].write.partitionBy("date_knowledge").parquet(
        f"{tmp_path}/claims.parquet"
    )
    for path in tmp_path.glob("claims.parquet/date_knowledge=2021-02-28/*.parquet"):
        path.write_text("corrupted on purpose")
    partitioned = Warehouse(
        spark, str(tmp_path), cat_coding=unpartitioned["cat_coding"]
    )
    runs = request_runs(spark, ["2021-04-07"], ["Water"])
    assert_same_rows(
        Forecast(partitioned, runs).pattern, Forecast(unpartitioned, runs).pattern
    )


def test_ranking_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_query_plan(
        discover_queries()["top_claiming_policy_groups"](spark, sample_dir)
    )
    assert "row_number(), 10, Partial" in plan


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_distributes_hot_keys_across_partitions(spark, configure, how):
    configure("spark.sql.adaptive.enabled", "false")
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END")
    facts = spark.range(0, 30_000, 1, 32).withColumn("key", key)
    lookup = spark.range(20_000).select(
        (col("id") % 15_000).alias("key"), col("id").alias("n")
    )
    joined = lookup_join(facts, lookup, ["key"], how)
    assert "Broadcast" not in get_query_plan(joined)
    assert_same_rows(joined, facts.join(lookup, "key", how))
    partition_sizes = values(joined.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


@pytest.mark.usefixtures("without_broadcasts")
def test_lookup_join_bounds_partition_size_for_large_lookup(spark, configure):
    configure("spark.claimcast.taskRows", 1000)
    joined = lookup_join(
        spark.range(40_000), spark.range(40_000).withColumn("n", lit(1)), ["id"]
    )
    partition_sizes = values(
        joined.groupBy(spark_partition_id()).agg(F.sum("n").alias("held")), "held"
    )
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 1200


@pytest.mark.usefixtures("without_broadcasts")
def test_enrich_premiums_joins_without_sorting(spark):
    enriched = enrich_premiums(
        table(
            spark,
            "premiums",
            [make_premium(policy_id=key) for key in [None, 2, *[1] * 2000]],
        ),
        table(spark, "expense_loads", []),
        table(spark, "policies", [{"policy_id": 1, "policy_group_id": 5}]),
        table(
            spark,
            "policy_groups",
            [{"policy_group_id": 5, "date_first_effective": month(-9)}],
        ),
        ["out"],
    )
    assert "Sort" not in get_query_plan(enriched)
    expected = [(None, None), *[(1, month(-9))] * 2000, (2, None)]
    assert values(enriched, "policy_id", "date_first_effective") == expected


@pytest.mark.usefixtures("without_broadcasts")
def test_frequency_by_tenure_does_not_sort_on_join_keys(spark):
    forecast = make_forecast(
        spark,
        claims=[make_claim(policy_id=1)],
        cat_coding=[{"claim_number": 1, "cat_ind": False}],
        premiums=[make_premium(), make_premium()],
        policies=[{"policy_id": 1, "policy_group_id": 5}],
        policy_groups=[{"policy_group_id": 5, "date_first_effective": month(-30)}],
    )
    by_tenure = frequency_by_tenure(forecast)
    assert not re.search(r"(policy_id|claim_key)#\w+ ASC", get_query_plan(by_tenure))
    assert [(row.tenure_years, row.frequency) for row in by_tenure.collect()] == [
        (2, 0.5)
    ]


def test_join_partitions_are_capped_at_shuffle_bypass_threshold(spark, configure):
    configure("spark.sql.shuffle.partitions", 600)
    configure("spark.claimcast.broadcastRows", 1)
    forecast = make_forecast(
        spark,
        claims=[make_claim(policy_id=1)],
        premiums=[make_premium(policy_id=1), make_premium(policy_id=2)],
        policies=[{"policy_id": key, "policy_group_id": 5} for key in (1, 2)],
        policy_groups=[{"policy_group_id": 5, "date_first_effective": month(-30)}],
    )
    by_tenure = frequency_by_tenure(forecast)
    partition_counts = re.findall(
        r"hashpartitioning\(\w*policy_id#.*, (\d+)\)", get_query_plan(by_tenure)
    )
    # Above 200 partitions, Spark sorts all of a task's rows before writing its shuffle output.
    assert partition_counts == ["200"] * 4
    assert [(row.tenure_years, row.frequency) for row in by_tenure.collect()] == [
        (2, 0.5)
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_lookup_join_partition_count_scales_with_lookup_size(spark, configure):
    configure("spark.claimcast.taskRows", 100)
    joined = lookup_join(
        spark.range(10), spark.range(50_000).withColumn("n", lit(1)), ["id"]
    )
    assert (
        re.findall(r"hashpartitioning\(\w*id#.*, (\d+)\)", get_query_plan(joined))
        == ["500"] * 2
    )


def test_restatements_bound_partition_size_for_large_ledger(spark, configure):
    configure("spark.claimcast.taskRows", 100)
    ledger = [
        make_premium(9, policy_id=n, date_knowledge=month(-(n % 2)))
        for n in range(3000)
    ]
    changes = premium_restatements(table(spark, "premiums", ledger))
    pre_shuffle_plan = (
        get_query_plan(changes).split("\n\n")[0].rpartition("Exchange")[2]
    )
    assert "Aggregate" not in pre_shuffle_plan
    partition_sizes = values(changes.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 150


def test_restatements_merge_partial_sums_for_skewed_policy(spark):
    ledger = [
        make_premium(age, date_knowledge=month(-n))
        for n in (0, 1)
        for age in [8, 9] * 2000
    ]
    changes = premium_restatements(table(spark, "premiums", ledger[1:]).repartition(7))
    assert [tuple(row) for row in changes.collect()] == [
        (month(0), 1, month(-9), month(-1), -1, -1)
    ]


def test_restatements_partition_by_policy_and_salt_only(spark):
    ledger = [
        make_premium(age, date_knowledge=month(-n)) for n in (0, 1) for age in (8, 9)
    ]
    plan = get_query_plan(premium_restatements(table(spark, "premiums", ledger)))
    first_shuffle = re.search(r"hashpartitioning\(.*\)", plan)[0]
    assert re.findall(r"(\w+)#", first_shuffle) == ["policy_id", "salt"]
    assert "Broadcast" not in plan


@pytest.mark.parametrize("copies", [0, 2, 1000])
def test_restatements_skip_null_keys_and_count_duplicate_rows(spark, copies):
    ledger = [
        make_premium(9, date_knowledge=month(-1), earned_base=None),
        make_premium(9, earned_exposure=None),
        make_premium(8, earned_base=None, earned_exposure=None),
        make_premium(9, policy_id=None),
        make_premium(date_calendar_month_accounting_basis=None),
    ]
    changes = premium_restatements(table(spark, "premiums", ledger * copies))
    expected = [(SNAPSHOT, 1, month(-10), month(-1), copies, -copies)] if copies else []
    assert [tuple(row) for row in changes.collect()] == expected


def test_salting_splits_hot_key_from_single_input_partition(spark):
    facts = spark.range(0, 30_000, 1, 1).selectExpr("0 AS key", "id % 50 AS month")
    salted = repartition_with_salt(facts, ["key"], 8, split_by=["month"])
    assert max(values(salted.groupBy(spark_partition_id()).count(), "count")) < 10_000


def test_hot_key_threshold_decreases_with_more_partitions(spark):
    facts = spark.range(0, 3_000_000, 1, 4).selectExpr(
        "IF(id % 2000 = 0, 0, id) AS key"
    )
    assert "SPARK_PARTITION_ID" not in get_query_plan(
        repartition_with_salt(facts, ["key"], 8)
    )
    assert "SPARK_PARTITION_ID" in get_query_plan(
        repartition_with_salt(facts, ["key"], 10_000)
    )


def test_only_hot_keys_are_salted(spark):
    facts = spark.range(0, 30_000, 1, 32).selectExpr(
        "IF(id % 2 = 0, 0, id % 10000) AS key"
    )
    key_partitions = (
        repartition_with_salt(facts, ["key"], 8)
        .select("key", spark_partition_id())
        .distinct()
    )
    partition_counts = dict(key_partitions.groupBy("key").count().collect())
    assert (
        partition_counts.pop(0) >= 6
        and sum(n > 1 for n in partition_counts.values()) < 10
    )


@pytest.mark.parametrize(
    ("words", "most"), [(1_000_000, 1010), (100, 10_000), (-1, 100_000)]
)
def test_prefilter_has_no_false_negatives_at_any_size(spark, configure, words, most):
    configure("spark.claimcast.broadcastRows", words)
    candidate_ids = values(
        prefilter(spark.range(100_000), spark.range(1000), ["id"]), "id"
    )
    assert candidate_ids[:1000] == list(range(1000)) and len(candidate_ids) <= most


def test_explode_compact_rows_preserves_total_copies(spark):
    df = spark.range(1, 40_000, 9999).withColumn("copies", col("id"))
    assert all(
        n == total
        for n, total in explode_compact_rows(df).groupBy("id").sum("copies").collect()
    )


def test_coding_join_avoids_row_explosion_with_duplicates_on_both_sides(spark):
    def make_duplicates(table_name, row):
        copy_index = explode(sequence(lit(1), lit(100_000)))
        return (
            table(spark, table_name, [row]).withColumn("copy", copy_index).drop("copy")
        )

    totals = monthly_claims(
        make_duplicates("claims", make_claim()),
        make_duplicates("cat_coding", {"claim_number": 1}),
    )
    assert values(totals, "row_count", "claim_count") == [(10**10, 10**10)]

"""Portfolio analyses: exposed policy counts, cohort retention and claim concentration."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from claimcast.functions.months import month_start, months_apart
from claimcast.functions.numbers import zero_if_null, safe_divide, sum_or_zero
from claimcast.sources.schemas import RUN_KEY
from claimcast.sources.workspace import materialize

# A sketch of 2^14 buckets has a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def top_claiming_policy_groups(
    claims: DataFrame, policies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each run's top policy groups by claim count, given claim totals by ``policy_id``.

    Pre-aggregated input avoids join skew from master policies. Shares are relative to all of the
    run's claims, including those with no matching policy group.
    """
    group_totals = materialize(
        claims.join(
            policies.select("policy_id", "policy_group_id"), "policy_id", "left"
        )
        .groupBy(*RUN_KEY, "policy_group_id")
        .agg(sum_or_zero("claim_count").alias("claim_count"))
    )
    run_totals = group_totals.groupBy(*RUN_KEY).agg(
        F.sum("claim_count").alias("run_total")
    )
    # Spark pushes the rank limit down into each task, before shuffling the groups by run.
    rank_window = Window.partitionBy(*RUN_KEY).orderBy(
        desc("claim_count"), "policy_group_id"
    )
    return (
        group_totals.filter(col("policy_group_id").isNotNull())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(run_totals, RUN_KEY)
        .select(
            *RUN_KEY,
            "place",
            "policy_group_id",
            "claim_count",
            safe_divide("claim_count", "run_total").alias("share"),
        )
    )


def policy_retention_cohorts(
    policies: DataFrame, policy_groups: DataFrame, valuation_date: date
) -> DataFrame:
    """Compute the share of each monthly cohort of policy groups in force at each later month end.

    To avoid exploding terms into monthly rows, each group's terms are trimmed to non-overlapping
    intervals. A running sum of +1 at each start and -1 at each end gives the active group count.
    """
    cohorts = policy_groups.filter(
        col("date_first_effective") <= valuation_date
    ).select(
        "policy_group_id", month_start("date_first_effective").alias("cohort_month")
    )
    # A term covers the month ends from its start month (inclusive) to its end month (exclusive).
    month_after_valuation = add_months(month_start(lit(valuation_date)), 1)
    terms = (
        policies.dropna(subset=["policy_group_id", "date_effective"])
        .groupBy("policy_group_id", month_start("date_effective").alias("start"))
        .agg(F.max(least(month_start("date_end"), month_after_valuation)).alias("end"))
    )
    preceding_window = (
        Window.partitionBy("policy_group_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage_intervals = (
        terms.join(cohorts, "policy_group_id")
        .withColumn(
            "start",
            greatest("start", "cohort_month", F.max("end").over(preceding_window)),
        )
        .filter(col("start") < col("end"))
    )
    changes = (
        coverage_intervals.unpivot("cohort_month", ["start", "end"], "edge", "month")
        .groupBy(
            "cohort_month", months_apart("cohort_month", "month").alias("months_since")
        )
        .agg(F.sum(when(col("edge") == "start", 1).otherwise(-1)).alias("change"))
    )

    cohort_ages = sequence(lit(0), months_apart("cohort_month", lit(valuation_date)))
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        cohorts.groupBy("cohort_month")
        .agg(count("*").alias("cohort_size"))
        .withColumn("months_since", explode(cohort_ages))
        .join(changes, ["cohort_month", "months_since"], "left")
        .withColumn(
            "active_groups", F.sum(zero_if_null("change")).over(cumulative_window)
        )
        .withColumn("retention", safe_divide("active_groups", "cohort_size"))
        .drop("change")
    )


def build_exposed_policy_sketches(eligible_premiums: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the policies with earned exposure, per snapshot and month."""
    return (
        eligible_premiums.filter(
            col("policy_id").isNotNull() & (col("earned_exposure") > 0)
        )
        .groupBy("date_knowledge", month_start("accounting_month").alias("month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("policy_id", _HLL_LG_CONFIG_K).alias("policies"),
        )
    )


def estimate_exposed_policies(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct exposed policies per month, per year and in total."""
    period_starts = {
        "month": col("month"),
        "year": trunc("month", "year"),
        "total": lit(None).cast("date"),
    }
    periods = (
        struct(lit(level).alias("level"), start.alias("period_start"))
        for level, start in period_starts.items()
    )
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("date_knowledge", "level", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("policies")).alias("policy_count"),
        )
    )

"""Profitability metrics: loss ratios, implied severity, reserves and unearned premium."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from claimcast.functions.amounts import MONEY
from claimcast.functions.numbers import (
    as_double,
    zero_if_null,
    safe_divide,
    sum_or_zero,
)
from claimcast.operators.claims import scale_by_multiplicity, filter_non_catastrophe
from claimcast.operators.development import CUMULATIVE_SHARE
from claimcast.operators.exposure import EARNED_PREMIUM, filter_dated_premiums
from claimcast.sources.schemas import RUN_KEY


def severity_from_loss_ratio(
    ultimates: DataFrame, monthly_premiums: DataFrame, loss_ratio_picks: DataFrame
) -> DataFrame:
    """Compute the average cost per claim implied by the actuarial loss ratio picks.

    A pick is the segment's loss divided by total portfolio premium. Duplicate picks are averaged.
    """
    picks = loss_ratio_picks.groupBy("segment", "accident_month").agg(
        avg("loss_ratio").alias("loss_ratio")
    )
    premium = monthly_premiums.select(
        *RUN_KEY,
        col("accounting_month").alias("accident_month"),
        col(EARNED_PREMIUM).alias("earned_premium"),
    )
    ultimate_loss = col("loss_ratio") * as_double("earned_premium")
    return (
        ultimates.join(picks, ["segment", "accident_month"], "left")
        .join(premium, [*RUN_KEY, "accident_month"], "left")
        .select(
            *RUN_KEY,
            "accident_month",
            "ultimate_claim_count",
            "loss_ratio",
            "earned_premium",
            ultimate_loss.alias("ultimate_loss"),
            safe_divide(ultimate_loss, "ultimate_claim_count").alias("severity"),
        )
    )


def aggregate_closed_claim_costs(coded_claims: DataFrame) -> DataFrame:
    """Sum closed non-catastrophe claim counts and costs by snapshot, peril and accident month."""
    return (
        filter_non_catastrophe(coded_claims)
        .filter((col("claim_status") == "closed") & (col("claim_count") > 0))
        .filter(col("total_incurred").isNotNull())
        .groupBy("date_knowledge", "peril", "accident_month")
        .agg(
            F.sum(scale_by_multiplicity("claim_count")).alias("settled_claims"),
            F.sum(scale_by_multiplicity("total_incurred")).alias("settled_cost"),
        )
    )


def unreported_loss_reserve(ultimates: DataFrame, costs: DataFrame) -> DataFrame:
    """Estimate the reserve for incurred but not reported (IBNR) claims.

    Claims are valued at the run's average cost from :func:`aggregate_closed_claim_costs` across
    the accident months within its horizon, because an immature month has too few closed claims
    for a reliable average.

    Accident months after the snapshot are flagged ``future_dated``. Their claims are misdated and
    no losses have occurred in them yet, so their reserve is zero.
    """
    month_keys = [*RUN_KEY, "accident_month"]
    monthly_costs = costs.groupBy(*month_keys).agg(
        *(F.sum(name).alias(name) for name in ("settled_claims", "settled_cost"))
    )
    run_window = Window.partitionBy(*RUN_KEY)
    average_cost = safe_divide(
        F.sum("settled_cost").over(run_window), F.sum("settled_claims").over(run_window)
    )
    is_future_dated = col("accident_month_age") < 0
    expected_unreported = col("ultimate_claim_count") * (1 - col(CUMULATIVE_SHARE))
    unreported_claims = when(is_future_dated, 0.0).otherwise(expected_unreported)
    return ultimates.join(monthly_costs, month_keys, "left").select(
        *month_keys,
        unreported_claims.alias("unreported_claims"),
        average_cost.alias("average_cost"),
        when(is_future_dated, 0.0)
        .otherwise(unreported_claims * average_cost)
        .alias("reserve"),
        is_future_dated.alias("future_dated"),
    )


def accident_month_loss_ratio(coded_claims: DataFrame, rollup: DataFrame) -> DataFrame:
    """Compute loss and expense ratios on earned premium, per snapshot and month up to its date."""
    month_keys = ["date_knowledge", "accident_month"]
    incurred = scale_by_multiplicity("total_incurred")
    losses = coded_claims.groupBy(*month_keys).agg(
        F.sum(when(col("cat") == "Y", incurred)).alias("cat_incurred"),
        F.sum(when(col("cat") == "N", incurred)).alias("noncat_incurred"),
    )
    cat_incurred = zero_if_null("cat_incurred")
    noncat_incurred = zero_if_null("noncat_incurred")
    return (
        rollup.filter(col("accounting_month") <= col("date_knowledge"))
        .withColumnRenamed("accounting_month", "accident_month")
        .join(losses, month_keys, "left")
        .select(
            *month_keys,
            col(EARNED_PREMIUM).alias("earned_premium"),
            cat_incurred.alias("cat_incurred"),
            noncat_incurred.alias("noncat_incurred"),
            safe_divide(noncat_incurred, EARNED_PREMIUM).alias("noncat_loss_ratio"),
            safe_divide(cat_incurred + noncat_incurred, EARNED_PREMIUM).alias(
                "total_loss_ratio"
            ),
            safe_divide("earned_expense_load", EARNED_PREMIUM).alias("expense_ratio"),
        )
    )


def unearned_premium_by_policy(premiums: DataFrame) -> DataFrame:
    """Compute each policy's monthly balance of written minus earned base premium in one snapshot.

    Rows are aggregated by month first, so even a master policy's window partition has only a few
    dozen rows.
    """
    written = col("written_base")
    earned = col("earned_base")
    cumulative_window = Window.partitionBy("policy_id").orderBy("accounting_month")
    return (
        filter_dated_premiums(premiums)
        .filter(col("policy_id").isNotNull())
        .groupBy("policy_id", "accounting_month")
        .agg(
            sum_or_zero(written).alias("written_base"),
            sum_or_zero(earned).alias("earned_base"),
        )
        .select(
            "policy_id",
            "accounting_month",
            written.cast(MONEY.total_type),
            earned.cast(MONEY.total_type),
            F.sum(written - earned)
            .over(cumulative_window)
            .cast(MONEY.total_type)
            .alias("unearned_base"),
        )
    )

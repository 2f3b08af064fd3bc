"""Catastrophe claims excluded from the forecast, and the impact of their classification rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from claimcast.functions.claim_rules import (
    first_matching_cat_rule,
    is_presumed_catastrophe,
)
from claimcast.functions.months import months_apart
from claimcast.functions.numbers import sum_or_zero
from claimcast.operators.claims import scale_by_multiplicity


def cat_rule_impact(coded_claims: DataFrame, cat_perils: Sequence[str]) -> DataFrame:
    """Count claims per matching rule, and those a review reclassified or moved to another month."""
    weight = scale_by_multiplicity("claim_count")
    is_reclassified = col("cat_ind") != is_presumed_catastrophe(cat_perils)
    loss_month_changed = months_apart("date_of_loss", "recoded_loss_date") != 0
    rule = first_matching_cat_rule(cat_perils).alias("rule")
    return coded_claims.groupBy("date_knowledge", "peril_group", rule).agg(
        sum_or_zero(weight).alias("claim_count"),
        sum_or_zero(when(is_reclassified, weight)).alias("flipped_count"),
        sum_or_zero(when(loss_month_changed, weight)).alias("moved_count"),
    )


def catastrophe_event_summary(coded_claims: DataFrame) -> DataFrame:
    """Summarize claims, cost, affected policies and states, and dates per event and snapshot."""
    return (
        coded_claims.filter(col("cat") == "Y")
        .groupBy("date_knowledge", "cat_code")
        .agg(
            sum_or_zero(scale_by_multiplicity("claim_count")).alias("claim_count"),
            sum_or_zero(scale_by_multiplicity("total_incurred")).alias(
                "total_incurred"
            ),
            count_distinct("policy_id").alias("policies_hit"),
            count_distinct("state").alias("states_hit"),
            F.min("loss_date").alias("first_loss_date"),
            F.max("loss_date").alias("last_loss_date"),
        )
    )

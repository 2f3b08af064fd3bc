"""Checks for claims that inflate measured frequency: claims without exposure and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lead,
    lit,
    when,
)

from claimcast.functions.amounts import EXPOSURE, sign_of_total
from claimcast.functions.claim_rules import CLAIM_ID
from claimcast.operators.claims import filter_non_catastrophe
from claimcast.operators.exposure import is_eligible_carrier, filter_dated_premiums
from claimcast.operators.joins import lookup_join, prefilter
from claimcast.sources.workspace import materialize

_POLICY_MONTH = ["date_knowledge", "policy_id", "accident_month"]
_SITE = ["date_knowledge", "policy_id", "grid_x", "grid_y", "peril_group"]


def claims_without_exposure(
    coded: DataFrame, premiums: DataFrame, excluded_carriers: Sequence[str]
) -> DataFrame:
    """Find non-catastrophe claim rows whose policy has no eligible exposure in the accident month.

    Most ledger months have no claim and are filtered out before the shuffle. The rest are unioned
    with the claims and aggregated once per policy month, which avoids skew from master policies.
    Only the flagged months are joined back to the claims.
    """
    columns = [
        "date_knowledge",
        *CLAIM_ID,
        "policy_id",
        "accident_month",
        "claim_count",
    ]
    claims = materialize(
        filter_non_catastrophe(coded).dropna(subset="accident_month").select(*columns)
    )
    is_eligible = is_eligible_carrier(excluded_carriers)
    ledger = filter_dated_premiums(premiums).select(
        "date_knowledge",
        "policy_id",
        col("accounting_month").alias("accident_month"),
        is_eligible.alias("counted"),
        when(is_eligible, EXPOSURE.units("earned_exposure")).alias("exposure"),
    )
    reason = (
        when(bool_or("counted").isNull(), "no_premium_row")
        .when(~bool_or("counted"), "excluded_carrier")
        .when(sign_of_total(col("exposure")) <= 0, "no_exposure")
    )
    exposure_gaps = materialize(
        claims.select(*_POLICY_MONTH, lit(True).alias("claimed"))
        .unionByName(
            prefilter(ledger, claims, _POLICY_MONTH[1:]), allowMissingColumns=True
        )
        .groupBy(*_POLICY_MONTH)
        .agg(when(bool_or("claimed"), reason).alias("reason"))
        .dropna()
    )
    reason = when(col("policy_id").isNull(), "no_policy").otherwise(col("reason"))
    return (
        lookup_join(claims, exposure_gaps, _POLICY_MONTH)
        .select(*columns, reason.alias("reason"))
        .dropna(subset="reason")
    )


def duplicate_claim_groups(claims: DataFrame, max_days_apart: int = 3) -> DataFrame:
    """Group distinct claims with the same policy, location and peril group and nearby loss dates.

    Each site's distinct loss dates are clustered (gaps and islands) to avoid comparing claims
    pairwise. Distinct claims are then counted only for clusters with more than one row.
    """
    losses = claims.select(*_SITE, "date_of_loss", *CLAIM_ID).dropna()
    loss_date = col("date_of_loss")
    window = Window.partitionBy(*_SITE).orderBy(loss_date)
    is_near_prev = (
        datediff(loss_date, lag(loss_date).over(window)) <= max_days_apart
    ).eqNullSafe(True)
    is_near_next = datediff(lead(loss_date).over(window), loss_date) <= max_days_apart
    clustered_dates = materialize(
        losses.groupBy(*_SITE, loss_date)
        .count()
        .withColumns({"follows": is_near_prev, "precedes": is_near_next})
        .filter(col("follows") | col("precedes") | (col("count") > 1))
        .select(
            *_SITE,
            loss_date,
            F.max(when(~col("follows"), loss_date))
            .over(window)
            .alias("first_loss_date"),
        )
    )
    cluster_keys = [*_SITE, "first_loss_date"]
    return (
        lookup_join(losses, clustered_dates, [*_SITE, "date_of_loss"], "inner")
        .groupBy(*cluster_keys, "tbl_source")
        .agg(
            F.max(loss_date).alias("last_day"),
            count_distinct("claim_number").alias("claims"),
        )
        .groupBy(*cluster_keys)
        .agg(
            F.max("last_day").alias("last_loss_date"),
            F.sum("claims").alias("claim_total"),
            count("*").alias("source_total"),
        )
        .filter(col("claim_total") > 1)
    )

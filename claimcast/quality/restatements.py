"""Change detection between consecutive snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bool_and,
    col,
    count,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from claimcast.functions.amounts import (
    EXPOSURE,
    MONEY,
    partial_sums,
    sign_of_partial_sums,
)
from claimcast.functions.claim_rules import CLAIM_ID
from claimcast.functions.months import date_array, month_start
from claimcast.functions.numbers import zero_if_null, safe_divide, sum_or_zero
from claimcast.operators.exposure import filter_dated_premiums
from claimcast.operators.partitions import partition_count, repartition_with_salt
from claimcast.operators.runs import distinct_dates, scenario_grid
from claimcast.operators.snapshots import explode_snapshot_comparisons

# Number of consecutive snapshot pairs compared per aggregation group.
_PAIRS_PER_GROUP = 12
_POLICY_MONTH = ["policy_id", "accounting_month"]


def claims_snapshot_rollforward(claims: DataFrame) -> DataFrame:
    """Return opening and closing claim weight and incurred loss per snapshot and movement type."""
    is_closing = col("closing")
    balances = {
        "opening_weight": when(~is_closing, col("claim_count")),
        "closing_weight": when(is_closing, col("claim_count")),
        "opening_incurred": when(~is_closing, col("total_incurred")),
        "closing_incurred": when(is_closing, col("total_incurred")),
    }
    snapshots = distinct_dates(claims, "date_knowledge")
    claim_balances = (
        explode_snapshot_comparisons(claims.dropna(subset=CLAIM_ID), snapshots)
        .groupBy(*CLAIM_ID, "date_knowledge", "previous_knowledge")
        .agg(
            bool_and(is_closing).alias("added"),
            bool_and(~is_closing).alias("removed"),
            *(sum_or_zero(amount).alias(name) for name, amount in balances.items()),
        )
    )
    movement = (
        when(col("added"), "added")
        .when(col("removed"), "removed")
        .when(col("opening_weight") != col("closing_weight"), "reweighted")
        .when(col("opening_incurred") != col("closing_incurred"), "revalued")
        .otherwise("unchanged")
    )
    return claim_balances.groupBy(
        "date_knowledge", movement.alias("movement"), "previous_knowledge"
    ).agg(
        count("*").alias("claim_total"),
        *(F.sum(name).alias(name) for name in balances),
    )


def snapshot_completeness(claims: DataFrame) -> DataFrame:
    """Count claims notified in each snapshot's latest month but missing from it, per source.

    The pattern accounts for reporting lag but not ingestion lag, so a delayed source understates
    the latest ultimate. Late-arriving claims can only be detected from a later snapshot.
    ``follow_up_days`` is the number of days from a snapshot to the latest one. A shorter follow-up
    leaves more late arrivals undetected; for the latest snapshot, ``missing_claims`` is null.
    """
    arrival_counts = (
        claims.dropna(subset=CLAIM_ID)
        .groupBy(*CLAIM_ID)
        .agg(
            F.min("date_first_notice_of_loss").alias("notified"),
            F.min("date_knowledge").alias("first_seen"),
        )
        .groupBy("tbl_source", "notified", "first_seen")
        .count()
    )
    snapshot = col("date_knowledge")
    dates = date_array(distinct_dates(claims, "date_knowledge"))
    follow_up_days = datediff(array_max(dates), snapshot)
    missing_count = sum_or_zero(when(col("first_seen") > snapshot, col("count")))
    return (
        scenario_grid(arrival_counts, date_knowledge=dates)
        .filter(col("notified").between(month_start(snapshot), snapshot))
        .groupBy(snapshot, "tbl_source")
        .agg(
            follow_up_days.alias("follow_up_days"),
            F.sum("count").alias("notified_claims"),
            when(follow_up_days > 0, missing_count).alias("missing_claims"),
        )
        .withColumn("missing_share", safe_divide("missing_claims", "notified_claims"))
    )


def premium_restatements(premiums: DataFrame) -> DataFrame:
    """Find closed policy months whose earned premium or exposure changed in the next snapshot.

    A single aggregation by policy and month compares a year of snapshots, one pair per column.
    The ledger is repartitioned first to bound the number of rows aggregated per task. Master
    policies are salted to handle skew, and a final aggregation sums their nonzero partial deltas.
    Any other policy's months share a partition, since similar rows compress well in the shuffle.
    """
    snapshots = distinct_dates(premiums, "date_knowledge")
    num_partitions = partition_count(premiums.sparkSession, premiums.count())
    dates = date_array(snapshots)
    num_pairs = max(len(snapshots) - 1, 1)
    date_idx = col("place")
    prev_pair = greatest(date_idx - 1, lit(0))
    next_pair = least(date_idx, lit(num_pairs - 1))
    group_offsets = sequence(
        *(pair - pair % _PAIRS_PER_GROUP for pair in (prev_pair, next_pair)),
        lit(_PAIRS_PER_GROUP),
    )
    ledger = (
        filter_dated_premiums(premiums)
        .filter(col("policy_id").isNotNull())
        .select(
            # Exposure mostly depends on the days in the month, so the two compress well if adjacent.
            "accounting_month",
            zero_if_null(EXPOSURE.units("earned_exposure")).alias("exposure"),
            zero_if_null(MONEY.units("earned_base")).alias("base"),
            "policy_id",
            (array_position(dates, col("date_knowledge")).cast("int") - 1).alias(
                "place"
            ),
        )
        .filter(col("accounting_month") <= get(dates, next_pair))
    )
    salted_ledger = (
        repartition_with_salt(
            ledger, ["policy_id"], num_partitions, split_by=["accounting_month"]
        )
        .withColumn("first_pair", explode(group_offsets))
        .withColumn("step", date_idx - col("first_pair"))
    )

    def sum_deltas(step: int) -> Column:
        sign = (
            when(col("step") == step + 1, 1).when(col("step") == step, -1).otherwise(0)
        )
        return array(
            *partial_sums(sign * col("base")), *partial_sums(sign * col("exposure"))
        )

    base_sums, exposure_sums = (
        [col("sums")[i] for i in indices] for indices in ((0, 1), (2, 3))
    )
    has_changed = (sign_of_partial_sums(*base_sums) != 0) | (
        sign_of_partial_sums(*exposure_sums) != 0
    )
    prev_date, curr_date = (
        get(dates, col("first_pair") + col("step") + i) for i in (0, 1)
    )
    partial_deltas = (
        salted_ledger.groupBy(*_POLICY_MONTH, "salt", "first_pair")
        .agg(
            array(*map(sum_deltas, range(min(num_pairs, _PAIRS_PER_GROUP)))).alias(
                "by_pair"
            )
        )
        .select(
            *_POLICY_MONTH, "first_pair", posexplode("by_pair").alias("step", "sums")
        )
        .filter(has_changed)
        .filter((col("accounting_month") <= prev_date) & (prev_date < curr_date))
    )
    return (
        partial_deltas.repartition(num_partitions, *_POLICY_MONTH)
        .groupBy(*_POLICY_MONTH, "first_pair", "step")
        .agg(array(*map(F.sum, [*base_sums, *exposure_sums])).alias("sums"))
        .filter(has_changed)
        .select(
            curr_date.alias("date_knowledge"),
            *_POLICY_MONTH,
            prev_date.alias("previous_knowledge"),
            MONEY.from_sums(*base_sums).alias("earned_base_change"),
            EXPOSURE.from_sums(*exposure_sums).alias("earned_exposure_change"),
        )
    )

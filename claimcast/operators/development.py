"""Claim development: reporting lag patterns, ultimate claim counts and run-off projections.

``claims_df`` holds each run's non-catastrophe claims, either row-level or pre-aggregated. Claims
are aggregated by month first, so the number of months bounds the rows per run in every window and
join. ``keys`` are the columns that identify a projection: the run key and any scenario columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bround,
    col,
    collect_list,
    floor,
    inline,
    struct,
)

from claimcast.functions.months import months_apart
from claimcast.functions.numbers import safe_divide, sum_or_zero
from claimcast.sources.schemas import RUN_KEY

SHARE = "percent_report_by_lag_month_select"
CUMULATIVE_SHARE = "cumulative_percent_reported_by_lag_month"


def lag_distribution(claims_df: DataFrame) -> DataFrame:
    """Compute the claim count and share per reporting lag, including negative and null lags."""
    lag_counts_df = claims_df.groupBy(*RUN_KEY, "lag_month").agg(
        F.sum("claim_count").alias("claim_count")
    )
    total_count = F.sum("claim_count").over(Window.partitionBy(*RUN_KEY))
    return lag_counts_df.withColumn(
        "percent_reported_by_lag_month", safe_divide("claim_count", total_count)
    )


def select_pattern(
    distribution_df: DataFrame, runs_df: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Truncate lags at the horizon, normalize their shares to 1, and add cumulative shares."""
    lag_window = Window.partitionBy(*keys).orderBy("lag_month")
    cumulative_count = F.sum("claim_count").over(lag_window)
    # Sum in the same order as the cumulative count so the final cumulative share is exactly 1.
    total_count = F.sum("claim_count").over(
        lag_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        distribution_df.join(runs_df, RUN_KEY)
        .filter(col("lag_month") <= col("horizon"))
        .select(
            *keys,
            "lag_month",
            safe_divide("claim_count", total_count).alias(SHARE),
            safe_divide(cumulative_count, total_count).alias(CUMULATIVE_SHARE),
        )
    )


def pattern_for_runs(pattern_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Apply a manual pattern (one row per lag) to every run, without normalizing or truncating."""
    pattern_struct = struct(
        "lag_month", col("percent_reported_by_lag_month").alias(SHARE), CUMULATIVE_SHARE
    )
    pattern_array = pattern_df.agg(collect_list(pattern_struct)).scalar()
    return runs_df.withColumn("sheet", pattern_array).select(*RUN_KEY, inline("sheet"))


def reported_by_accident_month(
    claims_df: DataFrame, runs_df: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Sum the claims reported to date for each accident month whose age is within the horizon."""
    return (
        claims_df.join(runs_df, RUN_KEY)
        .withColumn(
            "accident_month_age", months_apart("accident_month", "date_knowledge")
        )
        .filter(col("accident_month_age") <= col("horizon"))
        .groupBy(*keys, "date_knowledge", "accident_month", "accident_month_age")
        .agg(F.sum("claim_count").alias("claim_count"))
    )


def ultimate_counts(
    reported_df: DataFrame, pattern_df: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Divide each accident month's claim count by the cumulative share reported at its age.

    Results are rounded half to even. An age missing from the pattern yields a null ultimate;
    there is no fallback to a neighboring lag.
    """
    pattern_by_age_df = pattern_df.withColumn("accident_month_age", col("lag_month"))
    return reported_df.join(
        pattern_by_age_df, [*keys, "accident_month_age"], "left"
    ).select(
        *reported_df.columns,
        "lag_month",
        SHARE,
        CUMULATIVE_SHARE,
        bround(safe_divide("claim_count", CUMULATIVE_SHARE)).alias(
            "ultimate_claim_count"
        ),
    )


def runoff_cells(
    ultimates_df: DataFrame,
    pattern_df: DataFrame,
    rounding_offset: Column | float,
    keys: Sequence[str] = RUN_KEY,
) -> DataFrame:
    """Project claims at each remaining lag from the ultimate count and the pattern's share.

    Each cell is ``floor(expected_claims + rounding_offset)``. For example, an offset of 0.6
    rounds fractions of 0.4 or more up to a whole claim.
    """
    expected_claims = col("ultimate_claim_count") * col(SHARE)
    return (
        ultimates_df.select(*keys, "accident_month", "ultimate_claim_count")
        .join(pattern_df.select(*keys, "lag_month", SHARE), list(keys))
        .filter(col("lag_month") >= months_apart("accident_month", "fc_month"))
        .select(
            *keys,
            "accident_month",
            "lag_month",
            add_months("accident_month", "lag_month").alias("report_month"),
            expected_claims.alias("expected_claims"),
            floor(expected_claims + rounding_offset)
            .cast("double")
            .alias("claim_count_projection"),
        )
    )


def runoff_by_report_month(
    cells_df: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Sum the rounded cells per future report month, returning 0 if all of them are null."""
    return cells_df.groupBy(*keys, "report_month").agg(
        sum_or_zero("claim_count_projection").alias("claim_count_projection")
    )

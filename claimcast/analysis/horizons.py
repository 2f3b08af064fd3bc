"""Claim reporting delays and the forecast's sensitivity to the development horizon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from claimcast.functions.numbers import safe_divide, sum_or_zero
from claimcast.operators import development
from claimcast.operators.runs import scenario_grid
from claimcast.sources.schemas import RUN_KEY


def _with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    return histogram.withColumns(
        {
            "running": F.sum(count_col).over(group_window.orderBy(value_col)),
            "total": F.sum(count_col).over(group_window),
        }
    )


def _histogram_percentile(value_col: str, percent: int) -> Column:
    """Return the smallest histogram value whose cumulative percentage is at least ``percent``."""
    return F.min(when(col("running") * 100 >= col("total") * percent, col(value_col)))


def emergence_horizon_review(distribution: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each run's share of claims beyond the horizon and its p95 and p99 reporting lags."""
    non_null_lags = distribution.dropna(subset=["lag_month", "claim_count"])
    cumulative_counts = _with_cumulative_counts(
        non_null_lags, RUN_KEY, "lag_month", "claim_count"
    )
    tail_count = sum_or_zero(
        when(col("lag_month") > col("horizon"), col("claim_count"))
    )
    return (
        cumulative_counts.filter(col("total") > 0)
        .join(runs, RUN_KEY)
        .groupBy(*RUN_KEY, "horizon")
        .agg(
            F.max("total").alias("claim_count"),
            safe_divide(tail_count, F.max("total")).alias("tail_share"),
            _histogram_percentile("lag_month", 95).alias("lag_95"),
            _histogram_percentile("lag_month", 99).alias("lag_99"),
            F.max("lag_month").alias("max_lag"),
        )
    )


def report_delay_quantiles(
    claims: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of days from loss to first notice, per snapshot and peril group.

    Delays are whole days, so a histogram is as compact and mergeable as a quantile sketch
    while giving exact results.
    """
    group_cols = ["date_knowledge", "peril_group"]
    delay = datediff("date_first_notice_of_loss", "date_of_loss")
    histogram = (
        claims.filter(delay.isNotNull())
        .groupBy(*group_cols, delay.alias("delay"))
        .count()
    )
    return (
        _with_cumulative_counts(histogram, group_cols, "delay", "count")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("row_count"),
            *(
                _histogram_percentile("delay", percent).alias(f"delay_p{percent}")
                for percent in percentiles
            ),
        )
    )


def horizon_sensitivity(
    distribution: DataFrame,
    claims: DataFrame,
    runs: DataFrame,
    horizons: Sequence[int] = (6, 12, 18, 24),
    offset_tenths: Sequence[int] = (5, 6),
) -> DataFrame:
    """Compute each run's total ultimates and run-off for every horizon and rounding offset."""
    keys = [*RUN_KEY, "horizon", "offset_tenths"]
    scenarios = scenario_grid(
        runs, horizon=horizons, offset_tenths=offset_tenths
    ).select(*keys)
    pattern = development.select_pattern(distribution, scenarios, keys)
    reported = development.reported_by_accident_month(claims, scenarios, keys)
    ultimates = development.ultimate_counts(reported, pattern, keys)
    cells = development.runoff_cells(
        ultimates, pattern, col("offset_tenths") / 10, keys
    )
    return (
        scenarios.unionByName(ultimates, allowMissingColumns=True)
        .unionByName(cells, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            sum_or_zero("ultimate_claim_count").alias("ultimate_claims"),
            sum_or_zero("claim_count_projection").alias("runoff_claims"),
        )
    )

"""Backtests of historical forecasts and plans against actuals.

``actual_claims`` contains non-catastrophe claims by segment, accident month and report month,
taken from a later snapshot. Only months before ``until`` are complete in that snapshot.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from claimcast.functions.months import date_array, months_apart
from claimcast.functions.numbers import safe_divide
from claimcast.operators.exposure import net_movement_by
from claimcast.operators.runs import distinct_dates, scenario_grid
from claimcast.sources.schemas import RUN_KEY


def with_actuals(
    predictions: DataFrame, actual_claims: DataFrame, until: date, *month_cols: str
) -> DataFrame:
    """Filter predictions to complete months and join actuals on segment and ``month_cols``."""
    join_keys = ["segment", *month_cols]
    actuals = actual_claims.groupBy(*join_keys).agg(
        F.sum("claim_count").alias("actual_claims")
    )
    past_predictions = predictions.filter(col("report_month") < until)
    return past_predictions.join(actuals, join_keys, "left").fillna(
        0.0, "actual_claims"
    )


def forecast_backtest(
    projection: DataFrame, actual_claims: DataFrame, until: date
) -> DataFrame:
    """Compare each forecast row with its month's actuals and flag those within the band."""
    low, mid, high = (
        col(f"claim_count_projection_{band}") for band in ("low", "mid", "high")
    )
    comparison = with_actuals(
        projection.filter(mid.isNotNull()), actual_claims, until, "report_month"
    )
    return comparison.select(
        *RUN_KEY,
        "report_month",
        months_apart("fc_month", "report_month").alias("months_ahead"),
        mid,
        "actual_claims",
        safe_divide("actual_claims", mid).alias("actual_to_forecast"),
        col("actual_claims").between(low, high).alias("within_band"),
    )


def compute_method_accuracy(
    outlooks: Mapping[str, DataFrame], actual_claims: DataFrame, until: date
) -> DataFrame:
    """Compute bias and absolute error by method and segment, with and without future lags.

    ``outlooks`` maps each method to its monthly forecast, including late reports. Only months
    forecast by every variant are evaluated, so the metrics are comparable.
    """
    month_keys = [*RUN_KEY, "report_month"]
    variants = [
        outlook.select(
            *month_keys,
            lit(method).alias("method"),
            lit(future_lags).alias("future_lags"),
            claims.alias("predicted"),
        )
        for method, outlook in outlooks.items()
        for future_lags, claims in (
            (False, col("nonlagged_claims") + col("runoff_claims")),
            (True, col("total_claims")),
        )
    ]
    has_all_variants = count("predicted").over(Window.partitionBy(*month_keys)) == len(
        variants
    )
    comparable_predictions = (
        reduce(DataFrame.union, variants)
        .withColumn("shared", has_all_variants)
        .filter("shared")
    )
    error = col("predicted") - col("actual_claims")
    return (
        with_actuals(comparable_predictions, actual_claims, until, "report_month")
        .groupBy("segment", "method", "future_lags")
        .agg(
            count("*").alias("months_tested"),
            F.sum("predicted").alias("forecast_claims"),
            F.sum("actual_claims").alias("actual_claims"),
            safe_divide(F.sum(error), F.sum("actual_claims")).alias("bias"),
            safe_divide(F.sum(F.abs(error)), F.sum("actual_claims")).alias(
                "absolute_error"
            ),
        )
    )


def runoff_actual_vs_expected(
    cells: DataFrame, actual_claims: DataFrame, until: date
) -> DataFrame:
    """Compare actual and expected late-reported claims per run and accident month."""
    return (
        with_actuals(cells, actual_claims, until, "accident_month", "report_month")
        .groupBy(*RUN_KEY, "accident_month")
        .agg(
            count("*").alias("cell_count"),
            F.sum("expected_claims").alias("expected_claims"),
            F.sum("actual_claims").alias("actual_claims"),
        )
        .withColumn(
            "actual_to_expected", safe_divide("actual_claims", "expected_claims")
        )
    )


def plan_vs_actual_pif(plan: DataFrame, movements: DataFrame, until: date) -> DataFrame:
    """Compare each valid row of a parsed plan with the actual policies in force on its date."""
    valid_plan = plan.filter((col("status") == "ok") & (col("report_month") < until))
    planned_dates = date_array(distinct_dates(valid_plan, "report_month"))
    actuals = (
        scenario_grid(
            net_movement_by(movements, "target_month"), report_month=planned_dates
        )
        .filter(col("target_month") <= col("report_month"))
        .groupBy("report_month")
        .agg(F.sum("net_movement").alias("actual_pif"))
    )
    return valid_plan.join(actuals, "report_month", "left").select(
        "plan_month",
        "report_month",
        col("pif").alias("planned_pif"),
        "actual_pif",
        safe_divide("actual_pif", "pif").alias("actual_to_plan"),
    )

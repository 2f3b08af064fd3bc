"""The mid forecast extended with late-reported claims from future accident months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from claimcast.functions.months import month_start, months_apart
from claimcast.functions.numbers import zero_if_null, safe_divide
from claimcast.operators.development import SHARE
from claimcast.plans.forecast import Forecast
from claimcast.sources.schemas import RUN_KEY


def build_full_outlook(forecast: Forecast) -> DataFrame:
    """Build each run's monthly forecast of same-month claims and all late-reported claims."""
    return with_late_reports(
        get_forecast_months(forecast.nonlagged), forecast.pattern, forecast.runoff
    )


def get_forecast_months(nonlagged: DataFrame) -> DataFrame:
    """Average the rows for each run and month-start plan date, from the forecast month onward."""
    report_month = col("report_month")
    return (
        nonlagged.filter(
            (report_month == month_start(report_month))
            & (report_month >= month_start("fc_month"))
        )
        .groupBy(*RUN_KEY, "report_month")
        .agg(
            avg("pif").alias("pif"),
            F.max("avg_reported_freq_pif").alias("frequency"),
            avg("claim_count_projection_nonlagged_mid").alias("nonlagged_claims"),
        )
    )


def with_late_reports(
    monthly_forecast: DataFrame, pattern: DataFrame, runoff: DataFrame
) -> DataFrame:
    """Add late-reported claims from past and future losses to monthly ``nonlagged_claims``.

    A future month's same-month claims correspond to the pattern's lag-0 share, and are scaled to
    estimate its claims at each later lag. If that share is missing, the totals are null.
    """
    shares = pattern.groupBy(*RUN_KEY).agg(
        map_from_entries(collect_list(struct("lag_month", SHARE))).alias("shares")
    )
    preceding_window = (
        Window.partitionBy(*RUN_KEY)
        .orderBy("report_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def add_weighted_claims(acc: Column, origin: Column) -> Column:
        lag = months_apart(origin["report_month"], "report_month")
        return acc + zero_if_null(
            origin["nonlagged_claims"] * try_element_at("shares", lag)
        )

    weighted_claims = aggregate("origins", lit(0.0), add_weighted_claims)
    future_lag_claims = safe_divide(weighted_claims, try_element_at("shares", lit(0)))
    runoff_claims = zero_if_null("claim_count_projection")
    origins = collect_list(struct("report_month", "nonlagged_claims")).over(
        preceding_window
    )
    return (
        monthly_forecast.withColumn("origins", origins)
        .join(shares, RUN_KEY, "left")
        .join(runoff, [*RUN_KEY, "report_month"], "left")
        .select(
            *RUN_KEY,
            "report_month",
            "nonlagged_claims",
            runoff_claims.alias("runoff_claims"),
            future_lag_claims.alias("future_lag_claims"),
            (col("nonlagged_claims") + runoff_claims + future_lag_claims).alias(
                "total_claims"
            ),
        )
    )

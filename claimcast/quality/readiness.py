"""Input data availability checks for forecast runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from claimcast.functions.numbers import zero_if_null

_COUNTS = ("claim_rows", "segment_rows", "premium_rows", "plan_rows")


def run_readiness(
    runs: DataFrame, claims: DataFrame, premiums: DataFrame, finance_plan: DataFrame
) -> DataFrame:
    """Count claim, premium and plan rows per resolved run. A run is ready if no count is zero."""
    valuation_date = col("date_knowledge").alias("valuation_date")
    in_segment = col("peril_group") == col("segment")
    premium_counts = premiums.groupBy(valuation_date).agg(
        count("*").alias("premium_rows")
    )
    plan_counts = finance_plan.groupBy(col("plan_month").alias("forecast_start")).agg(
        count("*").alias("plan_rows")
    )
    return (
        runs.join(
            claims.groupBy(valuation_date, "peril_group").count(),
            "valuation_date",
            "left",
        )
        .groupBy(*runs.columns)
        .agg(
            F.sum("count").alias("claim_rows"),
            F.sum(when(in_segment, col("count"))).alias("segment_rows"),
        )
        .join(premium_counts, "valuation_date", "left")
        .join(plan_counts, "forecast_start", "left")
        .select(*runs.columns, *(zero_if_null(name).alias(name) for name in _COUNTS))
        .withColumn("ready", least(*_COUNTS) > 0)
    )

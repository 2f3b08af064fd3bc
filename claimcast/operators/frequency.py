"""Low, mid and high claim forecasts from historical frequency and planned policy counts."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, when

from claimcast.functions.months import date_array, month_start
from claimcast.functions.numbers import zero_if_null, safe_divide
from claimcast.functions.text import parse_date, parse_number
from claimcast.operators.runs import scenario_grid
from claimcast.sources.schemas import RUN_KEY

# Each band's offset from the mean frequency, in standard deviations.
BANDS = {"low": -1, "mid": 0, "high": 1}


def same_month_claims(claims_df: DataFrame) -> DataFrame:
    """Sum the claims reported in their accident month (lag 0), per run and report month."""
    return (
        claims_df.filter(col("lag_month") == 0)
        .groupBy(*RUN_KEY, "report_month")
        .agg(F.sum("claim_count").alias("claim_count"))
    )


def claims_with_exposure(
    exposure_df: DataFrame, same_month_df: DataFrame, keep_zero_months: bool = False
) -> DataFrame:
    """Left join same-month claims to exposure, giving one row per run and completed month.

    A month without claims gets a count of 0 and a null ``report_month``, which excludes it from
    the mean frequency. With ``keep_zero_months``, its date is populated and it is included.
    """
    claims_df = same_month_df.withColumn("accounting_month", col("report_month"))
    return (
        exposure_df.filter(col("accounting_month") <= col("date_knowledge"))
        .join(claims_df, [*RUN_KEY, "accounting_month"], "left")
        .select(
            *RUN_KEY,
            "accounting_month",
            col("accounting_month" if keep_zero_months else "report_month").alias(
                "report_month"
            ),
            zero_if_null("claim_count").alias("reported_claims"),
            "earned_exposure",
        )
    )


def reported_frequency(monthly_df: DataFrame, in_force_df: DataFrame) -> DataFrame:
    """Compute claims per unit of earned exposure and per policy in force, by exact month match."""
    pif_df = in_force_df.select(
        "fc_month", col("target_month").alias("accounting_month"), "pif"
    )
    return monthly_df.join(pif_df, ["fc_month", "accounting_month"], "left").select(
        *monthly_df.columns,
        "pif",
        safe_divide("reported_claims", "earned_exposure").alias("reported_freq_ee"),
        safe_divide("reported_claims", "pif").alias("reported_freq_pif"),
    )


def frequency_stats(
    frequency_df: DataFrame, runs_df: DataFrame, start_date: date
) -> DataFrame:
    """Compute each run's unweighted mean and sample standard deviation of monthly frequency."""
    agg_exprs = [
        agg_func(column).alias(f"{prefix}_{column}")
        for column in ("reported_freq_ee", "reported_freq_pif")
        for prefix, agg_func in (("avg", avg), ("std", stddev_samp))
    ]
    # A null placeholder row per run preserves runs without history; the aggregates ignore it.
    # Sort by month so floating-point sums are deterministic and reruns give identical forecasts.
    return (
        frequency_df.filter(col("report_month") >= start_date)
        .unionByName(runs_df.select(*RUN_KEY), allowMissingColumns=True)
        .repartition(*RUN_KEY)
        .sortWithinPartitions("report_month")
        .groupBy(*RUN_KEY)
        .agg(count("report_month").alias("months_used"), *agg_exprs)
    )


def parse_plan(raw_plan_df: DataFrame) -> DataFrame:
    """Parse the plan's ``report_month`` and ``pif``, keeping the raw text and adding ``status``."""
    parsed_df = raw_plan_df.withColumns(
        {
            "report_month_text": col("report_month"),
            "pif_text": col("pif"),
            "report_month": parse_date("report_month"),
            "pif": parse_number("pif"),
        }
    )
    status = (
        when(col("report_month").isNull(), "bad_month")
        .when(col("pif").isNull(), "missing_pif")
        .otherwise("ok")
    )
    return parsed_df.withColumn("status", status)


def plan_by_forecast_date(
    plan_df: DataFrame, forecast_dates: Iterable[date]
) -> DataFrame:
    """Assign parsed plan rows with a valid report month to each ``fc_month`` they were issued for.

    A plan without a ``plan_month`` column applies to every forecast date.
    """
    expanded_df = scenario_grid(
        plan_df.filter(col("report_month").isNotNull()),
        fc_month=date_array(forecast_dates),
    )
    if "plan_month" in plan_df.columns:
        expanded_df = expanded_df.filter(col("plan_month") == month_start("fc_month"))
    return expanded_df.select("fc_month", "report_month", "pif")


def nonlagged_projection(plan_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Project same-month claims per plan row as planned policies times each band's frequency."""
    mean = col("avg_reported_freq_pif")
    stddev = col("std_reported_freq_pif")
    # The mid band must not reference the standard deviation, which is null with only one month.
    band_cols = [
        (col("pif") * (mean + num_stddevs * stddev if num_stddevs else mean)).alias(
            f"claim_count_projection_nonlagged_{band}"
        )
        for band, num_stddevs in BANDS.items()
    ]
    return stats_df.join(plan_df, "fc_month").select(
        *RUN_KEY,
        "report_month",
        "pif",
        "avg_reported_freq_ee",
        "std_reported_freq_ee",
        mean,
        stddev,
        *band_cols,
    )


def final_projection(
    nonlagged_df: DataFrame, runoff_df: DataFrame, fill_runoff: bool = False
) -> DataFrame:
    """Add the run-off to each band's same-month projection for every plan row.

    A plan month without run-off has null totals, unless ``fill_runoff`` fills the run-off with 0.
    """
    runoff_count = (
        zero_if_null("claim_count_projection")
        if fill_runoff
        else col("claim_count_projection")
    )
    nonlagged_cols = {
        band: col(f"claim_count_projection_nonlagged_{band}") for band in BANDS
    }
    return nonlagged_df.join(runoff_df, [*RUN_KEY, "report_month"], "left").select(
        *RUN_KEY,
        "report_month",
        *nonlagged_cols.values(),
        runoff_count.alias("claim_count_projection"),
        *(
            (nonlagged_cols[band] + runoff_count).alias(
                f"claim_count_projection_{band}"
            )
            for band in BANDS
        ),
    )

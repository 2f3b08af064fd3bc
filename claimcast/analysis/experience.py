"""Claim frequency over time, by market and by tenure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    floor,
    get,
    grouping_id,
    lit,
    map_from_entries,
    month,
    struct,
    try_element_at,
)

from claimcast.functions.months import month_index, months_apart
from claimcast.functions.numbers import zero_if_null, safe_divide, sum_or_zero
from claimcast.operators.claims import claim_totals, filter_non_catastrophe
from claimcast.operators.exposure import earned_exposure_by, get_policy_start_dates
from claimcast.operators.joins import lookup_join
from claimcast.plans.forecast import Forecast
from claimcast.sources.schemas import RUN_KEY
from claimcast.sources.workspace import materialize

# Subtotal levels, indexed by Spark's grouping_id over state and product.
_MARKET_LEVELS = ["state_product", "state", "product", "total"]


def rolling_frequency(experience: DataFrame) -> DataFrame:
    """Compute trailing twelve-month pooled frequency and its year-on-year ratio."""
    month_window = Window.partitionBy(*RUN_KEY).orderBy("month")
    trailing_window = month_window.rangeBetween(-11, 0)
    pooled = (
        experience.withColumn("month", month_index("accounting_month"))
        .select(
            *RUN_KEY,
            "month",
            "accounting_month",
            count("*").over(trailing_window).alias("months_used"),
            F.sum("reported_claims").over(trailing_window).alias("reported_claims"),
            zero_if_null(F.sum("earned_exposure").over(trailing_window)).alias(
                "earned_exposure"
            ),
        )
        .withColumn("frequency", safe_divide("reported_claims", "earned_exposure"))
    )
    # A calendar month may contain several ledger dates, so match on the same day of the month.
    frequency_entries = collect_list(struct("accounting_month", "frequency"))
    prior_year_map = map_from_entries(
        frequency_entries.over(month_window.rangeBetween(-12, -12))
    )
    prior_year_frequency = try_element_at(
        prior_year_map, add_months("accounting_month", -12)
    )
    return pooled.withColumn(
        "year_on_year", safe_divide("frequency", prior_year_frequency)
    ).drop("month")


def frequency_seasonality(frequency: DataFrame, since: date) -> DataFrame:
    """Compute mean frequency per policy by calendar month, and its ratio to the run's mean."""
    run_window = Window.partitionBy(*RUN_KEY)
    monthly_averages = (
        frequency.filter(
            (col("report_month") >= since) & col("reported_freq_pif").isNotNull()
        )
        .groupBy(*RUN_KEY, month("report_month").alias("calendar_month"))
        .agg(
            count("*").alias("months_used"),
            avg("reported_freq_pif").alias("avg_frequency"),
        )
    )
    overall_average = safe_divide(
        F.sum(col("avg_frequency") * col("months_used")).over(run_window),
        F.sum("months_used").over(run_window),
    )
    return monthly_averages.withColumn(
        "seasonal_index", safe_divide("avg_frequency", overall_average)
    )


def _aggregate_pooled_frequency(grouped: GroupedData, *label_cols: Column) -> DataFrame:
    return grouped.agg(
        *label_cols,
        sum_or_zero("claim_count").alias("reported_claims"),
        sum_or_zero("earned_exposure").alias("earned_exposure"),
    ).withColumn("frequency", safe_divide("reported_claims", "earned_exposure"))


def aggregate_market_experience(forecast: Forecast) -> DataFrame:
    """Aggregate experience-period same-month claims and exposure by run, state and product."""
    period = (forecast.config.experience_start, col("date_knowledge"))
    group_cols = ["date_knowledge", "state", "product"]
    same_month_claims = forecast.coded_claims.filter(
        (col("lag_month") == 0) & col("report_month").between(*period)
    )
    ledger = forecast.ledger.filter(col("accounting_month").between(*period))
    claims = forecast.claims_for_runs(
        claim_totals(same_month_claims, *group_cols, "peril")
    )
    exposure = forecast.ledger_for_runs(
        earned_exposure_by(ledger, forecast.warehouse["expense_loads"], *group_cols)
    )
    claims_and_exposure = claims.unionByName(exposure, allowMissingColumns=True)
    return _aggregate_pooled_frequency(
        claims_and_exposure.groupBy(*RUN_KEY, "state", "product")
    )


def compute_market_subtotals(markets: DataFrame) -> DataFrame:
    """Aggregate market experience by state and product, with subtotals for each and a total."""
    market_cols = ["state", "product"]
    grouped = markets.withColumnRenamed("reported_claims", "claim_count").groupingSets(
        [
            [*RUN_KEY, *dimensions]
            for dimensions in (market_cols, ["state"], ["product"], [])
        ],
        *RUN_KEY,
        *market_cols,
    )
    level = get(lit(_MARKET_LEVELS), grouping_id().cast("int")).alias("level")
    return _aggregate_pooled_frequency(grouped, level).select(
        *RUN_KEY,
        "level",
        *market_cols,
        "reported_claims",
        "earned_exposure",
        "frequency",
    )


def frequency_by_tenure(forecast: Forecast) -> DataFrame:
    """Compute claim frequency across all lags, by whole years since the first effective date."""
    warehouse = forecast.warehouse
    start_dates = materialize(
        get_policy_start_dates(warehouse["policies"], warehouse["policy_groups"])
    )
    policy_count = start_dates.count()

    def with_tenure(
        df: DataFrame, month_col: str, probe: DataFrame | None = None
    ) -> DataFrame:
        historical_df = df.filter(col(month_col) <= col("date_knowledge"))
        joined_df = lookup_join(
            historical_df,
            start_dates,
            ["policy_id"],
            lookup_rows=policy_count,
            probe=probe,
        )
        tenure_years = floor(months_apart("date_first_effective", month_col) / 12)
        return joined_df.withColumn("tenure_years", tenure_years.cast("int"))

    group_cols = ["date_knowledge", "tenure_years"]
    noncat_claims = filter_non_catastrophe(forecast.coded_claims)
    claims_with_tenure = with_tenure(
        noncat_claims, "accident_month", probe=forecast.snapshot_claims
    )
    ledger = with_tenure(forecast.ledger, "accounting_month")
    claims = forecast.claims_for_runs(
        claim_totals(claims_with_tenure, *group_cols, "peril")
    )
    exposure = forecast.ledger_for_runs(
        earned_exposure_by(ledger, warehouse["expense_loads"], *group_cols)
    )
    claims_and_exposure = claims.unionByName(exposure, allowMissingColumns=True)
    return _aggregate_pooled_frequency(
        claims_and_exposure.groupBy(*RUN_KEY, "tenure_years")
    )

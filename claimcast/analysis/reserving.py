"""Alternative estimates of ultimate claim counts, to validate the forecast's pooled pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    product,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
)

from claimcast.functions.months import months_apart
from claimcast.functions.numbers import as_double, zero_if_null, safe_divide
from claimcast.operators.development import CUMULATIVE_SHARE
from claimcast.sources.schemas import RUN_KEY

_ORIGIN_KEY = [*RUN_KEY, "accident_month"]


def claim_count_triangle(claims: DataFrame, runs: DataFrame) -> DataFrame:
    """Return incremental and cumulative claim counts per accident month and lag, filling gaps.

    Lags run up to the accident month's age or the horizon, whichever is smaller.
    """
    last_lag = least(months_apart("accident_month", "date_knowledge"), "horizon")
    origins = (
        claims.join(runs, RUN_KEY)
        .withColumn("last_lag", last_lag)
        .filter(col("lag_month").between(0, col("last_lag")))
        .groupBy(*_ORIGIN_KEY, "last_lag", "lag_month")
        .agg(F.sum("claim_count").alias("claims"))
        .groupBy(*_ORIGIN_KEY)
        .agg(
            F.max("last_lag").alias("last_lag"),
            map_from_entries(collect_list(struct("lag_month", "claims"))).alias(
                "by_lag"
            ),
        )
    )
    cumulative_window = Window.partitionBy(*_ORIGIN_KEY).orderBy("lag_month")
    return (
        origins.withColumn("lag_month", explode(sequence(lit(0), "last_lag")))
        .select(
            *_ORIGIN_KEY,
            "lag_month",
            zero_if_null(try_element_at("by_lag", "lag_month")).alias(
                "incremental_claims"
            ),
        )
        .withColumn(
            "cumulative_claims", F.sum("incremental_claims").over(cumulative_window)
        )
    )


def _build_development_steps(triangle: DataFrame, runs: DataFrame) -> DataFrame:
    """Extend the triangle to the horizon and add the age-to-age factor for each lag.

    ``ahead`` flags the future development steps of each accident month.
    """
    origin_window = Window.partitionBy(*_ORIGIN_KEY).orderBy("lag_month")
    lag_window = Window.partitionBy(*RUN_KEY, "lag_month")
    is_observed = col("next_claims").isNotNull()
    end_lag = when(is_observed, col("lag_month")).otherwise(col("horizon"))
    volume = F.sum(when(is_observed, col("cumulative_claims"))).over(lag_window)
    return (
        triangle.join(runs, RUN_KEY)
        .withColumn("next_claims", lead("cumulative_claims").over(origin_window))
        .withColumn("lag_month", explode(sequence("lag_month", end_lag)))
        .withColumns(
            {
                "volume": volume,
                "factor": coalesce(
                    safe_divide(F.sum("next_claims").over(lag_window), volume), lit(1.0)
                ),
                "ahead": ~is_observed & (col("lag_month") < col("horizon")),
            }
        )
    )


def _project_ultimates(steps: DataFrame, *extra_aggs: Column) -> DataFrame:
    is_latest = col("next_claims").isNull()
    factor_to_ultimate = product(when(col("ahead"), col("factor")).otherwise(1.0))
    return (
        steps.filter(is_latest)
        .groupBy(*_ORIGIN_KEY)
        .agg(
            F.min("lag_month").alias("last_lag"),
            F.max("cumulative_claims").alias("reported_claims"),
            factor_to_ultimate.alias("factor_to_ultimate"),
            *extra_aggs,
        )
        .withColumn(
            "ultimate_claims", col("reported_claims") * col("factor_to_ultimate")
        )
    )


def chain_ladder_ultimates(triangle: DataFrame, runs: DataFrame) -> DataFrame:
    """Develop each accident month to the horizon with volume-weighted factors and no tail."""
    return _project_ultimates(_build_development_steps(triangle, runs))


def chain_ladder_standard_error(triangle: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the distribution-free standard error (Mack, 1993) of each chain-ladder ultimate.

    The result is null if any future step is based on fewer than two months or non-positive volume.
    """
    lag_window = Window.partitionBy(*RUN_KEY, "lag_month")
    preceding_window = (
        Window.partitionBy(*_ORIGIN_KEY)
        .orderBy("lag_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    claims = col("cumulative_claims")
    factor = col("factor")
    is_future = col("ahead")
    deviation = when(
        claims > 0, claims * (safe_divide("next_claims", claims) - factor) ** 2
    )
    growth = coalesce(product(when(is_future, factor)).over(preceding_window), lit(1.0))
    steps = (
        _build_development_steps(triangle, runs)
        .withColumns(
            {
                "spread": F.sum(deviation).over(lag_window),
                "months": count(deviation).over(lag_window),
            }
        )
        .withColumn("projected", claims * growth)
    )

    is_estimable = (col("months") >= 2) & (least(factor, "projected", "volume") > 0)
    variance = col("spread") / (col("months") - 1)
    term = variance / factor**2 * (1 / col("projected") + 1 / col("volume"))
    projected = _project_ultimates(
        steps,
        F.sum(when(is_future & is_estimable, term).otherwise(0.0)).alias(
            "relative_variance"
        ),
        bool_and(~is_future | is_estimable).alias("known"),
    )
    std_error = F.abs("ultimate_claims") * sqrt("relative_variance")
    return projected.select(
        *_ORIGIN_KEY,
        "ultimate_claims",
        when(col("known"), std_error).alias("standard_error"),
    )


def exposure_based_ultimates(
    ultimates: DataFrame, monthly_exposure: DataFrame
) -> DataFrame:
    """Compute Cape Cod ultimates, basing unreported claims on exposure instead of sparse counts."""
    earned = monthly_exposure.select(
        *RUN_KEY, col("accounting_month").alias("accident_month"), "earned_exposure"
    )
    run_window = Window.partitionBy(*RUN_KEY)
    claims = col("claim_count")
    share = col(CUMULATIVE_SHARE)
    exposure = as_double("earned_exposure")
    has_inputs = (claims + exposure + share).isNotNull()
    frequency = safe_divide(
        F.sum(when(has_inputs, claims)).over(run_window),
        F.sum(when(has_inputs, exposure * share)).over(run_window),
    )
    return ultimates.join(earned, _ORIGIN_KEY, "left").select(
        *_ORIGIN_KEY,
        claims,
        "earned_exposure",
        frequency.alias("expected_frequency"),
        (claims + frequency * exposure * (1 - share)).alias("ultimate_claims"),
    )


def ultimate_revisions(ultimates: DataFrame) -> DataFrame:
    """Return the change in each accident month's ultimate between consecutive forecast dates."""
    revision_window = Window.partitionBy("segment", "accident_month").orderBy(
        "fc_month"
    )
    ultimate = col("ultimate_claim_count")
    return ultimates.filter(ultimate.isNotNull()).select(
        *_ORIGIN_KEY,
        ultimate,
        lag("fc_month").over(revision_window).alias("previous_fc_month"),
        (ultimate - lag(ultimate).over(revision_window)).alias("revision"),
        first(ultimate).over(revision_window).alias("first_ultimate"),
    )

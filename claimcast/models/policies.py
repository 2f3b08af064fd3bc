"""Policy-level claim frequency models based on policy attributes and claims experience."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, struct

from claimcast.functions.numbers import as_double, clamp, zero_if_null, sum_or_zero
from claimcast.models.scorecard import fit_scorecard
from claimcast.operators.claims import claim_totals
from claimcast.operators.exposure import earned_exposure_by
from claimcast.operators.joins import lookup_join
from claimcast.sources.workspace import materialize

# Center and scale used to normalize year_built.
_TYPICAL_YEAR, _YEARS_PER_STEP = 1985, 25

_MAX_PASSES = 60
_TOLERANCE = 1e-7


def policy_experience(
    policies: DataFrame,
    coded_claims: DataFrame,
    premiums: DataFrame,
    expense_loads: DataFrame,
) -> DataFrame:
    """Return a snapshot's policies with positive ``earned_exposure``, adding ``claim_count``."""
    exposure = earned_exposure_by(premiums, expense_loads, "policy_id")
    claims = claim_totals(coded_claims.filter(col("claim_count") > 0), "policy_id")
    return materialize(
        exposure.filter(col("earned_exposure") > 0)
        .join(claims, "policy_id", "left")
        .join(policies, "policy_id")
        .select(
            "policy_id",
            "state",
            "product",
            "year_built",
            "date_effective",
            "earned_exposure",
            zero_if_null("claim_count").alias("claim_count"),
        )
    )


def policy_frequency_scores(
    experience: DataFrame,
    split: date,
    year_built_bounds: tuple[int, int] = (1880, 2040),
) -> DataFrame:
    """Predict claims for policies effective on or after ``split``, training on earlier policies.

    Fits a Poisson model on state, product and year built. The year built is clamped to
    ``year_built_bounds``.
    """
    scaled_year = (
        clamp(col("year_built"), *year_built_bounds) - _TYPICAL_YEAR
    ) / _YEARS_PER_STEP
    features = experience.withColumns(
        {"built": zero_if_null(scaled_year), "undated": scaled_year.isNull()}
    )
    model = fit_scorecard(
        features.filter(col("date_effective") < split),
        "poisson",
        col("claim_count"),
        factors=["state", "product", "undated"],
        covariates=["built"],
        exposure=col("earned_exposure"),
        effect_size=0.2,
    )
    return model.predict(
        features.filter(col("date_effective") >= split), "rate"
    ).select(
        "policy_id",
        "earned_exposure",
        "claim_count",
        (as_double("earned_exposure") * col("rate")).alias("expected_claims"),
    )


def experience_rating(experience: DataFrame, prior_claims: float = 3.0) -> DataFrame:
    """Jointly estimate each market's claim frequency and each policy's experience factor.

    The factor is ``(claims + prior) / (frequency * exposure + prior)``, and the frequency is the
    market's claims divided by its factor-weighted exposure. Both equations hold exactly when the
    mean factor is 1. The reciprocal of that mean is concave and nearly linear in the frequency, so
    Newton's method converges in a few passes over the policies. Fixed-point iteration would
    converge slowly in a market with one very large policy.
    """
    policies = experience.withColumn("market", struct("state", "product"))
    frequency = col("market_frequency")
    exposure = as_double("earned_exposure")
    expected = frequency * exposure + prior_claims
    factor = (col("claim_count") + prior_claims) / expected
    markets = materialize(
        policies.groupBy("market").agg(
            (sum_or_zero("claim_count") / F.sum(exposure)).alias("market_frequency")
        )
    )
    market_count = markets.count()

    def join_market_rates(rates: DataFrame) -> DataFrame:
        return lookup_join(policies, rates, ["market"], "inner", market_count)

    mean_residual = avg((col("claim_count") - frequency * exposure) / expected)
    newton_step = mean_residual * avg(factor) / avg(factor * exposure / expected)
    for _ in range(_MAX_PASSES):
        markets = materialize(
            join_market_rates(markets)
            .groupBy("market", "market_frequency")
            .agg(newton_step.alias("step"))
            .withColumn("market_frequency", greatest(frequency + col("step"), lit(0.0)))
        )
        if markets.filter(F.abs("step") > _TOLERANCE * frequency).isEmpty():
            return join_market_rates(markets).select(
                "policy_id",
                "claim_count",
                "earned_exposure",
                frequency,
                factor.alias("experience_factor"),
            )
    raise ArithmeticError(
        f"the market frequencies did not settle in {_MAX_PASSES} passes"
    )

"""Claim-level models for late reporting, severity and actuarial catastrophe coding.

Each model takes one snapshot, trains on the data before ``split_date``, and scores the rest.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    floor,
    last_day,
    lit,
    log1p,
    unix_date,
    when,
)

from claimcast.config import DEFAULT_CONFIG, ForecastConfig
from claimcast.functions.claim_rules import CLAIM_ID
from claimcast.functions.months import months_apart
from claimcast.functions.numbers import clamp, zero_if_null, safe_divide
from claimcast.models.scorecard import Scorecard, fit_scorecard
from claimcast.operators.claims import (
    code_claims,
    explode_compact_rows,
    filter_non_catastrophe,
)
from claimcast.operators.joins import lookup_join
from claimcast.operators.runs import scenario_grid
from claimcast.sources.workspace import materialize

# A claim's vicinity is its block of grid cells and the eight adjacent blocks, within a few days.
_BLOCK_SIDE = 2
_VICINITY_RADIUS_DAYS = 2
_BLOCK_DAY_KEY = ["block_x", "block_y", "day"]


def late_report_scores(coded_claims: DataFrame, split_date: date) -> DataFrame:
    """Predict the probability that a non-catastrophe claim is reported after its loss month.

    Fits a logistic regression on peril, product, state, source and days left in the loss month.
    """
    days_left = datediff(last_day("loss_date"), "loss_date")
    claims = (
        filter_non_catastrophe(coded_claims)
        .filter(col("lag_month") >= 0)
        .withColumns(
            {
                "is_late": col("lag_month") > 0,
                "month_left": days_left / 30,
                "log_days_left": log1p(days_left),
            }
        )
    )
    model = fit_scorecard(
        claims.filter(col("loss_date") < split_date),
        "binomial",
        col("is_late"),
        factors=["peril", "product", "state", "tbl_source"],
        covariates=["month_left", "log_days_left"],
        effect_size=0.5,
    )
    scored = model.predict(
        claims.filter(col("loss_date") >= split_date), "late_probability"
    )
    return scored.select(*CLAIM_ID, "loss_date", "is_late", "late_probability")


def severity_scores(
    coded_claims: DataFrame, split_date: date, trend_years: float = 5
) -> DataFrame:
    """Predict the total cost per non-catastrophe claim, training on claims closed with payment.

    Fits a gamma regression on peril, state, product and an annual trend. The trend is clamped to
    ``trend_years`` either side of ``split_date`` because older loss dates are mostly placeholders.
    """
    is_settled = (col("claim_status") == "closed") & (col("total_incurred") > 0)
    years = months_apart(lit(split_date), "loss_date") / 12
    claims = (
        filter_non_catastrophe(coded_claims)
        .filter(col("claim_count") > 0)
        .withColumns(
            {
                "actual_severity": when(
                    is_settled, safe_divide("total_incurred", "claim_count")
                ),
                "years": clamp(years, -trend_years, trend_years),
                "long_ago": years < -trend_years,
            }
        )
    )
    model = fit_scorecard(
        claims.filter(is_settled & (col("loss_date") < split_date)),
        "gamma",
        col("actual_severity"),
        factors=["peril", "state", "product", "long_ago"],
        covariates=["years"],
    )
    scored = model.predict(
        claims.filter(col("loss_date") >= split_date), "expected_severity"
    )
    return scored.select(*CLAIM_ID, "loss_date", "actual_severity", "expected_severity")


def with_vicinity(coded_claims: DataFrame, claims: DataFrame) -> DataFrame:
    """Add log-scaled counts of neighboring ``claims`` to each row of ``coded_claims``.

    ``nearby`` counts claims close in both location and time, and ``nearby_coded`` counts the
    subset with an event code. ``local`` counts claims in the same area across all dates, which
    distinguishes an event from a densely populated area. Counts are aggregated by grid block to
    avoid a pairwise self-join of claims.
    """
    key_columns = {
        "block_x": floor(col("grid_x") / _BLOCK_SIDE),
        "block_y": floor(col("grid_y") / _BLOCK_SIDE),
        "day": unix_date("date_of_loss"),
    }
    block_day_counts = (
        claims.withColumns(key_columns)
        .dropna(subset=_BLOCK_DAY_KEY)
        .groupBy(*_BLOCK_DAY_KEY)
        .agg(count("*").alias("claims"), count("cat_code").alias("coded"))
    )
    block_window = Window.partitionBy("block_x", "block_y")
    rolling_window = block_window.orderBy("day").rangeBetween(
        -_VICINITY_RADIUS_DAYS, _VICINITY_RADIUS_DAYS
    )
    count_columns = {
        "nearby": F.sum("claims").over(rolling_window),
        "nearby_coded": F.sum("coded").over(rolling_window),
        "local": F.sum("claims").over(block_window),
    }
    vicinity = materialize(
        scenario_grid(block_day_counts, east=(-1, 0, 1), north=(-1, 0, 1))
        .groupBy(
            (col("block_x") + col("east")).alias("block_x"),
            (col("block_y") + col("north")).alias("block_y"),
            "day",
        )
        .agg(
            F.sum("claims").alias("claims"),
            F.sum("coded").alias("coded"),
            bool_or((col("east") == 0) & (col("north") == 0)).alias("occupied"),
        )
        .withColumns(count_columns)
        .filter("occupied")
        .select(*_BLOCK_DAY_KEY, *count_columns)
    )
    joined = lookup_join(
        coded_claims.withColumns(key_columns),
        vicinity,
        _BLOCK_DAY_KEY,
        probe=claims.withColumns(key_columns),
    )
    return joined.withColumns(
        {name: F.round(log1p(zero_if_null(name)), 1) for name in count_columns}
    )


def catastrophe_scores(
    claims: DataFrame,
    cat_coding: DataFrame,
    split_date: datetime,
    model_folder: str,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Predict the probability that an actuary codes a claim as a catastrophe, to rank reviews.

    Fits a logistic regression on peril, event code and vicinity, using decisions saved before
    ``split_date``. The model is saved to ``model_folder`` and reloaded to score all other rows.
    """
    coded_before_split = col("cat_ind").isNotNull() & (col("coded_at") < split_date)
    reviews = cat_coding.withColumn("teaches", coded_before_split)
    coded_claims = code_claims(claims, reviews, config, compact=True, carry=["teaches"])
    features_df = with_vicinity(coded_claims, claims).withColumns(
        {"event_code": col("cat_code") != "", "located": col("nearby") > 0}
    )
    is_training = col("teaches").eqNullSafe(True)
    fit_scorecard(
        explode_compact_rows(features_df.filter(is_training)),
        "binomial",
        col("cat_ind"),
        factors=["peril", "event_code", "located"],
        covariates=["nearby", "nearby_coded", "local"],
        effect_size=1.0,
    ).save(claims.sparkSession, model_folder)
    model = Scorecard.load(claims.sparkSession, model_folder)
    scored = model.predict(features_df.filter(~is_training), "cat_probability")
    return explode_compact_rows(scored).select(*CLAIM_ID, "cat_ind", "cat_probability")

"""Claim preparation: join the actuarial coding, flag catastrophes, and aggregate by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from claimcast.config import DEFAULT_CONFIG, ForecastConfig, ZeroTrim
from claimcast.functions.claim_rules import claim_key, is_presumed_catastrophe
from claimcast.functions.months import month_start, months_apart
from claimcast.operators.joins import lookup_join
from claimcast.operators.runs import run_snapshots

# The grain of :func:`monthly_claims`.
MONTHLY_CLAIMS_KEY = [
    "date_knowledge",
    "peril",
    "peril_group",
    "for_counts",
    "for_pattern",
    "accident_month",
    "report_month",
]
_COPIES_PER_ARRAY = 10_000


def normalize_claim_key(
    claims: DataFrame, padded_sources: Sequence[str], zero_trim: ZeroTrim = "leading"
) -> DataFrame:
    """Add ``claim_key``, the claim number with zero padding stripped for ``padded_sources``."""
    return claims.withColumn("claim_key", claim_key(padded_sources, zero_trim))


def add_coding_claim_key(cat_coding: DataFrame) -> DataFrame:
    """Replace ``claim_number`` with a string ``claim_key``, dropping reviews where it is null."""
    return (
        cat_coding.filter(col("claim_number").isNotNull())
        .withColumn("claim_key", col("claim_number").cast("string"))
        .drop("claim_number")
    )


def apply_cat_coding(
    claims: DataFrame,
    cat_coding: DataFrame,
    compact: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Left join claims to their reviews on ``claim_key`` and derive the date columns.

    Adds the review's ``cat_ind``, ``recoded_loss_date`` and ``carry`` columns, ``loss_date``
    (the recoded date, falling back to the original), ``accident_month``, ``report_month`` and
    ``lag_month``. Claims without a review are retained.

    Identical reviews are deduplicated before the join. With ``compact`` they are not expanded
    again, and ``copies`` holds the number of claim-review pairs each row represents. This
    preserves totals while avoiding join fan-out from duplicates on both sides.
    """
    reviews = (
        add_coding_claim_key(cat_coding)
        .groupBy("claim_key", "cat_ind", "recoded_loss_date", *carry)
        .agg(count("*").alias("copies"))
    )
    loss_date = coalesce("recoded_loss_date", "date_of_loss")
    joined = lookup_join(claims, reviews, ["claim_key"], lookup_rows=cat_coding.count())
    coded_claims = joined.withColumns(
        {
            "copies": coalesce("copies", lit(1)),
            "loss_date": loss_date,
            "accident_month": month_start(loss_date),
            "report_month": month_start("date_first_notice_of_loss"),
            "lag_month": months_apart(loss_date, "date_first_notice_of_loss"),
        }
    )
    return coded_claims if compact else explode_compact_rows(coded_claims)


def explode_compact_rows(coded_claims: DataFrame) -> DataFrame:
    """Explode each compact row into one row per claim-review pair."""
    # Explode in two steps to keep the arrays small for claims with many reviews.
    remaining_counts = sequence("copies", lit(1), lit(-_COPIES_PER_ARRAY))
    ones = array_repeat(lit(1), least("copies", lit(_COPIES_PER_ARRAY)).cast("int"))
    return coded_claims.withColumn("copies", explode(remaining_counts)).withColumn(
        "copies", explode(ones)
    )


def classify_catastrophe(claims: DataFrame, cat_perils: Sequence[str]) -> DataFrame:
    """Add the ``cat`` flag ('Y' or 'N'). Actuarial coding overrides the peril and event code."""
    is_catastrophe = coalesce("cat_ind", is_presumed_catastrophe(cat_perils))
    return claims.withColumn("cat", when(is_catastrophe, "Y").otherwise("N"))


def code_claims(
    claims: DataFrame,
    cat_coding: DataFrame,
    config: ForecastConfig = DEFAULT_CONFIG,
    compact: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Normalize the claim number, apply the coding sheet and flag catastrophes."""
    keyed_claims = normalize_claim_key(claims, config.padded_sources)
    coded_claims = apply_cat_coding(keyed_claims, cat_coding, compact, carry)
    return classify_catastrophe(coded_claims, config.cat_perils)


def filter_non_catastrophe(coded_claims: DataFrame) -> DataFrame:
    """Return the non-catastrophe claims, which are the ones the forecast covers."""
    return coded_claims.filter(col("cat") == "N")


def scale_by_multiplicity(measure: str) -> Column:
    """Multiply ``measure`` by the number of claim-review pairs the row represents."""
    return col(measure) * col("copies")


def claim_totals(coded_claims: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the row count and total claim weight of non-catastrophe claims per group."""
    return (
        filter_non_catastrophe(coded_claims)
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(scale_by_multiplicity("claim_count")).alias("claim_count"),
        )
    )


def monthly_claims(
    claims: DataFrame, cat_coding: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate claims to the monthly totals used by all forecast stages in one scan and join.

    The pattern stage may strip zero padding differently from the counting stages and therefore
    match different reviews. A claim is looked up twice only if its two join keys differ;
    ``for_counts`` and ``for_pattern`` indicate which stages each total applies to.
    """
    counts_key = col("counts_key")
    pattern_key = col("pattern_key")
    join_keys = when(counts_key != pattern_key, array(counts_key, pattern_key))
    keyed_claims = (
        claims.withColumns(
            {
                "counts_key": claim_key(config.padded_sources),
                "pattern_key": claim_key(
                    config.padded_sources, config.pattern_zero_trim
                ),
            }
        )
        .withColumn("claim_key", explode(join_keys.otherwise(array(counts_key))))
        .withColumns(
            {
                "for_counts": counts_key.eqNullSafe(col("claim_key")),
                "for_pattern": pattern_key.eqNullSafe(col("claim_key")),
            }
        )
    )
    coded_claims = apply_cat_coding(keyed_claims, cat_coding, compact=True)
    return claim_totals(
        classify_catastrophe(coded_claims, config.cat_perils), *MONTHLY_CLAIMS_KEY
    )


def _prepare_peril_map(peril_map: DataFrame) -> DataFrame:
    return (
        peril_map.select("raw_peril", "mapped_peril").toDF("peril", "segment").dropna()
    )


def map_perils(totals: DataFrame, peril_map: DataFrame) -> DataFrame:
    """Add ``segment``, with one row per matching ``peril`` mapping. Unmapped perils are dropped."""
    return totals.join(_prepare_peril_map(peril_map), "peril")


def assign_segment(
    totals: DataFrame, runs: DataFrame, peril_map: DataFrame | None = None
) -> DataFrame:
    """Join claim totals to runs on snapshot and segment.

    The segment comes from ``peril_map`` if provided, otherwise from the claims' ``peril_group``.
    """
    if peril_map is None:
        segmented = totals.withColumn("segment", col("peril_group"))
    else:
        segmented = map_perils(totals, peril_map)
    return segmented.join(run_snapshots(runs), ["date_knowledge", "segment"])


def select_for_runs(
    claims: DataFrame, runs: DataFrame, peril_map: DataFrame
) -> DataFrame:
    """Join claims to runs like :func:`assign_segment`, avoiding peril skew on large inputs."""
    run_perils = run_snapshots(runs).join(_prepare_peril_map(peril_map), "segment")
    return lookup_join(claims, run_perils, ["date_knowledge", "peril"], "inner")

"""Claim keys and catastrophe classification rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, ltrim, when

from claimcast.config import ZeroTrim

# Composite key: a claim number identifies a claim only within its source system.
CLAIM_ID = ["tbl_source", "claim_number"]

_TRIM_FUNCTIONS = {"leading": ltrim, "both": btrim}


def claim_key(padded_sources: Sequence[str], zero_trim: ZeroTrim = "leading") -> Column:
    """Return the coding sheet join key: the claim number, with zeros trimmed for padded sources."""
    stripped = _TRIM_FUNCTIONS[zero_trim]("claim_number", lit("0"))
    is_padded = col("tbl_source").isin(*padded_sources)
    return when(is_padded, stripped).otherwise(col("claim_number"))


def is_presumed_catastrophe(cat_perils: Sequence[str]) -> Column:
    """Return whether the claim is a catastrophe before any actuarial override. Never null."""
    return col("peril").isin(*cat_perils).eqNullSafe(True) | col("cat_code").isNotNull()


def first_matching_cat_rule(cat_perils: Sequence[str]) -> Column:
    """Return the name of the first catastrophe rule that matches the claim."""
    return (
        when(col("cat_ind"), "override_yes")
        .when(~col("cat_ind"), "override_no")
        .when(col("peril").isin(*cat_perils), "wind_hail")
        .when(col("cat_code").isNotNull(), "cat_code")
        .otherwise("none")
    )

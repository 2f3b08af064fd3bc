"""Audits of manually maintained lookup tables for duplicate, missing and inconsistent keys.

Facts are pre-aggregated by join key, so a skewed key contributes only one row to the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from claimcast.functions.claim_rules import claim_key
from claimcast.functions.numbers import zero_if_null, sum_or_zero
from claimcast.operators.claims import add_coding_claim_key


def find_duplicate_keys(
    name: str, lookup: DataFrame, facts: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the duplicate keys in ``lookup`` and the number of extra rows a join would produce."""
    duplicates = (
        lookup.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("lookup_rows"))
        .filter(col("lookup_rows") > 1)
    )
    fact_rows = zero_if_null("count")
    return duplicates.join(
        facts.groupBy(*join_keys).count(), list(join_keys), "left"
    ).select(
        lit(name).alias("lookup"),
        concat_ws("|", *join_keys).alias("lookup_key"),
        "lookup_rows",
        fact_rows.alias("fact_rows"),
        (fact_rows * (col("lookup_rows") - 1)).alias("extra_rows"),
    )


def unmatched_keys(
    name: str, lookup: DataFrame, facts: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Count fact rows per snapshot whose join key contains a null or has no match in ``lookup``."""
    lookup_keys = lookup.select(*join_keys).distinct().withColumn("known", lit(True))
    has_null_key = array_contains(
        array(*(isnull(column) for column in join_keys)), True
    )
    is_unmatched = ~has_null_key & col("known").isNull()
    return (
        facts.groupBy("date_knowledge", *join_keys)
        .count()
        .join(lookup_keys, list(join_keys), "left")
        .groupBy(lit(name).alias("link"), "date_knowledge")
        .agg(
            F.sum("count").alias("row_count"),
            sum_or_zero(when(has_null_key, col("count"))).alias("null_key_rows"),
            sum_or_zero(when(is_unmatched, col("count"))).alias("unmatched_rows"),
            count_if(is_unmatched).alias("unmatched_keys"),
        )
    )


def claim_key_trim_audit(
    claims: DataFrame, cat_coding: DataFrame, padded_sources: Sequence[str]
) -> DataFrame:
    """Find padded claim numbers whose coding matches change if trailing zeros are also trimmed."""
    leading_key = claim_key(padded_sources, "leading")
    both_key = claim_key(padded_sources, "both")
    coding_counts = add_coding_claim_key(cat_coding).groupBy("claim_key").count()
    candidates = (
        claims.filter(col("tbl_source").isin(*padded_sources))
        .filter(col("claim_number").endswith("0") & (leading_key != both_key))
        .groupBy(
            "claim_number", leading_key.alias("leading_key"), both_key.alias("both_key")
        )
        .agg(count("*").alias("claim_rows"), F.max("date_knowledge").alias("last_seen"))
    )
    return (
        candidates.join(
            coding_counts.toDF("leading_key", "leading_matches"), "leading_key", "left"
        )
        .join(coding_counts.toDF("both_key", "both_matches"), "both_key", "left")
        .dropna(how="all", subset=["leading_matches", "both_matches"])
        .select(
            "claim_number",
            "leading_key",
            "both_key",
            zero_if_null("leading_matches").alias("leading_matches"),
            zero_if_null("both_matches").alias("both_matches"),
            "claim_rows",
            "last_seen",
        )
    )


def peril_mapping_reconciliation(claims: DataFrame, peril_map: DataFrame) -> DataFrame:
    """Reconcile claim peril groups with the peril map, labeling each agree, differ or unmapped."""
    group_keys = ["date_knowledge", "peril", "peril_group"]
    mappings = peril_map.withColumnRenamed("raw_peril", "peril").dropna().distinct()
    verdict = (
        when(col("mapped_peril").isNull(), "unmapped")
        .when(col("mapped_peril") == col("peril_group"), "agree")
        .otherwise("differ")
    )
    return (
        claims.groupBy(*group_keys)
        .agg(
            count("*").alias("row_count"),
            sum_or_zero("claim_count").alias("claim_count"),
        )
        .join(mappings, "peril", "left")
        .select(
            *group_keys,
            "mapped_peril",
            verdict.alias("verdict"),
            "row_count",
            "claim_count",
        )
    )

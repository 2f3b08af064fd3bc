"""Skew-aware joins between fact tables and lookup tables that may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from claimcast.operators.partitions import (
    estimate_hot_key_hashes,
    partition_count,
    bypass_merge_partition_count,
)

BROADCAST_ROWS_SETTING = "spark.claimcast.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    lookup_rows: int | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware left or inner equi-join, with the same result as a regular join.

    A lookup of at most ``spark.claimcast.broadcastRows`` rows is broadcast to avoid shuffling the
    fact table. A larger one uses a shuffled hash join. Hot keys (e.g. a master policy, a
    placeholder number or null) are salted across partitions, and their lookup rows are replicated.
    Both strategies are hash joins, so the fact table is never sorted. Each task holds only its
    partition of a shuffled lookup: up to about ``spark.claimcast.taskRows`` rows, or all rows of
    one key. Shuffle writes of the fact table are also streamed, unless the lookup size or core
    count requires more partitions than ``spark.shuffle.sort.bypassMergeThreshold``.

    Args:
        fact_df: The large side. Filter it first: salting blocks predicate pushdown.
        lookup_df: A lookup table with narrow rows.
        join_keys: Names of the join key columns on both sides.
        how: ``"left"`` or ``"inner"``.
        lookup_rows: An upper bound on the lookup's row count, if cheaper than counting it.
        probe: A DataFrame to sample for hot keys, if cheaper to compute than ``fact_df``.
    """
    spark = fact_df.sparkSession
    row_count = lookup_df.count() if lookup_rows is None else lookup_rows
    if row_count <= _broadcast_rows(fact_df):
        return fact_df.join(broadcast(lookup_df), list(join_keys), how)

    num_partitions = max(
        bypass_merge_partition_count(spark), partition_count(spark, row_count)
    )
    hot_key_hashes = estimate_hot_key_hashes(
        fact_df if probe is None else probe, join_keys
    )
    if not hot_key_hashes:
        return _hash_join(fact_df, lookup_df, join_keys, how, num_partitions)
    is_hot_key = xxhash64(*join_keys).isin(hot_key_hashes)
    num_salts = when(is_hot_key, 4 * num_partitions).otherwise(1)
    # Salt by input partition ID, which, unlike a random salt, is stable across task retries.
    salted_fact_df = fact_df.withColumn("salt", spark_partition_id() % num_salts)
    replicated_lookup_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _hash_join(
        salted_fact_df, replicated_lookup_df, [*join_keys, "salt"], how, num_partitions
    ).drop("salt")


def prefilter(
    fact_df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Filter ``fact_df`` with a Bloom filter of ``keys_df``, without shuffling the fact table.

    The filter is broadcast and has at most ``spark.claimcast.broadcastRows`` 64-bit words. Matching
    rows are never dropped. The false positive rate is low up to ten keys per word, then rises.
    """
    key_hash = xxhash64(*join_keys)
    word_index = pmod(key_hash, lit(max(_broadcast_rows(fact_df), 1))).alias(
        "bloom_word"
    )
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, shift).cast("int")
        )
        for shift in (40, 46, 52)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter_df = keys_df.groupBy(word_index).agg(
        bit_or(bitmask).alias("bloom_bits")
    )
    joined_df = fact_df.select("*", word_index).join(
        broadcast(bloom_filter_df), "bloom_word"
    )
    return joined_df.filter(bitmask.bitwiseAND(col("bloom_bits")) == bitmask).select(
        *fact_df.columns
    )


def _hash_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    num_partitions: int,
) -> DataFrame:
    # The hash table cannot spill, so set an explicit partition count to prevent coalescing.
    # Spark would raise that count to the session's if the join read directly from two shuffles, so
    # rename the lookup columns before the shuffle and restore them between it and the join.
    renamed_df = lookup_df.toDF(*(f"held_{name}" for name in lookup_df.columns))
    repartitioned_df = renamed_df.repartition(
        num_partitions, *(f"held_{name}" for name in join_keys)
    )
    build_side_df = repartitioned_df.toDF(*lookup_df.columns).hint("shuffle_hash")
    return fact_df.repartition(num_partitions, *join_keys).join(
        build_side_df, list(join_keys), how
    )


def _broadcast_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )

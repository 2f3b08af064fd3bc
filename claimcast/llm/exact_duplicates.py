"""Exact duplicate detection using Patricia tries keyed on the full document text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from claimcast.llm.frames import (
    PassthroughColumns,
    join_totals_salted,
    salt_hot_ids,
    get_shuffle_partitions,
    text_or_empty,
)
from claimcast.llm.patricia import Entry, PatriciaTrie
from claimcast.sources.workspace import materialize

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]"

_ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "settled": pa.bool_(),
    }
)
_BATCH_BYTES = 4 << 20


def mark_exact_duplicates(docs: DataFrame, trie_bytes: int = 64 << 20) -> DataFrame:
    """Mark documents whose texts are equal after collapsing ASCII whitespace to single spaces.

    Each input partition first combines duplicates map-side in a trie, so even a text that makes up
    a third of the corpus is shuffled only once per trie. The distinct texts are then partitioned by
    length and hash, and each partition's trie resolves the canonical ids. Texts are compared in
    full; their SHA-256 is only the key for joining the results back to the rows.

    Each input row is returned once, and empty input returns an empty DataFrame. Null text is
    treated as empty. Exactly one row per group is marked as kept: the one with the smallest id,
    with nulls last and ties broken arbitrarily. Texts are never truncated.

    Args:
        docs: DataFrame with an integer ``doc_id`` column and a ``text`` column.
        trie_bytes: Memory limit per trie. Above it, subtrees spill to the shared folder and are
            resolved in another pass with more partitions. Does not affect the result.

    Returns:
        The input columns followed by ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``,
        which replace input columns of the same names.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    key = regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ").cast(
        "binary"
    )
    entries = passthrough.rows.select(
        key, col("doc_id").cast("long"), lit(1).cast("long")
    )
    canonical_df = _resolve_canonical_ids(
        entries.toDF("key", "keep_id", "group_size"), trie_bytes
    )

    digest = coalesce(sha2(key, 256), lit(""))
    salted_df = salt_hot_ids(passthrough.rows, "doc_id").withColumn(
        "text_sha256", digest
    )
    return passthrough.restore(
        _mark_duplicate_rows(salted_df, canonical_df),
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )


def _mark_duplicate_rows(df: DataFrame, canonical_df: DataFrame) -> DataFrame:
    """Join each row to its text's canonical id, and mark one row with that id as kept.

    Unsalted rows with the same id share a salt bucket (``lane``), whose first row is kept. For
    salted ids, the row with the lowest salt (``copy``) is kept.
    """
    is_salted = col("copy") > 0
    doc_id = col("doc_id")
    canonical_salt = min_by("copy", struct(doc_id.isNull(), doc_id, "copy")).alias(
        "lowest"
    )
    tiebreak_df = df.where(is_salted).groupBy("text_sha256").agg(canonical_salt)
    canonical_df = canonical_df.join(tiebreak_df, "text_sha256", "left")
    joined_df = join_totals_salted(
        df, canonical_df, ["text_sha256"], "group_size", "doc_id", "copy"
    )
    bucket_window = Window.partitionBy("text_sha256", "lane").orderBy(
        doc_id.asc_nulls_last()
    )
    is_first_in_bucket = row_number().over(bucket_window) == 1
    is_first = when(is_salted, col("copy") == col("lowest")).otherwise(
        is_first_in_bucket
    )
    return joined_df.withColumn("kept", doc_id.eqNullSafe(col("keep_id")) & is_first)


def _resolve_canonical_ids(entries: DataFrame, trie_bytes: int) -> DataFrame:
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    num_partitions = get_shuffle_partitions(entries)
    pending_df = entries.mapInArrow(
        partial(_process_in_batches, _combine_entries, trie_bytes), schema
    )
    is_final, pass_results = col("settled"), []
    while True:
        partitioned_df = pending_df.repartition(
            num_partitions, octet_length("key"), xxhash64("key")
        )
        merged_df = partitioned_df.mapInArrow(
            partial(_process_in_batches, _finalize_entries, trie_bytes), schema
        )
        result_df = materialize(
            merged_df.select(
                when(~is_final, col("key")).alias("key"),
                "keep_id",
                "group_size",
                when(is_final, sha2("key", 256)).alias("text_sha256"),
            )
        )
        pass_results.append(result_df.where(col("key").isNull()).drop("key"))
        pending_df = result_df.where(col("key").isNotNull())
        if not pending_df.count():
            return reduce(DataFrame.unionByName, pass_results)
        num_partitions *= 2


def _combine_entries(
    entries: Iterable[Entry], trie_bytes: int
) -> Iterator[tuple[Entry, bool]]:
    """Combine duplicates map-side, flushing the trie whenever it exceeds ``trie_bytes``."""
    trie = PatriciaTrie()
    for entry in entries:
        trie.insert(*entry)
        if trie.size > trie_bytes:
            yield from ((merged, False) for merged in trie.entries())
            trie = PatriciaTrie()
    yield from ((merged, False) for merged in trie.entries())


def _finalize_entries(
    entries: Iterable[Entry], trie_bytes: int
) -> Iterator[tuple[Entry, bool]]:
    """Finalize the entries that remain in the trie, and defer spilled subtrees to the next pass."""
    trie = PatriciaTrie()
    for entry in entries:
        if not trie.accepts(entry[0]):
            yield entry, False
            continue
        trie.insert(*entry)
        if trie.size > trie_bytes:
            yield from ((spilled, False) for spilled in trie.spill(trie_bytes * 3 // 4))
    yield from ((finalized, True) for finalized in trie.entries())


def _process_in_batches(
    work: Callable, trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run :func:`_combine_entries` or :func:`_finalize_entries` over a partition.

    The output is yielded in batches of bounded size.
    """
    entries = (
        entry
        for batch in batches
        for entry in zip(
            *batch.select(["key", "keep_id", "group_size"]).to_pydict().values()
        )
    )
    rows, buffered_bytes = [], 0
    for entry, is_final in work(entries, trie_bytes):
        rows.append(dict(zip(_ENTRY_SCHEMA.names, (*entry, is_final))))
        buffered_bytes += len(entry[0]) + 64
        if buffered_bytes > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

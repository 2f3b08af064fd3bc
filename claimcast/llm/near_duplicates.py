"""Near-duplicate detection: an exact Jaccard join on word shingles, then connected components."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from claimcast.llm.arrays import lengths_to_offsets
from claimcast.llm.frames import PassthroughColumns, join_totals_salted, text_or_empty
from claimcast.llm.shards import SHARD_BYTES, Shards, lookup_key_frequencies
from claimcast.llm.shingles import build_shingle_sets
from claimcast.llm.token_groups import find_link_components, linked_sets, spanning_links
from claimcast.operators.joins import lookup_join
from claimcast.sources.workspace import materialize

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "node": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.int64(),
        "family": pa.int64(),
        "centrality": pa.float32(),
        "prefix": pa.list_(pa.int64()),
        "tokens": pa.binary(),
    }
)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    group_size: int = 256,
    shard_bytes: int = SHARD_BYTES,
    count_links: bool = True,
) -> DataFrame:
    """Link documents with similar word shingle sets and label the connected components.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle is
    treated as a single shingle. Shingles are compared by 64-bit hash; there is no other
    approximation, and no link is missed.

    A first pass computes global shingle frequencies, which are used to order shingles by rarity
    and prune documents with too many unique shingles. Documents that differ only in unique
    shingles, including exact duplicates, collapse into one set.
    :mod:`claimcast.llm.token_groups` runs the similarity join on these sets.

    The output has one row per input row, so empty input gives empty output. A text that is null or
    has no words has no shingles or links. A row with a null id has no links and a null component.
    Duplicate rows are separate documents and link to each other. Texts are never truncated.

    Args:
        docs: Rows with an integer ``doc_id`` and a ``text``. Other columns are ignored.
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity, as a percentage, for two documents to link.
        group_size: Approximate number of sets per group. Does not affect the result.
        shard_bytes: Bytes of text a task holds at a time. Does not affect the result.
        count_links: Whether to return ``n_links``. Counting links among ``n`` distinct, mutually
            similar sets takes about ``n * n / group_size`` group probes, in tasks of bounded
            size. Disabling it gives the same clusters and skips probes among connected sets.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component,
        including the document's own) and ``n_links`` (the number of directly linked documents).
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    rows = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    shards = Shards(rows, shard_bytes)
    shingle_counts = shards.census(
        lambda table: build_shingle_sets(table["text"], shingle_words)[0]
    )
    build_profiles = partial(
        _build_shingle_profiles, width=shingle_words, percent=min_percent
    )
    profiles = materialize(
        shards.revisit(
            shingle_counts, build_profiles, from_arrow_schema(_PROFILE_SCHEMA)
        )
    )

    candidates = profiles.where(col("digest").isNotNull())
    representatives = profiles.where(col("tokens").isNotNull())
    sets = materialize(
        candidates.groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
        )
        .join(
            representatives.select(
                "node", "size", "shared", "family", "centrality", "prefix"
            ),
            "node",
        )
    )
    similarity_join = linked_sets if count_links else spanning_links
    links = similarity_join(
        sets, representatives.select("node", "tokens"), min_percent, group_size
    )
    clusters = _assign_clusters(sets, materialize(links), min_percent)

    clustered = join_totals_salted(
        candidates.select("doc_id", "size", "node", "digest"),
        clusters,
        ["digest"],
        "copies",
        "node",
    )
    singletons = profiles.where(col("digest").isNull()).select("doc_id", "size")
    component = when(col("n_links") > 0, col("component_id")).otherwise(col("doc_id"))
    result = clustered.unionByName(singletons, allowMissingColumns=True).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest ``doc_id`` in each near-duplicate cluster.

    See :func:`cluster_near_duplicates`. All columns are preserved. Rows that share an id are kept
    or dropped together. Rows with a null id or no words are kept.
    """
    clusters = cluster_near_duplicates(
        docs, shingle_words, min_percent, count_links=False
    )
    duplicates = clusters.where(col("component_id") < col("doc_id"))
    dropped_ids = materialize(
        duplicates.select("doc_id", lit(True).alias("dropped")).distinct()
    )
    passthrough = PassthroughColumns(docs, "doc_id")
    flagged = lookup_join(passthrough.rows, dropped_ids, ["doc_id"])
    return passthrough.restore(flagged.where(col("dropped").isNull()))


def _build_shingle_profiles(
    shard: int, docs: pa.Table, census: pa.Table, width: int, percent: int
) -> pa.Table:
    """Return shingle counts, digests for link candidates, and tokens once per distinct digest."""
    shingles, offsets = build_shingle_sets(docs["text"], width)
    frequencies = lookup_key_frequencies(shingles, census)
    is_shared = frequencies > 1
    shingles = shingles[is_shared]
    frequencies = frequencies[is_shared]
    bounds = lengths_to_offsets(is_shared)[offsets].tolist()
    sizes = np.diff(offsets).tolist()

    profiles, seen_digests = [], set()
    for row, (doc_id, size) in enumerate(zip(docs["doc_id"].to_pylist(), sizes)):
        profile = {"doc_id": doc_id, "size": size}
        doc_slice = slice(bounds[row], bounds[row + 1])
        tokens = shingles[doc_slice]
        overlap_slack = len(tokens) - (percent * size + 99) // 100
        if size and overlap_slack >= 0 and doc_id is not None:
            digest = xxh3_128_digest(tokens.tobytes() + size.to_bytes(8))
            profile |= {"node": shard << 32 | row, "digest": digest}
            if digest not in seen_digests:
                seen_digests.add(digest)
                by_rarity = tokens[
                    np.argsort(frequencies[doc_slice], kind="stable")
                ].view(np.int64)
                # The family is a MinHash of the more frequent tokens, which small edits rarely change.
                profile |= {
                    "shared": len(tokens),
                    "family": by_rarity[overlap_slack:].min(),
                    "centrality": float(frequencies[doc_slice].sum()) / size**0.5,
                    "prefix": by_rarity[: overlap_slack + 1],
                    "tokens": tokens.tobytes(),
                }
        profiles.append(profile)
    return pa.Table.from_pylist(profiles, _PROFILE_SCHEMA)


def _assign_clusters(sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """For each set, return the smallest id in its component and its per-document link count."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    copies_are_linked = 100 * col("shared") >= percent * (
        2 * col("size") - col("shared")
    )
    intra_set_links = when(copies_are_linked, col("copies") - 1).otherwise(0)
    labeled = materialize(
        sets.join(find_link_components(links), "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "digest",
            "copies",
            "first_id",
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + intra_set_links).alias("n_links"),
        )
    )
    components = labeled.groupBy("component").agg(
        F.min("first_id").alias("component_id"), count("*").alias("sets")
    )
    clustered = join_totals_salted(labeled, components, ["component"], "sets", "digest")
    return clustered.select("digest", "copies", "component_id", "n_links")

"""An exact Jaccard self-join of token sets using a token-group matrix (Li, Yu and Koudas, 2021).

Similar sets are grouped, and each group is represented by the union of its members' tokens. A
query's overlap with that union is an upper bound on its overlap with any member, so most groups
are pruned. The bound is applied twice. First, a sparse matrix of the rarest tokens, stored as a
DataFrame, selects a few candidate groups for each set. Then each candidate group's full union
determines whether its members need to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from claimcast.llm.arrays import run_start_mask
from claimcast.llm.frames import join_totals_salted
from claimcast.operators.components import connected_components
from claimcast.sources.workspace import materialize

_LINK_SCHEMA = pa.schema(
    {"node": pa.int64(), "neighbor": pa.int64(), "links": pa.int64()}
)
_TOKENS_PER_SLOT = 2048
_ROWS_PER_BATCH = 4096
_EDGES_PER_TASK = 10_000
_GROUPS_IN_LARGE_FAMILY = 8


def linked_sets(
    sets: DataFrame, tokens: DataFrame, percent: int, group_size: int
) -> DataFrame:
    """Find all pairs of sets whose Jaccard similarity is at least ``percent`` percent.

    Args:
        sets: One row per set, with its ``node`` id, ``size``, number of ``copies``, a ``family``
            key that similar sets tend to share, its ``centrality`` in that family, the number of
            its tokens ``shared`` with any other set, and a ``prefix``: enough of the rarest shared
            tokens, in a global order, that any two linked sets have one in common.
        tokens: The ``tokens`` of each ``node``, as sorted 64-bit integers in one byte string.
            Tokens unique to one set may be omitted.
        percent: Minimum Jaccard similarity for a link, as a percentage.
        group_size: Approximate number of sets per group, and of sets that probe it in one task.
            Large sets count as several.

    Returns:
        Rows of ``node``, ``neighbor`` and ``links`` rather than the pairs themselves. A node's
        ``links`` sum to the total copies of all sets linked to it. The rows with a ``neighbor``
        form the same connected components as the full set of links.
    """
    return _find_all_links(
        _assign_groups(sets, group_size), tokens, percent, group_size
    )


def spanning_links(
    sets: DataFrame, tokens: DataFrame, percent: int, group_size: int
) -> DataFrame:
    """Find enough links to span the components of :func:`linked_sets` without checking every pair.

    First, the center of each large family (its set with the highest ``centrality``) probes all its
    candidate groups. This connects most of the family at the cost of one probe per group. The sets
    are then regrouped by connected component, and the exact join that follows skips only the pairs
    within the same component.

    Returns:
        Rows as from :func:`linked_sets`, but ``links`` only indicates whether a node has any.
    """
    members = _assign_groups(sets, group_size)
    is_large_family = col("family_seats") > _GROUPS_IN_LARGE_FAMILY * group_size
    centers = members.filter(is_large_family & col("is_center"))
    if centers.isEmpty():
        return _find_all_links(members, tokens, percent, group_size)

    lowest_sort_key = col("place").withField("family_seats", lit(0).cast("long"))
    center_probes = _build_prefix_index(
        centers.withColumn("place", lowest_sort_key), percent
    )
    center_candidates = _find_candidate_groups(
        center_probes, _build_prefix_index(members, percent)
    )
    probe_targets = members.withColumn("has_strangers", lit(False))
    center_links = materialize(
        _verify_candidates(
            probe_targets, center_candidates, tokens, percent, group_size
        )
    )

    members = _assign_groups(
        sets.join(find_link_components(center_links), "node", "left"), group_size
    )
    prefix_index = _build_prefix_index(members, percent)
    remaining_links = _verify_candidates(
        members,
        _find_candidate_groups(_select_probe_entries(prefix_index), prefix_index),
        tokens,
        percent,
        group_size,
    )
    return center_links.unionByName(remaining_links)


def find_link_components(links: DataFrame) -> DataFrame:
    """Assign a connected ``component`` id to each ``node`` that is linked to another."""
    return connected_components(
        links.filter(col("neighbor").isNotNull()), _EDGES_PER_TASK
    )


def _find_all_links(
    members: DataFrame, tokens: DataFrame, percent: int, group_size: int
) -> DataFrame:
    prefix_index = _build_prefix_index(members, percent)
    return _verify_candidates(
        members,
        _find_candidate_groups(prefix_index, prefix_index),
        tokens,
        percent,
        group_size,
    )


def _assign_bucket(seats: str, group_size: int) -> Column:
    """Hash nodes into buckets of about ``group_size`` slots, given the slot total in ``seats``."""
    return pmod(F.hash("node", seats), ceil(col(seats) / group_size))


def _assign_groups(sets: DataFrame, group_size: int) -> DataFrame:
    """Assign each set a ``group`` and a sort key, ``place``. Sets only probe later groups.

    Sets with the same ``component`` are already connected. They form one family whose groups share
    a sort key, so they are never compared. Otherwise, the smaller family is the probe side.
    """
    component = (
        col("component") if "component" in sets.columns else lit(None).cast("long")
    )
    is_connected = component.isNotNull()
    sets = sets.withColumns(
        {
            "seats": ceil(col("size") / _TOKENS_PER_SLOT),
            "family": when(is_connected, xxhash64(component)).otherwise(col("family")),
        }
    )
    family_stats = sets.groupBy("family").agg(
        F.sum("seats").alias("family_seats"),
        count("*").alias("family_sets"),
        max_by("node", "centrality").alias("center"),
    )
    group_id = xxhash64("family", _assign_bucket("family_seats", group_size))
    tiebreaker = coalesce(component, group_id).alias("site")
    return materialize(
        join_totals_salted(
            sets, family_stats, ["family"], "family_sets", "node"
        ).select(
            *("node", "size", "shared", "prefix", "copies", "seats", "family_seats"),
            group_id.alias("group"),
            struct(is_connected.alias("connected"), "family_seats", tiebreaker).alias(
                "place"
            ),
            (col("node") == col("center")).alias("is_center"),
            ((col("family_sets") > 1) & ~is_connected).alias("has_strangers"),
        )
    )


def _build_prefix_index(members: DataFrame, percent: int) -> DataFrame:
    """Explode each set's prefix into one row per token, with a size bound in ``reach``.

    If a token is the rarest that two sets share, their overlap is limited to the tokens from that
    position on. ``reach`` is the largest size of the other set for which that overlap still meets
    the threshold (positional filtering; Xiao et al., 2008).
    """
    max_overlap = col("shared") - col("rarer")
    max_match_size = floor((100 + percent) * max_overlap / percent) - col("size")
    tokens = members.select("*", posexplode("prefix").alias("rarer", "token"))
    return tokens.select(
        "token", "place", "group", "node", "size", max_match_size.alias("reach")
    )


def _select_probe_entries(prefix_index: DataFrame) -> DataFrame:
    """Drop each token's last component, whose many groups have no later group to probe."""
    connected = prefix_index.filter("place.connected")
    token_stats = connected.groupBy("token").agg(
        F.max("place").alias("last"), count("*").alias("sets")
    )
    joined = join_totals_salted(connected, token_stats, ["token"], "sets", "node")
    earlier_entries = joined.filter(col("place") < col("last")).select(
        *prefix_index.columns
    )
    return prefix_index.filter(~col("place.connected")).unionByName(earlier_entries)


def _find_candidate_groups(probes: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Pair each probe ``node`` with later groups that share a prefix token within size bounds."""
    min_size = F.min("size").alias("smallest")
    queries = probes.groupBy("token", "place", "group", "reach").agg(
        min_size, collect_list("node").alias("nodes")
    )
    matrix = prefix_index.groupBy("token", "place", "group").agg(
        min_size, F.max("reach").alias("reach")
    )
    matches = queries.alias("guest").join(
        matrix.alias("host"),
        (col("guest.token") == col("host.token"))
        & (col("guest.place") < col("host.place"))
        & (col("guest.reach") >= col("host.smallest"))
        & (col("host.reach") >= col("guest.smallest")),
    )
    group_pairs = matches.groupBy(
        col("guest.group").alias("home"), col("host.group").alias("group")
    ).agg(array_distinct(flatten(collect_set("guest.nodes"))).alias("nodes"))
    return group_pairs.select("group", explode("nodes").alias("node"))


def _verify_candidates(
    members: DataFrame,
    visits: DataFrame,
    tokens: DataFrame,
    percent: int,
    group_size: int,
) -> DataFrame:
    """Find links between probes and their candidate groups, and within not yet connected groups."""
    visits = materialize(
        visits.join(members.select("node", "size", "copies", "seats"), "node")
    )
    comparison_rows = _meetings(members, visits, group_size).join(tokens, "node")
    return (
        comparison_rows.repartition("group", "sitting")
        .sortWithinPartitions("group", "sitting", "visitor", "node")
        .select("group", "sitting", "visitor", "node", "size", "copies", "tokens")
        .mapInArrow(
            partial(_compare_group_batches, percent=percent),
            "node long, neighbor long, links long",
        )
    )


def _meetings(members: DataFrame, visits: DataFrame, group_size: int) -> DataFrame:
    """Split each group's probes into bounded-size buckets and replicate its members to each."""
    probe_totals = visits.groupBy("group").agg(F.sum("seats").alias("demand"))
    probes = join_totals_salted(
        visits, probe_totals, ["group"], "demand", "node"
    ).withColumns(
        {"sitting": _assign_bucket("demand", group_size), "visitor": lit(True)}
    )
    num_buckets = coalesce(ceil(col("demand") / group_size), lit(1))
    replicated_members = (
        members.join(probe_totals, "group", "left")
        .filter(col("has_strangers") | col("demand").isNotNull())
        .withColumn("sitting", explode(sequence(lit(0), num_buckets - 1)))
        .withColumn("visitor", lit(False))
    )
    columns = ["group", "sitting", "visitor", "node", "size", "copies"]
    return replicated_members.select(*columns).unionByName(probes.select(*columns))


class _Group:
    """A group's members, their token union, and a bitmap index from tokens to members."""

    def __init__(self, members: list[tuple], percent: int) -> None:
        nodes, sizes, copies, tokens = zip(*members)
        self._nodes, self._sizes, self._copies = map(np.array, (nodes, sizes, copies))
        self._percent = percent
        self._smallest = min(sizes)
        all_tokens = np.sort(np.concatenate(tokens))
        self._union = all_tokens[run_start_mask(all_tokens)]
        self._holders = np.zeros((len(self._union), (len(nodes) + 7) // 8), np.uint8)
        for member_idx, member_tokens in enumerate(tokens):
            self._holders[self._union.searchsorted(member_tokens), member_idx // 8] |= (
                128 >> member_idx % 8
            )
        self._tree = self._nodes.copy()
        self._links = np.zeros(len(nodes), np.int64)

    def link(self, query: tuple, seats: int) -> Iterator[tuple]:
        """Compare a query with the first ``seats`` members, unless the union bound prunes them all.

        Members that are already connected to each other need only one edge to the query.
        """
        node, size, copies, tokens = query
        token_idx = self._union[:-1].searchsorted(tokens)
        token_idx = token_idx[self._union[token_idx] == tokens]
        max_overlap = len(token_idx)
        if 100 * max_overlap < self._percent * (
            size + max(self._smallest - max_overlap, 0)
        ):
            return
        overlaps = np.unpackbits(self._holders[token_idx], axis=1, count=seats).sum(
            0, dtype=np.int64
        )
        union_sizes = size + self._sizes[:seats] - overlaps
        linked_idx = np.flatnonzero(100 * overlaps >= self._percent * union_sizes)
        if len(linked_idx):
            self._links[linked_idx] += copies
            root, *other_roots = sorted(set(self._tree[linked_idx].tolist()))
            yield node, root, int(self._copies[linked_idx].sum())
            yield from ((node, other_root, 0) for other_root in other_roots)
            for merged_root in (node, *other_roots):
                self._tree[self._tree == merged_root] = root

    def links_received(self) -> Iterator[tuple]:
        """Yield the link counts that members have accumulated from the queries so far."""
        for member_idx in np.flatnonzero(self._links):
            yield int(self._nodes[member_idx]), None, int(self._links[member_idx])


def _compare_group_batches(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    links = _links(batches, percent)
    while rows := list(islice(links, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*rows))), _LINK_SCHEMA)


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[tuple]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (_, bucket), bucket_rows in groupby(rows, itemgetter(0, 1)):
        members, probes = [], []
        for _, _, is_probe, *fields, tokens in bucket_rows:
            (probes if is_probe else members).append(
                (*fields, np.frombuffer(tokens, np.uint64))
            )
        group = _Group(members, percent)
        if bucket == 0:
            for member_idx in range(1, len(members)):
                yield from group.link(members[member_idx], member_idx)
        for query in probes:
            yield from group.link(query, len(members))
        yield from group.links_received()

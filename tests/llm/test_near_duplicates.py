"""Tests for near-duplicate detection against a brute-force, all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from claimcast.llm import token_groups
from claimcast.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from claimcast.llm.queries import near_duplicate_report, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)


def brute_force_near_duplicates(rows, width, percent):
    shingle_sets = []
    for _, text in rows:
        words = WORD.findall((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    link_counts = Counter()
    clusters = [{i} for i in range(len(rows))]
    eligible_indices = [
        i for i in range(len(rows)) if shingle_sets[i] and rows[i][0] is not None
    ]
    for a, b in combinations(eligible_indices, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update((a, b))
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return Counter(
        (
            doc_id,
            len(shingle_sets[i]),
            min(rows[member][0] for member in clusters[i]),
            link_counts[i],
        )
        for i, (doc_id, _) in enumerate(rows)
    )


def make_near_duplicate_rows():
    rng = random.Random(1)
    base_text = generate_text(rng, 150)
    template = generate_text(rng, 90)
    long_text = generate_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE TWO",
        long_text,
        apply_random_edits(rng, long_text, 100),
        *[base_text] * 150,
    ]
    texts += [
        apply_random_edits(rng, base_text, rng.randrange(1, 5)) for _ in range(150)
    ]
    texts += [f"{template} ticket{number}" for number in range(20)]
    texts += [f"{template} {generate_text(rng, 7, 10**9)}" for _ in range(5)]
    texts += [generate_text(rng, rng.randrange(1, 60), vocabulary=2) for _ in range(80)]
    revision = generate_text(rng, 100)
    for _ in range(30):
        texts.append(revision := apply_random_edits(rng, revision, 1))
    ids = rng.sample(range(-100, 1000), len(texts))
    return [
        *zip(ids, texts),
        (None, base_text),
        (2000, "said twice"),
        (2000, "said twice"),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "group_size", "shard_bytes"),
    [(3, 90, 256, 1 << 23), (5, 80, 7, 50_000)],
)
def test_matches_brute_force_regardless_of_grouping(
    spark, width, percent, group_size, shard_bytes
):
    rows = make_near_duplicate_rows()
    result = cluster_near_duplicates(
        documents(spark, rows), width, percent, group_size, shard_bytes
    )
    assert Counter(map(tuple, result.collect())) == brute_force_near_duplicates(
        rows, width, percent
    )


@pytest.mark.parametrize(("width", "percent", "group_size"), [(3, 90, 2), (5, 80, 5)])
def test_clusters_are_unchanged_without_link_counting(
    spark, width, percent, group_size
):
    rows, rng = make_near_duplicate_rows(), random.Random(2)
    # Build two large clusters connected only by a chain of single-word revisions.
    revisions = [generate_text(rng, 150)]
    for _ in range(60):
        revisions.append(apply_random_edits(rng, revisions[-1], 1))
    variants = [
        apply_random_edits(rng, endpoint, 1)
        for endpoint in (revisions[0], revisions[-1])
        for _ in range(80)
    ]
    rows += enumerate(revisions + variants, 3000)
    docs = documents(spark, rows)
    result = cluster_near_duplicates(
        docs, width, percent, group_size, count_links=False
    )
    expected = Counter(
        row[:3] for row in brute_force_near_duplicates(rows, width, percent).elements()
    )
    assert Counter(map(tuple, result.collect())) == expected


def test_large_cluster_is_connected_with_fewer_probes_than_members(spark, monkeypatch):
    rng = random.Random(1)
    probe_counts = []
    original_fn = token_groups._meetings

    def record_probe_count(members, probes, group_size):
        probe_counts.append(probes.count())
        return original_fn(members, probes, group_size)

    monkeypatch.setattr(token_groups, "_meetings", record_probe_count)
    base_text = generate_text(rng, 200)
    rows = [
        (doc_id, apply_random_edits(rng, base_text, doc_id % 4))
        for doc_id in range(12_000)
    ]
    assert [
        row.doc_id for row in drop_near_duplicates(documents(spark, rows)).collect()
    ] == [0]
    assert 0 < sum(probe_counts) < len(rows)


def test_similarity_threshold_is_inclusive_and_extra_columns_are_preserved(spark):
    words = list("abcdefghij")
    rows = [
        (5, " ".join(words)),
        (3, " ".join(words[:9])),
        (1, " ".join(words[2:])),
        (None, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs, shingle_words=1, min_percent=90)
    assert deduplicated_df.columns == docs.columns
    assert {row.doc_id for row in deduplicated_df.collect()} == {3, 1, None}


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    result = near_duplicate_report(spark, sample_dir).collect()
    assert Counter(map(tuple, result)) == brute_force_near_duplicates(rows, 3, 90)

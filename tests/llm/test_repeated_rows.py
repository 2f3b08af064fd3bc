"""Test correctness and partition balance when identical rows (same ID) are a third of the input."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import concat, lit, spark_partition_id

from claimcast.llm.exact_duplicates import mark_exact_duplicates
from claimcast.llm.frames import salt_hot_ids
from claimcast.llm.near_duplicates import cluster_near_duplicates
from claimcast.llm.packing import pack_mixture
from claimcast.llm.quality_rules import apply_quality_rules
from claimcast.llm.repeated_passages import remove_repeated_passages
from claimcast.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import documents, generate_text

COPIES = 1500
TEXT = generate_text(random.Random(0), 20)


@pytest.fixture(autouse=True)
def fixed_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def make_skewed_documents(spark, doc_id=-1):
    rng = random.Random(1)
    unique_rows = [(n, generate_text(rng, 20)) for n in range(2 * COPIES)]
    return documents(spark, unique_rows + [(doc_id, TEXT)] * COPIES)


def collect_and_assert_balanced(df):
    """Collect the rows, asserting that each partition holds less than a quarter of them."""
    rows = df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4
    return rows


def test_salts_only_hot_ids(spark):
    salt_counts = Counter(
        row.copy
        for row in salt_hot_ids(make_skewed_documents(spark, None), "doc_id").collect()
    )
    assert salt_counts.pop(0) == 2 * COPIES and len(salt_counts) == COPIES


@pytest.mark.parametrize(
    ("doc_id", "rivals", "owner"),
    [(-1, [None] * 200, -1), (None, [], None), (-1, [-2, -2], -2)],
)
def test_exact_dedup_keeps_exactly_one_copy(spark, doc_id, rivals, owner):
    docs = documents(spark, [(other_id, TEXT) for other_id in rivals]).union(
        make_skewed_documents(spark, doc_id)
    )
    deduplicated_rows = [
        row
        for row in collect_and_assert_balanced(mark_exact_duplicates(docs))
        if row.kept
    ]
    assert len(deduplicated_rows) == 2 * COPIES + 1
    canonical_docs = [
        (row.doc_id, row.group_size) for row in deduplicated_rows if row.text == TEXT
    ]
    assert canonical_docs == [(owner, COPIES + len(rivals))]


def test_removes_passages_from_later_documents_but_not_duplicate_rows(spark):
    docs = make_skewed_documents(spark).union(documents(spark, [(9000, TEXT)]))
    rows = collect_and_assert_balanced(remove_repeated_passages(docs))
    assert len(rows) == 3 * COPIES + 1
    assert [(row.doc_id, row.n_removed) for row in rows if row.n_removed] == [
        (9000, len(TEXT))
    ]


def test_near_dedup_links_duplicate_rows(spark):
    link_counts = Counter(
        row.n_links
        for row in cluster_near_duplicates(make_skewed_documents(spark)).collect()
    )
    assert link_counts == {0: 2 * COPIES, COPIES - 1: COPIES}


def test_removes_boilerplate_from_every_duplicate_row(spark):
    docs = make_skewed_documents(spark).withColumn(
        "text", concat("text", lit("\nShare this"))
    )
    rows = collect_and_assert_balanced(apply_quality_rules(docs))
    assert sum(row.kept and row.clean_text == TEXT for row in rows) == COPIES


def test_packs_every_duplicate_row_without_overlap(spark):
    pieces = collect_and_assert_balanced(
        pack_mixture(
            make_skewed_documents(spark), resolve_tokenizer_path("byte_bpe_50k.json")
        )
    )
    first_pieces = [piece for piece in pieces if piece.start == 0]
    positions = [
        1024 * p.sequence_id + p.offset + i for p in pieces for i in range(p.length)
    ]
    assert len(first_pieces) == 3 * COPIES
    assert sorted(positions) == list(
        range(sum(piece.doc_tokens for piece in first_pieces))
    )

"""Test repeated passage removal against a brute-force window search of earlier documents."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimcast.llm.queries import read_table, repeated_passage_report
from claimcast.llm.repeated_passages import remove_repeated_passages
from claimcast.llm.suffix_array import longest_previous_factors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)


def brute_force_repeated_passages(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, text in texts:
        for offset in range(len(text) - length + 1 if doc_id is not None else 0):
            window = text[offset : offset + length]
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    for doc_id, text in texts:
        removal_mask, rank = [False] * len(text), math.inf if doc_id is None else doc_id
        for offset in range(len(text) - length + 1):
            if min_id_by_window.get(text[offset : offset + length], math.inf) < rank:
                removal_mask[offset : offset + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removal_mask), tuple(
            (run[0], len(run)) for run in runs
        ), kept_bytes


def outcome(df):
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.spans)),
            row.kept_bytes,
        )
        for row in df.collect()
    )


def make_repeated_passage_rows():
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    page = generate_text(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 400,
        "b" + "ab" * 30,
        passage + " " + passage,
    ]
    texts += [
        f"{generate_text(rng, 5)} {passage} {generate_text(rng, 5)}" for _ in range(150)
    ]
    texts += [apply_random_edits(rng, page, rng.randrange(25)) for _ in range(40)]
    texts += [
        f"#{page[offset : offset + size]}#"
        for offset, size in [(3, 49), (90, 50), (300, 51)]
    ]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(20)]
    texts.append(generate_text(rng, 30_000) + page)
    doc_ids = rng.sample(range(-100, 1000), len(texts))
    duplicate_text = generate_text(rng, 30)
    return [
        *zip(doc_ids, texts),
        (None, page),
        (None, duplicate_text[:70]),
        (2000, duplicate_text),
        (2000, duplicate_text),
    ]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(50, 1 << 23), (50, 12_000), (13, 40_000)]
)
def test_matches_brute_force_regardless_of_shard_size(spark, length, shard_bytes):
    rows = make_repeated_passage_rows()
    result = remove_repeated_passages(
        documents(spark, rows), length, shard_bytes=shard_bytes
    )
    assert outcome(result) == Counter(brute_force_repeated_passages(rows, length))


def test_ignores_matches_spanning_documents_and_repeats_within_a_document(spark):
    text = generate_text(random.Random(2), 14)[:60]
    rows = [(1, text[:30]), (2, text[30:]), (3, f"{text}|{text}")]
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert [row.n_removed for row in result] == [0, 0, 0]


def test_spans_can_be_narrowed_to_utf8_character_boundaries(spark):
    shared_text = generate_text(random.Random(3), 20)
    docs = documents(spark, [(1, f"é{shared_text}é"), (2, f"©{shared_text}è")])
    results = {
        aligned: remove_repeated_passages(docs, whole_characters=aligned)
        .filter("doc_id = 2")
        .first()
        for aligned in (False, True)
    }
    assert results[False].kept_bytes == b"\xc2\xa8"
    assert results[True].kept_bytes.decode() == "©è"


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_clashing_columns(documents(spark, [(1, "x" * 60), (2, "x" * 70, None)]))
    row = remove_repeated_passages(docs).filter("doc_id = 2").first()
    assert (row.source, row.to, row["odd.name"], row.spans) == (
        None,
        "mine",
        "mine",
        [(0, 70)],
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force_repeated_passages(
            rows, 50
        )
    ]
    assert sorted(repeated_passage_report(spark, sample_dir).collect()) == sorted(
        expected
    )


@given(
    st.lists(st.tuples(st.sampled_from(b"\x00a\xff"), st.integers(0, 4)), min_size=4)
)
def test_longest_previous_factors_match_brute_force(pairs):
    text = bytes(byte for byte, _ in pairs)
    ranks = [rank for _, rank in pairs][:-3]
    expected = [
        max(
            size
            for size in range(5)
            for j in range(len(ranks))
            if not size or (ranks[j] < rank and text.startswith(text[i : i + size], j))
        )
        for i, rank in enumerate(ranks)
    ]
    actual = longest_previous_factors(
        np.frombuffer(text, np.uint8), np.arange(len(ranks)), np.array(ranks), 4
    )
    assert actual.tolist() == expected

"""Tests for exact duplicate detection and the underlying Patricia trie."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimcast.llm.exact_duplicates import mark_exact_duplicates
from claimcast.llm.patricia import PatriciaTrie
from claimcast.llm.queries import exact_duplicate_owners
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    documents,
    generate_text,
    with_clashing_columns,
)

KEYS = st.lists(st.sampled_from(b"\x00a\xff"), max_size=5).map(bytes)


@given(
    st.lists(st.tuples(KEYS, st.none() | st.integers(-3, 3))),
    st.integers(0, 3000),
    KEYS,
)
def test_trie_retains_or_spills_each_key_exactly_once(pairs, keep_bytes, new_key):
    trie = PatriciaTrie()
    ids_by_key = defaultdict(list)
    for key, doc_id in pairs:
        trie.insert(key, doc_id, 1)
        ids_by_key[key].append(doc_id)
    expected = [
        (key, min(set(ids) - {None}, default=None), len(ids))
        for key, ids in sorted(ids_by_key.items())
    ]
    assert list(trie.entries()) == expected

    spilled = sorted(trie.spill(keep_bytes))
    retained = list(trie.entries())
    assert retained + spilled == expected and bool(retained) == bool(expected)
    assert [trie.accepts(key) for key, *_ in expected] == [
        entry in retained for entry in expected
    ]
    assert trie.accepts(new_key) or new_key > retained[-1][0]


@pytest.mark.parametrize("trie_bytes", [64 << 20, 8000])
def test_matches_dict_reference_with_and_without_spilling(spark, trie_bytes):
    rng = random.Random(1)
    long_text = generate_text(rng, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ",
        "One\t\ntwo",
        "One two ",
        long_text,
        long_text + "!",
        long_text,
    ]
    texts += ["a frequent text"] * 300 + [
        generate_text(rng, 2, vocabulary=20) for _ in range(500)
    ]
    rows = list(zip(rng.sample(range(-100, 1000), len(texts)), texts))
    rows += [
        (None, "one"),
        (None, "nameless"),
        (None, "nameless"),
        (2000, "tie"),
        (2000, "tie"),
    ]

    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        digest = sha256(text.encode()).hexdigest()
        expected.update(
            (member_id, ids[0], len(ids), i == 0, digest)
            for i, member_id in enumerate(ids)
        )

    result = mark_exact_duplicates(documents(spark, rows), trie_bytes).drop(
        "text", "source"
    )
    assert Counter(map(tuple, result.collect())) == expected


def test_preserves_extra_columns_and_handles_empty_input(spark):
    row = mark_exact_duplicates(
        with_clashing_columns(documents(spark, [(1, "a  b", None)]))
    ).first()
    assert (row.text, row.source, row.lane) == ("a  b", None, "mine")
    assert (row.kept, row.keep_id) == (True, 1)
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_report_matches_sql(spark, sample_dir):
    result = exact_duplicate_owners(spark, sample_dir)
    assert_matches_statement(result, "exact_duplicate_owners", sample_dir)

"""Test key frequencies computed across shards against exact local counts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimcast.llm import shards
from claimcast.llm.arrays import mix64
from tests.llm.corpus import documents


@pytest.mark.parametrize("most_direct", [1000, 1])
def test_key_frequencies_are_accurate_with_direct_and_relayed_delivery(
    spark, monkeypatch, most_direct
):
    monkeypatch.setattr(shards, "_MOST_DIRECT_RECEIVERS", most_direct)
    rng = random.Random(1)
    keys_by_doc = [
        [int(rng.paretovariate(0.3)) % 10**9 for _ in range(n % 40)] for n in range(300)
    ]
    docs = documents(
        spark, [(n, " ".join(map(str, keys))) for n, keys in enumerate(keys_by_doc)]
    )

    def parse_keys(shard):
        return np.array(" ".join(shard["text"].to_pylist()).split(), np.uint64)

    def build_frequency_table(_, shard, responses):
        frequencies = shards.lookup_key_frequencies(mix64(parse_keys(shard)), responses)
        return pa.table(
            {"number": parse_keys(shard).astype(np.int64), "times": frequencies}
        )

    sharded_docs = shards.Shards(docs, shard_bytes=1000)
    key_counts = sharded_docs.census(lambda shard: mix64(parse_keys(shard)))
    actual = (
        sharded_docs.revisit(
            key_counts, build_frequency_table, "number long, times float"
        )
        .distinct()
        .collect()
    )
    expected = Counter(key for keys in keys_by_doc for key in keys)
    assert sharded_docs.count > 30 and len(actual) == len(expected)
    assert all(
        expected[key] <= frequency < 1.2 * expected[key] for key, frequency in actual
    )
    assert all((frequency == 1) == (expected[key] == 1) for key, frequency in actual)

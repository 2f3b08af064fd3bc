"""Test the packing schedule against a round-robin reference and pieces against the tokenizer."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from claimcast.llm import packing
from claimcast.llm.frames import text_or_empty
from claimcast.llm.mixture import WeightedRoundRobin
from claimcast.llm.packing import assemble_sequences, pack_mixture
from claimcast.llm.queries import packed_pieces, read_table
from claimcast.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def simulate_deficit_round_robin(token_counts, quanta, queue_order, window):
    """Return the output positions of each queue's tokens, carrying deficits across windows."""
    remaining = list(token_counts)
    deficits = defaultdict(Fraction)
    positions = defaultdict(list)
    offset = 0
    while capacity := min(window, sum(remaining)):
        for turn, queue in enumerate(queue_order):
            later_queues = queue_order[turn + 1 :]
            deficits[queue] += Fraction(
                capacity * quanta[queue], sum(quanta[q] for q in queue_order[turn:])
            )
            allocated = max(
                int(deficits[queue] // 1),
                capacity - sum(remaining[q] for q in later_queues),
            )
            allocated = min(allocated, remaining[queue])
            positions[queue] += range(offset, offset + allocated)
            deficits[queue] -= allocated
            remaining[queue] -= allocated
            capacity = capacity - allocated
            offset = offset + allocated
    return positions


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(0, 40)), min_size=1, max_size=5),
    st.integers(1, 20),
    st.data(),
)
def test_slots_match_reference_for_any_token_range(queues, window, data):
    token_counts, weights = zip(*queues, (7, 1))
    schedule = WeightedRoundRobin(token_counts, weights, window)
    for queue, expected in simulate_deficit_round_robin(
        token_counts, schedule.quanta, schedule.turns, window
    ).items():
        if expected:
            first_token = data.draw(st.integers(0, len(expected) - 1))
            token_indices = np.arange(
                first_token, data.draw(st.integers(first_token + 1, len(expected)))
            )
            windows, offsets, starts = schedule.slots(
                queue, first_token, int(token_indices[-1]) + 1
            )
            slot_indices = starts.searchsorted(token_indices, "right") - 1
            positions = (windows * window + offsets - starts)[
                slot_indices
            ] + token_indices
            assert positions.tolist() == [expected[i] for i in token_indices]


@pytest.mark.parametrize("queue", range(3))
def test_batched_slots_equal_union_of_per_range_slots(queue):
    schedule = WeightedRoundRobin([5000, 300, 300], [100, 20, 1], 16)
    starts = np.array([0, 3, 4, 90, 299])
    ends = np.array([3, 4, 50, 200, 300])
    expected = {
        slot
        for bounds in zip(starts, ends)
        for slot in zip(*schedule.slots(queue, *bounds))
    }
    assert list(zip(*schedule.slots(queue, starts, ends))) == sorted(expected)


def test_only_duplicate_rows_change_partition_after_tokenization(spark, path):
    rng = random.Random(3)
    rows = [(n, generate_text(rng, 30), "ab"[n % 2]) for n in range(77)]
    docs = documents(spark, [*rows, (None, "no id", "a"), (77, None, None), rows[1]], 8)

    def collect_doc_partitions(df):
        return set(df.select("doc_id", spark_partition_id()).collect())

    assert {
        row.doc_id
        for row in collect_doc_partitions(pack_mixture(docs, path))
        ^ collect_doc_partitions(docs)
    } == {1}


@pytest.mark.parametrize("partitions", [1, 12])
@pytest.mark.parametrize("draws", [2, 1 << 32])
def test_queue_is_sorted_by_hash_doc_id_source_and_token_ids(
    spark, path, ids_of, monkeypatch, draws, partitions
):
    # Using only two hash values forces collisions that would otherwise need a very large corpus.
    monkeypatch.setattr(packing, "_DRAWS", draws)
    rng = random.Random(4)
    texts = [None, "", *(generate_text(rng, 6) for _ in range(10))]
    rows = [
        (
            rng.choice([None, 0, 1, n]),
            rng.choice(texts),
            rng.choice([None, "", "z", "é"]),
        )
        for n in range(200)
    ]
    docs = documents(spark, rows, partitions)
    hash_col = pmod(
        xxhash64("doc_id", lit(0).cast("long"), text_or_empty()), lit(draws)
    )

    def sort_key(row):
        nulls_last = [(value is None, value) for value in (row.doc_id, row.source)]
        return row.draw, *nulls_last, np.array(ids_of(row.text), np.uint16).tobytes()

    queue = sorted(docs.withColumn("draw", hash_col).collect(), key=sort_key)
    expected = [
        (row.doc_id, row.source, token) for row in queue for token in ids_of(row.text)
    ]
    actual = [
        (16 * piece.sequence_id + piece.offset + i, (piece.doc_id, piece.source, token))
        for piece in pack_mixture(docs, path, window=16, min_share=1).collect()
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4"))
    ]
    assert sorted(actual) == list(enumerate(expected))


def test_positions_are_independent_of_shard_count(spark, path, monkeypatch):
    rng = random.Random(5)
    docs = documents(
        spark, [(n, generate_text(rng, 20), rng.choice("aabc")) for n in range(200)], 10
    )
    single_shard_pieces = Counter(pack_mixture(docs, path, window=32).collect())
    monkeypatch.setattr(packing, "_SHARD_DOCS", 7)
    assert (
        Counter(pack_mixture(docs, path, window=32, shard_tokens=300).collect())
        == single_shard_pieces
    )


def test_packs_each_token_once_and_is_independent_of_partitioning(spark, path, ids_of):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 20_000)]
    texts += [generate_text(rng, rng.randrange(90)) for _ in range(200)]
    rows = [
        (n, text, rng.choice([*"aab", None, f"rare{n}"]))
        for n, text in enumerate(texts)
    ]
    pieces = pack_mixture(
        with_clashing_columns(documents(spark, rows)), path, window=64
    )
    actual = sorted(pieces.collect(), key=lambda piece: (piece.doc_id, piece.start))
    repacked = pack_mixture(
        documents(spark, rows[::-1], 5), path, window=64, shard_tokens=4000
    )
    assert Counter(repacked.collect()) == Counter(actual)

    token_ids_by_doc = defaultdict(list)
    for piece in actual:
        assert (
            piece.start == len(token_ids_by_doc[piece.doc_id])
            and 4 * piece.length == len(piece.ids) > 0
        )
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert token_ids_by_doc == {doc_id: ids_of(text) for doc_id, text, _ in rows}

    stream = bytearray()
    for piece in sorted(actual, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(len(stream) // 4, 64) == (piece.sequence_id, piece.offset)
        assert piece.offset + piece.length <= 64
        stream += piece.ids
    sequences = (
        assemble_sequences(pieces, 64, pad_id=7).orderBy("sequence_id").collect()
    )
    padding = b"\x07\x00\x00\x00" * (-len(stream) // 4 % 64)
    assert b"".join(row.ids for row in sequences) == stream + padding


def test_windows_match_target_shares_until_a_source_is_exhausted(spark, path):
    rng = random.Random(2)
    rows = [(n, generate_text(rng, 40), "abc"[n % 3]) for n in range(300)]
    shares = {"a": 0.7, "b": 0.2, "absent": 0.0001}
    pieces = pack_mixture(
        documents(spark, rows), path, 128, shares=shares, shard_tokens=3000
    )
    counts = pieces.toPandas().pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    with_a = counts[counts["a"] > 0].to_numpy()[:-1]
    assert np.abs((with_a - [89.6, 25.6, 12.8]).cumsum(axis=0)).max() < 3
    without_a = counts[(counts["a"] == 0) & (counts["b"] > 0)].to_numpy()[:-1]
    assert np.abs(without_a - [0, 85.3, 42.7]).max() < 2


def test_handles_null_ids_duplicates_empty_input_and_invalid_shares(spark, path):
    rows = [(None, None, None), (1, "!", "a"), (1, "!", "a")]
    pieces = pack_mixture(documents(spark, rows), path).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (None, 1): 1,
        (1, 2): 2,
    }
    assert pack_mixture(documents(spark, []), path).collect() == []
    with pytest.raises(ValueError, match="shares"):
        pack_mixture(documents(spark, rows), path, shares={"a": 0.8, "b": 0.3})


def test_report_matches_tokenizer_on_sample_corpus(spark, sample_dir, ids_of):
    docs = read_table(spark, sample_dir, "documents").collect()
    token_ids_by_doc = {row.doc_id: np.array(ids_of(row.text), "<u4") for row in docs}
    sequence_lengths = Counter()
    for piece in packed_pieces(spark, sample_dir).collect():
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids)
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(map(len, token_ids_by_doc.values()))
    assert {
        sequence_lengths[sequence_id]
        for sequence_id in range(len(sequence_lengths) - 1)
    } == {1024}

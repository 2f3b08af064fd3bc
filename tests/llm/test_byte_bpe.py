"""Tests that token IDs match the reference tokenizers and decode to the original bytes."""

from __future__ import annotations

import random
import struct
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from claimcast.llm import byte_bpe, word_cache
from claimcast.llm.queries import read_table, token_round_trip
from claimcast.llm.token_ids import build_text_encoder
from claimcast.llm.word_cache import SPLIT_PATTERN, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000aZé.,'!1٣²日🙂▁Ȁȁ",
    "'s",
    "'ll",
    "the",
]


def make_edge_case_texts():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n<|endoftext|> <unk>",
        "=" * 3000,
        generate_text(rng, 100_000),
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(4000)]
    return [*texts, "".join(f"a{chr(code_point)}1" for code_point in range(0x800))]


def make_tiktoken_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, tokens):
    token_texts = [token.decode(errors="ignore") for token in tokens]
    texts = make_edge_case_texts() + token_texts
    model = byte_bpe.serialize_model(tokens)
    docs = documents(spark, list(enumerate(texts)))
    encoded = byte_bpe.encode(docs, model)
    result = byte_bpe.decode(encoded, model).toArrow().sort_by("doc_id").to_pydict()
    assert result["ids"] == list(map(make_tiktoken_encoder(tokens), texts))
    assert result["decoded"] == [(text or "").encode() for text in texts]

    round_tripped = (
        byte_bpe.round_trip(with_clashing_columns(docs), model)
        .toArrow()
        .sort_by("doc_id")
    )
    assert round_tripped["ids"].to_pylist() == [
        struct.pack(f"<{len(ids)}I", *ids) for ids in result["ids"]
    ]
    assert round_tripped["decoded"].to_pylist() == result["decoded"]


def test_letters_and_digits_match_tiktoken_across_unicode_planes(spark, tokens):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    # The contraction is a pre-token after a letter or a digit, but not after a symbol.
    texts = [
        " ".join(f"{chr(code_point)}'s" for code_point in code_points[i::50])
        for i in range(50)
    ]
    docs = documents(spark, list(enumerate(texts)))
    encoded = (
        byte_bpe.encode(docs, byte_bpe.serialize_model(tokens))
        .toArrow()
        .sort_by("doc_id")
    )
    assert encoded["ids"].to_pylist() == list(map(make_tiktoken_encoder(tokens), texts))


def test_round_trip_preserves_invalid_utf8(spark, tokens):
    # Intentionally malformed UTF-8.
    invalid_utf8 = b"caf\xe9 1\xff\xfe2 \xe6\x97\xa5\xe6\x9c's"
    docs = spark.createDataFrame([(1, invalid_utf8)], "doc_id long, text binary")
    assert (
        byte_bpe.round_trip(docs, byte_bpe.serialize_model(tokens)).first().decoded
        == invalid_utf8
    )


def test_invalid_token_ids_decode_to_null(spark, tokens):
    rows = [([0, 1],), (None,), ([],), ([0, None],), ([-1],), ([len(tokens)],), ([2],)]
    ids_df = spark.createDataFrame(rows, "ids array<long>").coalesce(1)
    decoded = byte_bpe.decode(ids_df, byte_bpe.serialize_model(tokens)).collect()
    assert [row.decoded for row in decoded] == [
        b'!"',
        None,
        b"",
        None,
        None,
        None,
        b"#",
    ]


def test_preserves_extra_columns_and_duplicate_rows_and_handles_empty_input(
    spark, tokens
):
    model = byte_bpe.serialize_model(tokens)
    docs = with_clashing_columns(documents(spark, [(None, "!", None)] * 2))
    rows = byte_bpe.encode(docs, model).select("doc_id", "kept", "ids").collect()
    assert rows == [(None, "mine", [0])] * 2
    assert (
        byte_bpe.decode(byte_bpe.encode(documents(spark, []), model), model).collect()
        == []
    )
    assert byte_bpe.round_trip(documents(spark, []), model).collect() == []


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("IQ== 0\nIg== 1\n")
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.read_ranks(tmp_path / "ranks")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_matches_full_text_encoding_under_eviction(monkeypatch, name):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 5000)
    texts = make_edge_case_texts()
    tokenizer_json = resolve_tokenizer_path(name).read_text(encoding="utf-8")
    encode = build_text_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    for start in range(0, len(texts), 500):
        batch = [text or "" for text in texts[start : start + 500]]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        assert encode(pa.array(batch)).to_pylist() == expected


def test_report_matches_tiktoken_on_sample_corpus(spark, sample_dir, tokens):
    encode = make_tiktoken_encoder(tokens)
    expected = []
    for row in read_table(spark, sample_dir, "documents").collect():
        ids = encode(row.text)
        digests = (
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(row.text.encode()),
        )
        expected.append(
            (row.doc_id, len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert sorted(token_round_trip(spark, sample_dir).collect()) == sorted(expected)

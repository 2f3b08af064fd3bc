"""Byte-level BPE encoding and decoding, using a SentencePiece model built from a ranks file.

Rank-based BPE repeatedly merges the leftmost adjacent pair whose concatenation has the lowest rank.
SentencePiece does the same by highest score, on characters. Each byte is therefore mapped to a
character, each token becomes a piece scored by its negated rank, and normalisation is disabled.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from claimcast.llm.arrays import to_binary_array, lengths_to_offsets
from claimcast.llm.frames import PassthroughColumns, text_or_empty
from claimcast.llm.word_cache import SPLIT_PATTERN, WordCache, iter_text_blocks

# Byte-to-character mapping: visible ASCII maps to itself, and other bytes are shifted by 256.
_ALPHABET = "".join(
    chr(byte if 0x21 <= byte <= 0x7E else 0x100 + byte) for byte in range(256)
)
_CHAR_TO_BYTE = {character: byte for byte, character in enumerate(_ALPHABET)}

# Special pieces outside the alphabet, appended after the tokens: the unknown piece that
# SentencePiece requires, and the pre-token and word delimiters, which act as merge boundaries.
_UNKNOWN = "Ȁ"
_PRETOKEN_END = "ȁ"
_WORD_END = "Ȃ"

# Field numbers and enum values from the SentencePiece model protobuf.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5

# Regex engines differ in Unicode version. This one matches tiktoken's letter and digit classes.
_PRE_TOKENIZER = Split(Regex(SPLIT_PATTERN), "isolated")
_WORDS_PER_LINE = 32


def read_ranks(path: str | Path) -> list[bytes]:
    """Read the tokens of a ``.tiktoken`` file, ordered by rank (the token id)."""
    pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    by_rank = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(by_rank) != list(range(len(by_rank))):
        raise ValueError(f"the ranks in {path} do not run from 0 without gaps")
    if sum(len(token) == 1 for token in by_rank.values()) != 256:
        raise ValueError(f"{path} does not have a token for every byte")
    return [by_rank[rank] for rank in range(len(by_rank))]


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialize ``tokens`` as a SentencePiece BPE model, using each token's index as its id."""
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, _bytes_to_alphabet(token).encode())
        + _encode_protobuf_field(_PIECE_SCORE, float(-rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, _UNKNOWN.encode())
        + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    pieces += [
        _encode_protobuf_field(_PIECE_TEXT, delimiter.encode())
        for delimiter in (_PRETOKEN_END, _WORD_END)
    ]
    normalizer_spec = _encode_protobuf_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_protobuf_field(option, 0)
        for option in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    )
    return (
        b"".join(_encode_protobuf_field(_MODEL_PIECES, piece) for piece in pieces)
        + _encode_protobuf_field(
            _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE)
        )
        + _encode_protobuf_field(_MODEL_NORMALIZER, normalizer_spec)
    )


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, without special tokens. Requires no shuffle.

    Each match of :data:`SPLIT_PATTERN` is encoded independently. All rows and columns are
    preserved, except that an existing ``ids`` column is replaced. Null or empty text produces no
    ids, text is never truncated, and empty input returns an empty DataFrame.

    Args:
        docs: DataFrame with a ``text`` column.
        model: Serialized model from :func:`serialize_model`.
    """

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Codec(model).encode, iter_text_blocks(batches))

    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        passthrough.rows.withColumn("ids", encode_udf(text_or_empty().cast("binary"))),
        "ids",
    )


def decode(df: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column. Requires no shuffle.

    The result is binary because a slice of ids may end mid-character. It is null if the array is
    null or contains a null or out-of-vocabulary id. All rows and columns are preserved, except
    that an existing ``decoded`` column is replaced.
    """

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Codec(model).decode, batches)

    passthrough = PassthroughColumns(df, "ids")
    decoded_df = passthrough.rows.withColumn(
        "decoded", decode_udf(col("ids").cast("array<int>"))
    )
    return passthrough.restore(decoded_df, "decoded")


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Run the equivalent of :func:`encode` then :func:`decode` in one Python worker per task.

    Returns:
        Each row's ``doc_id``, its ``ids`` packed as little-endian uint32 values, and the
        ``decoded`` bytes. Other columns are dropped.
    """

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = _Codec(model)
        for block in iter_text_blocks(batches):
            ids = codec.encode(block["text"])
            packed = to_binary_array(
                ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            )
            decoded = codec.decode(ids)
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "ids": packed, "decoded": decoded}
            )

    input_df = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return input_df.mapInArrow(
        encode_and_decode, "doc_id long, ids binary, decoded binary"
    )


class _Codec:
    """Per-task encoder and decoder for a serialized model."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.unk_id())))
        self._tokens = pa.array(
            [bytes(map(_CHAR_TO_BYTE.get, piece)) for piece in pieces], pa.binary()
        )
        self._words = WordCache(partial(_encode_words, processor))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._words.encode(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.values
        in_vocabulary = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))
        )
        token_bytes = self._tokens.take(pc.if_else(in_vocabulary, ids, None))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, token_bytes), b""
        )
        return pc.if_else(id_lists.is_valid(), joined, None)


def _bytes_to_alphabet(raw: bytes) -> str:
    return codecs.charmap_decode(raw, "strict", _ALPHABET)[0]


def _pre_tokenize(word: bytes) -> Iterator[bytes]:
    """Yield the matches of the split pattern, treating invalid UTF-8 bytes as symbols."""
    sanitized = word.decode(errors="surrogateescape").encode(errors="replace").decode()
    end = 0
    for match, _ in _PRE_TOKENIZER.pre_tokenize_str(sanitized):
        start, end = end, end + len(match.encode())
        yield word[start:end]


def _encode_words(
    processor: SentencePieceProcessor, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    def delimit_pretokens(word: bytes) -> str:
        if word.removeprefix(b" ").isalpha():
            return _bytes_to_alphabet(word) + _WORD_END
        return (
            _PRETOKEN_END.join(map(_bytes_to_alphabet, _pre_tokenize(word))) + _WORD_END
        )

    delimited_words = list(map(delimit_pretokens, words.to_pylist()))
    ids = []
    for start in range(0, len(delimited_words), _WORDS_PER_LINE):
        ids += processor.encode(
            "".join(delimited_words[start : start + _WORDS_PER_LINE])
        )
    ids = np.array(ids, np.int32)
    is_token = ids < processor.unk_id()
    word_ends = lengths_to_offsets(is_token)[1:][
        ids == processor.piece_to_id(_WORD_END)
    ]
    return ids[is_token], np.diff(word_ends, prepend=0)


def _encode_protobuf_field(field_number: int, value: bytes | float) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )

"""Per-partition word cache that avoids re-encoding repeated words with byte-level BPE tokenizers.

Text is split only where :data:`SPLIT_PATTERN` is guaranteed to start a new match, so concatenating
the token ids of the parts gives the same result as encoding the full text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from claimcast.llm.arrays import (
    to_binary_array,
    iter_block_ranges,
    to_byte_buffer,
    is_space,
    lengths_to_offsets,
)

# Byte-level BPE pre-tokenization: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_BYTES = 4 << 20
_CACHE_BYTES = 14 << 20
_WORDS_PER_CALL = 1 << 14

# UTF-8 lead bytes that can start a non-ASCII whitespace character.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def iter_text_blocks(
    batches: Iterable[pa.Array | pa.RecordBatch],
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split text arrays, or record batches with a ``text`` column, into small blocks to encode."""
    for batch in batches:
        texts = batch if isinstance(batch, pa.Array) else batch["text"]
        yield from (
            batch[start:end]
            for start, end in iter_block_ranges(to_byte_buffer(texts)[1], _BLOCK_BYTES)
        )


class WordCache:
    """Text encoder backed by a size-bounded cache of token ids per word.

    Args:
        encode_words: Function that takes an array of words and returns their concatenated token
            ids and the token count of each word.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    ):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return token ids per text, treating null as empty. Memory use scales with input size."""
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        dict_array = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        num_cached = len(self._words)
        id_chunks = [self._ids]
        for start in range(num_cached, len(dict_array.dictionary), _WORDS_PER_CALL):
            ids, counts = self._encode_words(
                dict_array.dictionary.slice(start, _WORDS_PER_CALL)
            )
            id_chunks.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(counts), ids.astype(np.int32)
                )
            )
        self._words, self._ids = dict_array.dictionary, pa.concat_arrays(id_chunks)
        ids_by_word = self._ids.take(dict_array.indices[num_cached:])

        # Frequent words tend to appear early, so evict the newer half of the cache.
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        token_offsets = ids_by_word.offsets.take(
            np.searchsorted(word_offsets, text_offsets)
        )
        return pa.ListArray.from_arrays(token_offsets, ids_by_word.values)


def join_words_into_runs(words: pa.Array) -> pa.Array:
    """Concatenate adjacent words wherever pre-tokenization is guaranteed to split them again."""
    data, offsets = to_byte_buffer(words)
    can_merge = np.isin(offsets, _find_word_boundaries(data, offsets[[0, -1]])[1:-1])
    # A boundary depends on the next two bytes, so both must stay in the same string.
    can_merge[:-1] &= np.diff(offsets) > 1
    return to_binary_array(data, offsets[~can_merge])


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which ``data`` can safely be split.

    Boundaries fall between texts, before the last character of a whitespace run, and between a
    lowercase ASCII letter and a period or comma.
    """
    is_whitespace = is_space(data)
    maybe_whitespace = is_whitespace.copy()
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        maybe_whitespace |= data == lead_byte
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    # Never split a text's trailing whitespace, regardless of how the next text starts.
    is_boundary[:-2] |= is_whitespace[:-1] & ~maybe_whitespace[1:] & ~is_boundary[1:-1]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    return np.flatnonzero(is_boundary)

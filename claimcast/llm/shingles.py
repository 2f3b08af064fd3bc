"""Compute the distinct word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from claimcast.llm.arrays import (
    GOLDEN_GAMMA,
    iter_block_ranges,
    to_byte_buffer,
    sliding_uint64,
    is_space,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)

_BLOCK_BYTES = 1 << 18
_LONG_WORD_BYTES = 48


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' sorted shingle sets, concatenated, and the offsets that delimit them.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``width`` words produces one shingle of all its words, and a text without words produces none.
    """
    data, bounds = to_byte_buffer(texts)
    sets = [np.empty(0, np.uint64)]
    sizes = [np.empty(0, np.int64)]
    for block_start, block_end in iter_block_ranges(bounds, _BLOCK_BYTES):
        block_bounds = bounds[block_start : block_end + 1]
        word_hashes, word_counts = _words(
            data[block_bounds[0] : block_bounds[-1]], block_bounds - block_bounds[0]
        )
        shingles, offsets = _hash_shingles(word_hashes, word_counts, width)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        is_new = run_start_mask(shingles)
        is_new[offsets[:-1][word_counts > 0]] = True
        sets.append(shingles[is_new])
        sizes.append(np.diff(lengths_to_offsets(is_new)[offsets]))
    return np.concatenate(sets), lengths_to_offsets(np.concatenate(sizes))


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return all word hashes and the word count of each text."""
    delimited = np.insert(data, bounds[1:], 0x20)
    delimited = np.frombuffer(delimited.tobytes().lower(), np.uint8)
    starts, ends = find_true_runs(~is_space(delimited))
    word_counts = np.diff(np.searchsorted(starts, bounds + np.arange(len(bounds))))

    lengths = ends - starts
    chunks = sliding_uint64(delimited)
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    pending = np.flatnonzero(lengths <= _LONG_WORD_BYTES)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        hashes[pending] = mix64(
            hashes[pending] + (chunks[starts[pending] + offset] << excess_bits)
        )
        pending = pending[remaining_bytes > 8]
    for word_idx in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[word_idx] = xxh3_64_intdigest(
            delimited[starts[word_idx] : ends[word_idx]]
        )
    return hashes, word_counts


def _hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash shingles in text order. Texts are zero-padded so a short text yields one shingle."""
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(width):
        hashes = (hashes ^ (hashes >> 29)) * GOLDEN_GAMMA + padded[
            i : i + padded_offsets[-1]
        ]
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    return mix64(
        hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)

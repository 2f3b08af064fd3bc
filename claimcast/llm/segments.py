"""Split texts into short segments so that identical byte windows get the same key.

A window's *anchor* is the minimum hash among its substrings of about half its length (a minimizer;
Roberts et al., 2004). It depends only on the window's bytes, and adjacent windows usually share
it. A *segment* is a run of windows with the same anchor, shuffled as one short byte string.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from claimcast.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    mix64,
    concat_ranges,
    run_start_mask,
)

_BLOCK_WINDOWS = 1 << 15


class Segments(NamedTuple):
    """The start offset, window count and key of each segment."""

    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray

    def take(self, indexer: np.ndarray) -> Segments:
        """Select segments by index or boolean mask."""
        return Segments(self.start[indexer], self.windows[indexer], self.key[indexer])


def max_segment_windows(length: int) -> int:
    """Return the maximum number of ``length``-byte windows in a segment."""
    return length - _anchor_bytes(length) + 1


def record_bytes(length: int) -> int:
    """Return the width in bytes of a record from :func:`encode_records`."""
    return (max_segment_windows(length) + length + 8) // 8 * 8


def build_segments(text: np.ndarray, bounds: np.ndarray, length: int) -> Segments:
    """Build segments, in text order, that cover every window within a document exactly once."""
    total_windows = max(len(text) - length + 1, 0)
    start_limits = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    is_boundary = np.zeros(len(text) + 1, bool)
    is_boundary[bounds] = is_boundary[start_limits] = True

    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for block_start in range(0, total_windows, _BLOCK_WINDOWS):
        # Overlap the previous block by one window to detect an anchor change at the boundary.
        overlap = min(block_start, 1)
        block_anchors = _compute_anchors(
            text[block_start - overlap : block_start + _BLOCK_WINDOWS + length - 1],
            length,
        )
        is_new_anchor = run_start_mask(block_anchors)[overlap:]
        split_points = np.flatnonzero(
            is_new_anchor | is_boundary[block_start : block_start + len(is_new_anchor)]
        )
        starts.append(block_start + split_points)
        anchors.append(block_anchors[overlap + split_points])

    run_starts = np.concatenate(starts)
    runs = Segments(
        run_starts,
        np.diff(run_starts, append=total_windows),
        mix64(np.concatenate(anchors)),
    )
    in_document = run_starts < np.repeat(
        start_limits, np.diff(np.searchsorted(run_starts, bounds))
    )
    return split_segments(runs.take(in_document), max_segment_windows(length))


def split_segments(segments: Segments, max_windows: int) -> Segments:
    """Split segments so that each has at most ``max_windows`` windows."""
    part_counts = -(-segments.windows // max_windows)
    parents = segments.take(np.repeat(np.arange(len(part_counts)), part_counts))
    window_offsets = max_windows * concat_ranges(
        np.zeros_like(part_counts), part_counts
    )
    return Segments(
        parents.start + window_offsets,
        np.minimum(parents.windows - window_offsets, max_windows),
        parents.key,
    )


def encode_records(text: np.ndarray, segments: Segments, length: int) -> np.ndarray:
    """Encode segments as fixed-width records: bytes, zero padding, then a 2-byte window count."""
    width = record_bytes(length)
    padded = np.concatenate([text, np.zeros(width, np.uint8)])
    records = sliding_window_view(padded, width)[segments.start]
    records *= np.tri(width, k=-1, dtype=np.uint8)[segments.windows + length - 1]
    records.view("<u2")[:, -1] = segments.windows
    return records


def get_window_counts(records: np.ndarray) -> np.ndarray:
    """Return the number of windows in each record."""
    return records.view("<u2")[:, -1].astype(np.int64)


def hash_records(records: np.ndarray) -> np.ndarray:
    """Compute a well-mixed 64-bit hash of each record."""
    digest = np.zeros(len(records), np.uint64)
    for word in records.view("<u8").T:
        digest += word
        digest *= GOLDEN_GAMMA
        digest ^= digest >> 29
    return mix64(digest)


def find_first_occurrences(records: np.ndarray) -> np.ndarray:
    """Return the index of each record's first occurrence, or its own index on a hash collision."""
    _, first_idx, inverse = np.unique(
        hash_records(records), return_index=True, return_inverse=True
    )
    first_idx = first_idx[inverse]
    words = records.view("<u8")
    candidates = np.flatnonzero(first_idx != np.arange(len(records)))
    collisions = candidates[
        (words[candidates] != words[first_idx[candidates]]).any(axis=1)
    ]
    first_idx[collisions] = collisions
    return first_idx


def _anchor_bytes(length: int) -> int:
    return 8 * max(1, length // 16)


def _compute_anchors(text: np.ndarray, length: int) -> np.ndarray:
    anchor_size = _anchor_bytes(length)
    words = sliding_uint64(text).copy()
    hashes = np.full(len(text) - anchor_size + 1, GOLDEN_GAMMA)
    for offset in range(0, anchor_size, 8):
        hashes ^= hashes >> 29
        hashes += words[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    span, target_span = 1, max_segment_windows(length)
    while step := min(span, target_span - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes

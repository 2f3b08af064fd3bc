"""Compute longest previous factors from a suffix array, following Crochemore and Ilie (2008)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    text: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Return the length of each suffix's longest match with an earlier one, capped at ``depth``.

    The best match is the nearest earlier suffix on either side in the suffix array, that is, the
    previous or the next entry with a smaller rank.

    Args:
        text: Byte array with at least ``depth`` bytes available from every start offset.
        starts: Start offset of each suffix.
        ranks: Rank of each suffix, where lower means earlier. Giving all suffixes of a document
            the same rank prevents the document from matching itself.
        depth: Number of leading bytes used to sort and compare suffixes.
    """
    prefixes = sliding_window_view(text, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[suffix_array]
    ranks = ranks[suffix_array]

    is_mismatch = np.ones((len(starts) + 1, depth + 1), bool)
    is_mismatch[1:-1, :depth] = prefixes[1:] != prefixes[:-1]
    lcp = is_mismatch.argmax(axis=1)

    left_lcp = _match_with_previous_smaller(ranks, lcp[:-1])
    right_lcp = _match_with_previous_smaller(ranks[::-1], lcp[:0:-1])[::-1]
    factors = np.empty(len(starts), np.int64)
    factors[suffix_array] = np.maximum(left_lcp, right_lcp)
    return factors


def _match_with_previous_smaller(ranks: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Find each entry's previous smaller rank by pointer jumping; return the minimum LCP between.

    ``lcp`` is each entry's longest common prefix length with its predecessor, and 0 for the first.
    """
    pointers = np.arange(len(ranks)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths)
    while len(active := active[ranks[pointers[active]] >= ranks[active]]):
        predecessors = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[predecessors]
        )
        pointers[active] = pointers[predecessors]
        active = active[match_lengths[active] > 0]
    return match_lengths

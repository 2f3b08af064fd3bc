"""Closed-form deficit round-robin scheduling of token queues (Shreedhar and Varghese, 1996).

Each round fills one window. Each queue in turn is credited its share of the capacity left by the
preceding queues, serves the integer part of its credit, and carries the fraction over to the next
window as its deficit. The share of an exhausted queue is redistributed to the others.

Credits are cumulative, so the number of tokens a queue has served after any number of windows
follows directly from the total capacity offered to it. Each partition can therefore compute the
exact deficits for its windows without depending on earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from claimcast.llm.arrays import concat_ranges, run_start_mask

_WEIGHT_UNITS = 1 << 30


class WeightedRoundRobin:
    """Assigns every token of every queue a position in a sequence of fully packed windows.

    Args:
        tokens: Number of tokens in each queue.
        weights: Each queue's target share of a window, as positive relative weights.
        window: Window size in tokens.

    Attributes:
        turns: Queue indices in service order, which is the order in which they are exhausted.
        quanta: Weights scaled to integers, so that credits have no rounding error.
    """

    def __init__(
        self, tokens: Sequence[int], weights: Sequence[float], window: int
    ) -> None:
        self._tokens, self._window = list(tokens), window
        total_weight = sum(weights)
        self.quanta = [
            max(1, round(_WEIGHT_UNITS * weight / total_weight)) for weight in weights
        ]
        self.turns = sorted(
            range(len(tokens)), key=lambda q: Fraction(tokens[q], self.quanta[q])
        )
        self._after: dict[int, tuple[int, int]] = {}
        later_quanta = later_tokens = 0
        for queue in reversed(self.turns):
            self._after[queue] = later_quanta, later_tokens
            later_quanta += self.quanta[queue]
            later_tokens += tokens[queue]

    def slots(
        self, queue: int, start: int | np.ndarray, end: int | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the slots that cover one or more ``[start, end)`` token ranges of a queue.

        Returns:
            For each slot, in order: its window index, its offset in that window, and the queue
            position of its first token. A range's first slot may begin before ``start``.
        """
        windows = self._windows(queue, np.atleast_1d(start), np.atleast_1d(end))
        capacity, served = self._progress(queue, windows * self._window)
        capacity_after, served_after = self._progress(
            queue, (windows + 1) * self._window
        )
        window_lengths = np.minimum(
            sum(self._tokens) - windows * self._window, self._window
        )
        has_tokens = served_after > served
        return (
            windows[has_tokens],
            (window_lengths - (capacity_after - capacity))[has_tokens],
            served[has_tokens],
        )

    def _progress(
        self, queue: int, num_packed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a queue's offered capacity and served count after ``num_packed`` total tokens."""
        capacity = np.minimum(num_packed, sum(self._tokens))
        for earlier_queue in self.turns[: self.turns.index(queue)]:
            capacity = capacity - self._served(earlier_queue, capacity)
        return capacity, self._served(queue, capacity)

    def _served(self, queue: int, capacity: np.ndarray) -> np.ndarray:
        quantum, (later_quanta, later_tokens) = self.quanta[queue], self._after[queue]
        quotient, remainder = np.divmod(capacity, quantum + later_quanta)
        credit = quotient * quantum + remainder * quantum // (quantum + later_quanta)
        return np.minimum(
            np.maximum(credit, capacity - later_tokens), self._tokens[queue]
        )

    def _windows(self, queue: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return a superset of the windows holding these tokens, no larger than the token count."""
        first_window, last_window = self._window_of(queue, np.array([start, end - 1]))
        is_dense = last_window - first_window < end - start
        dense_windows = concat_ranges(
            first_window[is_dense], (last_window + 1 - first_window)[is_dense]
        )
        sparse_windows = self._window_of(
            queue, concat_ranges(start[~is_dense], (end - start)[~is_dense])
        )
        windows = np.sort(np.concatenate([dense_windows, sparse_windows]))
        return windows[run_start_mask(windows)]

    def _window_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Return the window index of each token position.

        Inverts :meth:`_progress` to find the minimum capacity at which each token is served.
        """
        quantum, (later_quanta, later_tokens) = self.quanta[queue], self._after[queue]
        required_tokens = positions.astype(object) + 1
        capacity = required_tokens + np.minimum(
            -(-required_tokens * later_quanta // quantum), later_tokens
        )
        for earlier_queue in reversed(self.turns[: self.turns.index(queue)]):
            earlier_credit = (
                (capacity - 1)
                * self.quanta[earlier_queue]
                // self._after[earlier_queue][0]
            )
            capacity = capacity + np.minimum(
                earlier_credit, self._tokens[earlier_queue]
            )
        return ((capacity - 1) // self._window).astype(np.int64)

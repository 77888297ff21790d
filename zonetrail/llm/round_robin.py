"""Deficit round robin scheduling (Shreedhar and Varghese, 1995) over token queues, with one round per window."""

import bisect
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Mixture:
    """Queues of ``totals`` tokens that share each window according to their positive ``weights`` until exhausted."""

    totals: np.ndarray
    weights: np.ndarray

    def entitled(self, n_tokens: int) -> np.ndarray:
        """Return each queue's fractional quota of the first ``n_tokens`` tokens of the mixture."""
        exhaustion_order = np.argsort(self.totals / self.weights, kind="stable")
        totals = self.totals[exhaustion_order]
        weights = self.weights[exhaustion_order]
        tokens_per_weight = (n_tokens - (np.cumsum(totals) - totals)) / np.cumsum(
            weights[::-1]
        )[::-1]
        return np.minimum(self.totals, self.weights * tokens_per_weight.max())

    def served(self, n_tokens: int) -> np.ndarray:
        """Return integer counts close to :meth:`entitled` that sum to ``n_tokens`` and never decrease as it grows.

        Any task can compute these independently, so they define the boundaries between ranges of windows.
        """
        rates = self.weights / self.weights.max()

        def count_served(ticks: int) -> np.ndarray:
            return np.minimum(self.totals, np.floor(ticks * rates + 0.5)).astype(
                np.int64
            )

        ticks = bisect.bisect_left(
            range(2**62), n_tokens, lo=1, key=lambda ticks: count_served(ticks).sum()
        )
        served = count_served(ticks - 1)
        increments = count_served(ticks) - count_served(ticks - 1)
        return served + _allocate_in_order(increments, n_tokens - served.sum())

    def turns(self, start: int, end: int, window_size: int) -> np.ndarray:
        """Return per-queue token allocations between mixture offsets ``start`` and ``end``, one row per window.

        In each round a queue's deficit grows by its share of the window, and it supplies as many whole tokens
        as the deficit covers. Capacity left over from rounding goes to the largest deficits. The first round
        inherits the deficits of all earlier windows, so deficits do not reset at partition boundaries.
        """
        quotas = self.entitled(start)
        served = self.served(start)
        deficits = quotas - served
        remaining = self.served(end) - served
        allocations = []
        for offset in range(start, end, window_size):
            capacity = min(window_size, end - offset)
            quanta = self.entitled(offset + capacity) - quotas
            quotas = quotas + quanta
            deficits = deficits + quanta
            allocated = _allocate_in_order(
                np.clip(np.floor(deficits), 0, remaining).astype(np.int64), capacity
            )
            while spare := capacity - allocated.sum():
                eligible = np.flatnonzero(allocated < remaining)
                allocated[
                    eligible[
                        np.argsort((allocated - deficits)[eligible], kind="stable")[
                            :spare
                        ]
                    ]
                ] += 1
            deficits = deficits - allocated
            remaining = remaining - allocated
            allocations.append(allocated)
        return np.array(allocations)


def _allocate_in_order(requested: np.ndarray, limit: int) -> np.ndarray:
    """Allocate the requested amounts in order, capping the total at ``limit``."""
    return np.diff(np.minimum(np.cumsum(requested), limit), prepend=0)

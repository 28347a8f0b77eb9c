"""Word-level suffix array over one shard of documents, with vectorized search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np

# Sentinel for a query symbol that does not occur in any indexed sequence.
ABSENT = -1


class SuffixArray:
    """Suffixes of `symbols` in ascending `order`. Symbols must be non-negative and end with a unique terminator."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def search(
        self, query: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search every suffix of `query`, which must end in `ABSENT`, extending matches one symbol at a time.

        For each match length starting at 1, yields the length, the positions in `query` where such a match starts,
        and the lower and upper bounds of each match's occurrences in `order`.
        """
        starts = np.flatnonzero(query != ABSENT)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        for depth in count():
            targets = query[starts + depth]
            low = self._first_not_below(targets, depth, low, high)
            high = self._first_not_below(targets + 1, depth, low, high)
            has_match = low < high
            starts = starts[has_match]
            low = low[has_match]
            high = high[has_match]
            if not len(starts):
                return
            yield depth + 1, starts, low, high

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            is_below = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, "Faster suffix sorting")."""
    order = np.argsort(symbols)
    keys = symbols[order]
    positions = np.arange(len(symbols))
    rank = np.empty_like(order)
    prefix_length = 1
    while True:
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[order[positions]] = np.maximum.accumulate(positions * is_boundary[:-1])
        positions = positions[~(is_boundary[:-1] & is_boundary[1:])]
        if not len(positions):
            return order
        tied_suffixes = order[positions]
        keys = rank[tied_suffixes] * len(symbols) + rank[tied_suffixes + prefix_length]
        key_order = np.argsort(keys)
        order[positions], keys = tied_suffixes[key_order], keys[key_order]
        prefix_length *= 2

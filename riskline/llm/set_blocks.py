"""Exact Jaccard similarity join of two bounded blocks of sets within a single task.

Uses two optimizations from Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set
similarity join" (PVLDB 2017). First, each posting list is split into runs of equal set size, sorted by the token's
position in the set, so scanning a run stops at the first entry that fails the position filter. Second, a set similar
to one already probed reuses that set's overlap counts, adjusting them for the few tokens in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskline.llm.batches import (
    lengths_to_offsets,
    dictionary_encode,
    offsets_to_segment_ids,
    concat_ranges,
)


def links(block_pair: pa.Table, threshold: Fraction) -> pa.Table:
    """Return all pairs that meet `threshold` as `left_id` (the smaller ID), `right_id`, `n_common` and `n_union`."""
    ids = block_pair["doc_id"].to_numpy()
    sizes = block_pair["size"].to_numpy()
    pairs = [np.empty((4, 0), np.int64)]
    for probe, matches, overlaps in _iter_similar_sets(block_pair, threshold):
        pair_ids = ids[probe], ids[matches]
        pairs.append(
            np.stack(
                [
                    np.minimum(*pair_ids),
                    np.maximum(*pair_ids),
                    overlaps,
                    sizes[probe] + sizes[matches] - overlaps,
                ]
            )
        )
    return pa.table(
        list(np.concatenate(pairs, axis=1)),
        ["left_id", "right_id", "n_common", "n_union"],
    )


def spanning_edges(block_pair: pa.Table, threshold: Fraction) -> pa.Table:
    """Return at most one edge per set, from its ID (`node`) to the minimum ID in its connected component (`other`)."""
    ids = block_pair["doc_id"].to_numpy()
    unique_ids, components = np.unique(ids, return_inverse=True)
    for probe, matches, _ in _iter_similar_sets(block_pair, threshold):
        merge_mask = np.zeros(len(unique_ids), bool)
        merge_mask[components[matches]] = merge_mask[components[probe]] = True
        components[merge_mask[components]] = merge_mask.argmax()
    root_ids = unique_ids[components]
    return pa.table({"node": ids[ids != root_ids], "other": root_ids[ids != root_ids]})


def _iter_similar_sets(
    block_pair: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each `is_left` row that has candidates, its matching rows in the other block, and their overlap counts.

    Each row holds a set's `size`, `shingles` and `prefix`. The prefix pairs each token with `remaining`, the token
    count from that position to the end of the set. If every row is on the left, this performs a self-join.
    """
    sizes = block_pair["size"].to_numpy()
    is_left = block_pair["is_left"].to_numpy()
    is_self_join = is_left.all()
    tokens, vocabulary = dictionary_encode(
        block_pair["shingles"].combine_chunks().flatten()
    )
    offsets = lengths_to_offsets(sizes)
    membership = np.zeros((len(vocabulary), len(sizes)), bool)
    membership[tokens, offsets_to_segment_ids(offsets)] = True

    prefixes = block_pair["prefix"].combine_chunks()
    prefix_offsets = lengths_to_offsets(prefixes.value_lengths().to_numpy())
    prefix_tokens, remaining = prefixes.flatten().flatten()
    prefix_tokens = pc.index_in(prefix_tokens, vocabulary).to_numpy()
    remaining = remaining.to_numpy()
    set_indices = offsets_to_segment_ids(prefix_offsets)
    is_indexed = is_self_join | ~is_left[set_indices]
    index = PrefixIndex(
        prefix_tokens[is_indexed],
        remaining[is_indexed],
        set_indices[is_indexed],
        sizes,
        threshold,
    )

    pivot = None
    pivot_tokens = None
    pivot_overlaps = None
    for probe in np.flatnonzero(is_left):
        prefix = slice(prefix_offsets[probe], prefix_offsets[probe + 1])
        candidates = index.candidates(
            sizes[probe], prefix_tokens[prefix], remaining[prefix]
        )
        candidates = candidates[candidates > probe] if is_self_join else candidates
        if not len(candidates):
            continue
        probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
        if (
            pivot is None
            or 2 * np.count_nonzero(membership[probe_tokens, pivot]) <= sizes[pivot]
        ):
            pivot = probe
            pivot_tokens = probe_tokens
            pivot_overlaps = np.full(len(sizes), -1)
        uncached = candidates[pivot_overlaps[candidates] < 0]
        pivot_overlaps[uncached] = _count_overlaps(membership, pivot_tokens, uncached)
        added = probe_tokens[~membership[probe_tokens, pivot]]
        removed = pivot_tokens[~membership[pivot_tokens, probe]]
        overlaps = (
            pivot_overlaps[candidates]
            + _count_overlaps(membership, added, candidates)
            - _count_overlaps(membership, removed, candidates)
        )
        is_match = overlaps >= min_required_overlap(
            sizes[probe] + sizes[candidates], threshold
        )
        yield probe, candidates[is_match], overlaps[is_match]


def _count_overlaps(
    membership: np.ndarray, tokens: np.ndarray, set_indices: np.ndarray
) -> np.ndarray:
    return membership[tokens[:, None], set_indices].sum(axis=0)


def min_required_overlap(combined_sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of tokens two sets of the given combined size must share to meet `threshold`."""
    return -(
        -combined_sizes
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


class PrefixIndex:
    """Inverted index of prefix tokens. Posting lists are split into runs by set size, each sorted by token position."""

    def __init__(
        self,
        tokens: np.ndarray,
        remaining: np.ndarray,
        set_indices: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ):
        order = np.lexsort([-remaining, sizes[set_indices], tokens])
        tokens = tokens[order]
        entry_sizes = sizes[set_indices[order]]
        is_run_start = (np.diff(tokens, prepend=-1) != 0) | (
            np.diff(entry_sizes, prepend=-1) != 0
        )
        self.threshold = threshold
        self.members = set_indices[order]
        self.run_starts = np.flatnonzero(is_run_start)
        self.run_tokens = tokens[is_run_start]
        self.run_sizes = entry_sizes[is_run_start]
        self.stride = sizes.max() + 1
        self.keys = (np.cumsum(is_run_start) - 1) * self.stride - remaining[order]

    def candidates(
        self, size: int, tokens: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        """Return the sets that share a prefix token with the probe set and pass the position filter on both sides."""
        low = np.searchsorted(self.run_tokens, tokens)
        high = np.searchsorted(self.run_tokens, tokens, "right")
        runs = concat_ranges(low, high)
        min_overlaps = min_required_overlap(size + self.run_sizes[runs], self.threshold)
        is_feasible = min_overlaps <= np.repeat(remaining, high - low)
        runs = runs[is_feasible]
        min_overlaps = min_overlaps[is_feasible]
        scan_ends = np.searchsorted(
            self.keys, runs * self.stride - min_overlaps, "right"
        )
        return np.flatnonzero(
            np.bincount(self.members[concat_ranges(self.run_starts[runs], scan_ends)])
        )

"""A double-array trie of byte strings (Aoe, "An efficient digital search algorithm", 1989)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_NONE = -1
# Beyond this many collisions, treat all earlier slots as occupied to keep build time linear.
_MAX_PLACEMENT_ATTEMPTS = 64


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Byte `b` transitions from `node` to `child = base[node] + b` if `check[child] == node`. The root is node 0."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1")
        search_start = 0
        stack = [(0, 0, sorted(values))] if values else []
        while stack:
            node, depth, keys = stack.pop()
            if len(keys[0]) == depth:
                value[node] = values[keys.pop(0)]
            branches = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not branches:
                continue
            occupied.extend(bytes(occupied.rfind(1) + 513 - len(occupied)))
            min_byte = min(branches)
            slot, collisions = occupied.index(0, max(search_start, min_byte)), 0
            while any(occupied[slot - min_byte + byte] for byte in branches):
                slot, collisions = occupied.index(0, slot + 1), collisions + 1
            search_start = (
                slot
                if collisions > _MAX_PLACEMENT_ATTEMPTS
                else occupied.index(0, search_start)
            )
            base[node] = slot - min_byte
            for byte, child_keys in branches.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                stack.append((child, depth + 1, child_keys))

        size = occupied.rfind(1) + 257
        return cls(
            _to_dense_array(base, size, 0),
            _to_dense_array(check, size, _NONE),
            _to_dense_array(value, size, _NONE),
        )

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find all keys that prefix each non-empty `data[starts[i]:stops[i]]`, as arrays of `i`, length and value."""
        matches = [np.empty((3, 0), np.int64)]
        active = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int32)
        depth = 0
        while len(active):
            children = self.base[nodes] + data[starts[active] + depth]
            has_transition = self.check[children] == nodes
            active = active[has_transition]
            nodes = children[has_transition]
            depth = depth + 1
            values = self.value[nodes]
            is_key = values != _NONE
            matches.append(
                np.stack(
                    [
                        active[is_key],
                        np.full(np.count_nonzero(is_key), depth),
                        values[is_key],
                    ]
                )
            )
            has_more = starts[active] + depth < stops[active]
            active, nodes = active[has_more], nodes[has_more]
        return tuple(np.concatenate(matches, axis=1))


def _to_dense_array(entries: Mapping[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array

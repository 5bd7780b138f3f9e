"""A double-array trie (Aoe, 1989) with vectorized prefix search from every position of a byte array."""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where node `n` transitions on byte `b` to `t = base[n] + b` if `check[t] == n`. `value` is -1 at non-terminal nodes."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @staticmethod
    def build(entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie breadth-first, assigning each node a low base offset that maps all its children to free slots."""
        occupied = bytearray(b"\1" * 256 + bytes(768))
        bases, parents, values = {}, {}, {}
        # Resume from the last slot found. Branching nodes use a separate cursor; single-child nodes fill the gaps behind it.
        search_cursors = {False: 0, True: 0}
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[node] = entries[keys.pop(0)]
            children = {
                byte: list(group) for byte, group in groupby(keys, itemgetter(depth))
            }
            if not children:
                continue
            min_byte, is_branching = min(children), len(children) > 1
            slot = occupied.index(0, search_cursors[is_branching])
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.index(0, slot + 1)
            search_cursors[is_branching], bases[node] = slot, slot - min_byte
            occupied.extend(bytes(max(slot + 768 - len(occupied), 0)))
            for byte, group in children.items():
                child = bases[node] + byte
                occupied[child], parents[child] = 1, node
                queue.append((child, depth + 1, group))

        def to_dense_array(values_by_index: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int64)
            array[list(values_by_index)] = list(values_by_index.values())
            return array

        return DoubleArrayTrie(
            to_dense_array(bases, 0),
            to_dense_array(parents, -1),
            to_dense_array(values, -1),
        )

    def matches(
        self, content: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield `(length, start offsets, values)` for the keys found in `content`, for each length starting at 1.

        A match starting at offset `i` is limited to `max_lengths[i]` bytes.
        """
        starts = np.arange(len(content))
        nodes = np.zeros(len(content), np.int64)
        length = 0
        while len(starts):
            children = self.base[nodes] + content[starts + length]
            active_indices = np.flatnonzero(self.check[children] == nodes)
            starts = starts[active_indices]
            nodes = children[active_indices]
            length = length + 1
            terminal_indices = np.flatnonzero(self.value[nodes] >= 0)
            yield length, starts[terminal_indices], self.value[nodes[terminal_indices]]
            active_indices = np.flatnonzero(max_lengths[starts] > length)
            starts = starts[active_indices]
            nodes = nodes[active_indices]

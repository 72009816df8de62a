"""An array-backed trie with vectorised construction and traversal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from footlights.llm.arrays import lengths_to_offsets
from footlights.llm.texts import to_code_points

ROOT = 0

_CHAR_BITS = 21


class Trie:
    """A trie with nodes numbered breadth-first, so each node's children are contiguous.

    `parents` and `chars` describe each node's incoming edge. `terminals` holds the final node of
    each input string.
    """

    def __init__(self, strings: pa.StringArray) -> None:
        chars, lengths = to_code_points(strings)
        offsets = lengths_to_offsets(lengths)
        self.terminals = np.full(len(strings), ROOT)
        levels = [np.array([-1])]
        num_nodes = 1
        active = np.flatnonzero(lengths)
        while len(active):
            next_chars = chars[offsets[active] + len(levels) - 1]
            edge_keys = self.terminals[active] << _CHAR_BITS | next_chars
            edges, edge_idx = np.unique(edge_keys, return_inverse=True)
            self.terminals[active] = num_nodes + edge_idx
            active = active[lengths[active] > len(levels)]
            levels.append(edges)
            num_nodes += len(edges)
        self._edges = np.concatenate(levels)
        self._level_starts = lengths_to_offsets([len(level) for level in levels])
        self.parents, self.chars = np.divmod(self._edges, 1 << _CHAR_BITS)

    def __len__(self) -> int:
        return len(self._edges)

    def levels(self) -> Iterator[np.ndarray]:
        """Iterate over the node ids at each depth below the root."""
        return map(np.arange, self._level_starts[1:-1], self._level_starts[2:])

    def child_offsets(self) -> np.ndarray:
        """Return offsets such that node n's children are `range(offsets[n], offsets[n + 1])`."""
        return np.searchsorted(self.parents, np.arange(len(self) + 1))

    def step(self, nodes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Return the child for each (node, character) pair, or -1 if there is none."""
        edge_keys = nodes << _CHAR_BITS | chars
        edge_idx = np.minimum(np.searchsorted(self._edges, edge_keys), len(self) - 1)
        return np.where(self._edges[edge_idx] == edge_keys, edge_idx, -1)

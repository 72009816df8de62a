"""Hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Nodes are numbered in random order, and each layer holds the first 1 / degree of the nodes of the
layer below, so node 0 is the entry point. A layer is a flat array with a fixed number of neighbours
per node, padded with -1. Insertions and searches traverse the graph in batches, so that each step
is one vectorized operation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from footlights.llm.arrays import concat_ranges, runs

_INSERT_BATCH_SIZE = 512
_PRUNE_BATCH_SIZE = 256

# A beam entry packs distance bits, node ID and expanded flag into an int64 that sorts by distance.
_EXPANDED_FLAG = 1
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class HnswGraph:
    """HNSW graph over unit vectors, with all adjacency lists in one array, bottom layer first."""

    vectors: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph from shuffled unit vectors. The bottom layer has twice the degree."""
        num_slots = sum(
            size * width for size, width in _layer_shapes(len(vectors), degree)
        )
        graph = cls(vectors, np.full(num_slots, -1, np.int32), degree)
        inserted = 1
        while inserted < len(vectors):
            batch_size = min(
                _INSERT_BATCH_SIZE, 1 + inserted // 4, len(vectors) - inserted
            )
            graph._insert(np.arange(inserted, inserted + batch_size), beam)
            inserted += batch_size
        return graph

    def layers(self) -> list[np.ndarray]:
        """Return a view of each layer's adjacency lists, one row per node, bottom layer first."""
        layers, start = [], 0
        for size, width in _layer_shapes(len(self.vectors), self.degree):
            layers.append(
                self.neighbours[start : start + size * width].reshape(size, width)
            )
            start += size * width
        return layers

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` approximate nearest neighbours of each unit query vector.

        Results are sorted nearest first and padded with -1.
        """
        bottom_layer, *upper_layers = self.layers()
        entry_points = np.zeros((len(queries), 1), np.int64)
        for layer in reversed(upper_layers):
            entry_points = self._search_layer(layer, queries, entry_points, 1)
        return self._search_layer(bottom_layer, queries, entry_points, beam)

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        queries = self.vectors[nodes]
        entry_points = np.zeros((len(nodes), 1), np.int64)
        for layer in reversed(self.layers()):
            members = nodes[nodes < len(layer)]
            nearest = self._search_layer(
                layer, queries, entry_points, beam if len(members) else 1
            )
            entry_points = nearest[:, :1]
            if len(members):
                # The search cannot reach nodes in the same batch yet, so compare them directly.
                similarities = queries[: len(members)] @ queries[: len(members)].T
                batch_nearest = members[
                    np.argsort(-similarities, axis=1)[:, : self.degree + 1]
                ]
                batch_nearest[batch_nearest == members[:, None]] = -1
                candidates = np.hstack([nearest[: len(members)], batch_nearest])
                neighbours = self._select(members, candidates, self.degree)
                layer[members, : neighbours.shape[1]] = neighbours
                self._link_back(layer, members, neighbours)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a beam search, expanding each query's nearest unexpanded node until none remain."""
        beams = np.full((len(queries), beam), _EMPTY_SLOT)
        is_visited = np.zeros((len(queries), len(layer) + 1), bool)
        is_visited[:, -1] = True
        active = np.arange(len(queries))
        frontier = entry_points
        while len(active):
            rows, columns = np.nonzero(~is_visited[active[:, None], frontier])
            query_ids = active[rows]
            node_ids = frontier[rows, columns].astype(np.int64)
            is_visited[query_ids, node_ids] = True
            diffs = self.vectors[node_ids] - queries[query_ids]
            distances = (
                np.einsum("ij,ij->i", diffs, diffs).view(np.int32).astype(np.int64)
            )
            candidates = np.full(frontier.shape, _EMPTY_SLOT)
            candidates[rows, columns] = distances << 32 | node_ids << 1
            merged = np.sort(np.hstack([beams[active], candidates]))[:, :beam]
            nearest_idx = np.arange(len(active)), (merged & _EXPANDED_FLAG).argmin(
                axis=1
            )
            selected = merged[nearest_idx]
            merged[nearest_idx] |= _EXPANDED_FLAG
            beams[active] = merged
            is_active = selected & _EXPANDED_FLAG == 0
            active = active[is_active]
            frontier = layer[_decode_node_ids(selected[is_active])]
        return np.where(beams == _EMPTY_SLOT, -1, _decode_node_ids(beams))

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours with the HNSW pruning heuristic.

        Prefer candidates that are closer to the node than to any nearer, already selected one.
        """
        similarities = np.einsum(
            "ijk,ik->ij", self.vectors[candidates], self.vectors[nodes]
        )
        similarities[candidates < 0] = -np.inf
        order = np.argsort(-similarities, axis=1)
        candidates = np.take_along_axis(candidates, order, axis=1)
        candidate_vecs = self.vectors[candidates]
        similarities = np.take_along_axis(similarities, order, axis=1)
        dominates = (
            candidate_vecs @ candidate_vecs.transpose(0, 2, 1)
            > similarities[:, None, :]
        )
        is_dominated = candidates < 0
        for i in range(candidates.shape[1] - 1):
            is_dominated[:, i + 1 :] |= (
                dominates[:, i, i + 1 :] & ~is_dominated[:, i, None]
            )
        preferred = np.argsort(is_dominated, axis=1, kind="stable")[:, :max_neighbours]
        return np.take_along_axis(candidates, preferred, axis=1)

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges from `neighbours` to `nodes` and prune the affected adjacency lists."""
        sources = np.repeat(nodes, neighbours.shape[1])
        targets = neighbours.ravel()
        is_new = (targets >= 0) & (layer[targets] != sources[:, None]).all(axis=1)
        order = np.argsort(targets[is_new], kind="stable")
        sources = sources[is_new][order]
        targets = targets[is_new][order]
        starts, counts = runs(targets)
        # Batch targets with similar candidate counts together to minimize padding.
        by_count = np.argsort(counts, kind="stable")
        for batch_start in range(0, len(by_count), _PRUNE_BATCH_SIZE):
            batch = by_count[batch_start : batch_start + _PRUNE_BATCH_SIZE]
            incoming = np.full((len(batch), counts[batch].max()), -1)
            is_edge = np.arange(incoming.shape[1]) < counts[batch, None]
            incoming[is_edge] = sources[concat_ranges(starts[batch], counts[batch])]
            rows = targets[starts[batch]]
            layer[rows] = self._select(
                rows, np.hstack([layer[rows], incoming]), layer.shape[1]
            )


def _layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(num_nodes, 2 * degree)]
    while (num_nodes := num_nodes // degree) > 1:
        shapes.append((num_nodes, degree))
    return shapes


def _decode_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return (beam_entries & 0xFFFFFFFF) >> 1

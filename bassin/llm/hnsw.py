"""Hierarchical navigable small world (HNSW) graph (Malkov and Yashunin, 2018) for inner product search.

Nodes are expected in random order. Each layer holds the first `1 / degree` of the layer below, so node 0
is the entry point. Inserts and queries are vectorized over batches.
"""

from dataclasses import dataclass

import numpy as np

from bassin.llm.batches import sizes_to_offsets, positions_in_runs, run_start_mask

NO_NODE = -1

# Number of searches per batch, and number of candidates each search expands per step.
BATCH, _EXPANSIONS = 256, 4


@dataclass(frozen=True)
class Graph:
    """HNSW graph with all adjacency lists in one flat array. Starting at `offsets[node]`, a node has
    `2 * degree + 1` slots for the base layer, followed by `degree` for each upper layer it belongs to.

    The extra base slot links to the next node, forming a ring that keeps every node reachable after pruning.
    """

    vectors: np.ndarray
    neighbours: np.ndarray
    offsets: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        levels = (np.arange(len(vectors))[:, None] < layer_sizes[1:]).sum(axis=1)
        offsets = sizes_to_offsets((2 + levels) * degree + 1)
        graph = cls(vectors, np.full(offsets[-1], NO_NODE, np.int32), offsets, degree)
        start = 1
        while start < len(vectors):
            stop = min(start + BATCH, layer_sizes[levels[start]])
            graph._insert(np.arange(start, stop), levels[start], beam)
            start = stop
        graph.neighbours[offsets[:-1] + 2 * degree] = np.roll(
            np.arange(len(vectors)), -1
        )
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return `beam` approximate nearest neighbours per query, or all nodes padded with `NO_NODE` if fewer exist."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for layer in range(self._top_layer, -1, -1):
            nearest = self._search_layer(
                layer, queries, nearest, _EXPANSIONS if layer else beam
            )
        return nearest

    @property
    def _top_layer(self) -> int:
        return int(self.offsets[1] - 1) // self.degree - 2

    def _slots(self, layer: int, nodes: np.ndarray) -> np.ndarray:
        first_slot = (layer + 1) * self.degree + 1 if layer else 0
        return self.offsets[nodes][..., None] + np.arange(
            first_slot, (layer + 2) * self.degree + 1
        )

    def _search_layer(
        self, layer: int, queries: np.ndarray, frontier: np.ndarray, beam: int
    ) -> np.ndarray:
        """Beam search one layer: keep each query's top `beam` nodes and expand them best first until all are expanded."""
        rows = np.arange(len(queries))[:, None]
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[:, NO_NODE] = True
        nearest, scores, is_pending = (
            np.empty((len(queries), 0), dtype) for dtype in (np.int32, np.float32, bool)
        )
        while True:
            frontier = np.sort(frontier, axis=1)
            is_new = ~visited[rows, frontier]
            is_new[:, 1:] &= frontier[:, 1:] != frontier[:, :-1]
            visited[rows, frontier] = True
            new_scores = np.full(frontier.shape, -np.inf, np.float32)
            new_scores[is_new] = np.einsum(
                "nd,nd->n", self.vectors[frontier[is_new]], queries[is_new.nonzero()[0]]
            )

            scores = np.hstack([scores, new_scores])
            order = np.argsort(-scores, axis=1)[:, :beam]
            nearest = np.hstack([nearest, np.where(is_new, frontier, NO_NODE)])[
                rows, order
            ]
            scores = scores[rows, order]
            is_pending = np.hstack([is_pending, is_new])[rows, order]
            if not is_pending.any():
                return nearest

            to_expand = np.argsort(~is_pending, axis=1, kind="stable")[:, :_EXPANSIONS]
            should_expand = is_pending[rows, to_expand]
            neighbours = self.neighbours[
                self._slots(layer, nearest[rows, to_expand] * should_expand)
            ]
            frontier = np.where(should_expand[..., None], neighbours, NO_NODE).reshape(
                len(queries), -1
            )
            is_pending[rows, to_expand] = False

    def _insert(self, nodes: np.ndarray, level: int, beam: int) -> None:
        """Insert a batch of nodes. They cannot reach each other through the graph yet, so they are compared pairwise."""
        batch_vectors = self.vectors[nodes]
        pairwise_scores = batch_vectors @ batch_vectors.T
        np.fill_diagonal(pairwise_scores, -np.inf)
        batch_neighbours = nodes[
            np.argsort(-pairwise_scores, axis=1)[:, : min(self.degree, len(nodes) - 1)]
        ]
        nearest = np.zeros((len(nodes), 1), np.int32)
        for layer in range(self._top_layer, -1, -1):
            nearest = self._search_layer(
                layer, batch_vectors, nearest, beam if layer <= level else _EXPANSIONS
            )
            if layer <= level:
                selected = self._diverse(
                    nodes, np.hstack([nearest, batch_neighbours]), self.degree
                )
                self.neighbours[self._slots(layer, nodes)[:, : selected.shape[1]]] = (
                    selected
                )
                self._link_back(layer, nodes, selected)

    def _link_back(self, layer: int, nodes: np.ndarray, selected: np.ndarray) -> None:
        """Add reverse edges by rerunning neighbour selection on each selected node's existing and incoming edges."""
        max_degree = self.degree if layer else 2 * self.degree
        order = np.argsort(selected.T.ravel(), kind="stable")[
            np.count_nonzero(selected == NO_NODE) :
        ]
        targets = selected.T.ravel()[order]
        sources = nodes[order % len(nodes)]
        is_run_start = run_start_mask(targets)
        positions = positions_in_runs(targets)
        incoming = np.full((is_run_start.sum(), positions.max() + 1), NO_NODE)
        incoming[np.cumsum(is_run_start) - 1, positions] = sources
        by_incoming_count = np.argsort((incoming != NO_NODE).sum(axis=1), kind="stable")
        for start in range(0, len(by_incoming_count), BATCH):
            batch = by_incoming_count[start : start + BATCH]
            candidates = incoming[batch]
            slots = self._slots(layer, targets[is_run_start][batch])[:, :max_degree]
            candidates = candidates[:, candidates[-1] != NO_NODE]
            existing = self.neighbours[slots]
            candidates[(candidates[:, :, None] == existing[:, None]).any(axis=2)] = (
                NO_NODE
            )
            self.neighbours[slots] = self._diverse(
                targets[is_run_start][batch],
                np.hstack([existing, candidates]),
                max_degree,
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select candidates closer to the node than to any already selected neighbour, then backfill with pruned ones."""
        rows = np.arange(len(nodes))[:, None]
        scores = np.einsum("ncd,nd->nc", self.vectors[candidates], self.vectors[nodes])
        order = np.argsort(np.where(candidates == NO_NODE, np.inf, -scores), axis=1)
        candidates = candidates[rows, order]
        scores = scores[rows, order]
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.swapaxes(1, 2).copy()
            > scores[:, None]
        )
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return candidates[
            rows, np.argsort(is_pruned, axis=1, kind="stable")[:, :max_degree]
        ]

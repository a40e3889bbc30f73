"""Per-shard hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018), stored in flat arrays.

Points are unit vectors in random order, and similarity is their dot product. Each layer contains a prefix
of the points, so point 0 is the entry point. A layer is a matrix with one row of neighbours per point,
padded with -1. Search and insertion are vectorised over batches of points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SEARCH_BATCH_SIZE = 256
_LINK_BATCH_SIZE = 4


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW graph over ``points``, with ``layers`` ordered from the base layer up."""

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def over(
        cls, points: np.ndarray, degree: int, neighbours: np.ndarray | None = None
    ) -> HnswGraph:
        """Create a graph from the output of :meth:`flat_neighbours`, or with no links if ``neighbours`` is None."""
        shapes = [(len(points), 2 * degree)]
        while shapes[-1][0] >= 2 * degree:
            shapes.append((shapes[-1][0] // degree, degree))
        ends = np.cumsum([n_points * n_links for n_points, n_links in shapes])
        flat = np.full(ends[-1], -1, np.int32) if neighbours is None else neighbours
        return cls(
            points,
            [part.reshape(shape) for part, shape in zip(np.split(flat, ends), shapes)],
        )

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        """Build the graph by inserting points in batches, each small relative to the current graph."""
        graph, start = cls.over(points, degree), 1
        while start < len(points):
            end = min(start + 1 + min(start // 8, _SEARCH_BATCH_SIZE - 1), len(points))
            graph._insert(np.arange(start, end), degree, beam_width)
            start = end
        return graph

    def flat_neighbours(self) -> np.ndarray:
        """Return all layers flattened into one array."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return ``beam_width`` approximate nearest neighbours per unit vector, nearest first, padded with -1."""
        results = []
        for batch in np.array_split(queries, len(queries) // _SEARCH_BATCH_SIZE + 1):
            nearest = np.zeros((len(batch), 1), np.int32)
            for level, layer in reversed(list(enumerate(self.layers))):
                nearest = self._explore(
                    layer, batch, nearest, layer.shape[1] if level else beam_width
                )
            results.append(nearest)
        return np.vstack(results)

    def _insert(self, new_nodes: np.ndarray, degree: int, beam_width: int) -> None:
        nearest = np.zeros((len(new_nodes), 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers))):
            nearest = self._explore(
                layer, self.points[new_nodes], nearest, degree if level else beam_width
            )
            layer_nodes = new_nodes[new_nodes < len(layer)]
            links = self._diverse(
                layer_nodes, nearest[: len(layer_nodes)], layer.shape[1]
            )
            layer[layer_nodes] = links
            self._link_back(
                layer,
                np.repeat(layer_nodes, links.shape[1])[links.ravel() >= 0],
                links[links >= 0],
            )

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run beam search: expand each query's nearest open point until its top ``beam_width`` are all expanded."""
        beam = np.full((len(queries), beam_width), -1, np.int32)
        similarity = np.full(beam.shape, -np.inf)
        is_open = np.zeros(beam.shape, bool)
        # The extra last column is a sentinel, indexed by the -1 padding.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = True
        active, candidates = np.arange(len(queries)), entry_points
        while len(active):
            unvisited = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            products = np.where(
                unvisited, self._products(queries[active], candidates), -np.inf
            )
            pairs = (similarity, products), (beam, candidates), (is_open, unvisited)
            merged = [np.hstack([old[active], new]) for old, new in pairs]
            order = np.argsort(-merged[0], axis=1, kind="stable")[:, :beam_width]
            order += np.arange(len(active))[:, None] * merged[0].shape[1]
            similarity[active], beam[active], is_open[active] = (
                values.take(order) for values in merged
            )
            active = active[is_open[active].any(axis=1)]
            best = is_open[active].argmax(axis=1)
            is_open[active, best] = False
            candidates = layer[beam[active, best]]
        return np.where(similarity > -np.inf, beam, -1)

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add a reverse link from each target to its source, pruning neighbour lists that overflow."""
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        batch_ids, slots = np.divmod(
            np.arange(len(targets)) - np.searchsorted(targets, targets),
            _LINK_BATCH_SIZE,
        )
        n_links = layer.shape[1]
        for batch_id in range(batch_ids.max(initial=-1) + 1):
            in_batch = batch_ids == batch_id
            nodes, rows = np.unique(targets[in_batch], return_inverse=True)
            links = np.pad(
                layer[nodes], ((0, 0), (0, _LINK_BATCH_SIZE)), constant_values=-1
            )
            links[rows, (links >= 0).sum(axis=1)[rows] + slots[in_batch]] = sources[
                in_batch
            ]
            layer[nodes] = links[:, :n_links]
            overflow_rows = np.flatnonzero(links[:, n_links] >= 0)
            for chunk in np.array_split(
                overflow_rows, len(overflow_rows) // _SEARCH_BATCH_SIZE + 1
            ):
                layer[nodes[chunk]] = self._diverse(nodes[chunk], links[chunk], n_links)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, n_links: int
    ) -> np.ndarray:
        """Select neighbours nearest first, skipping candidates closer to a selected neighbour than to the node."""
        vectors = self.points[candidates]
        rows = np.arange(len(nodes))
        similarity = np.where(
            candidates >= 0, self._products(self.points[nodes], candidates), -np.inf
        )
        occludes = vectors @ vectors.mT.copy() > similarity[:, None, :]
        selected = np.full((len(nodes), n_links), -1, np.int32)
        for slot in range(n_links):
            best = similarity.argmax(axis=1)
            if not (has_candidate := similarity[rows, best] > -np.inf).any():
                break
            selected[has_candidate, slot] = candidates[rows, best][has_candidate]
            similarity[occludes[rows, best]] = similarity[rows, best] = -np.inf
        return selected

    def _products(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

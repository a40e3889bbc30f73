"""Task-local self-join of a binary trie, to find 64-bit paths within a small Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_MAX_PAIRS_PER_BATCH = 1 << 16


class Trie:
    """A path-compressed binary trie over sorted, distinct paths, stored as one array per field.

    Each node represents the ``depth``-bit prefix shared by its leaves. Its children are the nodes
    ``child`` and ``child + 1``, and its leaves are the paths at indexes ``first`` through ``last``.
    """

    def __init__(self, paths: np.ndarray):
        first = np.array([0])
        last = np.array([len(paths) - 1])
        levels, n_nodes = [], 1
        while len(first):
            mask = _common_prefix_mask(paths[first] ^ paths[last])
            is_internal = first < last
            child = np.where(
                is_internal, n_nodes + 2 * (np.cumsum(is_internal) - 1), -1
            )
            levels.append((first, last, mask, child))
            n_nodes += 2 * is_internal.sum()
            first = first[is_internal]
            last = last[is_internal]
            mask = mask[is_internal]
            split = np.searchsorted(paths, paths[last] & ~(~mask >> 1))
            first = np.column_stack([first, split]).ravel()
            last = np.column_stack([split - 1, last]).ravel()
        self.first, self.last, self.mask, self.child = map(np.concatenate, zip(*levels))
        self.path, self.depth = paths[self.first], np.bitwise_count(self.mask)

    def components(self, max_distances: np.ndarray) -> np.ndarray:
        """Return the smallest index in each path's connected component, using :meth:`close_pairs` as edges.

        Nodes whose leaves are already all connected are not compared, so a dense cluster costs far less than
        enumerating its pairs.
        """
        root = np.arange(self.last[0] + 1)
        groups = np.arange(len(self.child)) + len(root)
        for a, b in self.close_pairs(max_distances, groups):
            union_sets(root, a, b)
            n_changes = np.cumsum(root != np.roll(root, 1))
            np.copyto(
                groups,
                root[self.first],
                where=n_changes[self.first] == n_changes[self.last],
            )
        return root

    def close_pairs(
        self, max_distances: np.ndarray, groups: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for paths within a Hamming distance of ``max_distances[64]``.

        Node pairs are traversed together and pruned as soon as they differ in more than ``max_distances[depth]``
        of their first ``depth`` bits. Every pair within these limits is yielded, except those under two nodes
        with the same value in ``groups``. The caller may update ``groups`` between batches.
        """
        left_children = self.child[self.child >= 0]
        stack = [(left_children, left_children + 1)]
        while stack:
            a, b = stack.pop()
            if len(a) > _MAX_PAIRS_PER_BATCH:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2))
                continue
            shallower = np.where(self.depth[a] <= self.depth[b], a, b)
            deeper = a + b - shallower
            depth = self.depth[shallower]
            is_candidate = (
                np.bitwise_count((self.path[a] ^ self.path[b]) & self.mask[shallower])
                <= max_distances[depth]
            )
            if groups is not None:
                is_candidate &= groups[a] != groups[b]
            is_match = is_candidate & (depth == 64)
            should_expand = is_candidate & (depth < 64)
            if is_match.any():
                yield self.first[shallower[is_match]], self.first[deeper[is_match]]
            if should_expand.any():
                children = self.child[shallower[should_expand]]
                stack.append(
                    (
                        np.concatenate([children, children + 1]),
                        np.tile(deeper[should_expand], 2),
                    )
                )


def union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each ``a``, ``b`` pair in place, keeping ``root`` pointed at each set's smallest member."""
    while (is_disjoint := root[a] != root[b]).any():
        a, b = root[a[is_disjoint]], root[b[is_disjoint]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := root[root], root):
            root[:] = compressed


def _common_prefix_mask(diff_bits: np.ndarray) -> np.ndarray:
    """Return masks of the bits above the most significant differing bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        diff_bits |= diff_bits >> shift
    return ~diff_bits

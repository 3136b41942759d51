"""Vantage-point trees over 64-bit fingerprints, built and searched one level at a time."""

import math
from collections.abc import Iterator

import numpy as np

from curvewatch.llm.bits import mix_bits

LEAF_SIZE = 16
# Maximum number of (query, node) pairs that a search processes at once.
MAX_FRONTIER = 1 << 15


def compute_tree_depth(n_points: int, leaf_size: int) -> int:
    """Return the minimum depth of a balanced binary tree with at most ``leaf_size`` points per leaf."""
    return math.ceil(math.log2(max(n_points / leaf_size, 1)))


class VantageTree:
    """A binary tree in which each node splits its points at the median Hamming distance from a vantage point.

    Node 1 is the root, and node i has inner child 2i and outer child 2i + 1. Distances often tie, especially
    among near duplicates, so pseudo-random fractional jitter is added to let a split separate tied points.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self._depth, self.n_leaves = depth, 1 << depth
        self._vantage, self._cut = np.zeros(self.n_leaves, np.uint64), np.zeros(
            self.n_leaves
        )
        points = points[np.argsort(mix_bits(points))]
        node = np.ones(len(points), np.int64)
        for level in range(depth):
            order = np.argsort(node, kind="stable")
            nodes, starts, sizes = np.unique(
                node[order], return_index=True, return_counts=True
            )
            self._vantage[nodes] = points[order[starts + level % sizes]]
            distances = self._place(points, node)
            self._cut[nodes] = distances[
                np.lexsort((distances, node))[starts + sizes // 2]
            ]
            # Fewer queries straddle an integer threshold, so use one wherever the split stays nearly balanced.
            rounded = np.round(self._cut)
            balanced_nodes = nodes[
                abs(np.bincount(node, distances < rounded[node])[nodes] / sizes - 0.5)
                <= 0.1
            ]
            self._cut[balanced_nodes] = rounded[balanced_nodes]
            node = 2 * node + (distances >= self._cut[node])

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        node = np.ones(len(points), np.int64)
        for _ in range(self._depth):
            node = 2 * node + (self._place(points, node) >= self._cut[node])
        return node - self.n_leaves

    def reach(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays pairing each query index with every leaf that may contain a point within ``radius``.

        By the triangle inequality, such a point's distance to a vantage point differs from the query's by at
        most the radius. Subtrees outside that range are pruned.
        """
        stack = [(np.arange(len(queries)), np.ones(len(queries), np.int64), 0)]
        while stack:
            query_idx, node, level = stack.pop()
            if len(query_idx) > MAX_FRONTIER:
                stack += zip(
                    np.array_split(query_idx, 2),
                    np.array_split(node, 2),
                    (level, level),
                )
            elif level == self._depth:
                yield query_idx, node - self.n_leaves
            else:
                margin = (
                    np.bitwise_count(queries[query_idx] ^ self._vantage[node])
                    - self._cut[node]
                )
                inner_mask = margin < radius
                outer_mask = margin > -radius - 1
                children = np.concatenate(
                    [2 * node[inner_mask], 2 * node[outer_mask] + 1]
                )
                stack.append(
                    (
                        np.concatenate([query_idx[inner_mask], query_idx[outer_mask]]),
                        children,
                        level + 1,
                    )
                )

    def _place(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        jitter = (mix_bits(points + node.astype(np.uint64)) >> 32) / 2**32
        return np.bitwise_count(points ^ self._vantage[node]) + jitter


class HammingIndex:
    """An index for Hamming radius search, with fingerprints bucketed by vantage-point tree leaf."""

    def __init__(self, points: np.ndarray):
        self._tree = VantageTree(points, compute_tree_depth(len(points), LEAF_SIZE))
        leaves = self._tree.home(points)
        self._points = points[np.argsort(leaves)]
        self._sizes = np.bincount(leaves, minlength=self._tree.n_leaves)
        self._ends = np.cumsum(self._sizes)

    def within(self, queries: np.ndarray, radius: int) -> Iterator[np.ndarray]:
        """Yield all (query, point) pairs within a Hamming distance of ``radius``, as arrays of shape (2, n)."""
        for query_idx, leaf in self._tree.reach(queries, radius):
            sizes = self._sizes[leaf]
            query_points = np.repeat(queries[query_idx], sizes)
            candidates = self._points[
                np.arange(len(query_points))
                + np.repeat(self._ends[leaf] - np.cumsum(sizes), sizes)
            ]
            is_match = np.bitwise_count(query_points ^ candidates) <= radius
            yield np.stack([query_points[is_match], candidates[is_match]])

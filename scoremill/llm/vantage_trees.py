"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a Hamming distance.

A node partitions fingerprints by their distance from its vantage point. By the triangle inequality,
this distance differs by at most ``max_distance`` for two fingerprints within ``max_distance`` of
each other. The inner branch therefore extends that far past the boundary, so every close pair
shares a branch and no cross-branch comparisons are needed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np

_LEAF_SIZE = 256
_VANTAGE_TRIALS = 3
# A split must leave at most this fraction of the comparisons to justify its overlap.
_MAX_SPLIT_COST_RATIO = 0.95
_COMPARISONS_PER_CHUNK = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Split:
    """A boundary ``radius`` bits from a vantage point, with branches overlapping by ``reach``."""

    vantage: np.uint64
    radius: int
    reach: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for the inner and outer branches. A point may be in both."""
        distances = np.bitwise_count(points ^ self.vantage)
        return distances <= self.radius + self.reach, distances > self.radius


@dataclass(frozen=True)
class Fork:
    """An internal node of the tree that routes fingerprints to shards."""

    split: Split
    children: tuple["Fork | Leaf", ...]

    def route(
        self, points: np.ndarray, indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard below this node with the subset of ``indices`` assigned to it."""
        if len(indices):
            for child, mask in zip(
                self.children, self.split.branches(points[indices]), strict=True
            ):
                yield from child.route(points, indices[mask])


@dataclass(frozen=True)
class Leaf:
    """A leaf with one shard, or one per pair of hash blocks for a cluster too dense to split."""

    blocks: int
    shards: tuple[int, ...]

    def route(
        self, points: np.ndarray, indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard of this leaf with the subset of ``indices`` assigned to it."""
        block_ids = (
            points[indices] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        ) % self.blocks
        block_members = [
            indices[block_ids == block_id] for block_id in range(self.blocks)
        ]
        for shard, block_pair in zip(
            self.shards, combinations(block_members, 2), strict=True
        ):
            yield shard, np.concatenate(block_pair)


def build_shard_tree(
    sample: np.ndarray, max_distance: int, max_shard_size: float
) -> Fork | Leaf:
    """Build the top of a tree, down to shards of at most ``max_shard_size`` sampled points."""
    shard_ids = count()

    def build_subtree(points: np.ndarray) -> Fork | Leaf:
        if len(points) > max_shard_size and (
            split := find_best_split(points, max_distance)
        ):
            return Fork(
                split,
                tuple(build_subtree(points[mask]) for mask in split.branches(points)),
            )
        n_blocks = max(2, math.ceil(2 * len(points) / max_shard_size))
        return Leaf(
            n_blocks, tuple(next(shard_ids) for _ in range(math.comb(n_blocks, 2)))
        )

    return build_subtree(sample)


def find_best_split(points: np.ndarray, max_distance: int) -> Split | None:
    """Return the candidate split with the fewest comparisons, or None if none saves enough."""
    best_split = None
    best_cost = _MAX_SPLIT_COST_RATIO * len(points) ** 2
    for vantage in points[np.linspace(0, len(points) - 1, _VANTAGE_TRIALS).astype(int)]:
        histogram = np.bincount(
            np.bitwise_count(points ^ vantage), minlength=65 + max_distance
        )
        cumulative_counts = np.cumsum(histogram)
        costs = (
            cumulative_counts[max_distance:] ** 2
            + (len(points) - cumulative_counts[:65]) ** 2
        )
        radius = int(costs.argmin())
        if costs[radius] < best_cost:
            best_split = Split(vantage, radius, max_distance)
            best_cost = costs[radius]
    return best_split


def find_close_pairs(points: np.ndarray, max_distance: int) -> Iterator[Pairs]:
    """Yield all index pairs within ``max_distance`` in batches. Overlaps can cause duplicates."""
    pending = [np.arange(len(points))]
    while pending:
        indices = pending.pop()
        node_points = points[indices]
        if len(indices) > _LEAF_SIZE and (
            split := find_best_split(node_points, max_distance)
        ):
            pending += [indices[mask] for mask in split.branches(node_points)]
            continue
        step = _COMPARISONS_PER_CHUNK // max(1, len(indices)) + 1
        for start in range(0, len(indices), step):
            is_close = (
                np.bitwise_count(
                    node_points[start : start + step, None] ^ node_points[start:]
                )
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_close), len(indices) - start)
            is_ordered = left < right
            yield indices[start + left[is_ordered]], indices[start + right[is_ordered]]


def label_connected_components(
    n_nodes: int, pair_batches: Iterator[Pairs]
) -> np.ndarray:
    """Label each node with the smallest index in its connected component, using union-find."""
    parent = np.arange(n_nodes)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while (parent[nodes] != (grandparents := parent[parent[nodes]])).any():
            parent[nodes] = grandparents
        return grandparents

    for left, right in pair_batches:
        while len(left):
            left, right = find_roots(left), find_roots(right)
            needs_merge = left != right
            left = left[needs_merge]
            right = right[needs_merge]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
    return find_roots(np.arange(n_nodes))

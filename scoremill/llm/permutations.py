"""Permutation-based nearest neighbour search within a single shard of vectors.

Nearby vectors rank a set of pivots by distance in a similar order. Each vector is therefore
represented by its nearest pivots and added, with the pivot's rank, to each one's posting list. A
query reads only the posting lists of its own nearest pivots, ranks vectors by Spearman's footrule
distance, and computes exact distances in that order (Amato and Savino, "Approximate Similarity
Search in Metric Spaces Using Inverted Files", 2008).
"""

import math
from functools import cached_property

import numpy as np

from scoremill.llm.tasks import concat_ranges, lengths_to_offsets

_VECTORS_PER_CHUNK = 2048


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, n_nearest: int
) -> np.ndarray:
    """Return the indices of the ``n_nearest`` pivots closest to each vector, nearest first."""
    half_squared_norms = np.square(pivots).sum(axis=1) / 2
    chunks = np.array_split(vectors, len(vectors) // _VECTORS_PER_CHUNK + 1)
    rankings = (
        (half_squared_norms - chunk @ pivots.T).argsort(axis=1) for chunk in chunks
    )
    return np.concatenate(
        [ranking[:, :n_nearest].astype(np.int32) for ranking in rankings]
    )


class InvertedIndex:
    """Maps each pivot to the vectors whose prefix contains it, along with its rank in that prefix."""

    def __init__(self, prefixes: np.ndarray, n_pivots: int):
        self._size, self._length = prefixes.shape
        sort_order = prefixes.ravel().argsort(kind="stable")
        self._vectors, self._ranks = np.divmod(
            sort_order.astype(np.int32), self._length
        )
        self._offsets = lengths_to_offsets(
            np.bincount(prefixes.ravel(), minlength=n_pivots)
        )

    def footrule(self, prefix: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to ``prefix``. Missing pivots rank after a prefix."""
        list_lengths = self._offsets[prefix + 1] - self._offsets[prefix]
        postings = np.repeat(self._offsets[prefix], list_lengths) + concat_ranges(
            list_lengths
        )
        max_ranks = np.maximum(
            self._ranks[postings], np.repeat(np.arange(self._length), list_lengths)
        )
        overlap = np.bincount(
            self._vectors[postings], self._length - max_ranks, self._size
        )
        return self._length * (self._length + 1) - 2 * overlap.astype(np.int64)


class Shard:
    """Vectors sorted by id. Searching returns the ids and distances of the nearest neighbours."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, prefixes: np.ndarray, n_pivots: int
    ):
        self._ids, self._vectors = ids, vectors
        self._prefixes = prefixes
        self._n_pivots = n_pivots

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        prefix: np.ndarray,
        k: int,
        patience: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan in footrule order, stopping at ``patience`` times the depth of the last top-k hit."""
        if patience * k >= len(self._ids):
            candidates = np.arange(len(self._ids))
        else:
            candidates = self._files.footrule(prefix).argsort(kind="stable")
        candidates = candidates[self._ids[candidates] != query_id]
        distances = np.empty(0)
        top_k = np.empty(0, int)
        target_depth = patience * k
        while len(distances) < (depth := math.ceil(min(target_depth, len(candidates)))):
            next_vectors = self._vectors[candidates[len(distances) : depth]]
            distances = np.append(
                distances, np.sqrt(np.square(next_vectors - query).sum(axis=1))
            )
            top_k = _top_k_indices(distances, self._ids[candidates[:depth]], k)
            target_depth = (
                patience * (top_k.max() + 1) if len(top_k) == k else 2 * depth
            )
        return self._ids[candidates[top_k]], distances[top_k]

    @cached_property
    def _files(self) -> InvertedIndex:
        return InvertedIndex(self._prefixes, self._n_pivots)


def _top_k_indices(distances: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` nearest candidates, deduplicated by id."""
    sort_order = np.lexsort((ids, distances))
    return sort_order[np.sort(np.unique(ids[sort_order], return_index=True)[1])[:k]]

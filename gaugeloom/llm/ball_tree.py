"""Exact maximum inner product search in a ball tree (Ram and Gray, 2012), for batches of queries."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

NO_SCORE_THRESHOLD = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max
_FLOAT64_EXACT_LIMIT = 2.0**52
# Bounds are widened by this fraction of the norms, which far exceeds their rounding error.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _Node:
    """A node covering the vectors at indices [first, end), all within `radius` of `center`."""

    first: int
    end: int
    center: np.ndarray
    radius: float
    children: tuple[_Node, ...]


class BallTree:
    """A ball tree over integer vectors. A node's scores are bounded above by `query @ center + |query| * radius`."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, leaf_size: int = 256):
        self._vectors = vectors.astype(np.float64)
        self._ids = ids.copy()
        self._leaf_size = leaf_size
        self._root = self._build(0, len(ids))
        self._largest_norm = np.linalg.norm(self._vectors, axis=1).max()
        self.n_scored = 0

    def _build(self, start: int, end: int) -> _Node:
        """Build a subtree by recursively splitting at the median along the axis through two distant vectors."""
        vectors = self._vectors[start:end]
        center = vectors.mean(axis=0)
        distances = np.linalg.norm(vectors - center, axis=1)
        radius = distances.max() + ROUNDING_TOLERANCE * (
            distances.max() + np.linalg.norm(center)
        )
        if end - start <= self._leaf_size:
            return _Node(start, end, center, radius, ())
        pivot = vectors[distances.argmax()]
        axis = pivot - vectors[np.linalg.norm(vectors - pivot, axis=1).argmax()]
        order = np.argsort(vectors @ axis)
        self._vectors[start:end], self._ids[start:end] = (
            vectors[order],
            self._ids[start:end][order],
        )
        mid = (start + end) // 2
        return _Node(
            start, end, center, radius, (self._build(start, mid), self._build(mid, end))
        )

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top `k` vectors that meet its minimum score, as (query index, id, score) columns.

        Vectors with the same id as the query are excluded, and ties are broken by the smaller id.
        """
        search = _TopKSearch(
            queries.astype(np.float64), query_ids, min_scores.copy(), k
        )
        all_query_idx = np.arange(len(queries))
        initial_leaves = np.zeros(len(queries), np.int64)
        self._descend(self._root, all_query_idx, search, initial_leaves)
        heap = [(0.0, 0, self._root, all_query_idx, np.full(len(queries), np.inf))]
        while heap:
            _, _, node, query_idx, bounds = heapq.heappop(heap)
            query_idx = query_idx[bounds >= search.floors[query_idx]]
            if not node.children:
                self._score(
                    node, query_idx[initial_leaves[query_idx] != node.first], search
                )
            for child in node.children if len(query_idx) else ():
                bounds = search.bounds(child, query_idx)
                heapq.heappush(
                    heap, (-bounds.max(), child.first, child, query_idx, bounds)
                )
        return search.results()

    def _descend(
        self,
        node: _Node,
        query_idx: np.ndarray,
        search: _TopKSearch,
        initial_leaves: np.ndarray,
    ) -> None:
        """Greedily follow each query's higher bound to a leaf to seed its pruning threshold before the full search."""
        if not node.children:
            initial_leaves[query_idx] = node.first
            self._score(node, query_idx, search)
        elif len(query_idx):
            left, right = node.children
            goes_left = search.bounds(left, query_idx) >= search.bounds(
                right, query_idx
            )
            self._descend(left, query_idx[goes_left], search, initial_leaves)
            self._descend(right, query_idx[~goes_left], search, initial_leaves)

    def _score(self, leaf: _Node, query_idx: np.ndarray, search: _TopKSearch) -> None:
        if len(query_idx) == 0:
            return
        queries = search.queries[query_idx]
        vectors = self._vectors[leaf.first : leaf.end]
        if search.norms[query_idx].max() * self._largest_norm < _FLOAT64_EXACT_LIMIT:
            scores = queries @ vectors.T
        else:
            to_python_int = np.frompyfunc(int, 1, 1)
            scores = np.clip(
                to_python_int(queries) @ to_python_int(vectors).T,
                -_MAX_SCORE,
                _MAX_SCORE,
            )
        self.n_scored += scores.size
        search.offer(
            query_idx, self._ids[leaf.first : leaf.end], scores.astype(np.int64)
        )


class _TopKSearch:
    """The running top-k results for a batch of queries. `floors` holds each query's minimum qualifying score."""

    def __init__(
        self, queries: np.ndarray, query_ids: np.ndarray, min_scores: np.ndarray, k: int
    ):
        self.queries = queries
        self.own_ids = query_ids
        self.floors = min_scores
        self.k = k
        self.norms = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(queries), k), NO_SCORE_THRESHOLD)
        self.ids = np.zeros((len(queries), k), np.int64)

    def bounds(self, node: _Node, query_idx: np.ndarray) -> np.ndarray:
        return np.maximum(
            self.queries[query_idx] @ node.center + self.norms[query_idx] * node.radius,
            NO_SCORE_THRESHOLD,
        )

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a leaf's scores, with one row per query in `query_idx`, into the top-k results."""
        has_candidates = scores.max(axis=1) >= self.floors[query_idx]
        query_idx = query_idx[has_candidates]
        scores = scores[has_candidates]
        scores[
            (scores < self.floors[query_idx, None])
            | (self.own_ids[query_idx, None] == ids)
        ] = NO_SCORE_THRESHOLD
        scores = np.hstack([self.scores[query_idx], scores])
        ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(ids, (len(query_idx), len(ids)))]
        )
        rows, columns = np.nonzero(
            scores >= np.partition(scores, -self.k, axis=1)[:, [-self.k]]
        )
        scores = scores[rows, columns]
        ids = ids[rows, columns]
        row_starts = np.searchsorted(rows, np.arange(len(query_idx)))
        top_k_idx = np.lexsort((ids, ~scores, rows))[
            row_starts[:, None] + np.arange(self.k)
        ]
        self.scores[query_idx], self.ids[query_idx] = scores[top_k_idx], ids[top_k_idx]
        self.floors[query_idx] = np.maximum(
            self.floors[query_idx], self.scores[query_idx, -1]
        )

    def results(self) -> tuple[np.ndarray, ...]:
        has_result = self.scores != NO_SCORE_THRESHOLD
        return np.nonzero(has_result)[0], self.ids[has_result], self.scores[has_result]

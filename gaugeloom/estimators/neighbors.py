"""Exact nearest-neighbour search and k-NN models for a single block of daily samples."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, Literal, Self

import numpy as np

from gaugeloom.estimators.base import Estimator

Metric = Literal["euclidean", "manhattan"]

# Distances are rounded to this many decimals for ranking. Ties are broken by lowest candidate index.
DISTANCE_DECIMALS = 9
# Screen queries in chunks of about this many query-candidate pairs so the working set fits in the CPU cache.
_PAIRS_PER_CHUNK = 65_536
# Manhattan screening is quantised at or above this feature count, scaled so _TERMS_PER_SUM values sum within uint16.
_HIGH_DIM_THRESHOLD = 512
_TERMS_PER_SUM = 16


def nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int, metric: Metric
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's k nearest candidates (all, if fewer), nearest first.

    A fast approximate distance prunes most candidates. Exact distances are computed only for those within the
    approximation's error margin of the k-th smallest.
    """
    k = min(k, len(candidates))
    screen_fn, order = (
        (_screen_euclidean, 2) if metric == "euclidean" else (_screen_manhattan, 1)
    )
    if (
        order == 1
        and candidates.shape[1] >= _HIGH_DIM_THRESHOLD
        and np.isfinite(queries.sum() + candidates.sum())
    ):
        screen_fn = _screen_manhattan_quantized
    block_size = max(_PAIRS_PER_CHUNK // len(candidates), 1)
    indices, distances = [], []
    for block, approx, error in screen_fn(
        np.split(queries, range(block_size, len(queries), block_size)), candidates
    ):
        threshold = _kth_smallest_upper_bound(approx, k) + 2 * error
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(approx <= threshold), len(candidates)
        )
        exact = np.empty(len(query_idx))
        n_pairs = _PAIRS_PER_CHUNK // (candidates.shape[1] + 1) + 1
        for start in range(0, len(query_idx), n_pairs):
            pairs = slice(start, start + n_pairs)
            exact[pairs] = np.linalg.norm(
                block[query_idx[pairs]] - candidates[candidate_idx[pairs]],
                order,
                axis=1,
            )
        ranked = np.lexsort((exact.round(DISTANCE_DECIMALS), query_idx))
        top_k = ranked[
            np.searchsorted(query_idx, np.arange(len(block)))[:, None] + np.arange(k)
        ]
        indices.append(candidate_idx[top_k])
        distances.append(exact[top_k])
    return np.concatenate(indices), np.concatenate(distances)


def _kth_smallest_upper_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Return a close upper bound on each row's k-th smallest value, using the k-th smallest column-group minimum."""
    n_groups = min(values.shape[1], max(16 * k, 128))
    group_size = values.shape[1] // n_groups
    minima = (
        values[:, : group_size * n_groups]
        .reshape(len(values), group_size, n_groups)
        .min(axis=1)
    )
    return np.partition(minima, k - 1, axis=1)[:, k - 1 : k]


def _screen_euclidean(
    blocks: list[np.ndarray], candidates: np.ndarray
) -> Iterator[tuple]:
    """Compute squared Euclidean distances, up to a per-query offset, with one matrix product per block."""
    squared_norms = np.vecdot(candidates, candidates)
    scaled_candidates = -2 * candidates.T
    for block in blocks:
        approx = block @ scaled_candidates
        approx += squared_norms
        yield block, approx, 1e-8 * (
            1 + squared_norms.max() + np.vecdot(block, block).max(initial=0)
        )


def _screen_manhattan(
    blocks: list[np.ndarray], candidates: np.ndarray
) -> Iterator[tuple]:
    """Compute float32 Manhattan distances, up to a per-query offset, using |a - b| = a + b - 2 min(a, b)."""
    columns = np.ascontiguousarray(candidates.T, np.float32)
    sums = candidates.sum(axis=1).astype(np.float32)
    max_norm = np.abs(candidates).sum(axis=1).max()
    for block in blocks:
        min_sums = np.zeros((len(block), len(candidates)), np.float32)
        buffer = np.empty_like(min_sums)
        for query_col, candidate_col in zip(
            block.T.astype(np.float32)[:, :, None], columns
        ):
            min_sums += np.minimum(query_col, candidate_col, out=buffer)
        magnitude = 1 + max_norm + np.abs(block).sum(axis=1).max(initial=0)
        yield block, sums - 2 * min_sums, np.float32(
            (len(columns) + 4) * np.finfo(np.float32).eps * magnitude
        )


def _screen_manhattan_quantized(
    blocks: list[np.ndarray], candidates: np.ndarray
) -> Iterator[tuple]:
    """Approximate high-dimensional Manhattan distances, up to a per-query offset, on values quantised to uint16.

    Rounding changes each per-feature difference by at most one quantisation step.
    """
    mins = np.min(
        [rows.min(axis=0, initial=np.inf) for rows in (candidates, *blocks)], axis=0
    )
    max_range = max(
        (rows.max(axis=0, initial=-np.inf) - mins).max()
        for rows in (candidates, *blocks)
    )
    scale = (np.iinfo(np.uint16).max // _TERMS_PER_SUM) / max(
        max_range, 10.0**-DISTANCE_DECIMALS
    )

    def quantize(rows: np.ndarray) -> np.ndarray:
        quantized = np.zeros(
            (len(rows), _TERMS_PER_SUM * (n_sums := -(-len(mins) // _TERMS_PER_SUM))),
            np.uint16,
        )
        quantized[:, : len(mins)] = np.rint((rows - mins) * scale)
        return quantized.reshape(len(rows), _TERMS_PER_SUM, n_sums)

    chunks = [
        quantize(rows)
        for rows in np.array_split(
            candidates, candidates.size // (2 * _PAIRS_PER_CHUNK) + 1
        )
    ]
    sums = np.concatenate([chunk.sum(axis=(1, 2), dtype=np.int64) for chunk in chunks])
    for block in blocks:
        quantized_queries, min_sums = quantize(block), []
        for chunk in chunks:
            buffer = np.empty_like(chunk)
            partial_sums = np.empty((len(block), len(chunk), chunk.shape[2]), np.uint16)
            for query, query_sums in zip(quantized_queries, partial_sums):
                np.add.reduce(
                    np.minimum(chunk, query, out=buffer), axis=1, out=query_sums
                )
            min_sums.append(partial_sums.sum(axis=2, dtype=np.int64))
        yield block, sums - 2 * np.hstack(min_sums), len(
            mins
        ) + 1 + scale * 10.0**-DISTANCE_DECIMALS


@dataclass
class NearestNeighbors(Estimator):
    """Euclidean k-NN estimator that predicts the mean target or majority label of the nearest training samples."""

    n_neighbors: int = 5

    NESTED: ClassVar = ("n_neighbors",)

    def fit(self, x: np.ndarray, y: np.ndarray) -> Self:
        self.x, self.y = x, y
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.predict_nested(x, [{}])[0]

    def predict_nested(
        self, x: np.ndarray, settings: Sequence[Mapping[str, Any]]
    ) -> list[np.ndarray]:
        neighbor_targets = self.y[nearest(x, self.x, self.n_neighbors, "euclidean")[0]]
        return [
            self._combined(neighbor_targets[:, : setting.get("n_neighbors")])
            for setting in settings
        ]

    def _combined(self, neighbor_targets: np.ndarray) -> np.ndarray:
        if not self.classify:
            return neighbor_targets.mean(axis=1)
        labels = np.unique(self.y)
        return labels[
            (neighbor_targets[:, :, None] == labels).sum(axis=1).argmax(axis=1)
        ]

"""Gradient-boosted trees for logistic loss, grown level by level on binned features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gaugeloom.llm.calibration import sigmoid

_MAX_BINS = 32
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row of each array. Node i has children 2i + 1 and 2i + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        edges = np.array([_bin_edges(column) for column in inputs.T])
        bins = np.column_stack(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, inputs.T)
            ]
        )
        margins, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            nodes = np.zeros(len(labels), np.int64)
            features = []
            thresholds = []
            for level in range(depth):
                feature, last_left_bin = _best_splits(
                    bins, nodes, 2**level, residuals, hessians
                )
                features.extend(feature)
                thresholds.extend(edges[feature, last_left_bin])
                nodes = 2 * nodes + (
                    bins[np.arange(len(nodes)), feature[nodes]] > last_left_bin[nodes]
                )
            weights = np.bincount(nodes, residuals, 2**depth) / (
                np.bincount(nodes, hessians, 2**depth) + _LEAF_PENALTY
            )
            margins += learning_rate * weights[nodes]
            trees.append((features, thresholds, learning_rate * weights))
        return cls(*map(np.array, zip(*trees)))

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(inputs), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(inputs, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - n_internal].sum(axis=1)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper bin edges: midpoints between distinct values, then infinity for the last and any unused bins."""
    distinct = np.unique(values)
    if len(distinct) > _MAX_BINS:
        distinct = np.unique(
            np.quantile(values, np.linspace(0, 1, _MAX_BINS), method="nearest")
        )
    return np.pad(
        (distinct[:-1] + distinct[1:]) / 2,
        (0, _MAX_BINS + 1 - len(distinct)),
        constant_values=np.inf,
    )


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split (feature, last left bin) with the highest second-order gain for each node in a level."""
    shape = (n_nodes, bins.shape[1], _MAX_BINS)
    flat_idx = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * _MAX_BINS + bins
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(flat_idx, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    left_gain = cum_residual**2 / (cum_hessian + _LEAF_PENALTY)
    right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + _LEAF_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1), _MAX_BINS
    )

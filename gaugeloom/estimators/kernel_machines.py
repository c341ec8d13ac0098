"""Support vector regression and classification with a Gaussian (RBF) kernel.

Both minimise half the squared norm plus `cost` times each prediction's distance from an interval [low, high]. This
is solved exactly in the dual, or as a linear problem when Spark has precomputed explicit kernel features.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations
from typing import Literal, NamedTuple, Self

import numpy as np

from gaugeloom.estimators.base import Estimator

_OVER_RELAXATION = 1.7
# Gathering one row by index costs about as much as reading this many rows sequentially.
_ROW_GATHER_COST = 4
_MAX_CACHED_KERNEL_VALUES = 16_000_000


class KernelSubmodel(NamedTuple):
    """Coefficients over training samples or kernel features. In a classifier, a score >= 0 is a vote for `first`."""

    weights: np.ndarray
    intercept: float
    first: int | None = None
    second: int | None = None


class _TrainingProblem(NamedTuple):
    """Training inputs for one submodel: sample indices, target intervals, target scale and an optional label pair."""

    days: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scale: float
    labels: tuple[int, ...] = ()


@dataclass
class KernelMachine(Estimator):
    """Base class for kernel SVMs. Convergence tolerances are relative to the target scale."""

    cost: float = 1.0
    gamma: float | Literal["auto"] = "auto"
    tolerance: float = 1e-3
    linear_tolerance: float = 1e-3

    @abstractmethod
    def _problems(self, y: np.ndarray) -> Iterator[_TrainingProblem]:
        """Yield one training problem per submodel."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> Self:
        self.centre, self.solved = x.mean(axis=0), []
        self.days = x - self.centre
        for problem in self._problems(y):
            weights = np.zeros(len(x))
            weights[problem.days], scores = self._solve_dual(
                self.days[problem.days], problem
            )
            self.solved.append(
                KernelSubmodel(
                    weights, _fit_intercept(scores, problem), *problem.labels
                )
            )
        return self

    def machines(self, features: np.ndarray, y: np.ndarray) -> Iterator[KernelSubmodel]:
        """Fit and yield linear submodels on explicit kernel features."""
        for problem in self._problems(y):
            weights = self._solve_linear(features[problem.days], problem)
            yield KernelSubmodel(
                weights,
                _fit_intercept(features[problem.days] @ weights, problem),
                *problem.labels,
            )

    def _kernel(
        self, x: np.ndarray, x_ref: np.ndarray, ref_sq_norms: np.ndarray
    ) -> np.ndarray:
        gamma = 1 / x.shape[1] if self.gamma == "auto" else self.gamma
        return np.exp(
            gamma
            * np.minimum(2 * x @ x_ref.T - np.vecdot(x, x)[:, None] - ref_sq_norms, 0)
        )

    def _solve_dual(
        self, x: np.ndarray, problem: _TrainingProblem
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return dual coefficients and scores using sequential minimal optimisation (Fan, Chen and Lin, 2005).

        A coefficient can increase while the intercept is below `up_bound` minus its score, and decrease while it is
        above `down_bound` minus its score. Each step moves weight from j to i for the pair with the largest gain.
        """
        sq_norms = np.vecdot(x, x)
        weights = np.zeros(len(x))
        scores = np.zeros(len(x))
        kernel_row = lru_cache(_MAX_CACHED_KERNEL_VALUES // len(x))(
            lambda idx: self._kernel(x[[idx]], x, sq_norms)[0]
        )
        up_bound = problem.low.astype(float)
        down_bound = problem.high.astype(float)
        while True:
            i = (up_bound - scores).argmax()
            violations = np.maximum(up_bound[i] - scores[i] - down_bound + scores, 0)
            if not violations.max() > self.tolerance * problem.scale:
                return weights, scores
            steps = violations / np.maximum(2 - 2 * kernel_row(i), 1e-12)
            j = (steps * violations).argmax()
            max_weight = self.cost * (weights[i] >= 0)
            min_weight = -self.cost * (weights[j] <= 0)
            step = min(steps[j], max_weight - weights[i], weights[j] - min_weight)
            scores += step * (kernel_row(i) - kernel_row(j))
            weights[[i, j]] = min(weights[i] + step, max_weight), max(
                weights[j] - step, min_weight
            )
            for idx in (i, j):
                weight = weights[idx]
                low = problem.low[idx]
                high = problem.high[idx]
                up_bound[idx] = (
                    -np.inf if weight == self.cost else low if weight >= 0 else high
                )
                down_bound[idx] = (
                    np.inf if weight == -self.cost else high if weight <= 0 else low
                )

    def _solve_linear(
        self, features: np.ndarray, problem: _TrainingProblem
    ) -> np.ndarray:
        """Solve for feature weights with ADMM. Each step moves a prediction at most `scale` towards its interval.

        Few dual variables change per step, so the feature products with `fitted` and `dual` are updated incrementally.
        """
        _, low, high, scale, _ = problem
        centred = features - features.mean(axis=0)
        scatter = centred.T @ centred
        xt = np.ascontiguousarray(centred.T)
        inverse = np.linalg.inv(scatter + np.eye(features.shape[1]) * scale / self.cost)
        fitted = np.zeros(len(features)).clip(low, high)
        dual = np.zeros(len(features))
        xt_fitted = xt @ fitted
        xt_dual = np.zeros(len(xt))
        while True:
            weights = (xt_fitted - xt_dual) @ inverse
            residual = weights @ xt + (fitted - dual).sum() / len(features) - fitted
            if (
                not residual @ residual
                > len(features) * (self.linear_tolerance * scale) ** 2
            ):
                return weights
            prox_input = fitted + dual + _OVER_RELAXATION * residual
            prev_dual = dual
            dual = np.minimum(
                np.maximum(
                    prox_input - np.minimum(np.maximum(prox_input, low), high), -scale
                ),
                scale,
            )
            fitted = prox_input - dual
            xt_dual_delta = _sparse_product(dual - prev_dual, centred)
            xt_fitted += (
                _OVER_RELAXATION * (scatter @ weights - xt_fitted) - xt_dual_delta
            )
            xt_dual += xt_dual_delta

    def _scores(self, x: np.ndarray) -> np.ndarray:
        """Return decision function values, with one column per submodel."""
        weights, intercepts, *_ = map(np.array, zip(*self.solved))
        is_support = weights.any(axis=0)
        vectors = self.days[is_support]
        return (
            self._kernel(x - self.centre, vectors, np.vecdot(vectors, vectors))
            @ weights.T[is_support]
            + intercepts
        )


@dataclass
class SupportVectorRegression(KernelMachine):
    """Epsilon-insensitive regression: errors up to `epsilon`, in target units, are not penalised."""

    epsilon: float = 0.1
    linear_tolerance: float = 1e-5

    def _problems(self, y: np.ndarray) -> Iterator[_TrainingProblem]:
        yield _TrainingProblem(
            np.arange(len(y)),
            y - self.epsilon,
            y + self.epsilon,
            y.std() + 10 * self.epsilon or 1.0,
        )

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self._scores(x)[:, 0]


@dataclass
class SupportVectorClassifier(KernelMachine):
    """One-vs-one soft-margin SVM. Predicts the label with the most votes; ties go to the smallest label."""

    def _problems(self, y: np.ndarray) -> Iterator[_TrainingProblem]:
        labels = np.unique(y).tolist()
        if len(labels) == 1:
            yield _TrainingProblem(
                np.arange(1), np.zeros(1), np.zeros(1), 1.0, (labels[0], labels[0])
            )
        for first, second in combinations(labels, 2):
            idx = np.flatnonzero((y == first) | (y == second))
            is_first = y[idx] == first
            yield _TrainingProblem(
                idx,
                np.where(is_first, 1, -np.inf),
                np.where(is_first, np.inf, -1),
                1.0,
                (first, second),
            )

    def predict(self, x: np.ndarray) -> np.ndarray:
        label_pairs = np.array(
            [(submodel.first, submodel.second) for submodel in self.solved]
        )
        labels = np.unique(label_pairs)
        votes = np.where(self._scores(x) >= 0, *label_pairs.T)
        return labels[(votes[:, :, None] == labels).sum(axis=1).argmax(axis=1)]


def _sparse_product(vector: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute vector @ matrix, skipping zero entries when the vector is sparse enough."""
    idx = (vector != 0).nonzero()[0]
    return (
        vector @ matrix
        if len(idx) * _ROW_GATHER_COST > len(matrix)
        else vector.take(idx) @ matrix.take(idx, axis=0)
    )


def _fit_intercept(scores: np.ndarray, problem: _TrainingProblem) -> float:
    """Return the intercept that minimises the total distance from the scores to their target intervals."""
    return np.median(np.concatenate([problem.low - scores, problem.high - scores]))

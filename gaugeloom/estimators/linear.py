"""Linear models and naive Bayes classifiers."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

import numpy as np

from gaugeloom.domain import CONSTANT_RANGE_TOLERANCE
from gaugeloom.estimators.base import Estimator, add_intercept

# Fraction of the largest feature variance added to every class variance.
VARIANCE_SMOOTHING = 1e-9


@dataclass
class LeastSquares(Estimator):
    """Ordinary least squares with an intercept. Uses the minimum-norm solution for rank-deficient inputs."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> Self:
        self.centre, self.intercept = x.mean(axis=0), y.mean()
        non_constant = np.ptp(x, axis=0) >= CONSTANT_RANGE_TOLERANCE
        self.slopes = np.zeros(x.shape[1])
        self.slopes[non_constant] = self._slopes(
            (x - self.centre)[:, non_constant], y - self.intercept
        )
        return self

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.linalg.lstsq(x, y, rcond=None)[0]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) @ self.slopes + self.intercept


@dataclass
class PartialLeastSquares(LeastSquares):
    """Single-target PLS on standardised features.

    Fitting k components is equivalent to k conjugate-gradient steps on the normal equations (Phatak and de Hoog, 2002).
    """

    n_components: int = 2

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        std = x.std(axis=0)
        x = x / std
        slopes = np.zeros(x.shape[1])
        direction = covariance = x.T @ y
        tolerance = 1e-24 * x.size * (y @ y)
        for _ in range(self.n_components):
            squared_norm = covariance @ covariance
            if squared_norm <= tolerance:
                break
            component = x @ direction
            slopes = slopes + direction * squared_norm / (component @ component)
            covariance = x.T @ (y - x @ slopes)
            direction = (
                covariance + direction * (covariance @ covariance) / squared_norm
            )
        return slopes / std


@dataclass
class _OneVsRestClassifier(Estimator):
    """One-vs-rest linear classifier. Predicts the highest-scoring training label, breaking ties by smallest label."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> Self:
        self.labels = np.unique(y)
        self.weights = self._weights(
            add_intercept(x), np.where(y[:, None] == self.labels, 1.0, -1.0)
        )
        return self

    def _weights(self, x: np.ndarray, signs: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.labels[np.argmax(add_intercept(x) @ self.weights.T, axis=1)]


@dataclass
class Logistic(_OneVsRestClassifier):
    """Logistic regression minimising `cost` * log loss + ||w||^2 / 2 by Newton's method. The intercept is penalised."""

    cost: float = 1.0
    max_steps: int = 100

    def _weights(self, x: np.ndarray, signs: np.ndarray) -> np.ndarray:
        return np.array([self._minimiser(x * sign[:, None]) for sign in signs.T])

    def _minimiser(self, signed_x: np.ndarray) -> np.ndarray:
        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            losses = np.logaddexp(0, -(signed_x @ weights))
            return self.cost * losses.sum() + weights @ weights / 2, -np.expm1(-losses)

        weights = np.zeros(signed_x.shape[1])
        loss, error_prob = objective(weights)
        for _ in range(self.max_steps):
            gradient = weights - self.cost * (error_prob @ signed_x)
            hessian = self.cost * (
                signed_x.T * (error_prob * (1 - error_prob))
            ) @ signed_x + np.eye(len(weights))
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < 1e-9 * loss:
                return weights - step
            while (trial := objective(weights - step))[0] > loss:
                step /= 2
            weights, (loss, error_prob) = weights - step, trial
        return weights


@dataclass
class Perceptron(_OneVsRestClassifier):
    """One-vs-rest perceptron with shuffling and early stopping. Keeps the epoch with the fewest training errors."""

    max_passes: int = 1000
    patience: int = 2

    def _weights(self, x: np.ndarray, signs: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        y_true = signs.argmax(axis=1)
        updates = signs[:, :, None] * x[:, None, :]
        weights = np.zeros(updates.shape[1:])
        best_weights = weights
        min_errors = np.inf
        best_epoch = 0
        for epoch in range(self.max_passes):
            for update in updates[rng.permutation(len(x))]:
                np.add(
                    weights,
                    update,
                    out=weights,
                    where=np.vecdot(weights, update, keepdims=True) <= 0,
                )
            n_errors = np.count_nonzero((x @ weights.T).argmax(axis=1) != y_true)
            if n_errors < min_errors:
                best_weights = weights.copy()
                min_errors = n_errors
                best_epoch = epoch
            if n_errors == 0 or epoch - best_epoch >= self.patience:
                break
        return best_weights


@dataclass
class GaussianNaiveBayes(Estimator):
    """Gaussian naive Bayes for one fold. operators.naive_bayes fits the same model using DataFrame aggregations."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> Self:
        self.labels, self.counts = np.unique(y, return_counts=True)
        groups = [x[y == label] for label in self.labels]
        smoothing = VARIANCE_SMOOTHING * ((x - x[0]).var(axis=0).max() or 1.0)
        self.means = np.array([group.mean(axis=0) for group in groups])
        self.variances = np.array([group.var(axis=0) for group in groups]) + smoothing
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        deviance = ((x[:, None] - self.means) ** 2 / self.variances).sum(
            axis=2
        ) + np.log(self.variances).sum(axis=1)
        return self.labels[np.argmax(np.log(self.counts) - deviance / 2, axis=1)]


@dataclass
class MultinomialNaiveBayes(Estimator):
    """Multinomial naive Bayes with Laplace smoothing. Features are treated as counts and must be non-negative."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> Self:
        if x.min() < 0:
            raise ValueError(
                "multinomial naive Bayes needs features that are not negative"
            )
        self.labels, self.counts = np.unique(y, return_counts=True)
        smoothed_counts = (y == self.labels[:, None]) @ x + 1
        self.log_shares = np.log(
            smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        )
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.labels[
            np.argmax(np.log(self.counts) + x @ self.log_shares.T, axis=1)
        ]

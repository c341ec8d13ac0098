"""Small-scale logistic regression, and Platt scaling of raw scores into probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-10


def sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))


def fit_logistic(inputs: np.ndarray, targets: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L2-regularized logistic regression weights using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        margins = inputs @ weights
        return (
            np.logaddexp(0, margins).sum()
            - targets @ margins
            + penalty * (weights @ weights) / 2
        )

    weights = np.zeros(inputs.shape[1])
    while True:
        prev_loss = loss(weights)
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (targets - probs) - penalty * weights
        )
        while loss(weights + step) > prev_loss:
            step /= 2
        weights = weights + step
        if not prev_loss - loss(weights) > _TOLERANCE * (1 + prev_loss):
            return weights


@dataclass(frozen=True)
class PlattScale:
    """A sigmoid calibrator that maps raw scores to the probability of label 1."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> PlattScale:
        """Fit the calibrator, smoothing targets by class counts so that it stays finite for separable classes."""
        n_positive = np.count_nonzero(labels)
        n_negative = np.count_nonzero(labels == 0)
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        return cls(
            *fit_logistic(
                np.column_stack([scores, np.ones(len(scores))]), targets, 1e-6
            ).tolist()
        )

    def __call__(self, scores):
        return sigmoid(self.slope * scores + self.intercept)

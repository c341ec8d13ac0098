"""Leaf models and split criteria for incremental trees.

`learn` takes a batch of daily samples and returns prequential (test-then-train) predictions. It is vectorised but
equivalent to processing one sample at a time. Samples with weight 0 are predicted without updating the model.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np

# Fraction of a sample's error corrected by one perceptron update.
_LEARNING_RATE = 0.1
# Number of samples whose perceptron updates are solved together.
_CHUNK_SIZE = 48
_EARLIER = np.tri(_CHUNK_SIZE, k=-1)
_SAME = np.eye(_CHUNK_SIZE)
# Fraction of a feature's variance in the leaf added to each class variance to avoid overconfidence in rare classes.
_SMOOTHING = 0.01


class DayBatch(NamedTuple):
    """A batch of daily samples sorted by date."""

    x: np.ndarray
    y: np.ndarray
    weight: np.ndarray
    standardised: np.ndarray
    target_spread: np.ndarray

    def take(self, indexer: slice | np.ndarray) -> DayBatch:
        return DayBatch(*(column[indexer] for column in self))


def exclusive_cumsum(
    initial: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative sum before each term and the final total, starting from `initial`."""
    totals = np.concatenate([initial[None], terms]).cumsum(axis=0)
    return totals[:-1], totals[-1].copy()


@dataclass
class RegressionLeaf:
    """Leaf that predicts with the target mean or a linear perceptron (normalised updates, standardised features)."""

    use_perceptron: bool
    slopes: np.ndarray
    totals: np.ndarray

    def learn(self, batch: DayBatch) -> np.ndarray:
        if self.use_perceptron:
            return (
                self._update(batch)
                if batch.weight.any()
                else batch.standardised @ self.slopes
            )
        prior_totals, self.totals = exclusive_cumsum(
            self.totals, self.statistics(batch)
        )
        return prior_totals[:, 1] / np.maximum(prior_totals[:, 0], 1)

    def _update(self, batch: DayBatch) -> np.ndarray:
        """Solve each chunk's updates as one triangular system, since each residual is linear in the earlier ones."""
        rates = (1 - (1 - _LEARNING_RATE) ** batch.weight) / np.vecdot(
            batch.standardised, batch.standardised
        )
        steps = batch.standardised * rates[:, None]
        y_pred = np.empty(len(batch.y))
        for start in range(0, len(batch.y), _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            base_pred = batch.standardised[chunk] @ self.slopes
            n_samples = len(batch.y[chunk])
            influence = (
                batch.standardised[chunk]
                @ steps[chunk].T
                * _EARLIER[:n_samples, :n_samples]
            )
            residuals = np.linalg.solve(
                influence + _SAME[:n_samples, :n_samples], batch.y[chunk] - base_pred
            )
            self.slopes, y_pred[chunk] = (
                self.slopes + residuals @ steps[chunk],
                base_pred + influence @ residuals,
            )
        return y_pred

    def child(self, totals: np.ndarray) -> Self:
        return replace(self, totals=totals)

    def statistics(self, batch: DayBatch) -> np.ndarray:
        """Return per-sample sufficient statistics for split scoring: weight, weighted y and weighted y squared."""
        return np.array(
            [batch.weight, batch.weight * batch.y, batch.weight * batch.y * batch.y]
        ).T

    def size(self, totals: np.ndarray) -> np.ndarray:
        return totals[..., 0]

    def impurity(self, totals: np.ndarray) -> np.ndarray:
        """Return the standard deviation of the target."""
        n_samples = np.maximum(totals[..., 0], 1)
        return np.sqrt(
            np.maximum(
                totals[..., 2] / n_samples - (totals[..., 1] / n_samples) ** 2, 0
            )
        )

    def merit_range(self, totals: np.ndarray, best_merit: float) -> tuple[float, float]:
        """Return the scale used to normalise split merits and the range of the normalised merits."""
        return best_merit, 1.0

    def errors(self, batch: DayBatch, y_pred: np.ndarray) -> np.ndarray:
        """Return absolute errors normalised to [0, 1], where one target standard deviation maps to 0.5."""
        abs_errors = np.abs(batch.y - y_pred)
        return abs_errors / np.maximum(abs_errors + batch.target_spread, 1e-12)


@dataclass
class ClassificationLeaf:
    """Leaf that predicts by majority class ("mc"), naive Bayes ("nb"), or whichever has been more accurate ("nba").

    The "nb" rule falls back to the majority class until the leaf has seen `nb_threshold` samples.
    """

    rule: str
    nb_threshold: int
    totals: np.ndarray
    moments: np.ndarray
    bayes_lead: np.ndarray

    def learn(self, batch: DayBatch) -> np.ndarray:
        weighted_one_hot = self.statistics(batch)
        counts, self.totals = exclusive_cumsum(self.totals, weighted_one_hot)
        # Keep samples on the last axis, where summation is fastest.
        powers = np.vstack([np.ones(len(batch.y)), batch.x.T, np.square(batch.x.T)])
        cum_moments = np.empty((*self.moments.shape, len(batch.y) + 1))
        cum_moments[:, :, 0] = self.moments
        np.multiply(
            weighted_one_hot.T.copy()[:, None, :],
            np.ascontiguousarray(powers),
            out=cum_moments[:, :, 1:],
        )
        cum_moments.cumsum(axis=2, out=cum_moments)
        moments, self.moments = cum_moments[:, :, :-1], cum_moments[:, :, -1].copy()
        majority_pred = counts.argmax(axis=1)
        n_seen = moments[:, 0].sum(axis=0)
        bayes_pred = np.where(
            n_seen > 0, _predict_gaussian_nb(batch.x, moments), majority_pred
        )
        lead_deltas = batch.weight * (
            (bayes_pred == batch.y).astype(int) - (majority_pred == batch.y)
        )
        lead, self.bayes_lead = exclusive_cumsum(self.bayes_lead, lead_deltas)
        use_bayes = {"mc": False, "nb": n_seen >= self.nb_threshold, "nba": lead >= 0}[
            self.rule
        ]
        return np.where(use_bayes, bayes_pred, majority_pred)

    def child(self, totals: np.ndarray) -> Self:
        return replace(
            self,
            totals=totals,
            moments=np.zeros_like(self.moments),
            bayes_lead=np.zeros(()),
        )

    def statistics(self, batch: DayBatch) -> np.ndarray:
        return (batch.y[:, None] == np.arange(len(self.totals))) * batch.weight[:, None]

    def size(self, totals: np.ndarray) -> np.ndarray:
        return totals.sum(axis=-1)

    def impurity(self, totals: np.ndarray) -> np.ndarray:
        """Return the entropy of the class distribution in bits."""
        probs = totals / np.maximum(totals.sum(axis=-1, keepdims=True), 1)
        terms = np.maximum(probs, 1e-12)
        return -np.multiply(np.log2(terms, out=terms), probs, out=terms).sum(axis=-1)

    def merit_range(self, totals: np.ndarray, best_merit: float) -> tuple[float, float]:
        return 1.0, np.log2(max(np.count_nonzero(totals), 2))

    def errors(self, batch: DayBatch, y_pred: np.ndarray) -> np.ndarray:
        return (batch.y != y_pred).astype(float)


def _predict_gaussian_nb(x: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Predict with Gaussian naive Bayes. `moments` holds class counts, sums and sums of squares before each sample."""

    def mean_and_variance(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_samples = np.maximum(totals[:, :1], 1)
        means = totals[:, 1 : 1 + x.shape[1]] / n_samples
        second_moments = totals[:, 1 + x.shape[1] :] / n_samples
        second_moments -= means * means
        return means, np.maximum(second_moments, 0, out=second_moments)

    means, variances = mean_and_variance(moments)
    variances += (
        _SMOOTHING * mean_and_variance(moments.sum(axis=0, keepdims=True))[1] + 1e-9
    )
    deviance = np.square(np.subtract(x.T.copy(), means, out=means), out=means)
    deviance /= variances
    deviance += np.log(variances, out=variances)
    counts = moments[:, 0]
    return np.where(
        counts > 0, np.log(np.maximum(counts, 1)) - deviance.sum(axis=1) / 2, -np.inf
    ).argmax(axis=0)

"""Incremental trees: Hoeffding trees, their adaptive variant, and online bagging.

Based on Domingos and Hulten (2000), Bifet and Gavaldà (2009), and Oza and Russell (2001). Split and drift checks run
at fixed sample counts (one sample per day), so a model does not depend on how its input is batched.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from typing import Literal, Self

import numpy as np

from gaugeloom.estimators.base import Estimator, add_intercept
from gaugeloom.estimators.leaves import DayBatch, ClassificationLeaf, RegressionLeaf

# Number of histogram bins per feature in each leaf.
_N_BINS = 32
# Split gains below this are treated as rounding error.
_MIN_SPLIT_GAIN = 1e-9

# A node's errors are aggregated and tested in buckets of _BUCKET_DAYS. Past _MAX_BUCKETS, older buckets are merged.
_BUCKET_DAYS = 32
_MAX_BUCKETS = 256
_DRIFT_CONFIDENCE = 0.002
# Number of recent buckets, and margin in standard errors, for comparing an alternate subtree with the active one.
_ALT_TREE_BUCKETS = 10
_ALT_TREE_MARGIN = 2.5


class _PeriodSplitter:
    """Splits batches into periods of a fixed total sample weight, carrying the remainder over to the next batch."""

    def __init__(self, period: int):
        self.period, self.elapsed = period, 0.0

    def cut(self, weight: np.ndarray) -> Iterator[tuple[slice, bool]]:
        """Yield slices of the batch, each with a flag indicating whether it completes a period."""
        cum_weights = weight.cumsum().tolist()
        start, consumed = 0, 0.0
        while start < len(weight):
            stop = min(
                bisect_left(cum_weights, consumed + self.period - self.elapsed) + 1,
                len(weight),
            )
            self.elapsed += cum_weights[stop - 1] - consumed
            is_complete = self.elapsed >= self.period
            if is_complete:
                self.elapsed = 0.0
            yield slice(start, stop), is_complete
            start, consumed = stop, cum_weights[stop - 1]


class _SplitHistogram:
    """A streaming histogram per feature (Ben-Haim and Tom-Tov, 2010), with target statistics in each bin.

    Each split attempt merges the buffered samples with the bins, evaluates every gap as a candidate threshold, and
    rebuilds equal-weight bins. The histogram therefore summarises all samples seen in constant memory.
    """

    def __init__(self) -> None:
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.centres = self.totals = None

    def decide(
        self, leaf: RegressionLeaf | ClassificationLeaf, tree: HoeffdingTree
    ) -> tuple | None:
        """Return (feature, threshold, left totals, right totals) if the Hoeffding bound supports a split, else None."""
        centres, stats = self._sorted_in()
        cum_stats = stats.cumsum(axis=2).transpose(1, 2, 0)
        self._rebin(
            centres, stats, leaf.size(stats.transpose(1, 2, 0)), leaf.size(cum_stats)
        )

        totals, left = cum_stats[0, -1], cum_stats[:, :-1]
        n_samples = leaf.size(totals)
        right = totals - left
        left_frac = leaf.size(left) / n_samples
        gains = (
            leaf.impurity(totals)
            - left_frac * leaf.impurity(left)
            - (1 - left_frac) * leaf.impurity(right)
        )
        gains[(centres[:, :-1] == centres[:, 1:]) | (centres[:, 1:] == np.inf)] = (
            -np.inf
        )
        second_best_gain, best_gain = np.sort(
            np.append(gains.max(axis=1, initial=-np.inf), -np.inf)
        )[-2:]
        if best_gain == -np.inf or best_gain < _MIN_SPLIT_GAIN and not tree.no_preprune:
            return None
        gain_scale, gain_range = leaf.merit_range(totals, best_gain)
        bound = gain_range * np.sqrt(np.log(1 / tree.split_confidence) / n_samples / 2)
        if not (
            best_gain - max(second_best_gain, 0) > bound * gain_scale
            or bound < tree.tie_threshold
        ):
            return None
        feature, idx = np.unravel_index(gains.argmax(), gains.shape)
        return (
            feature,
            centres[feature, idx : idx + 2].mean(),
            left[feature, idx].copy(),
            right[feature, idx].copy(),
        )

    def _sorted_in(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bins and buffered samples into one ascending row per feature, with empty bins last.

        Returns the sorted centres and a matching matrix for each target statistic, and clears the buffer.
        """
        x, sample_stats = map(np.concatenate, zip(*self.waiting))
        self.waiting = []
        if self.centres is None:
            self.centres, self.totals = np.zeros((x.shape[1], 0)), np.zeros(
                (sample_stats.shape[1], 0)
            )
        centres = np.hstack([self.centres, x.T])
        stats = np.hstack([self.totals, sample_stats.T])
        feature_idx = np.arange(len(centres))[:, None]
        n_bins = self.centres.shape[1]
        order = centres.argsort(axis=1, kind="stable")
        columns = order + np.where(
            order < n_bins, feature_idx * n_bins, self.centres.size - n_bins
        )
        return centres.take(order + feature_idx * centres.shape[1]), stats.take(
            columns, axis=1
        )

    def _rebin(
        self,
        centres: np.ndarray,
        stats: np.ndarray,
        weights: np.ndarray,
        cum_weights: np.ndarray,
    ) -> None:
        """Rebuild equal-weight bins. Single-value bins keep their exact centre, so constant features never split."""
        bins = ((cum_weights - weights / 2) / cum_weights[0, -1] * _N_BINS).astype(int)
        bins += np.arange(len(centres))[:, None] * _N_BINS
        bins[weights == 0] = -1
        bins = bins.ravel()
        centres = np.where(weights > 0, centres, 0).ravel()
        weights = weights.ravel()
        edges = np.concatenate(
            [[0], np.flatnonzero(bins[1:] != bins[:-1]) + 1, [len(bins)]]
        )
        starts, n_features = edges[:-1], len(cum_weights)
        means = np.add.reduceat(centres * weights, starts) / np.maximum(
            np.add.reduceat(weights, starts), 1e-300
        )
        # An extra trailing slot collects the empty entries (bin -1) and is discarded.
        new_centres = np.full(n_features * _N_BINS + 1, np.inf)
        new_totals = np.zeros((len(stats), len(new_centres)))
        new_centres[bins[starts]] = np.minimum(
            np.maximum(means, centres[starts]), centres[edges[1:] - 1]
        )
        new_totals[:, bins[starts]] = np.add.reduceat(
            stats.reshape(len(stats), -1), starts, axis=1
        )
        self.centres, self.totals = (
            new_centres[:-1].reshape(n_features, _N_BINS),
            new_totals[:, :-1],
        )


class _ErrorWindow:
    """Bucketed count, sum and sum of squares of recent errors."""

    def __init__(self) -> None:
        self.buckets = np.zeros((0, 3))
        self.filling = np.zeros(3)

    def add(self, error_stats: np.ndarray, close_bucket: bool) -> None:
        self.filling = self.filling + error_stats
        if close_bucket:
            self.buckets, self.filling = np.concatenate(
                [self.buckets, self.filling[None]]
            ), np.zeros(3)
        if len(self.buckets) > _MAX_BUCKETS:
            half = _MAX_BUCKETS // 2
            self.buckets = np.add.reduceat(
                self.buckets, np.r_[0:half:2, half : len(self.buckets)]
            )

    def add_while_steady(self, error_stats: np.ndarray) -> int:
        """Append one bucket per row, stopping before any that signals drift or forces a merge. Return the count."""
        n_existing = len(self.buckets)
        buckets = np.concatenate(
            [self.buckets, error_stats[: _MAX_BUCKETS - n_existing]]
        )
        if len(buckets) == n_existing:
            return 0
        buckets[n_existing] += self.filling
        drift_idx = np.flatnonzero(
            _compute_mean_shifts(buckets, n_existing)[1].max(axis=1) > 0
        )
        n_stable = drift_idx[0] if len(drift_idx) else len(buckets) - n_existing
        if n_stable:
            self.buckets, self.filling = buckets[: n_existing + n_stable], np.zeros(3)
        return n_stable

    def has_risen(self) -> bool:
        """Drop older buckets if the mean error has shifted significantly (ADWIN). Return True on an upward shift."""
        (mean_shift,), (excess,) = _compute_mean_shifts(
            self.buckets, len(self.buckets) - 1
        )
        if excess.max() <= 0:
            return False
        self.buckets = self.buckets[excess.argmax() + 1 :]
        return mean_shift[excess.argmax()] > 0

    def recent_sign(self) -> int:
        """Return the sign of the latest buckets' mean if it differs significantly from zero, else 0."""
        n_samples, total, sum_sq = self.buckets[-_ALT_TREE_BUCKETS:].sum(axis=0)
        is_significant = (
            total**2 > _ALT_TREE_MARGIN**2 * (sum_sq - total**2 / n_samples) + 1e-9
        )
        return int(np.sign(total)) if is_significant else 0


def _compute_error_stats(
    errors: np.ndarray, weight: np.ndarray, starts: list[int]
) -> np.ndarray:
    """Return the weighted count, sum and sum of squares of the errors for each segment beginning at `starts`."""
    return np.add.reduceat(
        [weight, weight * errors, weight * errors * errors], starts, axis=1
    ).T


def _compute_mean_shifts(
    buckets: np.ndarray, first_end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean shift (newer minus older) at each cut point, and its excess over the significance threshold.

    Both arrays have one row per window ending at or after bucket `first_end`, and one column per cut point.
    """
    cum_stats = buckets.cumsum(axis=0).T
    (n_old, sum_old, _), (n_all, total, sum_sq) = (
        cum_stats,
        cum_stats[:, first_end:, None],
    )
    mean, is_valid_cut = total / n_all, n_old < n_all
    scale = n_all / np.where(is_valid_cut, n_all - n_old, np.inf)
    shift = (mean - sum_old / n_old) * scale
    log_term = np.log(2 * np.log(n_all) / _DRIFT_CONFIDENCE) / n_old * scale
    return (
        shift,
        np.abs(shift)
        - np.sqrt(2 * np.maximum(sum_sq / n_all - mean**2, 0) * log_term)
        - 2 / 3 * log_term,
    )


class _Node:
    """A node that is a leaf until it splits. In adaptive trees it monitors drift and may grow an alternate subtree."""

    def __init__(self, leaf: RegressionLeaf | ClassificationLeaf, tree: HoeffdingTree):
        self.leaf = leaf
        self.search = _SplitHistogram()
        self.split_clock = _PeriodSplitter(tree.grace_period)
        self.feature = self.threshold = self.branches = None
        self.errors = _ErrorWindow()
        self.error_clock = _PeriodSplitter(_BUCKET_DAYS)
        self.alternative = self.contest = None

    def learn(self, batch: DayBatch, tree: HoeffdingTree, watch: bool) -> np.ndarray:
        y_pred = np.empty(len(batch.y))
        n_as_leaf = 0 if self.branches else self._learn_as_leaf(batch, tree, y_pred)
        if n_as_leaf < len(y_pred):
            right_mask = batch.x[n_as_leaf:, self.feature] > self.threshold
            for branch, mask in zip(self.branches, (~right_mask, right_mask)):
                indices = n_as_leaf + np.flatnonzero(mask)
                y_pred[indices] = branch.learn(batch.take(indices), tree, watch)
        if watch and batch.weight.any():
            self._adapt(batch, tree, y_pred)
        return y_pred

    def _learn_as_leaf(
        self, batch: DayBatch, tree: HoeffdingTree, y_pred: np.ndarray
    ) -> int:
        """Train and fill `y_pred` until the batch ends or the leaf splits. Return the number of samples consumed."""
        for segment, is_complete in self.split_clock.cut(batch.weight):
            chunk = batch.take(segment)
            y_pred[segment] = self.leaf.learn(chunk)
            train_mask = chunk.weight > 0
            if train_mask.any():
                self.search.waiting.append(
                    (chunk.x[train_mask], self.leaf.statistics(chunk)[train_mask])
                )
            if is_complete and (split := self.search.decide(self.leaf, tree)):
                self.feature, self.threshold, *child_totals = split
                self.branches, self.search = [
                    _Node(self.leaf.child(totals), tree) for totals in child_totals
                ], None
                return segment.stop
        return len(y_pred)

    def _adapt(self, batch: DayBatch, tree: HoeffdingTree, y_pred: np.ndarray) -> None:
        """Monitor errors for drift. If an alternate subtree is promoted, it overwrites the remaining predictions."""
        errors = self.leaf.errors(batch, y_pred)
        segments = list(self.error_clock.cut(batch.weight))
        error_stats = _compute_error_stats(
            errors, batch.weight, [segment.start for segment, _ in segments]
        )
        n_complete = sum(is_complete for _, is_complete in segments)
        n_processed = 0
        while n_processed < len(segments):
            if not self.alternative:
                n_processed += self.errors.add_while_steady(
                    error_stats[n_processed:n_complete]
                )
                if n_processed == len(segments):
                    return
            segment, is_complete = segments[n_processed]
            self.errors.add(error_stats[n_processed], is_complete)
            n_processed += 1
            if self.alternative:
                chunk = batch.take(segment)
                alt_errors = self.leaf.errors(
                    chunk, self.alternative.learn(chunk, tree, watch=False)
                )
                self.contest.add(
                    _compute_error_stats(
                        errors[segment] - alt_errors, chunk.weight, [0]
                    )[0],
                    is_complete,
                )
            if not is_complete:
                continue
            if self.errors.has_risen() and not self.alternative:
                self.alternative, self.contest = (
                    tree.new_root(batch.x.shape[1]),
                    _ErrorWindow(),
                )
            elif self.alternative and self.contest.recent_sign() > 0:
                vars(self).update(vars(self.alternative))
                y_pred[segment.stop :] = self.learn(
                    batch.take(slice(segment.stop, None)), tree, watch=True
                )
                return
            elif (
                self.alternative
                and len(self.contest.buckets) > _ALT_TREE_BUCKETS
                and self.contest.recent_sign() < 0
            ):
                self.alternative = self.contest = None


@dataclass
class _TreeSettings(Estimator):
    """Shared tree hyperparameters. `no_preprune` allows tie-breaking to select a split with no gain.

    All features are numeric, so splits are binary regardless of `binary_split`.
    """

    adaptive: bool = False
    grace_period: int = 200
    split_confidence: float = 1e-7
    tie_threshold: float = 0.05
    leaf_prediction: Literal["perceptron", "mean", "mc", "nb", "nba"] | None = None
    nb_threshold: int = 0
    n_labels: int = 8
    no_preprune: bool = False
    binary_split: bool = False

    @property
    def NESTED(self) -> tuple[str, ...]:
        """Return the hyperparameters that do not affect this tree, so one fit can be reused for all their values."""
        return (
            ("binary_split",)
            if self.leaf_prediction == "nb"
            else ("binary_split", "nb_threshold")
        )


@dataclass
class HoeffdingTree(_TreeSettings):
    """An incremental decision tree. With `adaptive`, it replaces subtrees whose error has increased."""

    def __post_init__(self) -> None:
        self.root = self.moments = None

    def learn(
        self, x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None
    ) -> np.ndarray:
        """Train on each sample `weight` times, in order, and return the prequential (test-then-train) predictions."""
        weight = np.ones(len(y)) if weight is None else weight.astype(float)
        self.root = self.root or self.new_root(x.shape[1])
        return self.root.learn(
            DayBatch(x, y, weight, *self._standardise(x, y, weight)),
            self,
            self.adaptive,
        )

    def fit(self, x: np.ndarray, y: np.ndarray) -> Self:
        if self.classify:
            self.n_labels = int(y.max()) + 1
        self.learn(x, y)
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.learn(x, np.zeros(len(x)), np.zeros(len(x)))

    def new_root(self, n_features: int) -> _Node:
        if not self.classify:
            return _Node(
                RegressionLeaf(
                    self.leaf_prediction != "mean",
                    np.zeros(n_features + 1),
                    np.zeros(3),
                ),
                self,
            )
        moments = np.zeros((self.n_labels, 2 * n_features + 1))
        rule = self.leaf_prediction or "nba"
        return _Node(
            ClassificationLeaf(
                rule, self.nb_threshold, np.zeros(self.n_labels), moments, np.zeros(())
            ),
            self,
        )

    def _standardise(
        self, x: np.ndarray, y: np.ndarray, weight: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features as running z-scores with an intercept, and the target's running standard deviation.

        Classification leaves use neither, so classifiers get placeholders.
        """
        if self.classify:
            return np.empty((len(y), 0)), np.zeros(len(y))
        values = np.column_stack([x, y])
        if self.moments is None:
            self.origin, self.moments = values[0].copy(), np.zeros(
                2 * values.shape[1] + 1
            )
        values -= self.origin
        # In a prediction-only batch all rows share the same moments, so compute them for the first row only.
        samples, weight = (
            (values, weight[:, None])
            if weight.any()
            else (values[:1], weight[:1, None])
        )
        terms = np.hstack([weight, samples * weight, samples * samples * weight])
        terms[0] += self.moments
        moments = terms.cumsum(axis=0)
        self.moments = moments[-1].copy()
        means, mean_squares = np.split(
            moments[:, 1:] / np.maximum(moments[:, :1], 1), 2, axis=1
        )
        std = np.sqrt(np.maximum(mean_squares - means * means, 0))
        z_scores = (values - means) / np.where(std > 1e-9, std, np.inf)
        return add_intercept(z_scores[:, :-1]), np.broadcast_to(std[:, -1], len(y))


@dataclass
class OnlineBagging(_TreeSettings):
    """An averaging ensemble of regression trees, each trained with Poisson(1) sample weights."""

    n_trees: int = 10

    def __post_init__(self) -> None:
        tree_params = {
            field.name: getattr(self, field.name) for field in fields(_TreeSettings)
        }
        self.members = [HoeffdingTree(**tree_params) for _ in range(self.n_trees)]
        self.random = np.random.default_rng(self.seed)

    def learn(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.mean(
            [member.learn(x, y, weight) for member, weight in self._draws(len(y))],
            axis=0,
        )

    def fit(self, x: np.ndarray, y: np.ndarray) -> Self:
        """Fit each tree on its in-bag samples only, since no predictions are needed."""
        for member, weight in self._draws(len(y)):
            if (in_bag := weight > 0).any():
                member.learn(x[in_bag], y[in_bag], weight[in_bag])
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.mean([member.predict(x) for member in self.members], axis=0)

    def cross_predict(
        self, x: np.ndarray, y: np.ndarray, folds: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield out-of-fold predictions. A shared model trains on rows before each fold, and a copy on rows after."""
        prefix_model = replace(self)
        n_trained = 0
        start = 0
        for fold in folds:
            prefix_model.fit(x[n_trained:start], y[n_trained:start])
            n_trained, start = start, start + len(fold)
            yield pickle.loads(pickle.dumps(prefix_model)).fit(
                x[start:], y[start:]
            ).predict(x[fold])

    def _draws(self, n_samples: int) -> Iterator[tuple[HoeffdingTree, np.ndarray]]:
        return zip(self.members, self.random.poisson(1, (n_samples, self.n_trees)).T)

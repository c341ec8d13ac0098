"""Decision trees, extremely randomised trees, random forests and gradient boosting.

Trees are grown level by level on presorted columns, with exact thresholds. A split's score is the squared sum of the
target deviations in its left child. For one-hot encoded labels, this corresponds to the reduction in Gini impurity.

Each level costs about a hundred array operations regardless of its row count, so independent trees are batched into
the same arrays. Each tree is identical to one grown on its own.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count, groupby, pairwise
from typing import Any, ClassVar, Literal, NamedTuple, Self

import numpy as np

from gaugeloom.estimators.base import Estimator, FitTask

# Maximum total number of feature values per batch of trees. Larger batches would not fit in the CPU cache.
_VALUES_AT_A_TIME = 150_000

# A random generator and the sample count of each row; None uses every row once.
Resample = tuple[np.random.Generator, np.ndarray | None]


class Tree(NamedTuple):
    """The nodes of a tree, root first. A leaf is its own child, and `value` has a column per output."""

    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    def values_at(self, x: np.ndarray, depth: int | None = None) -> np.ndarray:
        """Return, for each row, the value of the node reached after at most `depth` splits."""
        values = x.ravel()
        row_offsets = np.arange(len(x)) * x.shape[1]
        node = np.zeros(len(x), np.intp)
        for _ in range(min(depth or self.depth, self.depth)):
            goes_right = values.take(
                row_offsets + self.feature.take(node)
            ) > self.threshold.take(node)
            node = self.children.take(2 * node + goes_right)
        return self.value.take(node, axis=0)


class _TreeSample(NamedTuple):
    """The training data for one tree.

    For each feature, `order` holds the row indices in sorted order and `ranks` the indices of their values in `scale`.
    """

    order: np.ndarray
    ranks: np.ndarray
    scale: np.ndarray
    y: np.ndarray
    random: np.random.Generator
    model: TreeModel


class _Level:
    """The nodes at one depth, grouped by tree. Each node owns a contiguous slice of every feature's sorted rows."""

    def __init__(self, sizes: np.ndarray, tree_ids: np.ndarray, tree_ends: np.ndarray):
        self.sizes = sizes
        self.trees = tree_ids
        self._tree_ends = tree_ends
        self.starts = sizes.cumsum() - sizes
        self._node = np.arange(len(sizes)).repeat(sizes)

    def spread(self, node_values: np.ndarray) -> np.ndarray:
        """Repeat each node's value for every position in its slice."""
        return node_values.take(self._node, axis=-1, mode="wrap")

    @cached_property
    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The cumulative and total row counts of the node at each position."""
        return np.arange(1.0, len(self._node) + 1) - self.spread(
            self.starts
        ), self.spread(self.sizes.astype(float))

    def accumulate(self, terms: np.ndarray) -> np.ndarray:
        """Compute cumulative sums in place, restarting at each tree so that rounding errors do not carry over."""
        for start, end in pairwise([0, *self._tree_ends.tolist()]):
            if start < end:
                np.add.accumulate(
                    tree_terms := terms[:, start:end], axis=1, out=tree_terms
                )
        return terms

    def divided(
        self, parents: np.ndarray, n_left: np.ndarray, side_masks: Sequence[np.ndarray]
    ) -> tuple[_Level, np.ndarray, np.ndarray]:
        """Return the child level, the children's slots (2 * parent + side) and the flat source indices of their rows.

        `side_masks` marks the positions that go left and right. Placing a tree's left children before its right
        children keeps every feature sorted within each node.
        """
        tree_ids, sizes = self.trees[parents], (
            n_left[parents],
            (self.sizes - n_left)[parents],
        )
        ends = [
            np.bincount(tree_ids, side_sizes).cumsum().astype(np.intp)
            for side_sizes in sizes
        ]
        positions = [
            mask.ravel().nonzero()[0].reshape(len(mask), -1) for mask in side_masks
        ]
        spans = zip(*(pairwise([0, *side_ends.tolist()]) for side_ends in ends))
        source_idx = [
            idx[:, start:end]
            for pair in spans
            for idx, (start, end) in zip(positions, pair)
            if start < end
        ]
        tree_ids, slots = np.concatenate([tree_ids, tree_ids]), np.concatenate(
            [2 * parents, 2 * parents + 1]
        )
        by_tree = tree_ids.argsort(kind="stable")
        level = _Level(
            np.concatenate(sizes)[by_tree], tree_ids[by_tree], ends[0] + ends[1]
        )
        return level, slots[by_tree], np.concatenate(source_idx, axis=1)


class _RegressionTargets:
    """The concatenated numeric targets of several trees. `fitted` holds the mean of the last node each row reached."""

    def __init__(self, targets: Sequence[np.ndarray]):
        self._y = np.concatenate(targets)
        self._noise = 1e-12 * np.array([np.abs(y).max() for y in targets])
        self._deviations, self.fitted = np.empty((2, len(self._y)))

    def enter(self, level: _Level, rows: np.ndarray) -> np.ndarray:
        """Advance to a level with the given rows and return each node's mean."""
        y = _take_unchecked(self._y, rows)
        means = np.add.reduceat(y, level.starts) / level.sizes
        self.fitted[rows] = fitted = level.spread(means)
        self._rows, self._in_order = rows, y - fitted
        return means[:, None]

    def is_mixed(self, level: _Level) -> np.ndarray:
        return (
            np.maximum.reduceat(np.abs(self._in_order), level.starts)
            > self._noise[level.trees]
        )

    def merits(self, level: _Level, order: np.ndarray) -> np.ndarray:
        """Compute split scores. Deviations sum to zero in every node, so one cumulative sum per tree is enough."""
        self._deviations[self._rows] = self._in_order
        sums = level.accumulate(_take_unchecked(self._deviations, order))
        return np.square(sums, out=sums)


class _ClassificationTargets:
    """The concatenated label codes of several trees."""

    def __init__(self, targets: Sequence[np.ndarray]):
        self._codes = np.concatenate(targets)
        self._n_labels = int(self._codes.max()) + 1

    def enter(self, level: _Level, rows: np.ndarray) -> np.ndarray:
        n_cells = len(level.sizes) * self._n_labels
        cells = level.spread(np.arange(0, n_cells, self._n_labels)) + _take_unchecked(
            self._codes, rows
        )
        self._counts = np.bincount(cells, minlength=n_cells).reshape(-1, self._n_labels)
        self._squares = np.vecdot(self._counts, self._counts)
        return self._counts / level.sizes[:, None]

    def is_mixed(self, level: _Level) -> np.ndarray:
        return self._squares < level.sizes**2

    def merits(self, level: _Level, order: np.ndarray) -> np.ndarray:
        """Compute split scores. Expanding the square into cumulative sums makes the cost independent of label count."""
        counts = self._counts.T[self._counts.T > 0]
        positions = np.arange(order.shape[1])
        rank_in_class = positions - (counts.cumsum() - counts).repeat(counts)
        class_sizes = counts.repeat(counts)
        # Use the real and imaginary parts to compute two cumulative sums in one pass.
        sums = np.empty(order.shape, complex)
        terms = np.empty(len(positions), complex)
        terms.real, terms.imag = class_sizes, 2 * rank_in_class + 1
        for feature_sums, codes in zip(sums, _take_unchecked(self._codes, order)):
            feature_sums[codes.argsort(kind="stable")] = terms
        level.accumulate(sums)
        left_fraction = np.divide(*level.counts)
        offsets = self._squares.cumsum() - self._squares
        offsets -= offsets[level.trees.searchsorted(level.trees)]
        scores = sums.real * (-2 * left_fraction)
        scores += sums.imag
        scores += left_fraction**2 * level.spread(self._squares) - (
            1 - 2 * left_fraction
        ) * level.spread(offsets)
        return scores


@dataclass
class TreeModel(Estimator):
    """Base class for tree models. If `max_depth` is None, trees grow until their leaves are pure or cannot be split."""

    max_depth: int | None = None
    max_features: int | Literal["sqrt"] | None = None
    splitter: Literal["best", "random"] = "best"

    def importances(self) -> np.ndarray:
        gains = sum(
            np.bincount(tree.feature, tree.gain, self.n_features) for tree in self.trees
        )
        return gains / (gains.sum() or 1.0)

    def fit(self, x: np.ndarray, y: np.ndarray) -> Self:
        self._fit_together([FitTask(self, x, y)])
        return self

    @classmethod
    def fit_each(cls, tasks: Iterable[FitTask]) -> Iterator[Self]:
        for _, group in groupby(
            tasks,
            lambda fit: (fit.model.splitter, fit.model.max_features, fit.x.shape[1]),
        ):
            for batch in _iter_batches(group, lambda fit: fit.x.size):
                batch[0].model._fit_together(batch)
                yield from (task.model for task in batch)

    @abstractmethod
    def _fit_together(self, tasks: Sequence[FitTask]) -> None:
        """Fit a batch of models that use the same split search settings as this one."""

    def _grow(
        self,
        samples: Sequence[_TreeSample],
        targets: _RegressionTargets | _ClassificationTargets,
    ) -> list[Tree]:
        """Grow one tree from each sample. All samples must share the same `scale`."""
        row_offsets = np.cumsum([0, *(len(sample.y) for sample in samples)])
        order = np.concatenate(
            [sample.order + offset for sample, offset in zip(samples, row_offsets)],
            axis=1,
        )
        ranks = np.concatenate([sample.ranks for sample in samples], axis=1)
        sizes, max_depths = np.array(
            [(sample.order.shape[1], sample.model.max_depth or 0) for sample in samples]
        ).T
        level = _Level(sizes, np.arange(len(samples)), sizes.cumsum())
        row_routes = np.empty(row_offsets[-1], np.int8)
        nodes = [(0, level.trees, level.trees[:0], targets.enter(level, order[0]))]
        splits = []
        n_nodes = len(samples)
        for depth in count(1):
            first_node = n_nodes - len(level.sizes)
            feature, threshold, n_left, gain = self._best_splits(
                order, ranks, targets, level, samples
            )
            is_split = (gain > 0) & targets.is_mixed(level)
            splits.append(
                (np.arange(first_node, n_nodes), is_split, feature, threshold, gain)
            )

            # Left/right route codes: 0/1 to a leaf at max depth, 2/3 to the next level, 4/5 if the node is not split.
            left_route = np.where(is_split, 2 * (max_depths[level.trees] != depth), 4)
            positions = np.arange(order.shape[1])
            rows = _take_unchecked(
                order, level.spread(feature * len(positions)) + positions
            )
            row_routes[rows] = level.spread(left_route.astype(np.int8)) + (
                positions >= level.spread(level.starts + n_left)
            )
            for route, sorted_rows in ((0, order[:1]), (2, order)):
                if len(parents := (left_route == route).nonzero()[0]):
                    routes = _take_unchecked(row_routes, sorted_rows)
                    children, slots, source_idx = level.divided(
                        parents, n_left, (routes == route, routes == route + 1)
                    )
                    order = _take_unchecked(sorted_rows, source_idx)
                    n_nodes = n_nodes + len(slots)
                    nodes.append(
                        (
                            depth,
                            children.trees,
                            2 * first_node + slots,
                            targets.enter(children, order[0]),
                        )
                    )
            if not len(parents):
                return _assemble_trees(nodes, splits)
            level = children
            ranks = _take_unchecked(ranks, source_idx)

    def _best_splits(
        self,
        order: np.ndarray,
        ranks: np.ndarray,
        targets: _RegressionTargets | _ClassificationTargets,
        level: _Level,
        samples: Sequence[_TreeSample],
    ) -> tuple[np.ndarray, ...]:
        """Return the feature, threshold, left size and gain of each node's best split. Gain is 0 if there is none."""
        starts = level.starts
        last_pos = level.starts + level.sizes - 1
        nodes = np.arange(len(level.sizes))
        scale, (n_features, n_rows) = samples[0].scale, order.shape

        def draw_uniform(n_draws: int) -> np.ndarray:
            by_tree = zip(samples, np.bincount(level.trees).tolist())
            return np.concatenate(
                [sample.random.random((n_draws, n)) for sample, n in by_tree if n],
                axis=1,
            )

        n_candidates = (
            int(np.sqrt(n_features))
            if self.max_features == "sqrt"
            else self.max_features
        )
        candidates = None
        if n_candidates is not None and n_candidates < n_features:
            # Sample candidate features for each node, choosing constant features last.
            is_constant = (
                scale[ranks.take(starts, axis=1)] == scale[ranks.take(last_pos, axis=1)]
            )
            candidates = (draw_uniform(n_features) + is_constant).argsort(axis=0)[
                :n_candidates
            ]
            flat_idx = level.spread(candidates * n_rows) + np.arange(n_rows)
            order, ranks = _take_unchecked(order, flat_idx), _take_unchecked(
                ranks, flat_idx
            )
        split_keys = ranks.ravel()
        can_split = np.empty(order.shape, bool)
        if self.splitter == "random":
            min_values = scale[ranks.take(starts, axis=1)]
            max_values = scale[ranks.take(last_pos, axis=1)]
            random_thresholds = min_values + draw_uniform(len(order)) * (
                max_values - min_values
            )
            split_keys = (
                _take_unchecked(scale, ranks) > level.spread(random_thresholds)
            ).ravel()
        np.less(split_keys[:-1], split_keys[1:], out=can_split.ravel()[:-1])
        can_split[-1, -1] = False

        scores = targets.merits(level, order)
        scores *= can_split
        n_left, n_total = level.counts
        # A tiny epsilon distinguishes a valid split with zero gain from no split at all.
        gains = (
            (scores.max(axis=0, initial=0) + 1e-200) * can_split.any(axis=0) * n_total
        )
        gains /= np.maximum(n_left * (n_total - n_left), 1)
        gains[last_pos] = 0
        gain = np.maximum.reduceat(gains, starts)
        best_positions = (gains == level.spread(gain)).nonzero()[0]
        pos = best_positions[best_positions.searchsorted(starts)]
        feature_idx = (
            (np.maximum(scores.take(pos, axis=1), 0) + 1e-200)
            * can_split.take(pos, axis=1)
        ).argmax(axis=0)
        if self.splitter == "random":
            threshold = random_thresholds[feature_idx, nodes]
        else:
            lower, upper = (
                scale.take(_take_unchecked(ranks, feature_idx * n_rows + pos + step))
                for step in (0, 1)
            )
            threshold = np.where(
                (midpoint := (lower + upper) / 2) < upper, midpoint, lower
            )
        return (
            feature_idx if candidates is None else candidates[feature_idx, nodes],
            threshold,
            pos + 1 - starts,
            gain,
        )


@dataclass
class Forest(TreeModel):
    """An averaging ensemble of `n_trees` trees, each seeded by its index. Defaults to a single decision tree."""

    n_trees: int = 1
    bootstrap: bool = False

    NESTED: ClassVar = ("n_trees", "max_depth")

    def fit_resamples(
        self, x: np.ndarray, y: np.ndarray, resamples: Iterable[Resample]
    ) -> Self:
        """Grow a tree for each of the given resamples."""
        self._fit_together([FitTask(self, x, y)], [resamples])
        return self

    def _fit_together(
        self, tasks: Sequence[FitTask], resamples: Sequence[Iterable[Resample]] = ()
    ) -> None:
        resamples = resamples or [task.model._resamples(len(task.x)) for task in tasks]
        samples = chain.from_iterable(
            map(
                _init_forest_samples,
                tasks,
                _presort_features([task.x for task in tasks]),
                resamples,
            )
        )
        for batch in _iter_batches(samples, lambda sample: sample.order.size):
            targets = (_ClassificationTargets if self.classify else _RegressionTargets)(
                [sample.y for sample in batch]
            )
            for sample, tree in zip(batch, self._grow(batch, targets)):
                sample.model.trees.append(
                    tree._replace(value=tree.value[:, : len(sample.model.labels)])
                )

    def _resamples(self, n: int) -> Iterator[Resample]:
        for tree_idx in range(self.n_trees):
            rng = np.random.default_rng([self.seed, tree_idx])
            yield rng, (
                np.bincount(rng.integers(n, size=n), minlength=n)
                if self.bootstrap
                else None
            )

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.predict_nested(x, [{}])[0]

    def predict_nested(
        self, x: np.ndarray, settings: Sequence[Mapping[str, Any]]
    ) -> list[np.ndarray]:
        depths = [setting.get("max_depth", self.max_depth) for setting in settings]
        votes = {
            depth: np.array([tree.values_at(x, depth) for tree in self.trees])
            for depth in set(depths)
        }
        means = (
            votes[depth][: setting.get("n_trees")].mean(axis=0)
            for depth, setting in zip(depths, settings)
        )
        if self.classify:
            return [self.labels[mean.round(12).argmax(axis=1)] for mean in means]
        return [mean[:, 0].clip(*self.bounds) for mean in means]


@dataclass
class GradientBoosting(TreeModel):
    """Gradient boosting with squared error loss, initialised with the training mean."""

    max_depth: int | None = 3
    n_trees: int = 100
    learning_rate: float = 0.1

    NESTED: ClassVar = ("n_trees",)

    def _fit_together(self, tasks: Sequence[FitTask]) -> None:
        active_samples = []
        for (model, x, y), presorted in zip(
            tasks, _presort_features([task.x for task in tasks])
        ):
            model.n_features, model.trees, model.mean = (
                x.shape[1],
                [],
                y.mean() if np.ptp(y) else float(y[0]),
            )
            active_samples.append(
                _TreeSample(
                    *presorted, y - model.mean, np.random.default_rng(model.seed), model
                )
            )
        while active_samples:
            targets = _RegressionTargets([sample.y for sample in active_samples])
            end = 0
            for (*_, residuals, _, model), tree in zip(
                active_samples, self._grow(active_samples, targets)
            ):
                start, end = end, end + len(residuals)
                model.trees.append(tree)
                residuals -= model.learning_rate * targets.fitted[start:end]
            active_samples = [
                sample for sample in active_samples if sample.model._needs_more_trees()
            ]

    def _needs_more_trees(self) -> bool:
        """Return whether another tree needs to be grown.

        A fully grown tree only rescales the residuals, so without randomness all later trees would repeat its splits.
        """
        is_deterministic = self.splitter == "best" and self.max_features is None
        return len(self.trees) < self.n_trees and not (
            is_deterministic and self.trees[-1].depth != self.max_depth
        )

    def tree_weights(self, n_stages: int | None = None) -> np.ndarray:
        """Return each tree's weight after `n_stages`. The last tree includes the decaying weights of skipped stages."""
        stages = np.arange(n_stages or self.n_trees)
        tree_idx = np.minimum(stages, len(self.trees) - 1)
        return np.bincount(
            tree_idx,
            self.learning_rate * (1 - self.learning_rate) ** (stages - tree_idx),
            len(self.trees),
        )

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.predict_nested(x, [{}])[0]

    def predict_nested(
        self, x: np.ndarray, settings: Sequence[Mapping[str, Any]]
    ) -> list[np.ndarray]:
        tree_predictions = np.array([tree.values_at(x)[:, 0] for tree in self.trees])
        return [
            self.mean + self.tree_weights(setting.get("n_trees")) @ tree_predictions
            for setting in settings
        ]


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at flat indices known to be valid. Skipping numpy's bounds check is three times as fast."""
    return values.take(indices, mode="wrap")


def _presort_features(
    matrices: Sequence[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (order, ranks, scale) per matrix; see _TreeSample. `scale` holds the distinct values of all matrices."""
    scale, all_ranks = np.unique(np.concatenate(matrices).T, return_inverse=True)
    all_ranks = all_ranks.reshape(matrices[0].shape[1], -1).astype(
        np.min_scalar_type(len(scale))
    )
    for ranks in np.split(
        all_ranks, np.cumsum([len(x) for x in matrices])[:-1], axis=1
    ):
        order = ranks.argsort(axis=1, kind="stable")
        ranks = np.take_along_axis(ranks, order, axis=1)
        # NaN is sorted last but ranked first, so that no split is placed directly before it.
        yield (
            (order, (ranks + 1) % len(scale), np.roll(scale, 1))
            if np.isnan(scale[-1])
            else (order, ranks, scale)
        )


def _init_forest_samples(
    fit: FitTask, presorted: tuple[np.ndarray, ...], resamples: Iterable[Resample]
) -> Iterator[_TreeSample]:
    """Initialise an empty forest and yield the training sample for each tree."""
    (model, x, y), (order, ranks, scale) = fit, presorted
    model.n_features, model.trees, model.bounds = x.shape[1], [], (y.min(), y.max())
    model.labels, codes = np.unique(y, return_inverse=True)
    targets = codes.astype(np.min_scalar_type(codes.max())) if model.classify else y
    flat_idx = np.arange(order.size)
    for rng, counts in resamples:
        # Repeating each presorted row by its sample count keeps the resample sorted.
        sample_idx = (
            flat_idx
            if counts is None
            else flat_idx.repeat(_take_unchecked(counts, order).ravel())
        ).reshape(len(order), -1)
        yield _TreeSample(
            _take_unchecked(order, sample_idx),
            _take_unchecked(ranks, sample_idx),
            scale,
            targets,
            rng,
            model,
        )


def _iter_batches[T](
    items: Iterable[T], get_size: Callable[[T], int]
) -> Iterator[list[T]]:
    """Yield batches of consecutive items within the size limit. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + get_size(item) > _VALUES_AT_A_TIME:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += get_size(item)
    if batch:
        yield batch


def _assemble_trees(nodes: Sequence[tuple], splits: Sequence[tuple]) -> list[Tree]:
    """Build the individual trees from a batch's nodes, which are numbered in level order.

    Each entry of `nodes` holds a level's depth and each node's tree, slot and value. Each entry of `splits` holds
    each node's id, whether it was split, and its feature, threshold and gain.
    """
    depths, *columns = zip(*nodes)
    tree_ids, slots, values = map(np.concatenate, columns)
    node_ids, is_split, *split_columns = map(np.concatenate, zip(*splits))
    by_tree = tree_ids.argsort(kind="stable")
    ends = np.bincount(tree_ids).cumsum()
    positions = np.empty_like(by_tree)
    positions[by_tree] = np.arange(len(tree_ids))
    children, parents = positions.repeat(2), positions[node_ids[is_split]]
    children[slots] = positions[len(ends) :]
    children, values = children.reshape(-1, 2).take(by_tree, axis=0), values.take(
        by_tree, axis=0
    )
    feature, threshold, gain = node_columns = [
        np.zeros(len(tree_ids), column.dtype) for column in split_columns
    ]
    for node_column, column in zip(node_columns, split_columns):
        node_column[parents] = column[is_split]
    tree_depths = (
        np.array(depths)
        .repeat([len(level) for level in columns[0]])[by_tree[ends - 1]]
        .tolist()
    )
    spans = (slice(*bounds) for bounds in pairwise([0, *ends.tolist()]))
    return [
        Tree(
            depth,
            feature[span],
            threshold[span],
            children[span] - span.start,
            gain[span],
            values[span],
        )
        for depth, span in zip(tree_depths, spans)
    ]

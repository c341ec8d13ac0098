"""Batched tree training matches sequential training exactly and needs fewer split searches."""

import numpy as np
import pytest

from gaugeloom.estimators import trees
from gaugeloom.estimators.methods import Method
from gaugeloom.operators.model_table import cross_validate_candidates


@pytest.fixture
def sample():
    """Return low-precision data with many tied splits, so any rounding difference changes the chosen split."""
    rng = np.random.default_rng(3)
    x = rng.random((151, 5)).round(1)
    return x, (3 * x[:, 0] + rng.normal(size=len(x))).round(1)


@pytest.fixture
def together_and_alone(monkeypatch):
    """Return a helper that asserts batched and sequential runs match and returns their split search counts."""
    calls = []
    original_best_splits = trees.TreeModel._best_splits
    monkeypatch.setattr(
        trees.TreeModel,
        "_best_splits",
        lambda *args: calls.append(1) or original_best_splits(*args),
    )

    def compare_runs(train_fn):
        batched_result, n_batched = train_fn(), len(calls)
        monkeypatch.setattr(trees, "_VALUES_AT_A_TIME", 0)
        np.testing.assert_equal(train_fn(), batched_result)
        return n_batched, len(calls) - n_batched

    return compare_runs


@pytest.mark.parametrize("params", [{}, {"splitter": "random", "max_features": 2}])
def test_boosting_search_batches_all_depths_and_folds(
    sample, together_and_alone, params
):
    method = Method(
        "boosting",
        params=params,
        grid={"max_depth": [2, 3, 5, None], "n_trees": [4, 9]},
    )
    n_batched, n_sequential = together_and_alone(
        lambda: cross_validate_candidates(
            method.factory(), method.candidates(6), *sample, 3
        )
    )
    assert n_batched < n_sequential / 2.5


def test_tree_does_not_split_between_number_and_nan():
    x = np.array([[0.0], [1.0], [np.nan], [np.nan]])
    (tree,) = trees.Forest().fit(x, np.array([0.0, 1.0, 9.0, 9.0])).trees
    assert (tree.depth, tree.threshold[0]) == (1, 0.5)


@pytest.mark.parametrize(
    "params", [{}, {"max_features": None, "max_depth": 4}, {"splitter": "random"}]
)
def test_classification_forest_batches_trees(sample, together_and_alone, params):
    make_model, (x, y) = Method("forest", "cls", params).factory(), sample
    n_batched, n_sequential = together_and_alone(
        lambda: make_model().fit(x, y.round()).trees
    )
    assert n_batched < n_sequential / 5


def test_tuning_batches_folds_with_different_label_sets(sample, together_and_alone):
    method, (x, y) = (
        Method("forest", "cls", grid={"max_depth": [2, None], "n_trees": [2, 4]}),
        sample,
    )
    labels = np.sort(y.round())
    n_batched, n_sequential = together_and_alone(
        lambda: cross_validate_candidates(
            method.factory(), method.candidates(), x, labels, 3
        )
    )
    assert n_batched < n_sequential / 5


def test_cross_predict_batches_trees_across_folds(sample, together_and_alone):
    folds = np.array_split(np.arange(151), 5)
    n_batched, n_sequential = together_and_alone(
        lambda: list(trees.Forest().cross_predict(*sample, folds))
    )
    assert n_batched < n_sequential / 3


def test_regression_forest_batches_resamples_of_different_sizes(
    sample, together_and_alone
):
    bootstrap_counts = np.random.default_rng(1).poisson(1, (10, 151))

    def fit_trees():
        return (
            trees.Forest()
            .fit_resamples(
                *sample, zip(map(np.random.default_rng, range(10)), bootstrap_counts)
            )
            .trees
        )

    n_batched, n_sequential = together_and_alone(fit_trees)
    assert n_batched < n_sequential / 5


def test_feature_importances_are_independent_of_batching(sample, together_and_alone):
    n_batched, n_sequential = together_and_alone(
        lambda: Method("forest").factory()().fit(*sample).importances()
    )
    assert n_batched < n_sequential / 5

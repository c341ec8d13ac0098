import numpy as np
import pytest

from gaugeloom.estimators.base import add_intercept
from gaugeloom.estimators.kernel_machines import (
    SupportVectorClassifier,
    SupportVectorRegression,
)
from gaugeloom.estimators.linear import Logistic, Perceptron
from gaugeloom.estimators.methods import REGISTRY, Method
from gaugeloom.estimators.neighbors import nearest
from gaugeloom.estimators.trees import GradientBoosting, Forest
from gaugeloom.operators.model_table import cross_validate_candidates
from tests import brute_force as brute

ALL_METHODS = [
    Method(name, ml_type) for ml_type, names in REGISTRY.items() for name in names
]


@pytest.fixture
def sample():
    rng = np.random.default_rng(5)
    x = rng.random((240, 4))
    return x, 3 * x[:, 0] - 2 * (x[:, 1] > 0.5) + 0.1 * rng.normal(size=240)


def predict_reference_tree(x, targets, x_new, depth):
    """Fit a decision tree by exhaustive split search and predict `x_new`. `targets` has one column per output."""

    def squared_error(left_mask):
        return sum(
            targets[mask].var(axis=0).sum() * mask.sum()
            for mask in (left_mask, ~left_mask)
        )

    splits = [
        (f, (a + b) / 2)
        for f in range(x.shape[1])
        for a, b in zip(np.unique(x[:, f]), np.unique(x[:, f])[1:])
    ]
    if depth == 0 or not splits or not np.ptp(targets, axis=0).any():
        return np.tile(targets.mean(axis=0), (len(x_new), 1))
    feature, threshold = min(
        splits, key=lambda split: squared_error(x[:, split[0]] <= split[1])
    )
    left_mask = x[:, feature] <= threshold
    left, right = (
        predict_reference_tree(x[mask], targets[mask], x_new, depth - 1)
        for mask in (left_mask, ~left_mask)
    )
    return np.where(x_new[:, [feature]] <= threshold, left, right)


def predict_reference_svm(x, lower, upper, x_new):
    """Fit an exact RBF-kernel SVM (C=1) by pairwise dual updates until convergence and predict `x_new`."""

    def kernel(rows):
        return np.exp(
            -np.array([((x - row) ** 2).sum(axis=1) for row in rows]) / x.shape[1]
        )

    gram = kernel(x)
    weights = np.zeros(len(x))
    scores = np.zeros(len(x))
    while True:
        grad_up = np.where(
            weights >= 1, -np.inf, np.where(weights >= 0, lower, upper) - scores
        )
        grad_down = np.where(
            weights <= -1, np.inf, np.where(weights <= 0, upper, lower) - scores
        )
        i, j = grad_up.argmax(), grad_down.argmin()
        if grad_up[i] - grad_down[j] < 1e-4:
            return kernel(x_new) @ weights + (grad_up[i] + grad_down[j]) / 2
        max_step = min(
            1 - weights[i] if weights[i] >= 0 else -weights[i],
            1 + weights[j] if weights[j] <= 0 else weights[j],
        )
        step = min(
            (grad_up[i] - grad_down[j]) / max(2 - 2 * gram[i, j], 1e-12), max_step
        )
        weights[[i, j]] += step, -step
        scores += step * (gram[i] - gram[j])


@pytest.mark.parametrize(
    "method", ALL_METHODS, ids=lambda method: f"{method.ml_type}-{method.name}"
)
def test_every_method_is_deterministic_and_handles_constant_data(method, sample):
    x, y = sample
    y = np.digitize(y, [-1, 0, 1]) * 2 if method.ml_type == "cls" else y
    first, second = (method.factory()().fit(x, y).predict(x) for _ in range(2))
    np.testing.assert_array_equal(first, second)
    if method.ml_type == "cls":
        assert set(first) <= set(y) and (first == y).mean() > 0.5
    else:
        assert brute.r2(y, first) > 0.7
    constant_pred = method.factory()().fit(x, np.full(len(x), 3, y.dtype)).predict(x)
    np.testing.assert_allclose(
        constant_pred, 3, atol=0.2 if hasattr(method.factory()(), "learn") else 1e-9
    )
    assert np.isfinite(method.factory()().fit(np.zeros_like(x), y).predict(x)).all()


@pytest.mark.parametrize("metric, order", [("euclidean", 2), ("manhattan", 1)])
def test_nearest_is_exact_and_breaks_ties_by_position(metric, order):
    points = np.random.default_rng(2).integers(0, 4, (900, 3)) / 3
    indices, distances = nearest(points[:200], points[200:], 25, metric)
    for query, neighbor_indices, neighbor_distances in zip(
        points[:200], indices, distances
    ):
        all_distances = np.linalg.norm(points[200:] - query, order, axis=1)
        np.testing.assert_array_equal(
            neighbor_indices, brute.find_nearest_neighbors(all_distances, 25)
        )
        np.testing.assert_allclose(neighbor_distances, all_distances[neighbor_indices])
    assert nearest(points[:2], points[:3], 25, metric)[0].shape == (2, 3)
    assert nearest(points[:0], points[:3], 2, metric)[0].shape == (0, 2)


def test_trees_match_exhaustive_search(sample):
    x, y = sample
    x = x.round(2)
    np.testing.assert_allclose(
        Forest(max_depth=3).fit(x, y).predict(x),
        predict_reference_tree(x, y[:, None], x, 3)[:, 0],
    )
    labels = np.digitize(y, [-0.5, 1])
    gini_pred = predict_reference_tree(x, np.eye(3)[labels], x, 2).argmax(axis=1)
    np.testing.assert_array_equal(
        Forest(classify=True, max_depth=2).fit(x, labels).predict(x), gini_pred
    )


@pytest.mark.parametrize(
    "settings", [{}, {"splitter": "random"}, {"splitter": "random", "max_features": 1}]
)
def test_unlimited_trees_grow_until_pure(sample, settings):
    x, y = sample
    np.testing.assert_allclose(Forest(**settings).fit(x, y).predict(x), y)
    x_xor = np.array([[0, 0, 5], [0, 1, 5], [1, 0, 5], [1, 1, 5.0]])
    y_xor = np.array([0, 1, 1, 0])
    np.testing.assert_array_equal(
        Forest(classify=True, **settings).fit(x_xor, y_xor).predict(x_xor), y_xor
    )


def test_tree_depth_is_unbounded_by_default():
    x = np.arange(100.0)[:, None]
    alternating_labels = np.arange(100) % 2
    model = Forest(classify=True).fit(x, alternating_labels)
    assert model.trees[0].depth > 30 and (model.predict(x) == alternating_labels).all()


def test_random_splitter_handles_signed_zeros():
    x = np.array([[0.0, 1], [-0.0, 2]])
    y = np.array([1.0, 5])
    np.testing.assert_array_equal(Forest(splitter="random").fit(x, y).predict(x), y)


@pytest.mark.parametrize("depth", [2, None])
def test_boosting_adds_trees_fitted_to_residuals(sample, depth):
    x, y = sample[0][:60, :2].round(1), sample[1][:60]
    expected = np.full(60, y.mean())
    for _ in range(6):
        expected += (
            0.1
            * predict_reference_tree(x, (y - expected)[:, None], x, depth or 30)[:, 0]
        )
    np.testing.assert_allclose(
        GradientBoosting(max_depth=depth, n_trees=6).fit(x, y).predict(x), expected
    )


def test_importances_identify_informative_features(sample):
    for model in (Forest(n_trees=10, bootstrap=True), GradientBoosting()):
        importances = model.fit(*sample).importances()
        assert importances.sum() == pytest.approx(1) and importances[:2].sum() > 0.95


@pytest.mark.parametrize(
    "method",
    [
        Method("knn"),
        Method("tree"),
        *(
            Method(name, grid={"max_depth": [2, None], "n_trees": [3, 8]})
            for name in ("boosting", "forest")
        ),
        Method("forest", "cls", grid={"max_depth": [2, None], "n_trees": [3, 8]}),
        Method(
            "hoeffding",
            "cls",
            grid={"leaf_prediction": ["nb", "nba"], "nb_threshold": [0, 500]},
        ),
    ],
    ids=lambda method: method.name,
)
def test_reusing_fits_across_candidates_preserves_scores(method, sample):
    batched_scores = cross_validate_candidates(
        method.factory(), method.candidates(), *sample, 3
    )
    individual_scores = [
        cross_validate_candidates(method.factory(), [candidate], *sample, 3)[0]
        for candidate in method.candidates()
    ]
    np.testing.assert_allclose(batched_scores, individual_scores)


def test_logistic_regression_converges_to_minimum(sample):
    x = sample[0] * [1, 100, 1, 0.01]
    labels = np.digitize(sample[1], [-0.5, 1])
    for label, weights in enumerate(Logistic().fit(x, labels).weights):
        x_signed = add_intercept(x) * np.where(labels == label, 1, -1)[:, None]
        np.testing.assert_allclose(
            weights, (1 / (1 + np.exp(x_signed @ weights))) @ x_signed, atol=1e-4
        )


def test_perceptron_fits_linearly_separable_data():
    x = np.repeat(np.eye(3), 5, axis=0)
    labels = np.repeat([1, 4, 6], 5)
    np.testing.assert_array_equal(Perceptron().fit(x, labels).predict(x), labels)


def test_support_vector_regression_approximates_exact_model(small_dir):
    for days in brute.per_station("model_table", small_dir).values():
        x = brute.scaled(np.stack(days["features"]))
        y = days["level_diff"].to_numpy()
        test = days["is_test"].to_numpy()
        expected = predict_reference_svm(
            x[~test], y[~test] - 0.1, y[~test] + 0.1, x[test]
        )
        predicted = SupportVectorRegression().fit(x[~test], y[~test]).predict(x[test])
        assert brute.rmse(expected, predicted) <= 0.1 * y[~test].std() + 1e-6


def test_support_vector_classifier_approximates_exact_model(sample):
    x, is_low = sample[0], sample[1] < 0.5
    expected = (
        predict_reference_svm(
            x, np.where(is_low, 1, -np.inf), np.where(is_low, np.inf, -1), x
        )
        < 0
    )
    assert (
        SupportVectorClassifier().fit(x, (~is_low).astype(int)).predict(x) == expected
    ).mean() >= 0.98


def test_unknown_methods_and_params_are_rejected():
    with pytest.raises(ValueError, match="unknown cls method"):
        Method("boosting", "cls")
    with pytest.raises(ValueError, match="no settings"):
        Method("knn", params={"depth": 3})


def test_random_candidates_are_distinct_and_reproducible():
    candidates = Method("boosting").candidates(10, seed=42)
    assert len({tuple(candidate.items()) for candidate in candidates}) == 10
    assert (
        candidates
        == Method("boosting").candidates(10, seed=42)
        != Method("boosting").candidates(10, seed=43)
    )


@pytest.mark.parametrize(
    "name, ml_type, setting, value",
    [
        ("knn", "reg", "n_neighbors", "five"),
        ("knn", "reg", "n_neighbors", True),
        ("knn", "cls", "n_neighbors", None),
        ("tree", "reg", "max_depth", 2.5),
        ("tree", "reg", "splitter", 1),
        ("svr", "reg", "cost", float("inf")),
        ("hoeffding", "reg", "no_preprune", "no"),
        ("hoeffding", "reg", "leaf_prediction", "nb"),
        ("hoeffding", "cls", "leaf_prediction", "perceptron"),
        ("adaptive", "cls", "split_confidence", 1),
    ],
)
def test_invalid_values_are_rejected_in_params_and_grids(name, ml_type, setting, value):
    for kwargs in (
        {"params": {setting: value}},
        {"grid": {setting: [value]}},
        {"grid": {setting: value}},
    ):
        with pytest.raises(ValueError, match=setting):
            Method(name, ml_type, **kwargs)

import pickle

import numpy as np
import pytest

from gaugeloom.estimators.base import Estimator, split_contiguous_blocks
from gaugeloom.estimators.hoeffding import HoeffdingTree
from gaugeloom.estimators.methods import Method

LEARNERS = [
    *(Method(name, "reg") for name in ("hoeffding", "adaptive")),
    *(
        Method(f"bagging:{name}", "reg", {"n_trees": 3})
        for name in ("hoeffding", "adaptive")
    ),
    *(Method(name, "cls") for name in ("hoeffding", "adaptive")),
]
parametrize_learners = pytest.mark.parametrize(
    "method", LEARNERS, ids=lambda method: f"{method.ml_type}-{method.name}"
)


def make_concept_drift_data(n_days):
    """Generate data whose target is a step function of the first feature, with the step reversed halfway through."""
    x = np.random.default_rng(11).random((n_days, 3))
    return x, np.where((x[:, 0] > 0.5) ^ (np.arange(n_days) >= n_days // 2), 5.0, 2.0)


@parametrize_learners
def test_batching_and_pickling_preserve_predictions(method):
    x, y = make_concept_drift_data(1500)
    expected = method.factory()().learn(x, y)
    assert expected[0] == 0
    for split_points in (range(1, 1500), [1, 199, 200, 201, 777, 1499]):
        model, batch_predictions = method.factory()(), []
        for batch in np.split(np.arange(1500), split_points):
            batch_predictions.append(model.learn(x[batch], y[batch]))
            model = pickle.loads(pickle.dumps(model)) if len(batch) > 1 else model
        np.testing.assert_allclose(
            np.concatenate(batch_predictions), expected, rtol=1e-10, atol=1e-10
        )


@parametrize_learners
def test_predictions_have_no_target_or_lookahead_leakage(method):
    x, y = make_concept_drift_data(1000)
    for cutoff in (0, 199, 200, 543):
        other_x, other_y = x.copy(), y.copy()
        other_y[cutoff:], other_x[cutoff + 1 :] = 7, 9
        original, altered = (
            method.factory()().learn(*data)[: cutoff + 1]
            for data in ((x, y), (other_x, other_y))
        )
        np.testing.assert_allclose(altered, original, rtol=1e-10, atol=1e-10)


@parametrize_learners
def test_predict_does_not_mutate_model(method):
    x, y = make_concept_drift_data(900)
    baseline, model = (method.factory()().fit(x[:450], y[:450]) for _ in range(2))
    np.testing.assert_allclose(model.predict(x), model.predict(x[::-1])[::-1])
    np.testing.assert_allclose(
        model.learn(x[450:], y[450:]), baseline.learn(x[450:], y[450:])
    )


@pytest.mark.parametrize("classify", [False, True])
def test_leaf_splits_when_one_feature_dominates(classify):
    x, y = make_concept_drift_data(800)
    tree = HoeffdingTree(classify=classify).fit(x[:199], y[:199])
    assert tree.root.branches is None
    tree.learn(x[199:200], y[199:200])
    assert tree.root.feature == 0 and tree.root.threshold == pytest.approx(
        0.5, abs=0.05
    )
    assert (
        HoeffdingTree(classify=classify).fit(x[:400, [0, 0]], y[:400]).root.branches
        is None
    )


@pytest.mark.parametrize("classify", [False, True])
def test_splits_on_initially_constant_feature(classify):
    x = np.random.default_rng(2).random((1000, 1)).repeat(3, axis=1)
    x[:200, 0], x[200:, 0] = 0.1, np.random.default_rng(3).random(800)
    root = HoeffdingTree(classify=classify).fit(x, (x[:, 0] > 0.6).astype(float)).root
    assert root.feature == 0 and root.threshold == pytest.approx(0.6, abs=0.02)


def test_splits_on_low_merit_when_hoeffding_bound_is_met():
    rng = np.random.default_rng(4)
    x = np.column_stack([np.arange(200) % 2, np.ones(200)])
    assert (
        HoeffdingTree().fit(x, rng.normal(size=200) + 0.05 * x[:, 0]).root.feature == 0
    )


def test_zero_merit_tie_splits_only_without_pre_pruning():
    x = np.random.default_rng(5).random((3400, 2))
    y = np.zeros(3400)
    assert [
        HoeffdingTree(no_preprune=flag).fit(x, y).root.branches is None
        for flag in (False, True)
    ] == [True, False]


@pytest.mark.parametrize("settings", [{"classify": True}, {"leaf_prediction": "mean"}])
def test_adaptive_tree_recovers_from_drift_faster(settings):
    x, y = make_concept_drift_data(4000)
    baseline_mae, adaptive_mae = (
        np.abs(HoeffdingTree(adaptive=flag, **settings).learn(x, y) - y)[
            2400:3000
        ].mean()
        for flag in (False, True)
    )
    assert adaptive_mae < baseline_mae / 3


def test_naive_bayes_leaf_predicts_majority_class_below_threshold():
    x, y = make_concept_drift_data(400)
    majority, bayes, thresholded = (
        HoeffdingTree(
            classify=True, leaf_prediction=strategy, nb_threshold=threshold
        ).learn(x[:150], y[:150])
        for strategy, threshold in (("mc", 0), ("nb", 0), ("nb", 50))
    )
    np.testing.assert_array_equal(thresholded, np.append(majority[:50], bayes[50:]))
    assert (bayes == y[:150]).mean() > 0.85 > (majority == y[:150]).mean()


def test_leaf_size_is_bounded_on_long_stream():
    rng = np.random.default_rng(1)
    tied_features = rng.random((3000, 6)).repeat(2, axis=1)
    tree = HoeffdingTree(adaptive=True).fit(tied_features, rng.random(3000))
    assert len(pickle.dumps(tree)) < 20_000


@pytest.mark.parametrize("n_days", [1, 2500])
def test_bagging_fit_on_sampled_rows_matches_incremental_learning(n_days):
    x, y = make_concept_drift_data(n_days)
    y = y + np.random.default_rng(6).normal(size=n_days)
    batch_model, online_model = (
        Method("bagging:adaptive", params={"n_trees": 4}).factory()() for _ in range(2)
    )
    online_model.learn(x, y)
    np.testing.assert_allclose(
        batch_model.fit(x, y).predict(x), online_model.predict(x), rtol=1e-8
    )


def test_drift_detection_is_batch_invariant_after_error_buckets_merge():
    x, y = make_concept_drift_data(18_000)
    baseline, weekly = (
        HoeffdingTree(adaptive=True, leaf_prediction="mean") for _ in range(2)
    )
    batch_predictions = [
        weekly.learn(x[start : start + 7], y[start : start + 7])
        for start in range(0, len(y), 7)
    ]
    np.testing.assert_allclose(
        np.concatenate(batch_predictions), baseline.learn(x, y), rtol=1e-10
    )


def test_cross_predict_with_shared_training_prefix_matches_refitting():
    x, y = make_concept_drift_data(1503)
    y = y + np.random.default_rng(7).normal(size=len(y))
    bag = Method("bagging:adaptive", params={"n_trees": 3}).factory()()
    blocks = split_contiguous_blocks(len(y), 5)
    shared, refitted = (
        np.concatenate(list(cls.cross_predict(bag, x, y, blocks)))
        for cls in (type(bag), Estimator)
    )
    np.testing.assert_allclose(shared, refitted, rtol=1e-8)

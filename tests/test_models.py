import json

import numpy as np
import pandas as pd
import pytest

from gaugeloom import Scope
from gaugeloom.estimators.linear import GaussianNaiveBayes
from gaugeloom.estimators.methods import Method
from gaugeloom.plans import models
from tests import brute_force as brute
from tests.odd_tables import RIVER
from tests.support import assert_frames_equal, rows, concat_station_frames
from tests.test_estimators import predict_reference_svm


def split(days, scale=False):
    x = np.stack(days["features"])
    is_test = days["is_test"].to_numpy()
    return (brute.scaled(x) if scale else x), is_test


@pytest.mark.parametrize(
    "name, target, predict",
    [
        ("linear_regression", "level_diff", brute.least_squares),
        ("pls_regression", "level_diff", brute.nipals),
        (
            "gaussian_nb_classification",
            "label",
            lambda x, y, x_new: GaussianNaiveBayes().fit(x, y).predict(x_new),
        ),
    ],
)
def test_exact_models_match_reference(result, odd_dir, name, target, predict):
    expected = {}
    for station, days in brute.per_station("model_table", odd_dir).items():
        (x, is_test), y = split(days), days[target].to_numpy()
        y_pred = predict(x[~is_test], y[~is_test], x[is_test])
        expected[station] = pd.DataFrame(
            {
                "measured_on": days.index[is_test],
                "actual": y[is_test],
                "predicted": y_pred,
            }
        )
    assert_frames_equal(result(name, odd_dir), concat_station_frames(expected))


@pytest.mark.parametrize(
    "name, least",
    [
        ("tree_regression", 0.4),
        ("extra_tree_regression", 0.4),
        ("forest_regression", 0.6),
        ("boosting_regression", 0.7),
        ("svr_regression", 0.2),
        ("mlp_regression", 0.7),
        ("logistic_classification", 0.25),
        ("tree_classification", 0.25),
        ("extra_tree_classification", 0.2),
        ("forest_classification", 0.3),
        ("svc_classification", 0.15),
        ("perceptron_classification", 0.15),
    ],
)
@pytest.mark.parametrize("tables", ["small_dir"])
def test_held_out_accuracy(result, request, name, least, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = result(name, data_dir).sort_values("measured_on")
    scores = []
    target, metric = (
        ("label", brute.macro_f1)
        if "classification" in name
        else ("level_diff", brute.r2)
    )
    for station, days in brute.per_station("model_table", data_dir).items():
        station_df = predictions[predictions["station_id"] == station]
        assert list(zip(station_df["measured_on"], station_df["actual"])) == list(
            days[days["is_test"]][target].items()
        )
        scores.append(
            metric(station_df["actual"].to_numpy(), station_df["predicted"].to_numpy())
        )
    assert np.nanmedian(scores) >= least


def test_model_is_independent_of_other_stations_and_reports_importances(
    spark, result, odd_dir, out
):
    actual = models.forest_regression(
        spark, odd_dir, scope=Scope(stations=[RIVER]), out=out
    )
    assert_frames_equal(
        actual,
        result("forest_regression", odd_dir).query(f"station_id == {RIVER}"),
        rtol=0,
        atol=0,
    )
    importances = dict(
        rows(spark.read.parquet(f"{out}/feature_importances"), "feature", "importance")
    )
    assert len(importances) == 12
    assert sum(importances.values()) == pytest.approx(1)
    assert max(importances, key=importances.get) == "precipitation"
    assert (
        dict(
            result("feature_importances", odd_dir)
            .query(f"station_id == {RIVER}")
            .iloc[:, 1:]
            .values
        )
        == importances
    )


def test_model_directory_allows_rerun_but_rejects_changed_params_or_inputs(
    spark, odd_dir, tiny_dir, out
):
    options = {"scope": Scope(stations=[RIVER]), "out": out}
    assert_frames_equal(
        *(
            models.tree_regression(spark, odd_dir, max_depth=1, **options)
            for _ in range(2)
        )
    )
    assert rows(
        spark.read.parquet(f"{out}/models").selectExpr("depth", "size(threshold)")
    ) == [(1, 3)]
    with pytest.raises(ValueError, match="differ in max_depth"):
        models.tree_regression(spark, odd_dir, max_depth=7, **options)
    with pytest.raises(ValueError, match="differ in input files"):
        models.tree_regression(spark, tiny_dir, max_depth=1, **options)


@pytest.mark.parametrize(
    "name, method",
    [
        ("tree_regression", Method("tree")),
        ("tree_classification", Method("tree", "cls")),
        ("boosting_regression", Method("boosting")),
        ("mlp_regression", Method("mlp")),
    ],
)
def test_table_based_inference_matches_estimator_predictions(
    result, small_dir, name, method
):
    predictions = result(name, small_dir).sort_values("measured_on")
    features = result(
        "scale_features" if method.scaled else "model_table", small_dir
    ).sort_values("measured_on")
    for station, days in list(brute.per_station("model_table", small_dir).items())[:4]:
        station_df = (
            features[features["station_id"] == station]
            .select_dtypes(object)
            .drop(columns="measured_on")
        )
        x = np.stack(station_df.iloc[:, -1])
        is_test = days["is_test"].to_numpy()
        y = days["label" if method.ml_type == "cls" else "level_diff"].to_numpy()
        expected = method.factory()().fit(x[~is_test], y[~is_test]).predict(x[is_test])
        actual = predictions["predicted"][predictions["station_id"] == station]
        np.testing.assert_allclose(actual, expected, atol=1e-4 * y.std())


def test_kernel_approximation_is_close_to_exact_svr(result, small_dir):
    predictions = result("svr_regression", small_dir).sort_values("measured_on")
    for station, days in brute.per_station("model_table", small_dir).items():
        (x, is_test), y = split(days, scale=True), days["level_diff"].to_numpy()
        expected = predict_reference_svm(
            x[~is_test], y[~is_test] - 0.1, y[~is_test] + 0.1, x[is_test]
        )
        actual = predictions["predicted"][
            predictions["station_id"] == station
        ].to_numpy()
        assert brute.rmse(expected, actual) <= 0.1 * y[~is_test].std() + 1e-6


def test_grid_search_neighbors(result, odd_dir):
    expected = []
    for station, days in brute.per_station("model_table", odd_dir).items():
        x, is_test = split(days, scale=True)
        scores, best_k = brute.score_neighbor_counts(
            x[~is_test], days["level_diff"].to_numpy()[~is_test]
        )
        expected += [(station, k, score, k == best_k) for k, score in scores.items()]
    columns = ["station_id", "n_neighbors", "mean_score", "is_best"]
    assert_frames_equal(
        result("grid_search_neighbors", odd_dir),
        pd.DataFrame(expected, columns=columns),
    )


def test_grid_search_accepts_custom_method_and_grid(spark, odd_dir):
    grid = {"max_depth": [1, 4], "splitter": ["best"]}
    trials = models.grid_search(
        spark,
        odd_dir,
        method="tree",
        ml_type="cls",
        grid=grid,
        scope=Scope(stations=[RIVER]),
    )
    is_best = {
        json.loads(row.settings)["max_depth"]: row.is_best for row in trials.collect()
    }
    assert is_best == {1: False, 4: True}


def test_nearest_days(result, odd_dir):
    expected = []
    for station, days in brute.per_station("model_table", odd_dir).items():
        x, is_test = split(days, scale=True)
        for date, row in zip(days.index[is_test], x[is_test]):
            distances = np.abs(x - row).sum(axis=1)
            neighbors = brute.find_nearest_neighbors(distances, 10, ~is_test)
            expected += [
                (station, date, pos, days.index[i], distances[i])
                for pos, i in enumerate(neighbors, start=1)
            ]
    columns = ["station_id", "measured_on", "pos", "neighbor_day", "distance"]
    assert_frames_equal(
        result("nearest_days", odd_dir), pd.DataFrame(expected, columns=columns)
    )


def assert_good_neighbors(actual, days):
    """Assert each test day has five distinct same-archive training neighbors with correct, near-minimal distances."""
    days = days.set_index(["station_id", "measured_on"]).sort_index()
    actual = actual.sort_values(["station_id", "measured_on", "pos"])
    queries = days.loc[list(zip(actual["station_id"], actual["measured_on"]))]
    neighbors = days.loc[list(zip(actual["neighbor_station"], actual["neighbor_day"]))]
    assert list(queries.index[::5]) == list(days.index[days["is_test"]])
    assert list(actual["pos"]) == [1, 2, 3, 4, 5] * days["is_test"].sum()
    assert not actual.drop(columns=["pos", "distance"]).duplicated().any()
    assert not neighbors["is_test"].any() and list(neighbors["archive"]) == list(
        queries["archive"]
    )
    distances = actual["distance"].to_numpy()
    np.testing.assert_allclose(
        distances,
        np.linalg.norm(
            np.stack(queries["features"]) - np.stack(neighbors["features"]), axis=1
        ),
    )
    assert (np.diff(distances.reshape(-1, 5)) >= 0).all()

    candidates = {
        archive: np.stack(group["features"])
        for archive, group in days[~days["is_test"]].groupby("archive")
    }
    sample_indices = np.arange(0, len(actual), 23)
    fifth_nearest_distances = [
        np.partition(np.linalg.norm(candidates[row.archive] - row.features, axis=1), 4)[
            4
        ]
        for row in queries.iloc[sample_indices].itertuples()
    ]
    assert (
        distances[sample_indices] <= 1.25 * np.array(fifth_nearest_distances) + 1e-9
    ).mean() >= 0.97


def test_approx_nearest_days(result, small_dir):
    archives = pd.read_parquet(f"{small_dir}/stations.parquet")[
        ["station_id", "archive"]
    ]
    stations = brute.per_station("model_table", small_dir)
    days = concat_station_frames(
        {
            s: df.assign(features=list(split(df, scale=True)[0])).reset_index()
            for s, df in stations.items()
        }
    )
    assert_good_neighbors(
        result("approx_nearest_days", small_dir), days.merge(archives)
    )

import json
from itertools import product

import numpy as np
import pandas as pd
import pytest

from gaugeloom import Scope
from gaugeloom.estimators.linear import Logistic
from gaugeloom.estimators.methods import Method
from gaugeloom.operators import pooled_logistic
from gaugeloom.operators.model_table import HAND_PICKED_FEATURES, build_forecast_rows
from gaugeloom.operators.moments import fit_pooled_models
from gaugeloom.sources.tables import Store
from tests import brute_force as brute
from tests.support import assert_frames_equal, run_job_sql, day, rows

STATION_DAY_KEY = ["station_id", "measured_on"]
LINEAR_SOLVERS = {"linear": brute.least_squares, "pls": brute.nipals}


def model_table(data_dir):
    archives = pd.read_parquet(f"{data_dir}/stations.parquet")[
        ["station_id", "archive"]
    ]
    return (
        run_job_sql("model_table", data_dir)
        .merge(archives)
        .sort_values(STATION_DAY_KEY, ignore_index=True)
    )


def make_synthetic_table(x, archive="surface", **columns):
    """Build a model table for ten stations, holding out the last 25% of rows as the test set."""
    row_id = np.arange(len(x))
    days = {
        "station_id": row_id % 10,
        "measured_on": list(map(day, row_id // 10)),
        "is_test": row_id >= 0.75 * len(x),
    }
    return pd.DataFrame({"archive": archive, "features": x.tolist(), **days, **columns})


def fit_reference_linear_models(table):
    records = []
    for (archive, days), (method, predict) in product(
        table.groupby("archive"), LINEAR_SOLVERS.items()
    ):
        x = np.stack(days["features"])
        y = days["level_diff"].to_numpy()
        is_test = days["is_test"].to_numpy()
        x_mean = x[~is_test].mean(axis=0)
        slopes = (
            predict(x[~is_test], y[~is_test], x_mean + np.eye(x.shape[1]))
            - y[~is_test].mean()
        )
        y_pred = predict(x[~is_test], y[~is_test], x[is_test])
        counts = days["station_id"].nunique(), sum(~is_test), sum(is_test)
        scores = brute.rmse(y[is_test], y_pred), brute.r2(y[is_test], y_pred)
        records.append(
            (
                archive,
                method,
                *counts,
                y[~is_test].mean() - x_mean @ slopes,
                slopes,
                *scores,
            )
        )
    return pd.DataFrame(
        records,
        columns="archive method n_stations n_train n_test intercept slopes rmse r2".split(),
    )


@pytest.mark.parametrize("n_partitions", [1, 13])
def test_moment_merging_is_partition_invariant_with_offsets_and_collinearity(
    spark, n_partitions
):
    a, b, c, noise = np.random.default_rng(1).integers(-50, 50, (4, 2000)) / 8
    x = np.column_stack([a + 1e6, b, 3 * b - c, c, np.full(2000, 0.1)])
    varying_df = make_synthetic_table(x, level_diff=a - 2 * b + noise)
    constant_df = make_synthetic_table(x[:40], "ground", level_diff=0.25)
    table = pd.concat([varying_df, constant_df])
    actual = fit_pooled_models(
        spark.createDataFrame(table).repartition(n_partitions),
        "archive",
        5,
        list(map(Method, LINEAR_SOLVERS)),
    )
    assert_frames_equal(actual, fit_reference_linear_models(table), rtol=1e-8)


def predict_reference_labels(table, cost=1.0):
    """Return the test rows with per-archive logistic regression (Newton's method) and majority-class predictions."""
    frames = []
    for _, days in table.groupby("archive"):
        x = np.stack(days["features"])
        is_test = days["is_test"].to_numpy()
        model = Logistic(cost=cost).fit(x[~is_test], days["label"].to_numpy()[~is_test])
        frames.append(
            days[is_test].assign(
                exact=model.predict(x[is_test]),
                commonest=days["label"][~is_test].mode()[0],
            )
        )
    return pd.concat(frames)


def test_logistic_regularises_intercept_and_breaks_ties_by_lowest_label(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(5, 1, (120, 2))[:, [0, 1, 1]], np.zeros(120)])
    labels = np.digitize(x[:, 0] + rng.normal(0, 0.5, 120), [4.5, 5.5]) * 2
    days = spark.createDataFrame(
        pd.concat(
            [
                make_synthetic_table(x, label=labels),
                make_synthetic_table(x, "ground", label=3),
            ]
        )
    )
    weights = pooled_logistic.fit_weights(days.where("NOT is_test"), 4, cost=0.5)
    actual = [
        class_weights
        for _, class_weights in rows(
            weights.where("archive = 'surface'"), "label", "weights"
        )
    ]
    np.testing.assert_allclose(
        actual, Logistic(cost=0.5).fit(x[:90], labels[:90]).weights, atol=2e-3
    )
    zero_weights = weights.selectExpr(
        "archive", "label", "array_repeat(0D, 5) AS weights"
    )
    predictions = (
        pooled_logistic.with_predictions(days, zero_weights)
        .select("archive", "predicted")
        .distinct()
    )
    assert rows(predictions) == [("ground", 3), ("surface", 0)]


def test_logistic_fits_all_labels_and_archives_with_bounded_job_count(spark):
    x = np.random.default_rng(7).normal(size=(600, 3))
    labels = np.digitize(x[:, 0] + x[:, 2], np.linspace(-1.5, 1.5, 7))
    table = pd.concat(
        [
            make_synthetic_table(x[:, :2], label=labels),
            make_synthetic_table(x[:, 1:], "ground", label=labels),
        ]
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "logistic")
    try:
        weights = pooled_logistic.fit_weights(spark.createDataFrame(table), 2)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("logistic")) < 40
    )
    expected = np.vstack(
        [Logistic().fit(features, labels).weights for features in (x[:, 1:], x[:, :2])]
    )
    np.testing.assert_allclose(
        [class_weights for *_, class_weights in rows(weights)], expected, atol=1e-3
    )


def test_training_days_are_split_into_three_contiguous_folds_per_station(
    spark, odd_dir
):
    train_df = model_table(odd_dir).query("not is_test")
    station_blocks = (
        np.array_split(np.arange(n), 3) for n in train_df.groupby("station_id").size()
    )
    expected = train_df[STATION_DAY_KEY].assign(
        fold=[
            fold
            for blocks in station_blocks
            for fold, block in enumerate(blocks)
            for _ in block
        ]
    )
    assert_frames_equal(
        build_forecast_rows(Store(spark, odd_dir), Scope())
        .select(*STATION_DAY_KEY, "fold")
        .dropna(),
        expected,
    )

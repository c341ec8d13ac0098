"""Training on packed rows (one per station) is equivalent to training on the daily model table."""

import numpy as np
import pytest

from gaugeloom import Scope
from gaugeloom.estimators.methods import Method
from gaugeloom.operators import basis_models, tree_models
from gaugeloom.operators.model_table import (
    build_model_rows,
    build_packed_model_rows,
    with_target,
)
from gaugeloom.plans import models
from gaugeloom.sources.tables import Store
from tests.support import assert_frames_equal, day, plan_of, rows

DAYS = "measured_on date, features array<double>, actual {}, is_test boolean"


@pytest.mark.parametrize(("ml_type", "scaled"), [("reg", False), ("cls", True)])
def test_packed_rows_unpack_to_model_table(spark, odd_dir, ml_type, scaled):
    store = Store(spark, odd_dir)
    packed = build_packed_model_rows(store, Scope(), ml_type, scaled=scaled)
    result_df = packed.apply(dict, DAYS.format(packed.value_type))
    assert "lag(" not in plan_of(result_df)
    assert (
        rows(result_df)
        == rows(with_target(build_model_rows(store, Scope(), scaled=scaled), ml_type))
        != []
    )


def test_batched_boosting_matches_per_station_training(spark):
    rng = np.random.default_rng(2)
    make_model = Method("boosting").factory()
    data = []
    expected = []
    for station_id in range(9):
        x, y = (
            rng.random((40 + station_id, 3)).round(1),
            rng.normal(size=40 + station_id).round(1) * station_id,
        )
        data += [
            (station_id, day(n), x[n].tolist(), float(y[n]), n < 5)
            for n in range(len(y))
        ]
        station_trees = make_model(n_trees=6).fit(x[5:], y[5:]).trees
        expected += [
            (station_id, n, tree.threshold.tolist(), tree.value.ravel().tolist())
            for n, tree in enumerate(station_trees)
        ]
    daily_df = spark.createDataFrame(
        data, f"station_id bigint, {DAYS.format('double')}"
    )
    trees_df = tree_models.grow_trees(daily_df, make_model(n_trees=6), with_nodes=True)
    assert rows(trees_df, "station_id", "tree", "threshold", "value") == expected


def test_feature_importances_match_for_packed_and_daily_rows(spark, odd_dir):
    result_df = models.feature_importances(spark, odd_dir)
    assert "lag(" not in plan_of(result_df)
    daily_df = with_target(build_model_rows(Store(spark, odd_dir), Scope()), "reg")
    trees_df = tree_models.grow_trees(daily_df, Method("forest").factory()())
    assert (
        rows(result_df)
        == rows(
            tree_models.importances(
                trees_df, [feature.name for feature in models.HAND_PICKED_FEATURES]
            )
        )
        != []
    )


def test_kernel_machine_predictions_match_for_packed_and_daily_rows(spark, odd_dir):
    result_df = models.svr_regression(spark, odd_dir)
    assert "lag(" not in plan_of(result_df)
    scaled_df = with_target(
        build_model_rows(Store(spark, odd_dir), Scope(), scaled=True), "reg"
    )
    daily_df = basis_models.with_kernel_features(scaled_df, 12)
    fitted_models = basis_models.fit_kernel_machines(
        daily_df, Method("svr").factory()()
    )
    assert_frames_equal(
        result_df,
        basis_models.predict_kernel_machines(daily_df, fitted_models, classify=False)
        .toArrow()
        .to_pandas(),
    )

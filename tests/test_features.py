import re

import numpy as np
import pandas as pd
import pytest

from gaugeloom import Scope
from gaugeloom.domain import ARCHIVE_MEASURES
from gaugeloom.operators.features import Feature, FeatureGrid, day_steps
from gaugeloom.plans.features import feature_grid, scale_features
from tests import brute_force as brute
from tests.odd_tables import RIVER
from tests.support import assert_frames_equal, day, concat_station_frames


@pytest.fixture(scope="module", params=["tiny_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def scores(data_dir):
    stations = brute.get_complete_stations(data_dir)
    return {
        station: brute.regression_scores(brute.grid(days), days["level_diff"])
        for station, days in stations.items()
    }


def test_day_step_spacing_increases_with_offset():
    assert day_steps(9, 150) == [
        9,
        10,
        15,
        20,
        25,
        30,
        35,
        40,
        45,
        50,
        60,
        70,
        80,
        90,
        100,
        150,
    ]


def test_grid_sizes_and_names():
    sizes = {
        archive: len(FeatureGrid().features(measures))
        for archive, measures in ARCHIVE_MEASURES.items()
    }
    assert sizes == {"ground": 1392, "surface": 3888}
    assert all(
        Feature.named(feature.name) == feature
        for feature in FeatureGrid().features(["temperature_avg"])
    )


def test_feature_grid(result, data_dir):
    expected = {}
    for station, days in brute.get_complete_stations(data_dir, "ground").items():
        features = list(brute.grid(days).to_numpy())
        expected[station] = (
            days[["level", "level_diff"]]
            .iloc[39:]
            .assign(features=features)
            .reset_index()
        )
    assert_frames_equal(
        result("feature_grid", data_dir), concat_station_frames(expected)
    )


def test_feature_grid_applies_options_and_stores_names_in_metadata(spark, odd_dir):
    scope = Scope(stations=[RIVER], measures=["precipitation"], date_to="2010-01-31")
    grid_df = feature_grid(spark, odd_dir, scope=scope, max_shift=1, max_average=2)
    names = grid_df.schema["features"].metadata["names"]
    assert names == [
        "level_diff_shift_1d",
        "level_diff_shift_1d_average_2d",
        "precipitation",
        "precipitation_average_2d",
        "precipitation_shift_1d",
        "precipitation_shift_1d_average_2d",
    ]
    actual = grid_df.orderBy("measured_on").collect()
    assert [actual[0].measured_on, actual[-1].measured_on] == [day(3), day(30)]
    reference_grid = brute.grid(
        brute.get_complete_stations(odd_dir)[RIVER], ["precipitation"], warm_up=20
    )
    np.testing.assert_allclose(actual[-1].features, reference_grid.loc[day(30), names])


def test_scaling_can_fit_on_training_data_only(spark, odd_dir):
    actual = scale_features(
        spark, odd_dir, scope=Scope(stations=[RIVER]), training_only=True
    ).orderBy("measured_on")
    days = brute.per_station("model_table", odd_dir)[RIVER]
    x = np.stack(days["features"])
    x_train = np.stack(days[~days["is_test"]]["features"])
    expected = (x - x_train.min(axis=0)) / np.maximum(np.ptp(x_train, axis=0), 1e-9)
    np.testing.assert_allclose(
        [row.scaled for row in actual.collect()], expected, atol=1e-12
    )


def test_regression_f_scores(result, data_dir, scores):
    assert_frames_equal(
        result("regression_f_scores", data_dir), concat_station_frames(scores)
    )


def test_anova_f_scores(result, data_dir):
    labelled = {
        s: brute.with_labels(days, s, data_dir)
        for s, days in brute.get_complete_stations(data_dir).items()
    }
    expected = {
        s: brute.anova_scores(brute.grid(days), days["level_diff"])
        for s, days in labelled.items()
    }
    assert_frames_equal(
        result("anova_f_scores", data_dir), concat_station_frames(expected)
    )


def test_select_k_best(result, data_dir, scores):
    expected = []
    for station, station_scores in scores.items():
        f_score = station_scores.set_index("feature")["f_score"]
        for horizon in range(1, 6):
            selected, forced = brute.k_best(
                station_scores, horizon, 20 if len(station_scores) == 1392 else 30
            )
            expected += [
                (station, horizon, name, pos, f_score[name], name in forced)
                for pos, name in enumerate(selected, 1)
            ]
    columns = ["station_id", "horizon", "feature", "pos", "f_score", "is_forced"]
    assert_frames_equal(
        result("select_k_best", data_dir), pd.DataFrame(expected, columns=columns)
    )


def test_select_diverse_features(result, data_dir, scores):
    expected = {}
    for station, station_scores in scores.items():
        eligible = brute.sort_by_score(
            station_scores[
                ~station_scores["feature"].str.match(r"level_diff_shift_[12]d")
            ]
        )
        eligible = eligible.assign(
            family=[re.sub(r"_\d+d$", "", name) for name in eligible["feature"]]
        )
        selected = (
            eligible.groupby("family").head(3).head(100).drop(columns="correlation")
        )
        expected[station] = selected.assign(pos=range(1, len(selected) + 1))
    assert_frames_equal(
        result("select_diverse_features", data_dir), concat_station_frames(expected)
    )


def test_select_holdout_features(result, data_dir):
    expected = {
        station: feature_scores
        for station, _, feature_scores, _ in brute.load_holdout_data(data_dir)
    }
    assert_frames_equal(
        result("select_holdout_features", data_dir),
        concat_station_frames(expected),
        rtol=1e-7,
        atol=1e-7,
    )

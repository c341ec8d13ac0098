import numpy as np
import pandas as pd
import pytest
from gaugeloom.plans import selection
from tests import brute_force as brute
from tests.support import assert_frames_equal, rows, concat_station_frames


@pytest.fixture(scope="module")
def recomputed(odd_dir):
    stations = brute.get_complete_stations(odd_dir, "ground")
    grids = {station: brute.grid(days, horizon=3) for station, days in stations.items()}

    def compute_cv_error(station, selected):
        assert list(selected) == sorted(set(selected)) and 1 <= len(selected) <= 30
        return brute.cv_error(
            grids[station][selected].to_numpy(),
            stations[station]["level_diff"].to_numpy()[39:],
        )

    return compute_cv_error


def test_feature_subset_errors(result, odd_dir):
    masks = [*np.eye(12, dtype=bool), *~np.eye(12, dtype=bool), np.ones(12, bool)]
    expected = {}
    for station, days in brute.per_station("model_table", odd_dir).items():
        x, y = np.stack(days["features"]), days["level_diff"].to_numpy()
        errors = {
            "".join(map(str, mask.astype(int))): brute.cv_error(x[:, mask], y)
            for mask in masks
        }
        best_mask = min(
            (round(error, 9), mask.count("1"), mask) for mask, error in errors.items()
        )[2]
        expected[station] = pd.DataFrame(
            [(*item, item[0] == best_mask) for item in errors.items()],
            columns=["mask", "cv_error", "is_best"],
        )
    assert_frames_equal(
        result("feature_subset_errors", odd_dir), concat_station_frames(expected)
    )


def test_elitist_search_matches_reference_errors_and_is_deterministic(
    spark, result, odd_dir, recomputed
):
    actual = result("genetic_selection_elitist", odd_dir)
    assert sorted(actual["generation"]) == sorted([1, 2, 3, 4, 5] * 2)
    for row in actual.itertuples():
        assert row.best_error == pytest.approx(
            recomputed(row.station_id, row.selected), rel=1e-9, abs=1e-12
        )
        assert row.mean_error >= row.best_error
    assert_frames_equal(selection.genetic_selection_elitist(spark, odd_dir), actual)


def test_elitist_search_rejects_unstable_population(spark, odd_dir):
    with pytest.raises(ValueError, match="not stable"):
        selection.genetic_selection_elitist(spark, odd_dir, n_children=4)


def test_tournament_returns_best_subset_and_writes_generation_history(
    spark, odd_dir, recomputed, out
):
    actual = selection.genetic_selection_tournament(spark, odd_dir, out=out).collect()
    history_df = spark.read.parquet(f"{out}/generations")
    assert len(actual) == 2
    for row in actual:
        assert row.best_error == pytest.approx(
            recomputed(row.station_id, row.selected), rel=1e-9, abs=1e-12
        )
        assert row.best_error <= row.start_error and 10 <= row.n_generations <= 40
        station_history = rows(
            history_df.where(f"station_id = {row.station_id}"),
            "generation",
            "min_error",
            "mean_error",
            "max_error",
        )
        assert [generation[0] for generation in station_history] == list(
            range(row.n_generations + 1)
        )
        assert all(
            min_error <= mean_error <= max_error
            for _, min_error, mean_error, max_error in station_history
        )

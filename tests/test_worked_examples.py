"""Test jobs on small inputs against hand-computed results. All rows and HTML pages are synthetic."""

import json
from datetime import date

import pytest

from gaugeloom import Scope
from gaugeloom.operators import naive_bayes
from gaugeloom.plans import (
    analysis,
    classes,
    exploration,
    features,
    landing,
    series,
    stations,
)
from tests.odd_tables import NOW
from tests.support import day, midnight, rows, write_tables


def assert_close(df, expected):
    assert rows(df) == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def river_dir(tmp_path_factory):
    """Write tables where station 1's level changes by 0, 1, 7 and 8, and station 2's rises by 1 a day for 731 days (4 readings a day)."""
    levels = [
        (1, offset, level)
        for offset, level in enumerate([10.0, 10.0, 11.0, 18.0, 26.0])
    ]
    levels += [(2, offset, float(offset)) for offset in range(732)] * 4
    return write_tables(
        tmp_path_factory.mktemp("river"),
        locations=[("Hill", 46.0, 14.0)],
        water_bodies=[("surface", 1, "Alder"), ("surface", 1, "Birch")],
        stations=[("surface", 1, 0, "Weir"), ("surface", 2, 0, "Ford")],
        measurements=[
            ("surface", station_id, day(offset), None, None, level)
            for station_id, offset, level in levels
        ],
        daily_weather=[
            {
                "location_id": 1,
                "observed_at": midnight(offset),
                "precipitation": 2.0 * change,
                "temperature_avg": -change,
            }
            for offset, change in enumerate([0.0, 1.0, 7.0, 8.0], start=1)
        ],
    )


@pytest.fixture(scope="module")
def results_dir(tmp_path_factory):
    def make_fold(y_pred, y_test, levels, fit_seconds, r2):
        arrays = {"y_pred": y_pred, "y_test": y_test, "ya_test": levels}
        return {
            "modelling": arrays | {"modelling_time": fit_seconds, "predicting_time": 1},
            "evaluation": {"r2_score": r2},
        }

    folds = {
        9: make_fold([1, 1], [3, 3], [5, 8], 2, 0.1),
        10: make_fold([1, 2, 5], [1, 2, 3], [10, 12, 15], 4, 0.5),
        11: {},
    }
    horizon = {
        "feature_selection": {"selected": ["a", "b"]},
        "methods": {"m": {"cv": folds}},
    }
    results_json = json.dumps(
        {"sensors": {"7": {"types": {"reg": {"horizons": {"1": horizon}}}}, "8": {}}}
    )
    runs = [
        (NOW, None, results_json),
        (NOW, None, results_json[:-1]),
        (NOW, None, None),
    ]
    return write_tables(tmp_path_factory.mktemp("results"), experiment_runs=runs)


def test_extract_select_options(spark, tmp_path):
    html = """<select name="other"><option value="x">x</option></select>
        <select id="a" name="p_postaja"><option>no value</option><option class="c"
        value=" 1">\tA &amp; B\n</option><OPTION value="2">loud</OPTION></select>
        <select name="p_postaja"><option value="3">second</option></select>
        <select name="p_od_leto"><option value="2010">never closed</option>"""
    data_dir = write_tables(
        tmp_path,
        archive_pages=[(1, "surface", None, None, NOW, page) for page in (html, None)],
    )
    assert rows(landing.extract_select_options(spark, data_dir)) == [
        (1, "p_postaja", 1, " 1", "A &amp; B")
    ]


def test_parse_forecast_pages(spark, tmp_path):
    html = """tz_offset = 9
        <img src="/images/sunrise.png" width="28" height="30" /> <span class="time"> 6:5am</span>
        <img src="/images/sunset.png" width="28" height="30" /><span class="time">12:30pm</span>
        <div class="precipAccum swap"><span class="label swip">Rain</span> <span class="num swip"> 1.5</span>
        <span class="unit swap">mm </span></div>
        <script>var hours = [{}, {}], startHour = 0, forecastTime = 77, tz_offset = -2</script>"""
    pages = [
        ("46-14", date(1970, 1, 2), NOW, page)
        for page in (html, html.replace("6:5am", "6:05"))
    ]
    assert rows(
        landing.parse_forecast_pages(
            spark, write_tables(tmp_path, forecast_pages=pages)
        )
    ) == [
        (
            1,
            True,
            77,
            86_400 + 7_200 + 21_900,
            86_400 + 7_200 + 88_200,
            "rain",
            "1.5 mm",
            2,
        ),
        (2, False, *[None] * 6),
    ]


def test_select_weather_locations_counts_duplicate_days(spark, river_dir):
    assert rows(stations.select_weather_locations(spark, river_dir)) == [
        (2, "Birch", "Hill", 46, 14, 1)
    ]


def test_missing_value_profile(spark, river_dir):
    profile_df = series.missing_value_profile(spark, river_dir).filter("station_id = 1")
    assert rows(
        profile_df.groupBy("n_missing", "station_missing", "is_complete").count()
    ) == [
        (2917, 26 * 2921 - 16, False, 4),
        (2921, 26 * 2921 - 16, False, 22),
    ]


def test_correlation_distances(spark, river_dir):
    scope = Scope(stations=[1], measures=["precipitation", "temperature_avg"])
    distances_df = exploration.correlation_distances(spark, river_dir, scope=scope)
    assert rows(
        distances_df.selectExpr(
            "variable_a", "variable_b", "round(distance * distance, 6)"
        )
    ) == [
        ("level_diff", "precipitation", 0),
        ("level_diff", "temperature_avg", 12),
        ("precipitation", "temperature_avg", 12),
    ]


def test_uniform_bins(spark, river_dir):
    result_df = classes.uniform_bins(spark, river_dir).select(
        "station_id", "label", "midpoint", "n_days"
    )
    assert rows(result_df) == [
        (1, 0, 0.5, 1),
        (1, 1, 1.5, 1),
        (1, 7, 7.5, 2),
        (2, 0, 1, 731),
    ]


def test_rounded_class_frequencies_rounds_half_to_even(spark, tmp_path):
    measurements = [
        ("surface", 1, day(offset), None, None, level)
        for offset, level in enumerate([22.5, 25.0, 35.0, 42.5])
    ]
    data_dir = write_tables(
        tmp_path, stations=[("surface", 1, 0, "Weir")], measurements=measurements
    )
    assert_close(
        classes.rounded_class_frequencies(spark, data_dir).select(
            "value_kind", "class_value", "n_days", "day_share"
        ),
        [
            ("absolute", 20, 1, 1 / 3),
            ("absolute", 40, 2, 2 / 3),
            ("relative", 0, 1, 1 / 3),
            ("relative", 10, 2, 2 / 3),
        ],
    )


def test_contiguous_folds(spark, river_dir):
    result_rows = rows(
        features.contiguous_folds(spark, river_dir), "station_id", "measured_on", "fold"
    )
    assert result_rows == [
        (2, day(offset), 1 if offset <= 366 else 2) for offset in range(1, 732)
    ]


def test_multinomial_bayes_weights_by_counts_and_breaks_ties_by_smallest_label(spark):
    samples = [
        ([1.0, 0.0], 5, False),
        ([0.0, 1.0], 2, False),
        ([0.9, 0.1], 0, True),
        ([0.0, 0.0], 0, True),
    ]
    schema = "station_id bigint, measured_on date, features array<double>, label int, is_test boolean"
    daily_df = spark.createDataFrame(
        [(1, day(offset), *sample) for offset, sample in enumerate(samples)], schema
    )
    assert rows(
        naive_bayes.predict_multinomial(daily_df, 2), "measured_on", "predicted"
    ) == [(day(2), 5), (day(3), 2)]


def test_analyse_methods(spark, results_dir):
    assert_close(
        analysis.analyse_methods(spark, results_dir),
        [(1, "reg", "m", 1, 2, 0.3, 0.08**0.5, 3, 1)],
    )


def test_forecast_comparison_series_uses_last_modelled_fold(spark, results_dir):
    assert [
        row[5:] for row in rows(analysis.forecast_comparison_series(spark, results_dir))
    ] == [
        (0, 10, 1, 1, 10, None, 10),
        (1, 10, 2, 2, 12, 11, 12),
        (2, 10, 3, 5, 15, 14, 17),
    ]


def test_regression_metrics(spark, results_dir):
    result_df = analysis.regression_metrics(spark, results_dir).select(
        "fold", "n", "mse", "rmse", "r2_adjusted"
    )
    assert_close(result_df, [(9, 2, 4, 2, None), (10, 3, 4 / 3, (4 / 3) ** 0.5, -3)])


def test_horizon_level_scores(spark, results_dir):
    result_df = analysis.horizon_level_scores(spark, results_dir).select(
        "fold", "n_scored", "level_rmse", "level_r2"
    )
    assert_close(result_df, [(9, 1, 2, None), (10, 2, 1, 1 - 2 / 4.5)])


def test_cross_validation_averages_excludes_undefined_scores(spark, results_dir):
    expected = (1, 7, "reg", 1, "m", 2, -1, 8 / 3, 1 + (1 / 3) ** 0.5, None)
    assert_close(analysis.cross_validation_averages(spark, results_dir), [expected])

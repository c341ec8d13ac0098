from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import ParseException

from gaugeloom import Scope
from gaugeloom.plans import classes, series, stations
from tests import brute_force as brute
from tests.odd_tables import BUSY_RIVER, FROZEN_RIVER, NO_BODY, RIVER, WELL
from tests.support import assert_frames_equal, run_job_sql, day, rows


@pytest.mark.parametrize(
    "bad", [{"archive": "Surface"}, {"measures": ["rain"]}, {"date_from": "2019-01-01"}]
)
def test_invalid_scope_is_rejected(bad):
    with pytest.raises(ValueError):
        Scope(**bad)


def test_station_selection_applies_archive_dates_threshold_and_exclusions(
    spark, odd_dir
):
    scope = Scope("surface", date_from=day(0), date_to=day(9))
    availability_df = stations.station_availability(
        spark, odd_dir, scope=scope, threshold=0.3
    )
    assert rows(availability_df, "station_id", "availability", "day_share") == [
        (2, 1, 1),
        (3, 1, 1),
        (4, 4, 0.5),
        (6, 1, 1),
        (99, 0.3, 0.2),
    ]
    selected_df = stations.select_stations(
        spark, odd_dir, scope=Scope("ground", exclude=[WELL]), threshold=0.1
    )
    assert rows(selected_df, "station_name", "n_bodies") == [
        ("Frozen well", 2),
        ("Patchy well", 2),
    ]


def test_daily_series_support_station_and_column_selection_and_open_date_ranges(
    spark, odd_dir
):
    scope = Scope(stations=[NO_BODY], date_from=None, date_to=day(1))
    levels = stations.daily_levels(spark, odd_dir, scope=scope, columns=["flow"])
    assert levels.columns == ["station_id", "measured_on", "archive", "flow"]
    summary = levels.selectExpr("min(measured_on)", "max(measured_on)", "count(flow)")
    assert rows(summary) == [(date(2009, 1, 1), day(1), 22)]

    scope = Scope(
        stations=[BUSY_RIVER],
        date_from=day(1390),
        date_to=None,
        measures=["snow_depth"],
    )
    weather = stations.station_weather(spark, odd_dir, scope=scope)
    assert weather.columns == ["station_id", "weather_day", "snow_depth"]
    assert tuple(
        weather.selectExpr("max(weather_day)", "count(snow_depth)").first()
    ) == (date(2018, 12, 31), 11)


def test_adhoc_sql_and_column_listing(spark, odd_dir):
    statement = "SELECT location_name FROM Locations WHERE location_name RLIKE 'l{2}' ORDER BY 1 -- hills\n;"
    actual = stations.adhoc_store_sql(spark, odd_dir, statement=statement).collect()
    assert [row.location_name for row in actual] == ["Lower Hill", "Upper Hill"]
    with pytest.raises(ParseException):
        stations.adhoc_store_sql(spark, odd_dir, statement="DROP TABLE stations")
    assert rows(stations.store_columns(spark, odd_dir, table="locations"))[-1] == (
        4,
        "lng",
        "double",
    )


@pytest.mark.parametrize("first, last", [(9, 17), (95, 130), (700, 701)])
def test_date_filtered_series_matches_slice_of_full_series(spark, odd_dir, first, last):
    actual = series.fused_series(
        spark, odd_dir, scope=Scope(date_from=day(first), date_to=day(last))
    )
    full_df = run_job_sql("fused_series", odd_dir)
    days = full_df[full_df["measured_on"].between(day(first), day(last))]
    expected = days[
        days["station_id"].isin(days.dropna(subset="level")["station_id"])
        & (days["measured_on"] > day(first))
    ]
    assert_frames_equal(actual, expected)


@pytest.mark.parametrize("n_bins", [4, 30])
def test_bin_edges_are_written_and_used(spark, odd_dir, out, n_bins):
    scope = Scope(stations=[RIVER, FROZEN_RIVER])
    labelled = classes.quantile_classes(
        spark, odd_dir, scope=scope, n_bins=n_bins, out=out
    )
    edges = rows(spark.read.parquet(f"{out}/bin_edges"), "station_id", "edge")
    assert edges == rows(
        labelled.selectExpr(
            "station_id", "explode(array(lower_edge, upper_edge))"
        ).distinct()
    )
    quantiles = brute.per_station("level_changes", odd_dir)[RIVER]["v"].quantile(
        np.arange(n_bins + 1) / n_bins
    )
    assert edges == [
        *((RIVER, edge) for edge in quantiles.round(9).unique()),
        (FROZEN_RIVER, 0),
    ]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_kmeans_bins(result, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for station, days in brute.per_station("level_changes", data_dir).items():
        v, labels = days["v"].to_numpy(), None
        centroids = v.min() + (np.arange(8) + 0.5) * np.ptp(v) / 8
        for _ in range(300):
            distances = np.abs(v[:, None] - centroids)
            prev_labels, labels = labels, (
                distances <= distances.min(axis=1, keepdims=True) + 1e-9
            ).argmax(axis=1)
            if np.array_equal(prev_labels, labels):
                break
            centroids = np.array(
                [
                    v[labels == k].mean() if k in labels else centroids[k]
                    for k in range(8)
                ]
            )
        expected += [
            (
                station,
                k,
                centroids[k],
                (labels == k).sum(),
                v[labels == k].min(),
                v[labels == k].max(),
            )
            for k in set(labels)
        ]
    columns = ["station_id", "label", "centre", "n_days", "smallest", "largest"]
    assert_frames_equal(
        result("kmeans_bins", data_dir), pd.DataFrame(expected, columns=columns)
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_cluster_correlated_measures(result, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for station, pairs in run_job_sql("weather_correlations", data_dir).groupby(
        "station_id"
    ):
        matrix = pairs.pivot(
            index="variable_a", columns="variable_b", values="correlation"
        )
        names = [name for name in matrix if pd.notna(matrix.loc[name, name])]
        profiles = dict(zip(names, matrix.loc[names, names].fillna(0).to_numpy()))
        distances = {
            (a, b): np.linalg.norm(profiles[a] - profiles[b])
            for a in names
            for b in names
            if a != b
        }
        clusters = [[name] for name in names if distances]
        while len(clusters) > 1:
            linkage_distance, left, right = min(
                (max(distances[a, b] for a in p for b in q), p, q)
                for p, q in combinations(sorted(clusters), 2)
            )
            if linkage_distance > max(distances.values()) / 2:
                break
            clusters = [
                cluster for cluster in clusters if cluster not in (left, right)
            ] + [sorted(left + right)]
        for cluster in clusters:
            expected += [
                (
                    station,
                    a,
                    cluster[0],
                    len(cluster),
                    min(distances[a, b] for b in names if b != a),
                )
                for a in cluster
            ]
    columns = [
        "station_id",
        "variable_name",
        "cluster_name",
        "cluster_size",
        "nearest_distance",
    ]
    assert_frames_equal(
        result("cluster_correlated_measures", data_dir),
        pd.DataFrame(expected, columns=columns),
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_pooled_quantiles_are_within_rank_error_bound(result, request, tables):
    data_dir = request.getfixturevalue(tables)
    pooled = (
        run_job_sql("level_series", data_dir)
        .dropna(subset="level_diff")
        .groupby("archive")["level_diff"]
    )
    edges = result("approx_change_quantiles", data_dir)
    assert len(edges) == 2 * 7
    for row in edges.itertuples():
        v = pooled.get_group(row.archive).round(6)
        assert row.n_days == len(v) and (v == row.edge).any()
        assert (
            (v < row.edge).mean() - 0.001
            <= row.edge_no / 8
            <= (v <= row.edge).mean() + 0.001
        )

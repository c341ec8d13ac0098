"""Tests for the physical plan properties that jobs need to scale to large and skewed tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from gaugeloom import Scope
from gaugeloom.catalog import jobs
from gaugeloom.operators import keyed, merging, series
from gaugeloom.sources.tables import Store
from tests.support import day, midnight, plan_of, rows, write_tables


def get_plan_operators(df):
    """Return the operator names shown in the printed physical plan tree, from the root down."""
    return re.findall(
        r"(\w+)[\w ]* \(\d+\)$", plan_of(df).split("\n\n")[0], re.MULTILINE
    )


@pytest.mark.parametrize(
    "name",
    [
        "check_store_integrity",
        "daily_levels",
        "station_weather",
        "impute_series",
        "time_series_folds",
        "approx_change_quantiles",
        "select_k_best",
        "select_holdout_features",
        "relieff_weights",
        "knn_regression",
        "tree_regression",
        "svc_classification",
        "gaussian_nb_classification",
    ],
)
def test_no_cross_join_forced_broadcast_or_single_partition(
    spark, tiny_dir, nothing_is_small, name
):
    assert not re.findall(
        "Cartesian|Broadcast|SinglePartition|BatchEvalPython",
        plan_of(jobs()[name](spark, tiny_dir)),
    )


def test_stored_measurements_are_aggregated_by_station_day_before_shuffle(
    spark, tiny_dir, nothing_is_small
):
    store = Store(spark, tiny_dir)
    incoming = spark.createDataFrame(
        store.measurements.drop("measurement_id").limit(5).toArrow()
    )
    outcomes = merging.classify_incoming_measurements(
        incoming, store.measurements, store.stations
    )
    assert not re.search(r"hashpartitioning\(station_id#\w+, \d+\)", plan_of(outcomes))
    assert "partial_max_by" in plan_of(
        outcomes
    ) and "GreaterThanOrEqual(measured_on" in plan_of(outcomes)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = plan_of(
        jobs()["lags_and_rolling_means"](
            spark, tiny_dir, scope=Scope(stations=[7], date_from="2015-01-01")
        )
    )
    filters, read_schema = (
        " ".join(re.findall(f"{field}: (.*)", plan))
        for field in ("PushedFilters", "ReadSchema")
    )
    for predicate in (
        "(measured_on,2015-01-01)",
        "(observed_at,2014-12-31",
        "EqualTo(station_id,7)",
    ):
        assert predicate in filters
    assert (
        "precipitation:" in read_schema
        and "temperature" not in read_schema
        and "flow" not in read_schema
    )


@pytest.mark.parametrize(
    "name", ["knn_classification", "normalised_series", "level_histogram"]
)
def test_daily_rows_are_sorted_once_and_never_shuffled(spark, tiny_dir, name):
    operators = get_plan_operators(jobs()[name](spark, tiny_dir))
    after_last_shuffle = operators[: operators.index("Exchange")]
    assert "Generate" in after_last_shuffle[after_last_shuffle.index("Sort") :]
    assert after_last_shuffle.count("Sort") == 1


def test_skewed_location_is_distributed_across_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        water_bodies=[("surface", 1, "Big"), ("surface", 2, "Small")],
        stations=[
            ("surface", 1 if station_id > 10 else 2, 0, "Weir")
            for station_id in range(1, 2001)
        ],
        measurements=[
            ("surface", station_id, day(1), None, None, 1.0)
            for station_id in range(1, 2001)
        ],
        daily_weather=[
            {"location_id": i, "observed_at": midnight(1), "precipitation": i / 2}
            for i in (1, 2)
        ],
    )
    series_df = series.station_series(
        Store(spark, data_dir), Scope(date_to=day(1), measures=["precipitation"])
    )
    assert (
        max(size for _, size in rows(series_df.groupBy(spark_partition_id()).count()))
        < 2000 * 0.4
    )
    assert rows(
        series.by_day(series_df, ["precipitation"]).groupBy("precipitation").count()
    ) == [(0.5, 1990), (1, 10)]


@pytest.mark.parametrize("first", [0, -2, 2**63 - 9, -(2**63)])
def test_round_robin_partitions_consecutive_ids_evenly(spark, first):
    df = spark.createDataFrame(
        [(key, first + n) for key in (None, 7) for n in range(8)], "key int, n bigint"
    )
    partitioned_df = keyed.repartition_round_robin(df, ["key"], "n").selectExpr(
        "key", "spark_partition_id() AS task"
    )
    assert [
        row["count"] for row in partitioned_df.groupBy("key", "task").count().collect()
    ] == [2] * 8


def test_size_estimate_handles_nested_and_null_values(spark):
    schema = "`a.b` string, lists array<struct<weights: array<double>>>, names map<string, binary>"
    df = spark.createDataFrame(
        [("šš", [([1.0, None],), None], {"k": b"abc"}), (None, None, None)], schema
    )
    string_bytes = 8 + 4
    array_bytes = 8 + (8 + 8 + 2 * 8) + 8
    map_bytes = 8 + 8 + (8 + 1) + (8 + 3)
    assert keyed.estimate_size_bytes(df) == (
        8 + string_bytes + array_bytes + map_bytes
    ) + (8 + 3 * 8)
    assert keyed.estimate_size_bytes(df.limit(0)) == 0


@pytest.mark.parametrize(
    ("length", "is_broadcast"), [(10, True), (keyed.MAX_BROADCAST_BYTES // 8, False)]
)
def test_broadcast_depends_on_byte_size_not_row_count(
    spark, nothing_is_small, length, is_broadcast
):
    df = spark.range(10).selectExpr("id", f"repeat(string(id), {length}) AS text")
    assert (
        "Broadcast"
        in plan_of(spark.range(100).join(keyed.broadcast_if_small(df), "id"))
    ) == is_broadcast

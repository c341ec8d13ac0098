from datetime import date
from pathlib import Path

import pytest

from gaugeloom.operators.merging import WEATHER_DAY
from gaugeloom.plans import upkeep
from gaugeloom.sources.folders import Folder
from gaugeloom.sources.tables import Store
from tests.odd_tables import BUSY_RIVER, FROZEN_RIVER, ONE_DAY, RIVER
from tests.support import rows


def overlay_tables(base_dir, update_dir, target_dir):
    """Symlink the tables from both directories into `target_dir`, with `update_dir` overriding `base_dir`."""
    target_dir.mkdir()
    for name, path in {
        path.name: path
        for source_dir in (base_dir, update_dir)
        for path in Path(source_dir).glob("*.parquet")
    }.items():
        (target_dir / name).symlink_to(path)
    return str(target_dir)


def test_attach_weather_sites_assigns_new_location_ids_to_water_bodies_and_sensor_stations(
    spark, odd_dir, out
):
    upkeep.attach_weather_sites(spark, odd_dir, out=out)
    before = Store(spark, odd_dir)
    after = Store(spark, f"{out}/store")
    inserted_df = after.locations.subtract(before.locations)
    assert rows(inserted_df.selectExpr("location_name", "location_id > 88")) == [
        ("Mast", True),
        ("New Hill (top)", True),
    ]
    water_bodies_df = after.water_bodies.join(after.locations, "location_id", "left")
    assert rows(water_bodies_df, "body_id", "location_name") == [
        (1, "Upper Hill"),
        (2, "Upper Hill"),
        (3, "Mast"),
        (4, "New Hill (top)"),
        (5, None),
    ]
    updated_df = after.stations.subtract(before.stations).join(
        after.locations, "location_id"
    )
    assert rows(updated_df, "station_id", "location_name") == [
        (BUSY_RIVER, "Mast"),
        (ONE_DAY, "Mast"),
    ]


def test_update_station_locations_preserves_shared_locations(spark, odd_dir, out):
    upkeep.update_station_locations(spark, odd_dir, out=out)
    before = Store(spark, odd_dir)
    after = Store(spark, f"{out}/store")
    assert (
        before.locations.subtract(after.locations).isEmpty()
        and after.stations.count() == before.stations.count()
    )
    updated_df = after.stations.subtract(before.stations).join(
        after.locations, "location_id"
    )
    assert rows(updated_df, "station_id", "lat") == [
        (FROZEN_RIVER, 46.2),
        (BUSY_RIVER, 46.3),
    ]


@pytest.mark.parametrize(
    "job, tables",
    [
        (upkeep.attach_weather_sites, ["locations", "stations", "water_bodies"]),
        (upkeep.update_station_locations, ["locations", "stations"]),
        (upkeep.upsert_daily_weather, ["daily_weather"]),
    ],
)
def test_update_jobs_are_idempotent(spark, odd_dir, tmp_path, job, tables):
    job(spark, odd_dir, out=str(tmp_path / "once"))
    job(
        spark,
        overlay_tables(odd_dir, tmp_path / "once/store", tmp_path / "updated"),
        out=str(tmp_path / "twice"),
    )
    first_store, second_store = (
        Store(spark, str(tmp_path / run / "store")) for run in ("once", "twice")
    )
    for name in tables:
        assert rows(first_store.table(name)) == rows(second_store.table(name))


def test_append_resumes_after_partial_write_and_is_idempotent(
    spark, odd_dir, out, monkeypatch
):
    original_append = Folder.append

    def append_one_row_then_fail(folder, df, *args):
        original_append(folder, df.limit(1), *args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Folder, "append", append_one_row_then_fail)
        upkeep.append_new_measurements(spark, odd_dir, out=out)
    assert (
        upkeep.append_new_measurements(spark, odd_dir, out=out)
        .filter("outcome = 'inserted'")
        .count()
        == 2
    )
    assert (
        upkeep.append_new_measurements(spark, odd_dir, out=out)
        .filter("outcome = 'inserted'")
        .count()
        == 0
    )

    before_df = Store(spark, odd_dir).measurements
    after_df = Store(spark, out).measurements
    assert before_df.exceptAll(after_df).isEmpty()
    inserted_df = after_df.exceptAll(before_df)
    assert rows(inserted_df, "station_id", "measured_on") == [
        (1, date(2018, 6, 1)),
        (RIVER, date(2019, 1, 5)),
        (RIVER, date(2019, 1, 8)),
    ]
    assert (
        inserted_df.filter(f"measurement_id > {before_df.count()}")
        .select("measurement_id")
        .distinct()
        .count()
        == 3
    )
    assert rows(spark.read.parquet(f"{out}/for_review"), "station_id", "outcome") == [
        (RIVER, "conflict"),
        (41, "unknown_station"),
    ]


def test_upsert_replaces_matched_days_and_preserves_unmatched_days(spark, odd_dir, out):
    outcomes_df = upkeep.upsert_daily_weather(spark, odd_dir, out=out).filter(
        "location_id IS NOT NULL"
    )
    join_keys = ["location_id", "weather_day"]
    before_df, after_df = (
        Store(spark, path).daily_weather.selectExpr(
            "*", f"{WEATHER_DAY} AS weather_day"
        )
        for path in (odd_dir, f"{out}/store")
    )
    assert rows(after_df.join(outcomes_df, join_keys, "left_anti")) == rows(
        before_df.join(outcomes_df, join_keys, "left_anti")
    )
    columns = [*join_keys, "precipitation", "temperature_avg"]
    assert rows(after_df.join(outcomes_df, join_keys, "left_semi"), *columns) == rows(
        outcomes_df, *columns
    )
    assert after_df.select("weather_id").distinct().count() == after_df.count()
    assert rows(spark.read.parquet(f"{out}/store/unknown_sites.parquet"), "site") == [
        ("stray",)
    ]


def test_output_folder_allows_rerun_but_rejects_different_input(
    spark, odd_dir, empty_dir, out
):
    upkeep.upsert_daily_weather(spark, odd_dir, out=out)
    upkeep.upsert_daily_weather(spark, odd_dir, out=out)
    with pytest.raises(ValueError, match="another delivery"):
        upkeep.upsert_daily_weather(spark, empty_dir, out=out)

import json
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from gaugeloom.operators import integrity
from gaugeloom.plans import building, stations
from gaugeloom.sources.tables import STORE_SCHEMAS, Store
from tests.odd_tables import NOW
from tests.support import assert_frames_equal, day, rows, write_tables


def list_data_files(folder):
    return sorted(path.name for path in Path(folder).rglob("part-*"))


def test_water_store_build_is_valid_idempotent_and_reports_rejects(spark, odd_dir, out):
    building.build_water_store(spark, odd_dir, out=out)
    path = f"{out}/water_store"
    store = Store(spark, path)
    for name in ("locations", "water_bodies", "stations", "measurements"):
        assert spark.read.parquet(
            f"{path}/{name}.parquet"
        ).schema == StructType.fromDDL(STORE_SCHEMAS[name])
        assert (
            store.table(name).select(store.table(name).columns[0]).distinct().count()
            == store.table(name).count()
        )
    assert rows(store.water_bodies, "body_name", "location_id") == [
        ("Alder", 0),
        ("Birch", 0),
        ("Cedar", 0),
    ]
    assert rows(store.stations.filter("location_id = 0"), "station_id") == [
        (1,),
        (41,),
        (44,),
    ]
    assert rows(
        spark.read.parquet(f"{path}/dropped_stations.parquet"),
        "station_id",
        "rejection",
    ) == [
        (40, "no file"),
        (42, "no usable heading"),
        (43, "no text"),
    ]
    assert rows(
        spark.read.parquet(f"{path}/unreadable_catalogs.parquet"), "file_path"
    ) == [("water/data-3.json",)]
    duplicate_days_df = stations.daily_levels(spark, path).filter("n_readings = 2")
    assert rows(duplicate_days_df, "station_id", "level") == [(2, 8.0)]

    files_before = list_data_files(out)
    building.build_water_store(spark, odd_dir, out=out)
    assert list_data_files(out) == files_before


def test_failed_full_build_publishes_nothing_and_retry_reuses_tables(
    spark, result, odd_dir, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(integrity, "violations", lambda store: 1 / 0)
        building.build_full_store(spark, odd_dir, out=out)
    assert not Path(out, "store").exists()
    files_before = list_data_files(out)
    for _ in range(2):
        assert_frames_equal(
            building.build_full_store(spark, odd_dir, out=out),
            result("build_full_store", odd_dir),
        )
        assert list_data_files(out) == files_before

    station_locations_df = Store(spark, f"{out}/store").sql(
        "SELECT station_id, location_name FROM stations JOIN locations USING (location_id)"
    )
    assert rows(station_locations_df) == [
        (2, "Weir (Alder)"),
        (3, " (Alder)"),
        (41, "Mast"),
    ]
    assert rows(
        spark.read.parquet(f"{out}/store/unplaced_weather.parquet"), "site"
    ) == [("stray",)]


def test_invalid_store_is_not_published(spark, tmp_path, out):
    null_name_catalog = {
        "ground": {"Cedar": {"dir": "1", "stations": {"5": {"name": None}}}}
    }
    files = [
        ("water_catalog", "water/data-1.json", NOW, json.dumps(null_name_catalog)),
        ("station_csv", "water/raw/ground/1/5.csv", NOW, "Datum;nivo"),
    ]
    with pytest.raises(building.InvalidStoreError, match="required column of stations"):
        building.build_full_store(
            spark, write_tables(tmp_path / "raw", landed_files=files), out=out
        )
    assert not Path(out, "store").exists()


def test_violations_cover_keys_and_required_columns(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        locations=[("Hill", None, 1.0)],
        water_bodies=[("ground", 0, "Cedar"), ("ground", 9, "Cedar")],
        stations=[("ground", 1, 1, "Well"), ("ground", 7, 0, "Lost")],
        measurements=[("ground", 1, day(0)), ("surface", 1, day(0))],
    )
    assert rows(integrity.violations(Store(spark, folder))) == [
        ("null in a required column of locations", 1),
        ("repeated water_bodies key (archive, body_name)", 1),
        ("unknown locations key (location_id)", 1),
        ("unknown stations key (archive, station_id)", 1),
        ("unknown water_bodies key (body_id)", 1),
    ]

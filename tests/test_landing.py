import json
from datetime import date
from pathlib import Path

import pytest

from gaugeloom.plans import landing
from gaugeloom.session import changed_settings
from gaugeloom.sources import catalogs
from gaugeloom.sources.folders import Folder
from tests.support import rows


def station(name):
    return {"name": name, "min_year": "2017", "max_year": "2009"}


def test_writes_catalog_files_and_dead_ends(spark, odd_dir, out):
    landing.build_water_catalog(spark, odd_dir, out=out)
    assert json.loads(Path(out, "water/data-1.json").read_text()) == {
        "ground": {"Cedar": {"dir": "00001", "stations": {"21": station("well")}}},
        "surface": {
            "Al\\der": {
                "dir": "00002",
                "stations": {"11": station("last"), "12": station('Say "š"')},
            },
            "Birch": {"dir": "00003", "stations": {"11": station("twice")}},
        },
    }
    assert json.loads(Path(out, "water/data-2.json").read_text()) == {}
    assert rows(spark.read.parquet(f"{out}/dead_ends")) == [
        (1, "surface", "Al\\der", "13", "station"),
        (1, "surface", "Bare", None, "body"),
        (1, "surface", "Gone", None, "body"),
        (2, "ground", None, None, "archive"),
    ]


def test_large_catalog_is_serialised_in_parallel_and_written_in_page_order(spark, out):
    stations = spark.range(3000, numPartitions=7).selectExpr(
        "1L AS crawl_id",
        "if(id < 1000, 'ground', 'surface') AS archive",
        "id div 10 + 5 AS body_no",
        "concat('body ', id div 10) AS body_name",
        "string(id div 10) AS body_dir",
        "id % 10 + 3 AS station_no",
        "string(5000 - id) AS station_code",
        "'gauge' AS station_name",
        "'2017' AS min_year",
        "'2009' AS max_year",
    )
    expected = {"ground": {}, "surface": {}}
    for body in range(300):
        body_stations = {
            str(5000 - 10 * body - offset): station("gauge") for offset in range(10)
        }
        expected["ground" if body < 100 else "surface"][f"body {body}"] = {
            "dir": str(body),
            "stations": body_stations,
        }
    catalogs.write_catalogs(stations, stations, Folder(spark, out))
    assert Path(out, "water/data-1.json").read_text() == json.dumps(
        expected, separators=(",", ":")
    )
    with changed_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"},
    ):
        df = catalogs.build_catalog_fragments(stations, stations).selectExpr(
            "text", "spark_partition_id() AS task"
        )
        assert df.toPandas()["task"].value_counts().max() < 750


def test_catalog_filters_preserve_body_directory_numbers(spark, odd_dir):
    catalog = landing.build_water_catalog(
        spark, odd_dir, archives=["surface"], bodies=["Birch", "Cedar"], stations=[11]
    )
    assert rows(catalog, "body_name", "body_dir", "station_code") == [
        ("Birch", "00003", "11")
    ]


def test_rejected_entries_report_invalid_date_spec(spark, odd_dir, out):
    landing.plan_weather_requests(spark, odd_dir, out=out)
    assert rows(
        spark.read.parquet(f"{out}/rejected_entries"), "entry_id", "date_spec"
    ) == [
        (5, "2018-02-30"),
        (6, "2018-05-07:2018-05-06"),
        (7, None),
        (7, "2018-01-01:2018-01-02:2018-01-03"),
        (7, "2018-5-7"),
    ]


def test_restart_resumes_without_rewriting_files(spark, odd_dir, out, monkeypatch):
    original_append = Folder.append

    def fail_on_summary_append(folder, *args):
        if folder.path.endswith("site_years"):
            raise RuntimeError("stopped")
        original_append(folder, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Folder, "append", fail_on_summary_append)
        landing.land_weather_years(spark, odd_dir, sites=["today"], out=out)
    completed_file = Path(out, "weather/raw/today/2019.json")
    written_at = completed_file.stat().st_mtime_ns
    expected = rows(landing.land_weather_years(spark, odd_dir))
    assert rows(landing.land_weather_years(spark, odd_dir, out=out)) == expected
    assert rows(landing.land_weather_years(spark, odd_dir, out=out)) == expected
    assert completed_file.stat().st_mtime_ns == written_at


def test_explicit_sites_and_dates_override_settings(spark, odd_dir):
    years = landing.land_weather_years(
        spark, odd_dir, sites=["new", "other"], dates=["2018-05-05:2018-05-10"]
    )
    assert rows(years, "site", "n_saved", "n_failed", "n_absent") == [
        ("new", 1, 4, 1),
        ("other", 0, 0, 6),
    ]
    with pytest.raises(ValueError, match="neither a date"):
        landing.land_weather_years(spark, odd_dir, dates=["5.5.2018"])

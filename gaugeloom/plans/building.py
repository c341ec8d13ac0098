"""Build a store from raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from gaugeloom.operators import integrity, store_building
from gaugeloom.operators.keyed import union_all
from gaugeloom.operators.locations import PLACE
from gaugeloom.operators.store_building import BODY_KEY, STATION_KEY
from gaugeloom.session import cached, checkpoint, output_folder, run_concurrently
from gaugeloom.sources.folders import Folder
from gaugeloom.sources.landed import DELIVERY, read_landed
from gaugeloom.sources.tables import (
    NO_LOCATION,
    Store,
    read_table,
    get_table_folder,
    write_tables,
)
from gaugeloom.sources.weather_json import landed_weather

SITE_LOCATIONS_SCHEMA = "location_id bigint, provider string, site string"


class InvalidStoreError(RuntimeError):
    """A newly built store violates an integrity constraint and was not published."""


def build_water_store(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Build the bodies, stations, locations and measurements tables from catalogs, station files and station_sheet.

    They are published together in `water_store`, alongside `dropped_stations` and `unreadable_catalogs`. The load
    is skipped if the store already exists. Returns one row per stored station.
    """
    target = output_folder(spark, out, "water-store") / "water_store"

    def write_store(staging: Folder) -> None:
        files = read_landed(spark, data_dir)
        stations = checkpoint(
            store_building.catalogued_stations(
                files, read_table(spark, data_dir, "station_sheet")
            )
        )
        tables = store_building.build_water_tables(files, stations)
        write_tables(
            staging, tables | store_building.build_load_reports(files, stations)
        )

    target.publish(write_store)
    store = Store(spark, target.path)
    measurement_stats = store.measurements.groupBy(*STATION_KEY).agg(
        count("*").alias("n_measurements"),
        F.min("measured_on").alias("first_day"),
        F.max("measured_on").alias("last_day"),
    )
    return (
        store.stations.join(
            store.water_bodies.select("body_id", "body_name"), "body_id"
        )
        .join(store.locations, "location_id", "left")
        .join(measurement_stats, STATION_KEY, "left")
        .select(
            *STATION_KEY,
            "body_name",
            "station_name",
            *PLACE,
            "n_measurements",
            "first_day",
            "last_day",
        )
        .fillna({"n_measurements": 0})
    )


def build_full_store(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Build the full water and weather store from raw inputs and publish it atomically to `store`.

    Tables are written to a hidden staging folder named with a fingerprint of the inputs, so a restart on the same
    inputs skips completed tables. That folder is published with a single rename once its keys and required columns
    pass validation. Returns one row per stored water body.
    """
    folder = output_folder(spark, out, "full-store")
    target = folder / "store"
    if not target.exists():
        files = read_landed(spark, data_dir)
        station_sheet = read_table(spark, data_dir, "station_sheet")
        site_entries = read_table(spark, data_dir, "weather_sites")
        staging = (
            folder
            / f".building-{_fingerprint(files.select(*DELIVERY), station_sheet, site_entries)}"
        )
        _write_full_store(staging, files, station_sheet, site_entries)
        violations = integrity.violations(Store(spark, staging.path)).collect()
        if violations:
            raise InvalidStoreError(
                "; ".join(f"{row.rule}: {row.n}" for row in sorted(violations))
            )
        staging.move_to(target)
    return _summarize_water_bodies(target)


def _fingerprint(*dfs: DataFrame) -> str:
    hashes = union_all(df.selectExpr("xxhash64(*) AS row_hash") for df in dfs)
    return hashes.selectExpr("hex(coalesce(bit_xor(row_hash), 0))").first()[0]


def _write_full_store(
    folder: Folder, files: DataFrame, station_sheet: DataFrame, site_entries: DataFrame
) -> None:
    stations, sites = run_concurrently(
        folder.spark,
        lambda: checkpoint(store_building.catalogued_stations(files, station_sheet)),
        lambda: checkpoint(store_building.site_locations(site_entries)),
    )
    tables = store_building.link_bodies_to_sites(
        store_building.build_water_tables(files, stations), site_entries, sites
    )
    with cached(
        store_building.with_weather_locations(landed_weather(files), files, sites)
    ) as weather:
        tables |= store_building.build_load_reports(files, stations) | {
            "daily_weather": weather.filter("location_id IS NOT NULL"),
            "unplaced_weather": weather.filter("location_id IS NULL"),
            "site_locations": sites.select("location_id", "provider", "site"),
        }
        write_tables(folder, tables)


def _summarize_water_bodies(folder: Folder) -> DataFrame:
    store = Store(folder.spark, folder.path)
    measurement_counts = store.measurements.groupBy(*STATION_KEY).count()
    body_stats = (
        store.stations.join(measurement_counts, STATION_KEY, "left")
        .groupBy("body_id")
        .agg(
            count("*").alias("n_stations"),
            F.sum("count").alias("n_measurements"),
            expr(f"count_if(location_id != {NO_LOCATION}) AS n_located"),
        )
    )
    weather_counts = store.daily_weather.groupBy("location_id").agg(
        count("*").alias("n_weather_rows")
    )
    return (
        store.water_bodies.join(body_stats, "body_id")
        .join(
            get_table_folder(folder, "site_locations").read(SITE_LOCATIONS_SCHEMA),
            "location_id",
            "left",
        )
        .join(weather_counts, "location_id", "left")
        .select(
            *BODY_KEY,
            "n_stations",
            "n_measurements",
            "provider",
            "site",
            "n_weather_rows",
            "n_located",
        )
        .fillna({"n_measurements": 0, "n_weather_rows": 0})
    )

"""Maintenance jobs for an existing store. The store in `data_dir` is read-only; updated copies are written to `out`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from gaugeloom.operators import integrity, merging
from gaugeloom.operators.keyed import get_max_id, assign_surrogate_ids
from gaugeloom.operators.locations import (
    PLACE,
    locations_with,
    with_place_id,
    with_sheet_place,
)
from gaugeloom.session import checkpoint, output_folder, run_concurrently
from gaugeloom.sources import station_csv, weather_sites
from gaugeloom.sources.folders import Folder
from gaugeloom.sources.landed import current_files, read_landed
from gaugeloom.sources.station_csv import STATION_DAY, VALUE_COLUMNS
from gaugeloom.sources.tables import (
    Store,
    conform_to_schema,
    read_table,
    get_table_folder,
    write_tables,
)
from gaugeloom.sources.weather_json import landed_weather

_PLACE_STRUCT = f"struct({', '.join(PLACE)})"


def attach_weather_sites(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Assign each water body the location of the weather site that references it.

    If the site is a sensor, the body's stations are relocated too. Atomically publishes the updated water_bodies,
    stations and locations to `store`. Returns every body's weather location after the update.
    """
    store = Store(spark, data_dir)
    weather_sources = weather_sites.select_weather_sources(
        read_table(spark, data_dir, "weather_sites")
    )
    weather_sources = weather_sources.withColumnRenamed("site_name", "location_name")
    bodies = checkpoint(
        store.water_bodies.join(weather_sources, ["archive", "body_name"], "left")
    )

    def write(staging: Folder) -> None:
        locations = checkpoint(
            locations_with(store, bodies.filter("entry_id IS NOT NULL"))
        )
        bodies_with_place_id = with_place_id(bodies, locations)
        sensor_locations = bodies_with_place_id.filter("provider = 'sensor'").select(
            "body_id", "place_id"
        )
        location_id = coalesce("place_id", "location_id")
        tables = {
            "locations": locations,
            "water_bodies": bodies_with_place_id.withColumn("location_id", location_id),
            "stations": store.stations.join(
                sensor_locations, "body_id", "left"
            ).withColumn("location_id", location_id),
        }
        write_tables(staging, tables)

    _publish_store(output_folder(spark, out, "attached-sites"), write, changes=bodies)
    return (
        _with_current_location(bodies, store)
        .join(store.stations.groupBy("body_id").count(), "body_id", "left")
        .selectExpr(
            "body_id",
            "entry_id",
            *(
                f"if(entry_id IS NULL, present.{name}, {name}) AS {name}"
                for name in PLACE
            ),
            "if(provider <=> 'sensor', coalesce(count, 0), 0) AS n_stations_moved",
        )
    )


def update_station_locations(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Update river station coordinates from the station sheet, ignoring rows for unknown stations.

    Atomically publishes the updated stations and locations to `store`. Returns every river station with its
    outcome: added, moved, confirmed, or kept if the sheet has no valid entry.
    """
    store = Store(spark, data_dir)
    rivers = with_sheet_place(
        store.stations.filter("archive = 'surface'"),
        read_table(spark, data_dir, "station_sheet"),
    )
    rivers = checkpoint(_with_current_location(rivers, store))

    def write(staging: Folder) -> None:
        locations = checkpoint(locations_with(store, rivers.filter("lat IS NOT NULL")))
        location_id = expr(
            f"if(lat IS NULL OR present <=> {_PLACE_STRUCT}, location_id, place_id)"
        )
        updated = conform_to_schema(
            with_place_id(rivers, locations).withColumn("location_id", location_id),
            "stations",
        )
        stations = updated.unionByName(store.stations.filter("archive != 'surface'"))
        write_tables(staging, {"locations": locations, "stations": stations})

    _publish_store(
        output_folder(spark, out, "station-locations"), write, changes=rivers
    )
    return rivers.selectExpr(
        "station_id",
        """CASE WHEN lat IS NULL THEN 'kept'
                WHEN present IS NULL THEN 'added'
                WHEN present.lat != lat OR present.lng != lng THEN 'moved'
                ELSE 'confirmed' END AS outcome""",
        *(f"if(lat IS NULL, present.{name}, {name}) AS {name}" for name in PLACE),
    )


def append_new_measurements(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Idempotently append newly landed station days to a working copy of the measurements.

    The copy is created once, as the `measurements` table in `out`, and every run compares against it, so a restart
    appends only the missing rows. Conflicts and rows for unknown stations go to `for_review`. Returns every
    landed station day with its outcome.
    """
    store = Store(spark, data_dir)
    folder = output_folder(spark, out, "appended-measurements")
    working_copy = get_table_folder(folder, "measurements")
    parsed = station_csv.parse_station_files(
        current_files(read_landed(spark, data_dir), "station_csv")
    )
    existing, incoming = run_concurrently(
        spark,
        lambda: working_copy.write_once(store.measurements),
        lambda: checkpoint(
            merging.deduplicate_station_days(station_csv.select_valid_lines(parsed))
        ),
    )
    outcomes, max_id = run_concurrently(
        spark,
        lambda: checkpoint(
            merging.classify_incoming_measurements(incoming, existing, store.stations)
        ),
        lambda: get_max_id("measurement_id", existing),
    )
    inserted = assign_surrogate_ids(
        outcomes.filter("outcome = 'inserted'"),
        STATION_DAY,
        "measurement_id",
        after=max_id,
    )
    for_review = outcomes.filter("outcome IN ('conflict', 'unknown_station')")
    run_concurrently(
        spark,
        lambda: working_copy.append(conform_to_schema(inserted, "measurements")),
        lambda: (folder / "for_review").append_new(
            for_review, [*STATION_DAY, *VALUE_COLUMNS]
        ),
    )
    return outcomes


def upsert_daily_weather(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Upsert newly landed forecast and sensor days into the daily weather, replacing redelivered days.

    Atomically publishes the merged daily_weather and `unknown_sites` (rows with no matching location) to
    `store`. Returns every landed site day with its outcome.
    """
    store = Store(spark, data_dir)
    landed = landed_weather(read_landed(spark, data_dir))
    sites = read_table(spark, data_dir, "weather_sites")
    outcomes = checkpoint(
        merging.classify_weather_upserts(
            landed, store.daily_weather, sites, store.locations
        )
    )

    def write(staging: Folder) -> None:
        merged = merging.merged_weather(store.daily_weather, outcomes)
        write_tables(
            staging,
            {
                "daily_weather": merged,
                "unknown_sites": outcomes.filter("location_id IS NULL"),
            },
        )

    _publish_store(output_folder(spark, out, "merged-weather"), write, changes=outcomes)
    return outcomes.select(
        "site",
        "weather_day",
        "location_id",
        "outcome",
        "precipitation",
        "temperature_avg",
    )


def check_store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys, empty water bodies, duplicate days and weather rows without a timestamp.

    Returns no rows for a valid store.
    """
    return integrity.find_integrity_violations(Store(spark, data_dir))


def _publish_store(
    folder: Folder, write: Callable[[Folder], None], changes: DataFrame
) -> None:
    """Publish `store` with a fingerprint of its changes. A rerun is a no-op; different changes raise ValueError."""
    fingerprint = changes.selectExpr(
        "coalesce(sum(CAST(xxhash64(*) AS decimal(38))), 0)"
    ).first()[0]
    store_folder = folder / "store"
    marker = f"_changes_{fingerprint}"

    def write_with_marker(staging: Folder) -> None:
        write(staging)
        (staging / marker).create()

    if (
        not store_folder.publish(write_with_marker)
        and not (store_folder / marker).exists()
    ):
        raise ValueError(
            f"{store_folder.path} holds the result of another delivery; use a new output folder"
        )


def _with_current_location(frame: DataFrame, store: Store) -> DataFrame:
    """Add a `present` struct holding the stored location for the row's location_id, or null if there is no match."""
    return frame.join(
        store.locations.selectExpr("location_id", f"{_PLACE_STRUCT} AS present"),
        "location_id",
        "left",
    )

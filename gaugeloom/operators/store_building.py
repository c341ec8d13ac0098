"""Derive the store's tables from raw inputs.

All ids are derived deterministically from the inputs, so tables written by different attempts are consistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from gaugeloom.functions.dates import from_epoch
from gaugeloom.functions.text import repair_station_name
from gaugeloom.operators.keyed import (
    distribute,
    first_row_per_key,
    assign_surrogate_ids,
)
from gaugeloom.operators.locations import PLACE, with_sheet_place
from gaugeloom.sources import catalogs, station_csv, weather_sites
from gaugeloom.sources.landed import DELIVERY, current_files
from gaugeloom.sources.tables import NO_LOCATION

STATION_KEY = ["archive", "station_id"]
BODY_KEY = ["archive", "body_name"]

# A loaded row's id is its file's number followed by this many bits for its position in the file.
PLACE_BITS = 31


def catalogued_stations(files: DataFrame, station_sheet: DataFrame) -> DataFrame:
    """Return one row per station in the catalogs, with its water body, file, location and a unique station_no.

    Duplicate stations are resolved by preferring the listing with the most stations, then the later one.
    `rejection` holds the reason a station is dropped, and is null for valid stations.
    """
    listed_stations = catalogs.explode_stations(
        catalogs.parse_catalogs(current_files(files, "water_catalog"))
    )
    deduplicated = first_row_per_key(
        listed_stations,
        STATION_KEY,
        "listing_size DESC, catalog_id DESC, listing_no DESC, file_path",
    )
    headers = station_csv.map_headers(current_files(files, "station_csv")).select(
        *DELIVERY, "rejection"
    )
    stations = with_sheet_place(
        deduplicated.join(headers, "file_path", "left"), station_sheet
    ).selectExpr(
        *STATION_KEY,
        "body_name",
        f"{repair_station_name('listed_name')} AS station_name",
        *PLACE,
        *DELIVERY,
        "if(file_id IS NULL, 'no file', rejection) AS rejection",
    )
    return assign_surrogate_ids(stations, STATION_KEY, "station_no")


def build_load_reports(files: DataFrame, stations: DataFrame) -> dict[str, DataFrame]:
    """Build reports of rejected inputs: dropped stations and unreadable catalogs."""
    unreadable = catalogs.parse_catalogs(current_files(files, "water_catalog")).filter(
        "catalog IS NULL"
    )
    dropped = stations.filter("rejection IS NOT NULL")
    return {
        "dropped_stations": dropped.select(
            *STATION_KEY, "body_name", "file_path", "rejection"
        ),
        "unreadable_catalogs": unreadable.select(*DELIVERY),
    }


def build_water_tables(files: DataFrame, stations: DataFrame) -> dict[str, DataFrame]:
    """Build the bodies, stations, locations and measurements of valid stations. Gauges get even location ids."""
    valid_stations = stations.filter("rejection IS NULL").selectExpr(
        "*", f"if(lat IS NULL, {NO_LOCATION}, 2 * station_no) AS location_id"
    )
    bodies = valid_stations.groupBy(*BODY_KEY).agg(F.min("station_no").alias("body_id"))
    csv_files = distribute(files.filter("kind = 'station_csv'"), *DELIVERY)
    csv_files = csv_files.join(
        valid_stations.select(*DELIVERY, "station_no").hint("shuffle_hash"), DELIVERY
    )
    readings = station_csv.parse_station_files(csv_files, keep=["station_no"]).filter(
        "problem IS NULL"
    )
    return {
        "water_bodies": bodies.withColumn("location_id", lit(NO_LOCATION)),
        "stations": valid_stations.join(bodies, BODY_KEY).select(
            *STATION_KEY, "body_id", "location_id", "station_name"
        ),
        "locations": valid_stations.filter("lat IS NOT NULL").select(
            "location_id", *PLACE
        ),
        "measurements": readings.selectExpr(
            "*", f"shiftleft(station_no, {PLACE_BITS}) + line_no AS measurement_id"
        ),
    }


def site_locations(site_entries: DataFrame) -> DataFrame:
    """Return one location per provider and weather site. Sites get odd location ids."""
    sites = assign_surrogate_ids(
        weather_sites.get_site_coordinates(site_entries),
        weather_sites.SITE_KEY,
        "site_no",
    )
    return sites.selectExpr(
        *weather_sites.SITE_KEY,
        "2 * site_no - 1 AS location_id",
        "site_name AS location_name",
        "lat",
        "lng",
    )


def with_weather_locations(
    weather: DataFrame, files: DataFrame, sites: DataFrame
) -> DataFrame:
    """Add weather_id, observed_at and location_id (null for an unknown site) to landed daily weather."""
    deliveries = files.filter("kind IN ('weather_year', 'sensor_feed')").select(
        *DELIVERY
    )
    return (
        weather.join(assign_surrogate_ids(deliveries, DELIVERY, "file_no"), DELIVERY)
        .join(
            sites.select(*weather_sites.SITE_KEY, "location_id"),
            weather_sites.SITE_KEY,
            "left",
        )
        .selectExpr(
            "*",
            f"shiftleft(file_no, {PLACE_BITS}) + pos AS weather_id",
            f"{from_epoch('observed_epoch')} AS observed_at",
        )
    )


def link_bodies_to_sites(
    tables: dict[str, DataFrame], site_entries: DataFrame, sites: DataFrame
) -> dict[str, DataFrame]:
    """Set each water body's location to its weather site. For sensor sites, also update the body's stations."""
    body_sites = weather_sites.select_weather_sources(site_entries).select(
        *BODY_KEY, *weather_sites.SITE_KEY
    )
    body_sites = body_sites.join(
        sites.selectExpr(*weather_sites.SITE_KEY, "location_id AS site_id"),
        weather_sites.SITE_KEY,
    )
    bodies = tables["water_bodies"].join(body_sites, BODY_KEY, "left")
    location_overrides = bodies.filter("provider = 'sensor'").select(
        "body_id", "site_id"
    )
    stations = tables["stations"].join(location_overrides, "body_id", "left")
    return tables | {
        "water_bodies": bodies.withColumn(
            "location_id", coalesce("site_id", "location_id")
        ),
        "stations": stations.withColumn(
            "location_id", coalesce("site_id", "location_id")
        ),
        "locations": tables["locations"].unionByName(
            sites.select("location_id", *PLACE)
        ),
    }

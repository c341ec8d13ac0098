"""Reconcile newly landed daily records with the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from gaugeloom.functions.dates import epoch_seconds, from_epoch, nearest_day
from gaugeloom.operators.keyed import (
    first_row_per_key,
    get_max_id,
    assign_surrogate_ids,
    union_all,
    date_range_predicate,
)
from gaugeloom.session import checkpoint
from gaugeloom.sources.station_csv import STATION_DAY, VALUE_COLUMNS
from gaugeloom.sources.tables import conform_to_schema
from gaugeloom.sources.weather_sites import get_site_coordinates

WEATHER_DAY = nearest_day(epoch_seconds("observed_at"))
LOCATION_DAY = ["location_id", "weather_day"]


def deduplicate_station_days(lines: DataFrame) -> DataFrame:
    """Keep the most recently landed record for each station day."""
    return first_row_per_key(
        lines.drop("file_path"), STATION_DAY, "file_id DESC, line_no DESC"
    ).select(*STATION_DAY, *VALUE_COLUMNS)


def classify_incoming_measurements(
    incoming: DataFrame, stored: DataFrame, stations: DataFrame
) -> DataFrame:
    """Label each incoming station day with an outcome: unknown_station, inserted, present or conflict.

    The stored table is far larger than a batch, so it is filtered to the batch's date range. It is then aggregated by
    station day before any shuffle, so that a gauge with many readings does not cause skew.
    """
    values_struct = f"struct({', '.join(VALUE_COLUMNS)})"
    grouped_in_range = stored.filter(
        date_range_predicate(incoming, "measured_on")
    ).groupBy(*STATION_DAY)
    latest_stored = grouped_in_range.agg(
        *(max_by(name, "measurement_id").alias(name) for name in VALUE_COLUMNS)
    )
    stored_days = latest_stored.selectExpr(*STATION_DAY, f"{values_struct} AS stored")
    return (
        incoming.join(stored_days, STATION_DAY, "left")
        .join(
            stations.selectExpr("archive", "station_id", "true AS known"),
            ["archive", "station_id"],
            "left",
        )
        .selectExpr(
            *STATION_DAY,
            *VALUE_COLUMNS,
            f"""CASE WHEN known IS NULL THEN 'unknown_station'
                     WHEN stored IS NULL THEN 'inserted'
                     WHEN stored = {values_struct} THEN 'present'
                     ELSE 'conflict' END AS outcome""",
        )
    )


def classify_weather_upserts(
    landed: DataFrame, stored: DataFrame, site_entries: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the latest landed row per site day, with its location_id and outcome: unknown_site, updated or inserted.

    An updated row carries the weather_id of the row it replaces.
    """
    landed_days = landed.filter("observed_epoch IS NOT NULL").selectExpr(
        "*", f"{nearest_day('observed_epoch')} AS weather_day"
    )
    incoming = checkpoint(
        first_row_per_key(
            landed_days,
            ["site", "weather_day"],
            "file_id DESC, forecast_date DESC, pos DESC",
        )
    )
    location_lookup = locations.groupBy("lat", "lng").agg(
        F.min("location_id").alias("location_id")
    )
    sites = (
        get_site_coordinates(site_entries, ["site"])
        .join(location_lookup, ["lat", "lng"])
        .select("site", "location_id")
    )
    stored_in_range = stored.selectExpr("*", f"{WEATHER_DAY} AS weather_day").filter(
        date_range_predicate(incoming, "weather_day")
    )
    stored_days = stored_in_range.groupBy(*LOCATION_DAY).agg(
        F.max("weather_id").alias("weather_id")
    )
    return (
        incoming.join(sites, "site", "left")
        .join(stored_days, LOCATION_DAY, "left")
        .selectExpr(
            "*",
            """CASE WHEN location_id IS NULL THEN 'unknown_site'
                    WHEN weather_id IS NULL THEN 'inserted'
                    ELSE 'updated' END AS outcome""",
        )
    )


def merged_weather(stored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the stored weather with the incoming rows upserted by location and day.

    If two sites share a location, the later file takes precedence. Rows outside the batch's date range are not shuffled.
    """
    incoming = outcomes.filter("location_id IS NOT NULL").withColumn(
        "observed_at", expr(from_epoch("observed_epoch"))
    )
    upserts = first_row_per_key(incoming, LOCATION_DAY, "file_id DESC, site")
    inserts = upserts.filter("weather_id IS NULL").drop("weather_id")
    stored_days = stored.selectExpr("*", f"{WEATHER_DAY} AS weather_day")
    in_date_range = date_range_predicate(incoming, "weather_day")
    parts = [
        stored_days.filter(f"({in_date_range}) IS NOT TRUE"),
        stored_days.filter(in_date_range).join(incoming, LOCATION_DAY, "left_anti"),
        upserts.filter("weather_id IS NOT NULL"),
        assign_surrogate_ids(
            inserts, LOCATION_DAY, "weather_id", after=get_max_id("weather_id", stored)
        ),
    ]
    return union_all(conform_to_schema(part, "daily_weather") for part in parts)

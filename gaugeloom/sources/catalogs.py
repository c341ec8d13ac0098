"""Catalog files: {archive: {body name: {dir, stations: {station id: {name, min_year, max_year}}}}}."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugeloom.functions.json_text import json_literal, parse_json_strict
from gaugeloom.operators.keyed import evaluate_once
from gaugeloom.sources.folders import Folder
from gaugeloom.sources.landed import write_tree

CATALOG = "map<string, map<string, struct<dir: string, stations: map<string, struct<name: string>>>>>"

_PAGE_ORDER = ["archive", "body_no", "station_no"]


def parse_catalogs(files: DataFrame) -> DataFrame:
    """Parse each file's text into a `catalog` column, which is null if parsing fails."""
    return evaluate_once(
        files, "catalog", parse_json_strict("file_text", CATALOG), drop="file_text"
    )


def explode_stations(catalogs: DataFrame) -> DataFrame:
    """Return one row per station in each listing (a water body's entry), with its measurement file path."""
    return (
        catalogs.selectExpr(
            "file_id AS catalog_id", "explode(catalog) AS (archive, listings)"
        )
        .selectExpr(
            "catalog_id",
            "archive",
            "posexplode(listings) AS (listing_no, body_name, listing)",
        )
        .selectExpr(
            "* EXCEPT (listing)",
            "listing.dir",
            "listing.stations",
            "size(listing.stations) AS listing_size",
        )
        .selectExpr("* EXCEPT (stations)", "explode(stations) AS (code, station)")
        .selectExpr(
            "* EXCEPT (dir, code, station)",
            "try_cast(code AS bigint) AS station_id",
            "station.name AS listed_name",
            "concat('water/raw/', archive, '/', dir, '/', code, '.csv') AS file_path",
        )
    )


def write_catalogs(stations: DataFrame, crawls: DataFrame, root: Folder) -> None:
    """Write water/data-<crawl_id>.json for every crawl, in page order; a crawl without stations gets {}.

    Each station becomes a JSON fragment that opens or closes the enclosing objects as needed, so a catalog of
    any size is streamed to its file and never materialized as a single value.
    """
    files = build_catalog_fragments(stations, crawls).selectExpr(
        "*", "concat('water/data-', crawl_id, '.json') AS file_path"
    )
    write_tree(files, ["is_end", *_PAGE_ORDER], root)


def build_catalog_fragments(stations: DataFrame, crawls: DataFrame) -> DataFrame:
    """Build a JSON fragment (`text`) for each station and a closing fragment for each catalog.

    A station's delimiters depend only on whether it is first in its body, archive or file. The window over stations
    is partitioned by body, so each partition is bounded by one page. Each archive's first station is found by
    map-side aggregation.
    """
    first_stations = (
        stations.groupBy("crawl_id", "archive")
        .agg(expr("min(struct(body_no, station_no)) AS opener"))
        .selectExpr(
            "*", "archive = min(archive) OVER (PARTITION BY crawl_id) AS opens_file"
        )
        .selectExpr("* EXCEPT (opener)", "opener.*", "true AS opens_archive")
    )
    is_first_in_body = (
        "station_no = min(station_no) OVER (PARTITION BY crawl_id, archive, body_no)"
    )
    archive_prefix = f"{json_literal('archive')} || ':{{'"
    body_prefix = f"""{json_literal("body_name")} || ':{{"dir":' || {json_literal("body_dir")} || ',"stations":{{'"""
    station_json = json_literal(
        "named_struct('name', station_name, 'min_year', min_year, 'max_year', max_year)"
    )
    text = f"""
        CASE WHEN opens_file THEN '{{' || {archive_prefix} || {body_prefix}
             WHEN opens_archive THEN '}}}}}},' || {archive_prefix} || {body_prefix}
             WHEN {is_first_in_body} THEN '}}}},' || {body_prefix}
             ELSE ',' END
        || {json_literal("station_code")} || ':' || {station_json}"""
    join_keys = ["crawl_id", *_PAGE_ORDER]
    fragments = stations.join(first_stations, join_keys, "left").selectExpr(
        *join_keys, "false AS is_end", f"{text} AS text"
    )
    closing_fragments = (
        crawls.select("crawl_id")
        .distinct()
        .join(first_stations.filter("opens_file"), "crawl_id", "full")
        .selectExpr(
            "crawl_id", "true AS is_end", "if(opens_file, '}}}}', '{}') AS text"
        )
    )
    return fragments.unionByName(closing_fragments, allowMissingColumns=True)

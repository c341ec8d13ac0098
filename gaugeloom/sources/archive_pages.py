"""Parse water bodies, stations and years from the drop-down lists on water archive pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from gaugeloom.functions.arrays import let
from gaugeloom.functions.text import trim_whitespace
from gaugeloom.operators.keyed import first_row_per_key, filter_allowed_values

# The name attributes of the <select> elements for water bodies, stations and years.
BODY_SELECT = "p_vodotok"
STATION_SELECT = "p_postaja"
YEAR_SELECT = "p_od_leto"

_ATTRIBUTES = r'(?:[^>"\s]++|"[^"]*+"|\s)*?'
_OPTION = (
    rf'(?s)<option(?=\s){_ATTRIBUTES}\svalue="([^"]*)"{_ATTRIBUTES}>(.*?)</option>'
)
_CRAWL_KEY = ["crawl_id", "archive"]


def _options_sql(select_name: str) -> str:
    """Build SQL that extracts (value, text) structs from the page's first <select> with the given name."""
    select = rf'(?s)<select(?=\s){_ATTRIBUTES}\sname="{select_name}"{_ATTRIBUTES}>(.*?)</select>'
    values, texts = (
        f"regexp_extract_all(block, r'{_OPTION}', {group})" for group in (1, 2)
    )
    option = f"named_struct('value', value, 'text', {trim_whitespace('text')})"
    return let(
        "block",
        f"regexp_extract(html, r'{select}')",
        f"zip_with({values}, {texts}, (value, text) -> {option})",
    )


def parse_select_options(pages: DataFrame) -> DataFrame:
    """Return one row per option in each page's body, station and year lists, numbered in page order."""
    map_entries = ", ".join(
        f"'{name}', {_options_sql(name)}"
        for name in (BODY_SELECT, STATION_SELECT, YEAR_SELECT)
    )
    return (
        pages.selectExpr(
            "page_id", f"explode(map({map_entries})) AS (select_name, options)"
        )
        .selectExpr("page_id", "select_name", "posexplode(options) AS (place, option)")
        .selectExpr(
            "page_id",
            "select_name",
            "place + 1 AS pos",
            "option.value AS option_value",
            "option.text AS option_text",
        )
    )


def extract_page_lists(pages: DataFrame) -> DataFrame:
    """Extract the next crawl level's options (bodies, stations or years) from the latest fetch of each page."""
    options = f"""CASE WHEN station_code IS NOT NULL THEN {_options_sql(YEAR_SELECT)}
                       WHEN body_name IS NOT NULL THEN {_options_sql(STATION_SELECT)}
                       ELSE {_options_sql(BODY_SELECT)} END"""
    page_key = [*_CRAWL_KEY, "body_name", "station_code"]
    return first_row_per_key(
        pages.selectExpr(*page_key, "page_id", f"{options} AS options"),
        page_key,
        "page_id DESC",
    )


def _distinct_options(page_lists: DataFrame, page_key: list[str]) -> DataFrame:
    """Deduplicate each page's options by value, keeping the last text and numbering from 1 by first occurrence."""
    return (
        page_lists.selectExpr(*page_key, "posexplode(options) AS (place, option)")
        .groupBy(*page_key, "option.value")
        .agg(
            F.min("place").alias("first_place"),
            max_by("option.text", "place").alias("text"),
        )
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(page_key)} ORDER BY first_place) AS number",
        )
    )


def walk_crawls(
    page_lists: DataFrame,
    archives: Sequence[str] = (),
    bodies: Sequence[str] = (),
    stations: Sequence[str] = (),
) -> DataFrame:
    """Traverse each crawl from its index page through bodies and stations to their years.

    Returns one row per path. `dead_end` is the level (archive, body or station) whose page was missing or
    had no options, or null if the path reached a list of years.
    """
    index_pages = page_lists.filter("body_name IS NULL AND station_code IS NULL")
    body_pages = page_lists.filter("body_name IS NOT NULL AND station_code IS NULL")
    listed_bodies = _distinct_options(index_pages, _CRAWL_KEY).selectExpr(
        *_CRAWL_KEY,
        "value AS body_name",
        "number AS body_no",
        "format_string('%05d', number) AS body_dir",
    )
    listed_stations = _distinct_options(
        body_pages, [*_CRAWL_KEY, "body_name"]
    ).selectExpr(
        *_CRAWL_KEY,
        "body_name",
        "value AS station_code",
        "text AS station_name",
        "first_place AS station_no",
    )
    year_ranges = page_lists.filter("station_code IS NOT NULL").selectExpr(
        *_CRAWL_KEY,
        "body_name",
        "station_code",
        "try_element_at(options, 1).value AS min_year",
        "try_element_at(options, -1).value AS max_year",
    )
    paths = (
        filter_allowed_values(
            page_lists.select(*_CRAWL_KEY).distinct(), archive=archives
        )
        .join(listed_bodies, _CRAWL_KEY, "left")
        .join(listed_stations, [*_CRAWL_KEY, "body_name"], "left")
        .join(year_ranges, [*_CRAWL_KEY, "body_name", "station_code"], "left")
    )
    for column, allowed_values in (("body_name", bodies), ("station_code", stations)):
        if allowed_values:
            paths = paths.filter(
                col(column).isNull()
                | col(column).isin([str(value) for value in allowed_values])
            )
    return paths.selectExpr(
        "*",
        """CASE WHEN body_name IS NULL THEN 'archive'
                WHEN station_code IS NULL THEN 'body'
                WHEN min_year IS NULL THEN 'station' END AS dead_end""",
    )

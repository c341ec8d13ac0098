"""Ingestion jobs that parse fetched pages and land the water catalog and yearly weather files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, posexplode, year

from gaugeloom.operators.keyed import (
    distribute,
    filter_allowed_values,
    repartition_small_scan,
)
from gaugeloom.session import checkpoint, output_folder, run_concurrently
from gaugeloom.sources import archive_pages, forecast_pages, weather_sites
from gaugeloom.sources.catalogs import write_catalogs
from gaugeloom.sources.landed import path_part, read_landed
from gaugeloom.sources.tables import read_table

# Default forecast date for config entries that specify no dates. Schedulers pass their own run date.
RUN_DATE = date(2019, 1, 10)

_SITE_DAY = ["site", "forecast_date"]


def extract_select_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the body, station and year options from every crawled archive page."""
    return archive_pages.parse_select_options(
        repartition_small_scan(read_table(spark, data_dir, "archive_pages"), "page_id")
    )


def build_water_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    archives: Sequence[str] = (),
    bodies: Sequence[str] = (),
    stations: Sequence[str] = (),
    out: str | None = None,
) -> DataFrame:
    """Build a catalog of water bodies, their stations and the available years from crawled archive pages.

    An empty list disables that filter. Writes water/data-<crawl>.json for each crawl and `dead_ends`, the archives,
    bodies and stations whose page yielded no options. Returns one row per catalogued station.
    """
    page_lists_df = archive_pages.extract_page_lists(
        repartition_small_scan(read_table(spark, data_dir, "archive_pages"), "page_id")
    )
    paths_df = checkpoint(
        archive_pages.walk_crawls(checkpoint(page_lists_df), archives, bodies, stations)
    )
    catalog_df = paths_df.filter("dead_end IS NULL")
    key_cols = ["crawl_id", "archive", "body_name", "station_code"]
    folder = output_folder(spark, out, "catalog")
    run_concurrently(
        spark,
        lambda: write_catalogs(catalog_df, paths_df, folder),
        lambda: (folder / "dead_ends").append_new(
            paths_df.filter("dead_end IS NOT NULL").select(*key_cols, "dead_end"),
            key_cols,
        ),
    )
    return catalog_df.select(
        "crawl_id",
        "archive",
        "body_name",
        "body_dir",
        "station_code",
        "station_name",
        "min_year",
        "max_year",
    )


def parse_forecast_pages(
    spark: SparkSession, data_dir: str, *, correct_twelve: bool = False
) -> DataFrame:
    """Extract sunrise, sunset, precipitation and the number of hourly records from every forecast page."""
    pages_df = read_table(spark, data_dir, "forecast_pages").select(
        "page_id", "forecast_date", "html"
    )
    parsed_df = forecast_pages.parse_pages(
        repartition_small_scan(pages_df, "page_id"), correct_twelve
    )
    return parsed_df.select("page_id", "parsed", *forecast_pages.FORECAST_COLUMNS)


def plan_weather_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | str = RUN_DATE,
    out: str | None = None,
) -> DataFrame:
    """Count the requested and not yet fetched forecast days per site and year.

    Writes `rejected_entries`, the config entries excluded because of an invalid date or date range.
    """
    entries_df = read_table(spark, data_dir, "weather_sites")
    rejected_table = output_folder(spark, out, "weather-requests") / "rejected_entries"
    rejected_table.append_new(
        weather_sites.find_invalid_date_specs(entries_df), ["entry_id", "date_spec"]
    )
    fetched_df = (
        read_table(spark, data_dir, "forecast_pages")
        .selectExpr(*_SITE_DAY, "true AS fetched")
        .distinct()
    )
    return (
        weather_sites.expand_forecast_dates(entries_df, run_date)
        .join(fetched_df, _SITE_DAY, "left")
        .groupBy("site", year("forecast_date").alias("year_no"))
        .agg(
            count("*").alias("n_requested"),
            F.min("forecast_date").alias("first_day"),
            F.max("forecast_date").alias("last_day"),
            expr("count_if(fetched IS NULL) AS n_open"),
        )
    )


def merge_site_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the config entries of each weather site into one record with all the water bodies it serves."""
    return weather_sites.merge_sites(read_table(spark, data_dir, "weather_sites"))


def land_weather_years(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sequence[str] = (),
    dates: Sequence[str] = (),
    run_date: date | str = RUN_DATE,
    out: str | None = None,
) -> DataFrame:
    """Write fetched forecasts to one file per site and year, skipping sites that have already landed.

    `sites` and `dates` (single dates or from:to ranges) override the values in weather_sites. Writes
    weather/raw/<site>/<year>.json, `sites` (site metadata), `unparsed_days` and `site_years`. `site_years` holds
    the returned day counts and is written last, because restarts use it as the completion marker.
    """
    entries_df = read_table(spark, data_dir, "weather_sites")
    folder = output_folder(spark, out, "weather-years")
    completed_table = folder / "site_years"
    year_files_df = read_landed(spark, data_dir).filter("kind = 'weather_year'")
    landed_sites_df = year_files_df.selectExpr(
        f"{path_part('weather_year', 1)} AS site"
    ).distinct()
    requests_df = (
        weather_sites.expand_forecast_dates(
            _apply_request_overrides(entries_df, sites, dates), run_date
        )
        .join(landed_sites_df, "site", "left_anti")
        .selectExpr("*", "year(forecast_date) AS year_no")
    )
    pages_df = read_table(spark, data_dir, "forecast_pages")
    forecasts_df = checkpoint(
        _parse_latest_pages(
            completed_table.lacking(requests_df, ["site", "year_no"]), pages_df
        )
    )
    unparsed_df = forecasts_df.filter("page_id IS NOT NULL AND NOT parsed").select(
        *_SITE_DAY, "page_id"
    )
    metadata_df = weather_sites.merge_sites(
        filter_allowed_values(entries_df, site=sites)
    )
    run_concurrently(
        spark,
        lambda: forecast_pages.write_year_files(forecasts_df.filter("parsed"), folder),
        lambda: (folder / "unparsed_days").append_new(unparsed_df, ["page_id"]),
        lambda: (folder / "sites").append_new(metadata_df, weather_sites.SITE_KEY),
    )
    site_years_df = (
        forecasts_df.groupBy("site", "year_no")
        .agg(
            expr("count_if(parsed) AS n_saved"),
            expr("count_if(page_id IS NOT NULL AND NOT parsed) AS n_failed"),
            expr("count_if(page_id IS NULL) AS n_absent"),
            expr("coalesce(sum(n_hours), 0) AS n_hours"),
        )
        .selectExpr(
            "*", f"if(n_saved > 0, {forecast_pages.YEAR_FILE_PATH}, NULL) AS file_path"
        )
    )
    completed_table.append(site_years_df)
    return completed_table.read(site_years_df.schema)


def _apply_request_overrides(
    entries_df: DataFrame, sites: Sequence[str], dates: Sequence[str]
) -> DataFrame:
    """Return the config entries with the `sites` and `dates` overrides applied."""
    if not dates:
        return filter_allowed_values(entries_df, site=sites)
    if sites:
        entries_df = entries_df.sparkSession.range(1).select(
            posexplode(lit(list(sites))).alias("entry_id", "site"),
            lit("forecast").alias("provider"),
        )
    entries_df = entries_df.withColumn("date_specs", lit([str(spec) for spec in dates]))
    invalid_row = weather_sites.find_invalid_date_specs(entries_df).first()
    if invalid_row:
        raise ValueError(
            f"{invalid_row.date_spec!r} is neither a date nor a from:to range"
        )
    return entries_df


def _parse_latest_pages(requests_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Parse the latest fetched page for each requested site and date; page_id is null if no page was fetched."""
    join_keys = [*_SITE_DAY, "page_id"]
    latest_ids_df = pages_df.groupBy(*_SITE_DAY).agg(F.max("page_id").alias("page_id"))
    selected_df = distribute(
        requests_df.join(latest_ids_df, _SITE_DAY, "left"), *join_keys
    )
    return forecast_pages.parse_pages(
        selected_df.join(
            pages_df.select(*join_keys, "html").hint("merge"), join_keys, "left"
        )
    )

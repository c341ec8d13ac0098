"""Schemas for all input and store tables, with helpers to read and write them.

Table NAME is stored at FOLDER/NAME.parquet, as a single file or a directory of files.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from gaugeloom.domain import MEASURES
from gaugeloom.session import run_concurrently
from gaugeloom.sources.folders import Folder

MEASURE_TYPES = {
    name: "bigint" if name == "day_time" else "double" for name in MEASURES
}

STORE_SCHEMAS = {
    "locations": "location_id bigint, location_name string, lat double, lng double",
    "water_bodies": "body_id bigint, archive string, location_id bigint, body_name string",
    "stations": "station_id bigint, archive string, body_id bigint, location_id bigint, station_name string",
    "measurements": (
        "measurement_id bigint, archive string, station_id bigint, measured_on date, "
        "flow double, altitude double, level double"
    ),
    "daily_weather": (
        "weather_id bigint, location_id bigint, observed_at timestamp_ntz, "
        + ", ".join(f"{name} {data_type}" for name, data_type in MEASURE_TYPES.items())
    ),
}

INPUT_SCHEMAS = {
    "archive_pages": (
        "page_id bigint, crawl_id bigint, archive string, body_name string, station_code string, "
        "fetched_at timestamp_ntz, html string"
    ),
    "forecast_pages": "page_id bigint, site string, forecast_date date, fetched_at timestamp_ntz, html string",
    "landed_files": "file_id bigint, kind string, file_path string, fetched_at timestamp_ntz, file_text string",
    "station_sheet": (
        "sheet_row bigint, station_code string, gauge_name string, watercourse string, lat double, lon double"
    ),
    "weather_sites": (
        "entry_id bigint, site string, provider string, site_name string, lat double, lng double, "
        "archive string, body_names array<string>, date_specs array<string>"
    ),
    "weather_hours": (
        "reading_id bigint, location_id bigint, observed_at timestamp_ntz, sent_at timestamp_ntz, payload string"
    ),
    "experiment_runs": "run_id bigint, submitted_at timestamp_ntz, config_text string, results_json string",
    "experiment_requests": "run_id bigint, submitted_at timestamp_ntz, config_text string",
}

SCHEMAS = STORE_SCHEMAS | INPUT_SCHEMAS

# Sentinel location_id for a station or water body that has no location.
NO_LOCATION = 0


def get_table_folder(folder: Folder, name: str) -> Folder:
    return folder / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so no file is opened for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        get_table_folder(Folder(spark, str(data_dir)), name).path
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match the table's schema exactly, filling missing columns with null."""
    existing = set(df.columns)
    fields = (field.split(" ") for field in SCHEMAS[name].split(", "))
    return df.selectExpr(
        *(
            f"CAST({column if column in existing else 'NULL'} AS {dtype}) AS {column}"
            for column, dtype in fields
        )
    )


def write_tables(folder: Folder, tables: Mapping[str, DataFrame]) -> None:
    """Write each table that does not yet exist in the folder, applying its declared schema if it has one."""

    def write_table(name: str, df: DataFrame) -> None:
        df = conform_to_schema(df, name) if name in SCHEMAS else df
        get_table_folder(folder, name).publish(
            lambda staging: df.write.parquet(staging.path)
        )

    run_concurrently(
        folder.spark, *(partial(write_table, name, df) for name, df in tables.items())
    )


class Store:
    """The five tables of a water and weather store, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        if name not in STORE_SCHEMAS:
            raise ValueError(
                f"the store has no table {name!r}; it has {list(STORE_SCHEMAS)}"
            )
        return read_table(self.spark, self.data_dir, name)

    @property
    def folders(self) -> list[Folder]:
        """The storage location of each table."""
        return [
            get_table_folder(Folder(self.spark, str(self.data_dir)), name)
            for name in STORE_SCHEMAS
        ]

    @cached_property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @cached_property
    def water_bodies(self) -> DataFrame:
        return self.table("water_bodies")

    @cached_property
    def stations(self) -> DataFrame:
        return self.table("stations")

    @cached_property
    def measurements(self) -> DataFrame:
        return self.table("measurements")

    @cached_property
    def daily_weather(self) -> DataFrame:
        return self.table("daily_weather")

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL query against the store's tables.

        The tables are bound as CTEs, so the session's temp views are unaffected. Any statement other than a query
        raises a syntax error.
        """
        tables = {
            name: self.table(name)
            for name in STORE_SCHEMAS
            if re.search(rf"(?i)\b{name}\b", statement)
        }
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        query = statement.strip().removesuffix(";")
        if not tables:
            return self.spark.sql(f"({query}\n)")
        return self.spark.sql(
            f"WITH {ctes} ({query.replace('{', '{{').replace('}', '}}')}\n)", **tables
        )

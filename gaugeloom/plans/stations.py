"""Store queries for station data availability, locations, daily levels and weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from gaugeloom.domain import (
    ALL_TIME_SCOPE,
    MEASURES,
    SURFACE_WATER_SCOPE,
    STUDY_SCOPE,
    Scope,
)
from gaugeloom.operators import calendars, stations
from gaugeloom.operators.locations import PLACE
from gaugeloom.operators.series import DAILY_COLUMNS
from gaugeloom.sources.tables import Store

# Pre-aggregate readings by station and year so that high-volume stations cannot skew the joins.
YEARLY_BODY_SUMMARY_SQL = """
WITH station_years AS (
    SELECT station_id,
           year(measured_on) AS year_no,
           count(*) AS n_rows,
           min(if(archive = 'ground', altitude, level)) AS target_min,
           max(if(archive = 'ground', altitude, level)) AS target_max,
           sum(flow) AS flow_sum,
           count(flow) AS n_flows
    FROM measurements
    GROUP BY ALL
)
SELECT body_id,
       year_no,
       body_name,
       sum(n_rows) AS n_rows,
       count(*) AS n_stations,
       min(target_min) AS target_min,
       max(target_max) AS target_max,
       try_divide(sum(flow_sum), sum(n_flows)) AS flow_avg
FROM station_years
JOIN stations USING (station_id)
JOIN water_bodies USING (body_id)
GROUP BY ALL
"""


def adhoc_store_sql(
    spark: SparkSession, data_dir: str, *, statement: str = YEARLY_BODY_SUMMARY_SQL
) -> DataFrame:
    """Run an ad hoc SQL query against the store's tables. Defaults to a yearly summary per water body."""
    return Store(spark, data_dir).sql(statement)


def store_columns(
    spark: SparkSession, data_dir: str, *, table: str = "daily_weather"
) -> DataFrame:
    """List the columns of a store table with their types."""
    columns = [
        (pos, *column)
        for pos, column in enumerate(
            Store(spark, data_dir).table(table).dtypes, start=1
        )
    ]
    return spark.createDataFrame(
        columns, "pos int, column_name string, data_type string"
    )


def station_availability(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = STUDY_SCOPE,
    threshold: float = 0.0,
) -> DataFrame:
    """Compute the fraction of the period each station has data for. Duplicate readings can push it above 1."""
    availability_df = stations.availability(Store(spark, data_dir).measurements, scope)
    return availability_df.filter(col("availability") >= threshold)


def select_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = SURFACE_WATER_SCOPE,
    threshold: float = 1.0,
) -> DataFrame:
    """Return the stations that meet the availability threshold, with their water body and location."""
    store = Store(spark, data_dir)
    selected_df = stations.with_details(
        stations.available_stations(store, scope, threshold), store
    )
    n_bodies = selected_df.agg(count_distinct("body_name")).scalar().alias("n_bodies")
    return selected_df.select(
        "station_id", "station_name", "body_name", *PLACE, "availability", n_bodies
    )


def select_weather_locations(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = SURFACE_WATER_SCOPE,
    threshold: float = 1.0,
) -> DataFrame:
    """List the weather location of every water body with a station that meets the availability threshold."""
    store = Store(spark, data_dir)
    return (
        stations.available_stations(store, scope, threshold)
        .groupBy("body_id")
        .agg(count("*").alias("n_stations"))
        .join(store.water_bodies, "body_id")
        .join(store.locations, "location_id")
        .select("body_id", "body_name", *PLACE, "n_stations")
    )


def daily_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = ALL_TIME_SCOPE,
    columns: Sequence[str] = tuple(DAILY_COLUMNS),
) -> DataFrame:
    """Return each station's measurements on a gap-free daily calendar; open date bounds extend to the year boundary.

    Level and flow each take the last non-null value loaded for that day.
    """
    if not columns or not set(columns) <= set(DAILY_COLUMNS):
        raise ValueError(f"columns must be among {list(DAILY_COLUMNS)}")
    return calendars.level_calendars(Store(spark, data_dir), scope, columns)


def station_weather(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE
) -> DataFrame:
    """Return each station's daily weather from its water body's weather location, on a gap-free calendar.

    Includes all measures if the scope specifies none. Open date bounds extend to the year boundary.
    """
    return calendars.weather_calendars(
        Store(spark, data_dir), scope, scope.measures or MEASURES
    )

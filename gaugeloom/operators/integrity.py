"""Queries that check the store against database-style integrity constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from gaugeloom.domain import ALL_TIME_SCOPE
from gaugeloom.operators.keyed import union_all
from gaugeloom.operators.series import station_weeks
from gaugeloom.sources.tables import NO_LOCATION, Store

UNIQUE_KEYS = {
    "locations": [("location_id",)],
    "water_bodies": [("body_id",), ("archive", "body_name")],
    "stations": [("archive", "station_id")],
    "measurements": [("measurement_id",)],
    "daily_weather": [("weather_id",)],
}
REQUIRED_COLUMNS = {
    "locations": ("location_id", "location_name", "lat", "lng"),
    "water_bodies": ("body_id", "archive", "location_id", "body_name"),
    "stations": ("station_id", "archive", "body_id", "location_id", "station_name"),
    "measurements": ("measurement_id", "archive", "station_id", "measured_on"),
    "daily_weather": ("weather_id", "location_id"),
}
# Parent tables of each table. A foreign key always references the parent's first unique key.
FOREIGN_KEYS = {
    "locations": (),
    "water_bodies": ("locations",),
    "stations": ("water_bodies", "locations"),
    "measurements": ("stations",),
    "daily_weather": ("locations",),
}


def find_integrity_violations(store: Store) -> DataFrame:
    """Find orphaned rows, water bodies without stations, duplicate days and weather rows without a timestamp.

    Returns (check_name, subject_id, n).
    """
    station_stats_df = (
        station_weeks(store.measurements, ALL_TIME_SCOPE, ["n_readings"])
        .selectExpr("station_id", "explode(n_readings) AS n")
        .groupBy("station_id")
        .agg(F.sum("n").alias("n_rows"), expr("count_if(n > 1) AS n_repeated"))
        .join(
            store.stations.selectExpr("station_id", "true AS known"),
            "station_id",
            "left",
        )
    )
    location_stats_df = (
        store.daily_weather.groupBy("location_id")
        .agg(
            count("*").alias("n_rows"),
            expr("count_if(observed_at IS NULL) AS n_untimed"),
        )
        .join(
            store.locations.selectExpr("location_id", "true AS known"),
            "location_id",
            "left",
        )
    )
    stations = store.stations
    bodies = store.water_bodies
    orphan_count_sql = "if(known, 0, n_rows)"
    checks = [
        (
            station_stats_df,
            "station_id",
            {"measurement_station": orphan_count_sql, "repeated_day": "n_repeated"},
        ),
        (
            location_stats_df,
            "location_id",
            {"weather_location": orphan_count_sql, "untimed_weather": "n_untimed"},
        ),
        (
            stations.join(bodies, "body_id", "left_anti"),
            "station_id",
            {"station_body": "1L"},
        ),
        (
            stations.join(store.locations, "location_id", "left_anti"),
            "station_id",
            {"station_location": "1L"},
        ),
        (
            bodies.join(store.locations, "location_id", "left_anti"),
            "body_id",
            {"body_location": "1L"},
        ),
        (
            bodies.join(stations.select("body_id").distinct(), "body_id", "left_anti"),
            "body_id",
            {"empty_body": "1L"},
        ),
    ]
    results_df = union_all(
        df.selectExpr(
            f"{id_col} AS subject_id",
            f"explode({_map_sql(count_exprs)}) AS (check_name, n)",
        )
        for df, id_col, count_exprs in checks
    )
    return results_df.filter("n > 0").select("check_name", "subject_id", "n")


def violations(store: Store) -> DataFrame:
    """Return unique key, not-null and foreign key violations as (rule, n). The result is empty for a valid store.

    Each table is scanned once for the key values its rows define and reference, and one aggregation compares them.
    """
    keys_df = union_all(
        store.table(name).selectExpr(
            f"inline(array({', '.join(_constraint_structs_sql(name))}))"
        )
        for name in UNIQUE_KEYS
    )
    prefix_sql = "CASE WHEN value IS NULL THEN 'null in ' WHEN n_defined = 0 THEN 'unknown ' ELSE 'repeated ' END"
    return (
        keys_df.filter("subject IS NOT NULL")
        .groupBy("subject", "value")
        .agg(count_if("defines").alias("n_defined"))
        .filter("n_defined != 1")
        .groupBy(expr(f"concat({prefix_sql}, subject) AS rule"))
        .agg(count("*").alias("n"))
    )


def _map_sql(values: dict[str, str]) -> str:
    return f"map({', '.join(f'{name!r}, {value}' for name, value in values.items())})"


def _constraint_structs_sql(table: str) -> list[str]:
    """Build SQL structs for a row's unique keys, foreign key references and not-null check."""

    def struct_sql(
        subject: str, value: str, defines: bool, condition: str = "true"
    ) -> str:
        return f"named_struct('subject', if({condition}, '{subject}', NULL), 'value', {value}, 'defines', {defines})"

    def key_sql(
        key_table: str, key: tuple[str, ...], defines: bool, condition: str = "true"
    ) -> str:
        return struct_sql(
            f"{key_table} key ({', '.join(key)})",
            f"concat_ws('/', {', '.join(key)})",
            defines,
            condition,
        )

    has_null_sql = " OR ".join(
        f"{column} IS NULL" for column in REQUIRED_COLUMNS[table]
    )
    fk_filters = {"locations": f"location_id != {NO_LOCATION}"}
    return [
        *(key_sql(table, key, True) for key in UNIQUE_KEYS[table]),
        *(
            key_sql(
                parent, UNIQUE_KEYS[parent][0], False, fk_filters.get(parent, "true")
            )
            for parent in FOREIGN_KEYS[table]
        ),
        struct_sql(f"a required column of {table}", "NULL", False, has_null_sql),
    ]

"""Reindex each station's levels or weather to a continuous daily date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeloom.domain import Scope
from gaugeloom.functions.arrays import reindex_daily, reindex_weeks_to_daily
from gaugeloom.functions.dates import date_from_week_offset
from gaugeloom.operators import salting
from gaugeloom.operators.series import (
    filter_observation_period,
    pack_by_key,
    station_weeks,
    latest_daily_weather,
)
from gaugeloom.sources.tables import Store


def level_calendars(store: Store, scope: Scope, columns: Sequence[str]) -> DataFrame:
    """Return the requested DAILY_COLUMNS for every day in scope, for each station with at least one reading."""
    fields = list(dict.fromkeys([*columns, "n_readings"]))

    def boundary_date_sql(entry: str, agg_fn: str) -> str:
        return date_from_week_offset(
            f"{entry}.week",
            f"{agg_fn}(transform({entry}.n_readings, (n, at) -> if(n > 0, at, NULL)))",
        )

    first = boundary_date_sql("entries[0]", "array_min")
    last = boundary_date_sql("element_at(entries, -1)", "array_max")
    arrays_sql = ", ".join(
        reindex_weeks_to_daily("entries", name, "date_from", "date_to")
        for name in fields
    )
    rows_sql = f"inline(arrays_zip(sequence(date_from, date_to), {arrays_sql})) AS (measured_on, {', '.join(fields)})"
    return (
        pack_by_key(
            station_weeks(store.measurements, scope, fields),
            "station_id",
            ["week", *fields],
        )
        .join(
            scope.keep_stations(store.stations)
            .select("station_id", "archive")
            .hint("merge"),
            "station_id",
        )
        .selectExpr("*", *_date_bounds_sql(scope, first, last))
        .selectExpr("station_id", "archive", rows_sql)
        .fillna({"n_readings": 0})
        .select("station_id", "measured_on", "archive", *columns)
    )


def weather_calendars(store: Store, scope: Scope, measures: Sequence[str]) -> DataFrame:
    """Return the measures for every day in scope, for each station whose water body has weather in that period."""
    weather_df = latest_daily_weather(
        filter_observation_period(store.daily_weather, scope, margin_before=0), measures
    )
    calendars_df = (
        pack_by_key(weather_df, "location_id", ["day", *measures])
        .selectExpr(
            "*",
            *_date_bounds_sql(scope, "entries[0].day", "element_at(entries, -1).day"),
        )
        .selectExpr(
            "location_id",
            "date_from",
            f"{reindex_daily('entries', 'date_from', 'date_to')} AS days",
        )
    )
    stations_df = scope.keep_stations(store.stations).select("station_id", "body_id")
    stations_df = stations_df.join(
        store.water_bodies.select("body_id", "location_id"), "body_id"
    )
    salt_counts_df = salting.compute_salt_counts(stations_df, "location_id")
    salted_df = salting.with_salt(
        stations_df, salt_counts_df, "location_id", ["station_id"]
    )
    return (
        salting.join_salted(
            salted_df,
            salt_counts_df.join(calendars_df.hint("merge"), "location_id"),
            "location_id",
        )
        .selectExpr("station_id", "date_from", "posexplode(days) AS (place, entry)")
        .selectExpr(
            "station_id",
            "date_from + place AS weather_day",
            *(f"entry.{name}" for name in measures),
        )
    )


def _date_bounds_sql(scope: Scope, first_day: str, last_day: str) -> list[str]:
    """Build SQL for the scope's date_from and date_to. Open bounds use the start or end of the given day's year."""
    start_sql = (
        f"DATE '{scope.date_from}'"
        if scope.date_from
        else f"trunc({first_day}, 'year')"
    )
    end_sql = (
        f"DATE '{scope.date_to}'"
        if scope.date_to
        else f"make_date(year({last_day}), 12, 31)"
    )
    return [f"{start_sql} AS date_from", f"{end_sql} AS date_to"]

"""Align each station's levels with its weather on a continuous daily calendar.

Raw rows are first deduplicated to one value per key and day, with map-side aggregation, so a gauge that reports
every minute does not cause skew. Each key's days are then packed into arrays, whose length is bounded by the date
range. A location's weather is prepared once and attached to its stations in a salted join of one row per station,
which avoids shuffling every station day with all its measures.

A packed row has these columns:

- series: a map from level, level_diff and each measure to its values, from the day after date_from to date_to
- missing: a map from the same names to their null counts
- n_changes: the number of days with a level_diff
- is_complete: whether no values are missing
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from gaugeloom.domain import (
    ARCHIVE_MEASURES,
    MEASURES,
    STUDIED_MEASURES,
    TARGET_EXPR,
    Scope,
)
from gaugeloom.functions.arrays import (
    differences,
    null_count,
    reindex_daily,
    reindex_weeks_to_daily,
    drop_first,
)
from gaugeloom.functions.dates import (
    DAYS_PER_WEEK,
    date_from_week_offset,
    epoch_seconds,
    nearest_day,
    day_offset_in_week,
    week_number,
)
from gaugeloom.functions.text import string_array_literal
from gaugeloom.operators import salting
from gaugeloom.operators.keyed import (
    MAX_BROADCAST_ROWS,
    distribute,
    evaluate_once,
    first_row_per_key,
)
from gaugeloom.sources.tables import Store

# Daily aggregates of a station's readings, as SQL templates that take the day's offset in the week: the last loaded
# non-null target and flow, and the number of readings.
DAILY_COLUMNS = {
    "level": "max_by(target, if(place = {} AND target IS NOT NULL, measurement_id, NULL))",
    "flow": "max_by(flow, if(place = {} AND flow IS NOT NULL, measurement_id, NULL))",
    "n_readings": "count_if(place = {})",
}

# Transforms the `series` column of a DataFrame, for instance to fill its gaps.
Refinement = Callable[[DataFrame], DataFrame]


def station_weeks(
    measurements: DataFrame, scope: Scope, columns: Sequence[str] = ("level",)
) -> DataFrame:
    """Return one row per station and week, with an array of seven daily values per requested DAILY_COLUMNS entry.

    Aggregating by week shuffles a seventh of the rows that aggregating by day would.
    """
    readings = scope.keep_ids(measurements).filter(scope.covers("measured_on"))
    readings = readings.selectExpr(
        "*",
        f"{TARGET_EXPR} AS target",
        f"{week_number('measured_on')} AS week",
        f"{day_offset_in_week('measured_on')} AS place",
    )
    if list(columns) == ["level"]:
        readings = readings.filter("target IS NOT NULL")
    daily_exprs = {
        name: [DAILY_COLUMNS[name].format(offset) for offset in range(DAYS_PER_WEEK)]
        for name in columns
    }
    return readings.groupBy("station_id", "week").agg(
        *(
            expr(f"array({', '.join(exprs)}) AS {name}")
            for name, exprs in daily_exprs.items()
        )
    )


def level_changes(store: Store, scope: Scope) -> DataFrame:
    """Return level and level_diff for the days that have a level, from the period's second day on.

    This is a cheaper alternative to station_series for jobs that need neither weather nor rows for missing days.
    """
    stations = scope.keep_stations(store.stations).select("station_id", "archive")
    window = "OVER (PARTITION BY station_id ORDER BY measured_on)"
    diff_expr = f"if(lag(measured_on) {window} = measured_on - 1, level - lag(level) {window}, NULL)"
    return (
        distribute(station_weeks(store.measurements, scope), "station_id")
        .join(stations, "station_id")
        .selectExpr(
            "station_id", "archive", "week", "posexplode(level) AS (place, level)"
        )
        .filter("level IS NOT NULL")
        .selectExpr("*", f"{date_from_week_offset('week', 'place')} AS measured_on")
        .selectExpr(
            "station_id",
            "archive",
            "measured_on",
            "level",
            f"{diff_expr} AS level_diff",
        )
        .filter(col("measured_on") > scope.period[0])
    )


def latest_daily_weather(weather: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Deduplicate to the last loaded row per location and day, rounding timestamps to the nearest UTC midnight."""
    observations = weather.filter("observed_at IS NOT NULL").selectExpr(
        "location_id",
        "weather_id",
        f"{nearest_day(epoch_seconds('observed_at'))} AS day",
        *measures,
    )
    return first_row_per_key(
        observations, ["location_id", "day"], "weather_id DESC"
    ).drop("weather_id")


def filter_observation_period(
    weather: DataFrame, scope: Scope, margin_before: int
) -> DataFrame:
    """Keep rows observed from `margin_before` days before the period up to the midnight that ends it, inclusive."""
    if scope.date_from:
        weather = weather.filter(
            f"observed_at >= TIMESTAMP_NTZ '{scope.date_from}' - INTERVAL {margin_before} DAYS"
        )
    if scope.date_to:
        weather = weather.filter(
            f"observed_at <= TIMESTAMP_NTZ '{scope.date_to}' + INTERVAL 1 DAY"
        )
    return weather


def pack_by_key(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Collect each key's rows into `entries`, an array of structs sorted by the first field (a day or a week)."""
    entries = expr(f"sort_array(collect_list(struct({', '.join(fields)}))) AS entries")
    return distribute(df, key).groupBy(key).agg(entries)


def station_series(
    store: Store,
    scope: Scope,
    measures: Sequence[str] | None = None,
    *,
    stations: DataFrame | None = None,
    refine: Refinement | None = None,
) -> DataFrame:
    """Return one packed row for every station in scope that has a level in the period.

    `measures` defaults to the scope's measures, falling back to those of each station's archive. `stations` is an
    optional subset of the store's stations table; the scope still applies to it.
    """
    date_from, date_to = scope.period
    if measures is None:
        measures = scope.measures or ARCHIVE_MEASURES.get(scope.archive)
    ground, surface = (
        string_array_literal(ARCHIVE_MEASURES[archive])
        for archive in ("ground", "surface")
    )
    measures_expr = (
        f"if(archive = 'ground', {ground}, {surface})"
        if measures is None
        else string_array_literal(tuple(measures))
    )
    stations = scope.keep_stations(store.stations if stations is None else stations)
    requests = stations.selectExpr(
        "station_id",
        "archive",
        "body_id",
        f"DATE '{date_from}' AS date_from",
        f"DATE '{date_to}' AS date_to",
        f"{measures_expr} AS measures",
    )
    scan_scope = replace(
        scope, measures=STUDIED_MEASURES if measures is None else measures
    )
    return with_requested_series(
        store, requests, scan_scope, len(scope.stations) or None, refine=refine
    )


def with_requested_series(
    store: Store,
    requests: DataFrame,
    scan_scope: Scope,
    n_requests: int | None,
    *,
    refine: Refinement | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Add the packed columns to rows of (station_id, body_id, date_from, date_to, measures, ...).

    Each request has its own period and measures; `scan_scope` covers them all and limits what is scanned. Scans are
    also filtered by the requested ids if `n_requests` is known to be small. `refine` runs once per station on the
    levels and once per location on the weather, after the nulls are counted. Requests without any level are dropped
    unless `keep_empty` is set.
    """
    refine = refine or (lambda df: df)
    request_cols = [
        name for name in requests.columns if name not in ("body_id", "measures")
    ]
    weeks = station_weeks(
        _filter_requested_keys(store.measurements, requests, "station_id", n_requests),
        scan_scope,
    )
    levels = pack_by_key(weeks, "station_id", ["week", "level"]).hint("merge")

    def with_levels(df: DataFrame) -> DataFrame:
        return refine(
            _level_series(
                df.join(levels, "station_id", "left" if keep_empty else "inner")
            )
        )

    if not scan_scope.measures:
        return with_levels(requests).selectExpr(
            *request_cols, "series", "missing", "n_changes", "is_complete"
        )

    located_requests = requests.join(
        store.water_bodies.select("body_id", "location_id"), "body_id", "left"
    )
    weather = _filter_requested_keys(
        store.daily_weather, located_requests, "location_id", n_requests
    )
    # Requests with the same `site` share one weather row. The struct join key is null-safe for missing locations.
    located_requests = located_requests.selectExpr(
        *request_cols, "struct(location_id, date_from, date_to, measures) AS site"
    )
    sites = salting.compute_salt_counts(located_requests, "site")
    stations = with_levels(
        salting.with_salt(located_requests, sites, "site", request_cols)
    )
    site_weather = refine(
        _weather_series(sites, weather, scan_scope)
    ).withColumnsRenamed(
        {name: f"weather_{name}" for name in ("series", "missing", "is_complete")}
    )
    return salting.join_salted(stations, site_weather, "site").selectExpr(
        *request_cols,
        "map_concat(series, weather_series) AS series",
        "map_concat(missing, weather_missing) AS missing",
        "n_changes",
        "is_complete AND weather_is_complete AS is_complete",
    )


def by_day(
    packed: DataFrame, series_names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode series into one row per station and day (measured_on). The partitioning is preserved."""
    columns = ", ".join(f"series['{name}']" for name in series_names)
    explode_expr = f"inline(arrays_zip(sequence(date_from + 1, date_to), {columns})) AS (measured_on, {', '.join(series_names)})"
    exploded = packed.filter("date_to > date_from").selectExpr(
        "station_id", *keep, explode_expr
    )
    return exploded.selectExpr("station_id", "measured_on", *keep, *series_names)


def _filter_requested_keys(
    df: DataFrame, requests: DataFrame, key: str, n_requests: int | None
) -> DataFrame:
    """Apply a broadcast semi join if few ids are requested. With many, aggregating all keys first is cheaper."""
    if n_requests is None or n_requests > MAX_BROADCAST_ROWS:
        return df
    return df.join(broadcast(requests.select(key)), key, "left_semi")


def _level_series(stations: DataFrame) -> DataFrame:
    n_days = "datediff(date_to, date_from)"
    levels_expr = reindex_weeks_to_daily("entries", "level", "date_from", "date_to")
    return (
        stations.selectExpr(
            "* EXCEPT (entries)", "size(entries) AS n_weeks", f"{levels_expr} AS levels"
        )
        .transform(evaluate_once, "changes", differences("levels"))
        .transform(evaluate_once, "n_changes", f"{n_days} - {null_count('changes')}")
        .selectExpr(
            "* EXCEPT (n_weeks, levels, changes)",
            f"map('level', {drop_first('levels')}, 'level_diff', changes) AS series",
            f"map('level', {null_count(drop_first('levels'))}, 'level_diff', {n_days} - n_changes) AS missing",
            # The first condition is implied by the second, but lets a filter drop most stations before unpacking.
            f"n_weeks * {DAYS_PER_WEEK} > {n_days} AND n_changes = {n_days} AS is_complete",
        )
    )


def _weather_series(
    sites: DataFrame, weather: DataFrame, scan_scope: Scope
) -> DataFrame:
    measures = [name for name in MEASURES if name in scan_scope.measures]
    daily_weather = latest_daily_weather(
        filter_observation_period(weather, scan_scope, margin_before=1), measures
    )
    history = pack_by_key(
        daily_weather,
        "location_id",
        ["day", *(f"double({name}) AS {name}" for name in measures)],
    )
    map_args = ", ".join(f"'{name}', days.{name}" for name in measures)
    series_expr = (
        f"map_filter(map({map_args}), (name, _) -> array_contains(site.measures, name))"
    )
    return (
        sites.selectExpr("*", "site.location_id")
        .join(history.hint("merge"), "location_id", "left")
        .selectExpr(
            *sites.columns,
            f"{reindex_daily('entries', '(site.date_from + 1)', 'site.date_to')} AS days",
        )
        .transform(evaluate_once, "series", series_expr, drop="days")
        .selectExpr(
            "*",
            f"transform_values(series, (name, daily) -> {null_count('daily')}) AS missing",
        )
        .selectExpr("*", "forall(map_values(missing), n -> n = 0) AS is_complete")
    )

"""Weather site config entries: the dates requested for each site and the water bodies it serves."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, size, when

from gaugeloom.functions.dates import parse_iso_date
from gaugeloom.operators.keyed import first_row_per_key

SITE_KEY = ["provider", "site"]

_FIRST_DAY = parse_iso_date("substring_index(spec, ':', 1)")
_LAST_DAY = parse_iso_date("substring_index(spec, ':', -1)")
_IS_VALID_SPEC = (
    f"coalesce(size(split(spec, ':')) <= 2 AND {_FIRST_DAY} <= {_LAST_DAY}, false)"
)


def find_invalid_date_specs(entries: DataFrame) -> DataFrame:
    """The date_specs elements that are neither a date nor a from:to range. Each rejects its whole entry."""
    specs = entries.filter("provider = 'forecast'").selectExpr(
        "entry_id", "site", "explode(date_specs) AS spec"
    )
    return specs.filter(f"NOT {_IS_VALID_SPEC}").withColumnRenamed("spec", "date_spec")


def expand_forecast_dates(entries: DataFrame, run_date: date | str) -> DataFrame:
    """Expand valid forecast entries into distinct (site, forecast_date) rows. Entries without dates use `run_date`."""
    specs = when(size("date_specs") > 0, col("date_specs")).otherwise(
        array(lit(str(run_date)))
    )
    return (
        entries.filter("provider = 'forecast'")
        .select("site", specs.alias("specs"))
        .filter(f"forall(specs, spec -> {_IS_VALID_SPEC})")
        .selectExpr("site", "explode(specs) AS spec")
        .selectExpr("site", f"{_FIRST_DAY} AS first_day", f"{_LAST_DAY} AS last_day")
        .selectExpr("site", "explode(sequence(first_day, last_day)) AS forecast_date")
        .distinct()
    )


def get_site_coordinates(entries: DataFrame, keys: list[str] = SITE_KEY) -> DataFrame:
    """Return each site's name and coordinates from its earliest entry."""
    return first_row_per_key(
        entries.select(*keys, "entry_id", "site_name", "lat", "lng"), keys, "entry_id"
    ).drop("entry_id")


def merge_sites(entries: DataFrame) -> DataFrame:
    """Merge entries into one record per provider and site, listing the distinct watercourses and aquifers it serves."""
    exploded = entries.selectExpr(
        "* EXCEPT (body_names)", "posexplode_outer(body_names) AS (place, body_name)"
    )
    return (
        exploded.groupBy(*SITE_KEY)
        .agg(
            expr("min_by(struct(site_name, lat, lng), entry_id) AS earliest"),
            expr("count_if(coalesce(place, 0) = 0) AS n_entries"),
            expr(
                "sort_array(collect_set(if(archive = 'surface', body_name, NULL))) AS watercourses"
            ),
            expr(
                "sort_array(collect_set(if(archive = 'ground', body_name, NULL))) AS aquifers"
            ),
        )
        .select(*SITE_KEY, "earliest.*", "n_entries", "watercourses", "aquifers")
    )


def select_weather_sources(entries: DataFrame) -> DataFrame:
    """Select one weather source per archive and body_name, preferring sensors, then the latest entry."""
    candidates = entries.selectExpr(
        "* EXCEPT (body_names, date_specs)", "explode(body_names) AS body_name"
    )
    candidates = candidates.dropna(subset=["archive", "body_name"])
    return first_row_per_key(
        candidates, ["archive", "body_name"], "provider = 'sensor' DESC, entry_id DESC"
    )

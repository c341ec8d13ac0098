"""Parse weather sites' daily forecast pages and write the results to yearly JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugeloom.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    parse_clock_seconds,
)
from gaugeloom.functions.json_text import is_valid_json, json_literal
from gaugeloom.functions.text import lower_case, trim_whitespace
from gaugeloom.operators.keyed import evaluate_once
from gaugeloom.sources.folders import Folder
from gaugeloom.sources.landed import write_tree

# Patterns that a valid page must match, in order; any text may appear between matches.
PAGE_PATTERNS = (
    r'<img src="/images/sunrise\.png" width="28" height="30" />\s*<span class="time">(?<sunrise>.*?)</span>',
    r'<img src="/images/sunset\.png" width="28" height="30" />\s*<span class="time">(?<sunset>.*?)</span>',
    r'<div class="precipAccum swap">\s*<span class="label swip">(?<label>.*?)</span>',
    r'<span class="num swip">(?<amount>.*?)</span>\s*<span class="unit swap">(?<unit>.*?)</span>',
    r"</div>",
    r"<script>(?<script>.*?)</script>",
)
# Patterns for the assignments inside the captured script, matched the same way.
SCRIPT_PATTERNS = (
    r"var hours = (?<hours>.*?),\s*startHour",
    r"forecastTime = (?<epoch>\d+)",
    r"tz_offset = (?<zone>[-+]?\d+)",
)

FORECAST_COLUMNS = (
    "forecast_time",
    "sunrise_time",
    "sunset_time",
    "precipitation_type",
    "precipitation",
    "n_hours",
)
YEAR_FILE_PATH = "concat('weather/raw/', site, '/', year_no, '.json')"


def _extract_named_groups(
    frame: DataFrame, column: str, patterns: tuple[str, ...], groups: tuple[str, ...]
) -> DataFrame:
    """Replace a text column with the named groups of each pattern's first match; all are null if any pattern fails.

    Atomic groups keep the search linear, and one replacement returns every group in a single pass.
    """
    regex = r"(?s)\A" + "".join(f"(?>.*?{pattern})" for pattern in patterns) + ".*"
    replacement = "".join(rf"\u0000${index}" for index in range(1, len(groups) + 1))
    captures = rf"split(regexp_replace(replace({column}, '\u0000', '\uFFFD'), r'{regex}', '{replacement}'), '\u0000')"
    return evaluate_once(frame, "found", captures, drop=column).selectExpr(
        "* EXCEPT (found)",
        *(
            f"get(found, {index}) AS {group}"
            for index, group in enumerate(groups, start=1)
        ),
    )


def parse_pages(pages: DataFrame, fix_twelve_oclock: bool = False) -> DataFrame:
    """Replace `html` with a `parsed` flag, the forecast columns and the raw JSON of the `hours` array."""
    other_columns = [name for name in pages.columns if name != "html"]
    extracted = _extract_named_groups(
        pages,
        "html",
        PAGE_PATTERNS,
        ("sunrise", "sunset", "label", "amount", "unit", "script"),
    )
    extracted = _extract_named_groups(
        extracted, "script", SCRIPT_PATTERNS, ("hours", "epoch", "zone")
    )
    midnight_epoch = f"unix_date(forecast_date) * {SECONDS_PER_DAY}L - try_cast(zone AS int) * {SECONDS_PER_HOUR}L"
    amount_with_unit = (
        f"concat({trim_whitespace('amount')}, ' ', {trim_whitespace('unit')})"
    )
    return (
        extracted.selectExpr(
            *other_columns,
            "try_cast(epoch AS bigint) AS forecast_time",
            f"{midnight_epoch} + {parse_clock_seconds('sunrise', fix_twelve_oclock)} AS sunrise_time",
            f"{midnight_epoch} + {parse_clock_seconds('sunset', fix_twelve_oclock)} AS sunset_time",
            f"{lower_case('label')} AS precipitation_type",
            f"{trim_whitespace(amount_with_unit)} AS precipitation",
            f"if({is_valid_json('hours')}, json_array_length(hours), NULL) AS n_hours",
            "hours",
        )
        .selectExpr(
            "*",
            "sunrise_time IS NOT NULL AND sunset_time IS NOT NULL AND n_hours IS NOT NULL AS parsed",
        )
        .selectExpr(
            *other_columns,
            "parsed",
            *(
                f"if(parsed, {name}, NULL) AS {name}"
                for name in (*FORECAST_COLUMNS, "hours")
            ),
        )
    )


def write_year_files(forecasts: DataFrame, root: Folder) -> None:
    """Write parsed forecasts to weather/raw/<site>/<year>.json. Expects one row per site and forecast_date."""
    json_fields = {
        "date": "forecast_date",
        "time": "forecast_time",
        "precipitation_type": "precipitation_type",
        "precipitation": "precipitation",
        "sunrise_time": "sunrise_time",
        "sunset_time": "sunset_time",
    }
    record = " || ".join(
        f"""'"{field}":' || {json_literal(column)} || ','"""
        for field, column in json_fields.items()
    )
    file_window = "OVER (PARTITION BY file_path ORDER BY forecast_date)"
    text = f"""
        if(lag(forecast_date) {file_window} IS NULL, '{{', ',')
        || {json_literal("forecast_date")} || ':{{' || {record} || '"hourly":' || hours || '}}'
        || if(lead(forecast_date) {file_window} IS NULL, '}}', '')"""
    files = forecasts.selectExpr("*", f"{YEAR_FILE_PATH} AS file_path")
    write_tree(
        files.selectExpr("file_path", "forecast_date", f"{text} AS text"),
        ["forecast_date"],
        root,
    )

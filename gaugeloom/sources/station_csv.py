"""Parse station CSV files: semicolon-separated daily values with headers that vary between files.

Spark's CSV reader needs one schema per scan, and it skips blank lines, so it cannot report line numbers. Instead, SQL
expressions map each header once per file or split, so any mix of headers loads in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeloom.functions.dates import parse_dotted_date
from gaugeloom.functions.text import trim_whitespace
from gaugeloom.operators.keyed import (
    broadcast_if_small,
    distribute,
    evaluate_once,
    union_all,
)
from gaugeloom.sources.landed import DELIVERY, SPLIT, path_part, read_splits

# Maps each value column to its header keyword and the archives that record it.
HEADINGS = {
    "flow": ("pretok", ("surface",)),
    "altitude": ("nivo", ("ground",)),
    "level": ("vodostaj", ("surface", "ground")),
}
VALUE_COLUMNS = list(HEADINGS)
STATION_DAY = ["archive", "station_id", "measured_on"]

LARGE_FILE_BYTES = 1 << 20
LINES_PER_CHUNK = 10_000

_NUMBER = r"\A-?\d+(\.\d+)?\z"
_CELL = r'(\s*"(?:[^"]++|"")*+"[^;]*|[^;]*);'
_QUOTED = r'(?s)\A\s*"(.*)"\s*\z'


def _split_cells_sql(line: str) -> str:
    return f"""if(contains({line}, '"'), regexp_extract_all(concat({line}, ';'), r'{_CELL}'), split({line}, ';'))"""


def _cell_text_sql(index: str) -> str:
    """Build SQL for the unquoted, trimmed cell at a zero-based index; a missing cell yields an empty string."""
    cell = f"coalesce(get(cells, {index}), '')"
    return trim_whitespace(
        f"""if(contains({cell}, '"'), regexp_replace({cell}, r'{_QUOTED}', '$1'), {cell})"""
    )


def map_headers(files: DataFrame) -> DataFrame:
    """Add each value's column index (-1 if missing) and `rejection`, the reason a file cannot be loaded."""
    header = r"ltrim('\uFEFF', substring_index(file_text, '\n', 1))"
    index_exprs = [
        f"if(archive IN ({', '.join(map(repr, archives))}), "
        f"int(array_position(transform(headings, heading -> heading RLIKE '(?i){keyword}'), true)), 0) - 1 AS {name}_at"
        for name, (keyword, archives) in HEADINGS.items()
    ]
    return (
        files.selectExpr(
            "*",
            f"{path_part('station_csv', 1)} AS archive",
            f"try_cast({path_part('station_csv', 2)} AS bigint) AS station_id",
            f"{_split_cells_sql(header)} AS headings",
        )
        .selectExpr("* EXCEPT (headings)", *index_exprs)
        .selectExpr(
            "*",
            """CASE WHEN file_text IS NULL THEN 'no text'
                    WHEN station_id IS NULL THEN 'no station id in the file name'
                    WHEN greatest(flow_at, altitude_at, level_at) < 0 THEN 'no usable heading' END AS rejection""",
        )
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode files into lines with a zero-based index, `place`. A rejected file yields one row with both null.

    Large files are first chunked and repartitioned, so that no single task has to parse all their lines.
    """
    is_large = f"octet_length(file_text) > {LARGE_FILE_BYTES} AND rejection IS NULL"
    split_exprs = (
        "* EXCEPT (file_text)",
        r"if(rejection IS NULL, split(file_text, r'\r?\n'), NULL) AS lines",
    )
    offsets = f"sequence(0, size(lines) - 1, {LINES_PER_CHUNK})"
    chunks = f"inline(transform({offsets}, at -> struct(at AS start, slice(lines, at + 1, {LINES_PER_CHUNK}) AS lines)))"
    large_file_chunks = (
        files.filter(is_large)
        .selectExpr(*split_exprs)
        .selectExpr("* EXCEPT (lines)", chunks)
    )
    return (
        files.filter(f"NOT ({is_large})")
        .selectExpr(*split_exprs, "0 AS start")
        .unionByName(distribute(large_file_chunks, *DELIVERY, "start"))
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (in_chunk, line)")
        .selectExpr("*", "start + in_chunk AS place")
    )


def parse_station_files(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per line that contains a value, plus one row with a null line_no per rejected file.

    `problem` is null for valid rows. The file columns listed in `keep` are passed through to each line.
    """
    return _parse_lines(_explode_lines(map_headers(files)), keep)


def parse_station_tree(spark: SparkSession, root: str) -> DataFrame:
    """Parse a directory tree into the same rows as `parse_station_files`, splitting large files across tasks."""
    splits, lines = read_splits(spark, root, "station_csv", "*.csv")
    headers = map_headers(splits.withColumnRenamed("first_line", "file_text")).drop(
        "file_text"
    )
    accepted_lines = lines.join(
        broadcast_if_small(headers.filter("rejection IS NULL")), SPLIT
    )
    rejected_files = headers.filter("rejection IS NOT NULL AND first_byte = 0")
    return _parse_lines(
        union_all(
            [
                accepted_lines.selectExpr("*", "int(row_no + shift) AS place"),
                rejected_files,
            ]
        )
    )


def _parse_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    fields = ", ".join(
        f"{_cell_text_sql(f'{name}_at')} AS {name}" for name in VALUE_COLUMNS
    )
    has_invalid_number = " OR ".join(
        f"(cell.{name} != '' AND cell.{name} NOT RLIKE r'{_NUMBER}')"
        for name in VALUE_COLUMNS
    )
    return (
        lines.filter("place IS DISTINCT FROM 0")
        .selectExpr("*", f"{_split_cells_sql('line')} AS cells")
        .transform(
            evaluate_once,
            "cell",
            f"struct({parse_dotted_date(_cell_text_sql('0'))} AS measured_on, {fields})",
        )
        .filter(
            "rejection IS NOT NULL OR concat(cell.flow, cell.altitude, cell.level) != ''"
        )
        .selectExpr(
            *DELIVERY,
            *keep,
            "archive",
            "station_id",
            "place + 1 AS line_no",
            "cell.measured_on",
            *(
                f"if(cell.{name} = '', NULL, try_cast(cell.{name} AS double)) AS {name}"
                for name in VALUE_COLUMNS
            ),
            f"""CASE WHEN rejection IS NOT NULL THEN rejection
                     WHEN cell.measured_on IS NULL THEN 'unreadable date'
                     WHEN {has_invalid_number} THEN 'unreadable number' END AS problem""",
            "line",
        )
        .selectExpr("* EXCEPT (line)", "if(problem IS NULL, NULL, line) AS line")
    )


def select_valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("problem IS NULL").selectExpr(
        *DELIVERY, "line_no", *STATION_DAY, *VALUE_COLUMNS
    )


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("problem IS NOT NULL AND line_no IS NOT NULL").select(
        *DELIVERY, "line_no", "problem", "line"
    )


def select_rejected_files(parsed: DataFrame) -> DataFrame:
    return parsed.filter("line_no IS NULL").select(*DELIVERY, "problem")

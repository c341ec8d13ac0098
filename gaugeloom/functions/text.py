"""String functions for names, cells and page text."""

from string import ascii_lowercase, ascii_uppercase

_WHITE_SPACE = r"' \t\n\r\u000B\u000C'"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace, including tabs and line breaks."""
    return f"btrim({text}, {_WHITE_SPACE})"


def lower_case(text: str) -> str:
    """Convert text to lowercase. ASCII input bypasses `lower`, which takes seconds to initialise on each executor."""
    is_ascii = f"octet_length({text}) = length({text})"
    return f"if({is_ascii}, translate({text}, '{ascii_uppercase}', '{ascii_lowercase}'), lower({text}))"


def repair_station_name(name: str) -> str:
    """Replace the archive's "[" placeholder in a station name with š, or Š if the name is all uppercase."""
    is_uppercase = (
        rf"{name} RLIKE r'\p{{IsUppercase}}' AND {name} NOT RLIKE r'\p{{IsLowercase}}'"
    )
    return f"replace({name}, '[', if({is_uppercase}, 'Š', 'š'))"


def format_location_name(gauge: str, watercourse: str) -> str:
    """Format a location name as "gauge (watercourse)", treating nulls as empty strings."""
    return f"concat_ws('', {gauge}, ' (', {watercourse}, ')')"


def string_literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(words: tuple[str, ...]) -> str:
    """Build a SQL array literal from plain words, such as column names."""
    return f"CAST(array({', '.join(map(repr, words))}) AS array<string>)"

"""Strict JSON parsing and JSON serialisation helpers."""

from gaugeloom.functions.arrays import let

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flagged')"


def _wrap_with_sentinel(text: str) -> str:
    return f"""concat('{{"document":', {text}, ',"whole":true}}')"""


def is_valid_json(text: str) -> str:
    """Return true if the text is a single valid JSON value, otherwise false.

    On its own, from_json partially parses truncated documents and ignores trailing text. A sentinel field is therefore
    appended, which the parser only reaches if everything before it is well-formed.
    """
    return f"(from_json({_wrap_with_sentinel(text)}, 'whole boolean', {_STRICT_JSON_OPTIONS}).whole IS NOT NULL)"


def parse_json_strict(text: str, data_type: str) -> str:
    """Parse JSON text as `data_type`. Returns null if it is malformed or its structure does not match the schema.

    A field of the wrong type, such as a quoted number where a double is declared, nulls only that field. The parser
    flags both type mismatches and syntax errors as corrupt, so only flagged records are reparsed to tell them apart.
    """
    parsed = f"from_json({_wrap_with_sentinel(text)}, 'document {data_type}, whole boolean, flagged string', {_STRICT_JSON_OPTIONS})"
    return let(
        "json",
        parsed,
        f"if(json.whole AND (json.flagged IS NULL OR {is_valid_json(text)}), json.document, NULL)",
    )


def json_literal(value: str) -> str:
    """Serialise any value to JSON, including scalars and null."""
    return rf"regexp_replace(to_json(array({value}), map('ignoreNullFields', 'false')), r'\A\[|\]\z', '')"

"""Reference DuckDB queries that compute each job's expected output from the input tables.

The queries favour readability over speed and share no code with the jobs, so tests can validate the jobs against
them. A "-- uses: a, b" line lets a query reference the queries in other files as tables.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the named query as self-contained SQL, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                collect_ctes(dependency)
        ctes.setdefault(cte_name, sql)

    collect_ctes(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )

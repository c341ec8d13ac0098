"""Salted joins of many small rows to one large row per key, such as stations to their location's weather.

Adaptive query execution cannot detect this kind of skew, because the rows only become large after the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugeloom.operators.keyed import distribute

# Target number of small rows per salt value. A key's large row is replicated once per salt value.
ROWS_PER_SALT = 8


def compute_salt_counts(rows: DataFrame, key: str) -> DataFrame:
    """Return the number of salt values for each key as `n_copies`.

    A single task creates all replicas of a key, so for hot keys the count grows only with the square root of the
    row count.
    """
    n_copies = f"int(ceil(least(count(*) / {ROWS_PER_SALT}, 4 * sqrt(count(*)))))"
    return rows.groupBy(key).agg(expr(f"{n_copies} AS n_copies"))


def with_salt(
    rows: DataFrame, salt_counts: DataFrame, key: str, id_cols: Sequence[str]
) -> DataFrame:
    """Add a `salt` column: the hash of `id_cols` modulo the key's salt count."""
    salt = f"pmod(hash({', '.join(id_cols)}), n_copies)"
    return rows.join(salt_counts, key).selectExpr(
        "* EXCEPT (n_copies)", f"{salt} AS salt"
    )


def join_salted(salted: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join salted rows to `lookup`, which must have one row per key and an `n_copies` column."""
    replicated = lookup.selectExpr(
        "* EXCEPT (n_copies)", "explode(sequence(0, n_copies - 1)) AS salt"
    )
    join_keys = [key, "salt"]
    return (
        distribute(salted, *join_keys)
        .join(distribute(replicated, *join_keys).hint("merge"), join_keys)
        .drop("salt")
    )

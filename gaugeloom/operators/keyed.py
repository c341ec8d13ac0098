"""General keyed operators that are robust to data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    lit,
    map_entries,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from gaugeloom.session import checkpoint, task_count

# Fixed, so that the same rows get the same ids on any cluster.
ID_BUCKETS = 65_536
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 << 20


def row_number_sql(keys: Sequence[str], order: str) -> str:
    """Return a SQL expression for the 1-based row number, partitioned by `keys` and sorted by `order`."""
    return f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"


def top_n_per_key(
    frame: DataFrame, keys: Sequence[str], order: str, limit: int, rank: str = "pos"
) -> DataFrame:
    """Return the first `limit` rows per key, with their row number in the column named by `rank`.

    Spark applies the limit in every map task before the shuffle, so a hot key shuffles only `limit` rows per task.
    """
    return frame.selectExpr("*", f"{row_number_sql(keys, order)} AS {rank}").filter(
        f"{rank} <= {int(limit)}"
    )


def first_row_per_key(frame: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in the given order."""
    return top_n_per_key(frame, keys, order, 1, rank="_place").drop("_place")


def split_by_key_frequency(
    frame: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split materialised rows into those whose key is guaranteed to occur at most `limit` times, and the rest.

    Counting shuffles only key hashes, so wide rows need a shuffle only if they are potential duplicates.
    """
    hashed = frame.withColumn("_hash", xxhash64(*keys))
    frequent_hashes = checkpoint(
        hashed.groupBy("_hash").count().filter(f"count > {int(limit)}").select("_hash")
    )
    if (n_frequent := frequent_hashes.count()) == 0:
        return frame, frame.limit(0)
    frequent_hashes = broadcast_if_few_rows(frequent_hashes, n_frequent)
    return tuple(
        hashed.join(frequent_hashes, "_hash", how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )


def assign_surrogate_ids(
    frame: DataFrame, keys: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Add unique surrogate ids greater than `after`. Rows must be unique on `keys`.

    Rows are numbered independently within hash buckets, and the sequences are interleaved. Ids have gaps, but they
    need no global sort and are deterministic across task retries.
    """
    keys_sql = ", ".join(keys)
    bucket = f"pmod(xxhash64({keys_sql}), {ID_BUCKETS})"
    id_offset = f"({row_number_sql([bucket], keys_sql)} - 1) * {ID_BUCKETS}L + {bucket}"
    return frame.selectExpr("*", f"{int(after) + 1}L + {id_offset} AS {name}")


def evaluate_once(
    frame: DataFrame, name: str, expression: str, drop: str | None = None
) -> DataFrame:
    """Add an expensive column that downstream filters will not recompute, optionally dropping its source column.

    Predicate pushdown through a plain projection inlines the expression into the filter. Wrapping the expression
    in a single-row generator prevents this.
    """
    return frame.selectExpr(
        f"* EXCEPT ({drop})" if drop else "*", f"explode(array({expression})) AS {name}"
    )


def filter_allowed_values(frame: DataFrame, **allowed: Sequence) -> DataFrame:
    """Keep rows that have an allowed value in each named column. An empty list disables that column's filter."""
    for column, values in allowed.items():
        if values:
            frame = frame.filter(col(column).isin(list(values)))
    return frame


def distribute(frame: DataFrame, *keys: str, tasks_per_core: int = 1) -> DataFrame:
    """Hash-partition by `keys` into enough partitions to keep every core busy."""
    return frame.repartition(task_count(frame.sparkSession, tasks_per_core), *keys)


def repartition_round_robin(
    frame: DataFrame, keys: Sequence[str], index_col: str, tasks_per_core: int = 1
) -> DataFrame:
    """Assign each key's rows to partitions round-robin by `index_col`, offset by the key's hash.

    A few expensive rows with consecutive indices each get their own task, whereas hash partitioning could collide.
    """
    n_tasks = task_count(frame.sparkSession, tasks_per_core)
    partition_id = f"int(pmod(hash({', '.join(keys)}) + pmod(bigint({index_col}), {n_tasks}), {n_tasks}))"
    return frame.repartitionById(n_tasks, expr(partition_id))


def repartition_small_scan(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with fewer splits than cores before expensive parsing. Larger scans are not shuffled."""
    if (
        frame.rdd.getNumPartitions()
        >= frame.sparkSession.sparkContext.defaultParallelism
    ):
        return frame
    return distribute(frame, *keys)


def broadcast_if_few_rows(frame: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `n_rows` is within the limit; otherwise its joins shuffle."""
    return broadcast(frame) if n_rows <= MAX_BROADCAST_ROWS else frame


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size in bytes is within the limit.

    Use this for rows with strings or arrays, where row count is a poor proxy for size. Requires a full scan.
    """
    return (
        broadcast(frame) if estimate_size_bytes(frame) <= MAX_BROADCAST_BYTES else frame
    )


def estimate_size_bytes(frame: DataFrame) -> int:
    """Estimate the in-memory size: eight bytes per row and value (including nested), plus string and binary data."""
    rows = frame.select(struct("*").alias("row"))
    return (
        rows.agg(F.sum(_estimate_value_bytes(col("row"), frame.schema))).first()[0] or 0
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    payload_bytes = zero = lit(0).cast("bigint")
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            zero,
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = aggregate(
            value,
            zero,
            lambda acc, element: acc + _estimate_value_bytes(element, kind.elementType),
        )
    elif isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    return 8 + when(value.isNull(), zero).otherwise(payload_bytes)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def get_max_id(column: str, *frames: DataFrame) -> int:
    """Return the maximum of an id column across the DataFrames, or 0 if there is no positive id."""
    max_id = (
        union_all(frame.select(column) for frame in frames)
        .agg(F.max(column))
        .first()[0]
    )
    return max(max_id or 0, 0)


def date_range_predicate(rows: DataFrame, date_col: str, margin: int = 0) -> str:
    """Return a SQL predicate covering the date range of `rows`. Its constant bounds enable data skipping."""
    min_day, max_day = rows.selectExpr(
        f"min(unix_date({date_col}))", f"max(unix_date({date_col}))"
    ).first()
    if min_day is None:
        return "false"
    return f"{date_col} BETWEEN date_from_unix_date({min_day - margin}) AND date_from_unix_date({max_day + margin})"

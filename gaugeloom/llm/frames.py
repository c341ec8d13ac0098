"""DataFrame utilities shared by the corpus operators: text kernels, sampling and skew-aware joins."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gaugeloom.operators import keyed
from gaugeloom.session import checkpoint, ship_package, task_count

# Approximate amount of text per kernel call, chosen so that working arrays fit in the CPU cache.
SLICE_BYTES = 512 * 1024
_ROW_BYTES = 128
_MAX_HOT_KEYS = 1_000

Kernel = Callable[..., Mapping[str, object]]


def with_kernel_columns(
    df: DataFrame,
    schema_ddl: str,
    kernel_factory: Callable[[], Kernel],
    *inputs: Column | str,
) -> DataFrame:
    """Add the columns that a kernel computes from `inputs`, replacing existing columns with the same names.

    `kernel_factory` is called once per task to create the kernel, which takes one Arrow array per input and returns
    the values of each field. The first input, `text` by default, is passed as bytes, with nulls as empty. No other
    column is serialized to Python, and a downstream filter on the new columns does not re-evaluate the kernel.
    """
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            for batch_slice in _iter_slices(batch):
                values = kernel(*batch_slice.flatten())
                columns = [
                    _to_arrow(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    text_col, *other_cols = (
        col(column) if isinstance(column, str) else column
        for column in inputs or ["text"]
    )
    input_cols = [coalesce(text_col.cast("binary"), lit(b"")), *other_cols]
    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(input_cols))
    )
    return df.select(
        *columns_except(df, schema.names), inline(array(apply_kernel(input_struct)))
    )


def _iter_slices(batch: pa.StructArray) -> Iterator[pa.StructArray]:
    sizes = pc.binary_length(batch.field(0)).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)[
        1
    ].tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch[start:end]


def _to_arrow(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def to_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array | Mapping[str, object]
) -> pa.ListArray:
    """Build an Arrow list array from `offsets` and flat `values`. A mapping of columns produces lists of structs."""
    if isinstance(values, Mapping):
        values = pa.StructArray.from_arrays(list(values.values()), names=list(values))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def decode_strings(texts: pa.BinaryArray) -> list[str]:
    """Decode a kernel's input to Python strings. Invalid UTF-8 bytes become replacement characters."""
    return [content.decode(errors="replace") for content in texts.to_pylist()]


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except `names` (case-insensitive), quoted to handle special characters."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def hash_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows, selected by a hash of `key`."""
    return df.orderBy(xxhash64(key), *df.columns).limit(limit)


def with_key_totals(
    df: DataFrame, key: str, *aggs: Column, min_rows: int = 1
) -> DataFrame:
    """Add the per-key row count `key_rows` and the per-key aggregates `aggs` to each row.

    Works like a window partitioned by `key`, without sending all of a key's rows to one task. Keys that are null or
    have fewer than `min_rows` rows are dropped.
    """
    totals_df = (
        df.groupBy(key)
        .agg(count("*").alias("key_rows"), *aggs)
        .where(col("key_rows") >= min_rows)
    )
    return skew_aware_join(df, checkpoint(totals_df), key)


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Inner join `df` to a narrow, materialized lookup table with one row per key.

    The lookup table's `key_rows` column must hold each key's row count in `df`. A small lookup table is broadcast.
    Otherwise, hot keys (over 0.1% of the rows) are salted with a hash of the `spread_by` columns, or of all columns by
    default.
    """
    n_keys, n_rows = lookup_df.agg(count("*"), F.sum("key_rows")).first()
    if n_keys <= keyed.MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key)
    hot_keys = [
        row[0]
        for row in lookup_df.where(col("key_rows") > n_rows / _MAX_HOT_KEYS)
        .select(key)
        .collect()
    ]
    n_salts = when(col(key).isin(hot_keys), task_count(df.sparkSession)).otherwise(1)
    salted_df = df.withColumn("salt", pmod(F.hash(*(spread_by or df.columns)), n_salts))
    replicated_df = lookup_df.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt")

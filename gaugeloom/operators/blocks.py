"""Run dense numerical computations on one station's daily data at a time, using Arrow.

The input is already aggregated to one value per station and day, so block size is bounded by the date range
regardless of skew in the raw readings. Spark decides where each block runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import tee
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeloom.session import ship_package

Block = dict[str, Any]
# A step returns its rows either as equal-length columns or as a list of records. NaN becomes null.
Rows = Mapping[str, Any] | list[dict[str, Any]]
Step = Callable[[Block], Rows]


def apply_per_row(
    df: DataFrame, passthrough_cols: Sequence[str], step: Step, schema: str
) -> DataFrame:
    """Apply `step` to every row of packed series, without a shuffle.

    Arrays of doubles are passed as numpy vectors with NaN for null, and maps as dicts. The `passthrough_cols` are
    prepended to each output row.
    """
    spark_schema, arrow_schema = _result_schemas(df, passthrough_cols, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _retain_freed_memory()
        for batch in batches:
            for i in range(batch.num_rows):
                cells = {
                    name: column[i]
                    for name, column in zip(batch.schema.names, batch.columns)
                }
                rows = step({name: _from_cell(cell) for name, cell in cells.items()})
                yield _to_batch(
                    [cells[name] for name in passthrough_cols], rows, arrow_schema
                )

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def apply_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], step: Step, schema: str
) -> DataFrame:
    """Apply `step` to the sorted rows of each group. Columns are passed as vectors, array columns as matrices."""
    spark_schema, arrow_schema = _result_schemas(df, keys, schema)

    def process_group(table: pa.Table) -> pa.Table:
        _retain_freed_memory()
        table = table.sort_by([(name, "ascending") for name in order_by])
        rows = step(as_block(table))
        return pa.Table.from_batches(
            [_to_batch([table[name][0] for name in keys], rows, arrow_schema)]
        )

    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(process_group, spark_schema)


def apply_per_packed_group(
    df: DataFrame,
    keys: Sequence[str],
    unpack: Callable[[pa.RecordBatch], Block | None],
    process_blocks: Callable[[Iterator[Block]], Iterable[Rows]],
    schema: str,
) -> DataFrame:
    """Process groups packed into one row each, like `apply_per_group` but without a shuffle.

    `unpack` converts a row to a block, or returns None to skip it. `process_blocks` yields the output rows for each
    block in order, and may read ahead to process several blocks at once.
    """
    spark_schema, arrow_schema = _result_schemas(df, keys, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _retain_freed_memory()
        packed_rows = (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        )
        block_iter, key_iter = tee(
            (row, block) for row in packed_rows if (block := unpack(row)) is not None
        )
        for rows, (row, _) in zip(
            process_blocks(block for _, block in block_iter), key_iter, strict=True
        ):
            yield _to_batch([row[name][0] for name in keys], rows, arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def as_cells(row: pa.RecordBatch) -> Block:
    """Convert a single-row batch to the block format used by `apply_per_row`."""
    return {name: _from_cell(row[name][0]) for name in row.column_names}


def as_block(table: pa.Table) -> Block:
    """Convert an Arrow table to a block, with scalar columns as vectors and array columns as matrices."""
    return {
        name: _from_column(table[name].combine_chunks()) for name in table.column_names
    }


@cache
def _retain_freed_memory() -> None:
    """Allocate and free one large buffer so that glibc reuses smaller ones instead of mapping new pages for each.

    Steps allocate many short-lived arrays, and without this they spend up to a third of their time on page faults.
    """
    np.empty(31 << 20, np.uint8)


def _result_schemas(
    df: DataFrame, keys: Sequence[str], schema: str
) -> tuple[StructType, pa.Schema]:
    spark_schema = StructType(
        [*(df.schema[name] for name in keys), *StructType.fromDDL(schema)]
    ).toNullable()
    return spark_schema, to_arrow_schema(spark_schema)


def _from_cell(cell: pa.Scalar) -> Any:
    if cell.is_valid and pa.types.is_map(cell.type):
        names, values = cell.values.flatten()
        return {
            name: _from_cell(value) for name, value in zip(names.to_pylist(), values)
        }
    if (
        cell.is_valid
        and isinstance(cell, pa.ListScalar)
        and pa.types.is_floating(cell.type.value_type)
    ):
        return cell.values.to_numpy(zero_copy_only=False)
    return cell.as_py()


def _from_column(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def _to_array(values: Any, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray) and values.ndim == 2:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(
            offsets, _to_array(values.ravel(), data_type.value_type), data_type
        )
    non_null = (
        [value for value in values if value is not None]
        if pa.types.is_list(data_type)
        else []
    )
    if non_null and all(isinstance(value, np.ndarray) for value in non_null):
        offsets = np.cumsum(
            [0, *(0 if value is None else len(value) for value in values)],
            dtype=np.int32,
        )
        elements = _to_array(np.concatenate(non_null), data_type.value_type)
        return pa.ListArray.from_arrays(
            offsets, elements, data_type, mask=pa.array([x is None for x in values])
        )
    if (
        isinstance(values, np.ndarray)
        and values.dtype.kind == "f"
        and not np.isnan(values.sum())
    ):
        return pa.array(values, data_type)
    return pa.array(values, data_type, from_pandas=True)


def _to_batch(keys: list[pa.Scalar], rows: Rows, schema: pa.Schema) -> pa.RecordBatch:
    fields = list(schema)[len(keys) :]
    if isinstance(rows, list):
        rows = {field.name: [row.get(field.name) for row in rows] for field in fields}
    columns = [_to_array(rows[field.name], field.type) for field in fields]
    return pa.RecordBatch.from_arrays(
        [*(pa.repeat(key, len(columns[0])) for key in keys), *columns], schema=schema
    )

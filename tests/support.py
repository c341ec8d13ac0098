"""Helpers for building small input tables and comparing results."""

import io
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from gaugeloom.plans import sql
from gaugeloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def day(number):
    """Return the date `number` days after the start of the study period."""
    return date(2010, 1, 1) + timedelta(int(number))


def midnight(number):
    return datetime.combine(day(number), datetime.min.time())


def write_tables(folder, **tables):
    """Write every table in `SCHEMAS` to Parquet. Tables not passed in are written empty.

    Rows are dicts, or tuples of all columns but the first. The first column defaults to the 1-based row number.
    """
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        records = [
            {schema.names[0]: row_number}
            | (row if isinstance(row, dict) else dict(zip(schema.names[1:], row)))
            for row_number, row in enumerate(tables.get(name, ()), start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_job_sql(name, data_dir):
    """Run a job's SQL statement in DuckDB and return the result as a pandas DataFrame."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql.statement(name)).to_arrow_table().to_pandas()


def plan_of(frame):
    with redirect_stdout(io.StringIO()) as buffer:
        frame.explain("formatted")
    return buffer.getvalue()


def get_folder_size(folder):
    return sum(
        path.stat().st_size for path in Path(folder).rglob("*") if path.is_file()
    )


def concat_station_frames(frames_by_station):
    """Concatenate per-station pandas DataFrames, adding a `station_id` column."""
    return pd.concat(
        frame.assign(station_id=station)
        for station, frame in frames_by_station.items()
        if len(frame)
    )


def rows(frame, *columns):
    """Collect a Spark DataFrame's rows as sorted tuples, nulls first."""
    collected = [
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_frames_equal(actual, expected, rtol=1e-9, atol=1e-9):
    """Assert that two DataFrames contain the same rows, ignoring row and column order."""
    actual, expected = (
        frame if isinstance(frame, pd.DataFrame) else frame.toArrow().to_pandas()
        for frame in (actual, expected)
    )
    assert sorted(actual.columns) == sorted(expected.columns)
    assert len(actual) == len(expected)
    array_cols = [
        name
        for name in actual
        if actual[name].map(lambda cell: isinstance(cell, np.ndarray)).any()
    ]
    exact_cols = [
        name
        for name in actual
        if name not in array_cols and actual[name].dtype.kind != "f"
    ]
    sort_cols = exact_cols + [
        name for name in actual if name not in array_cols + exact_cols
    ]
    actual, expected = (
        frame.sort_values(sort_cols, ignore_index=True) for frame in (actual, expected)
    )
    for name in actual:
        left, right = actual[name], expected[name]
        if name in array_cols:
            assert left.map(np.shape).tolist() == right.map(np.shape).tolist(), name
            left, right = (
                pd.Series(np.concatenate(column.dropna().tolist()))
                for column in (left, right)
            )
        if left.dtype.kind == "f":
            np.testing.assert_allclose(
                left, right.astype(float), rtol=rtol, atol=atol, err_msg=name
            )
        else:
            pd.testing.assert_series_equal(
                left, right, check_dtype=False, check_exact=True, obj=name
            )

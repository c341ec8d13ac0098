"""Daily model input packed into one row per station, from which features are rebuilt inside the training task.

This avoids sorting, buffering and converting a Spark row for every day. Row size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from gaugeloom.operators.blocks import (
    Block,
    Rows,
    Step,
    as_block,
    apply_per_packed_group,
)
from gaugeloom.operators.keyed import distribute


@dataclass(frozen=True)
class StationDays:
    """Packed station rows and the function that unpacks them.

    `unpack` converts one of the `rows` to measured_on, features, actual and is_test in date order, or returns None.
    `value_type` is the SQL type of `actual`.
    """

    rows: DataFrame
    unpack: Callable[[pa.RecordBatch], Block | None]
    value_type: str

    @classmethod
    def of(cls, days: DataFrame | StationDays) -> StationDays:
        """Pack a DataFrame with one row per station and day. An existing StationDays is returned unchanged."""
        if isinstance(days, cls):
            return days
        value_cols = days.drop("station_id", "measured_on").columns
        sorted_days = sort_array(
            collect_list(struct("measured_on", *value_cols))
        ).alias("days")
        packed = distribute(days, "station_id").groupBy("station_id").agg(sorted_days)
        return cls(packed, _unpack_days, days.schema["actual"].dataType.simpleString())

    def refined(self, refine: Callable[[Block], Block]) -> StationDays:
        """Return a copy that adds or replaces the columns returned by `refine` when unpacking."""
        unpack = self.unpack
        return replace(
            self, unpack=lambda row: (block := unpack(row)) and block | refine(block)
        )

    def apply(self, func: Step, schema: str) -> DataFrame:
        """Apply `func` to each station's daily data and return the output rows with their station_id."""
        return self.apply_together(partial(map, func), schema)

    def apply_together(
        self, batch_func: Callable[[Iterator[Block]], Iterable[Rows]], schema: str
    ) -> DataFrame:
        """Like `apply`, but pass an iterator of stations to a function that benefits from batching."""
        return apply_per_packed_group(
            self.rows, ["station_id"], self.unpack, batch_func, schema
        )


def _unpack_days(row: pa.RecordBatch) -> Block:
    return as_block(pa.Table.from_struct_array(row["days"][0].values))

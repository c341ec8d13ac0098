"""Incrementally update daily level changes and their lag features as readings and corrections arrive."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gaugeloom.domain import TARGET_EXPR
from gaugeloom.functions.dates import year_month_key
from gaugeloom.operators.features import day_steps
from gaugeloom.operators.keyed import distribute, date_range_predicate
from gaugeloom.session import run_concurrently, ship_package
from gaugeloom.sources.folders import Folder
from gaugeloom.streaming.jobs import BatchwiseJob
from gaugeloom.streaming.upserts import UpsertTable

_STATION_DAY_KEY = ["station_id", "measured_on"]
_MIN_DAYS_PER_MONTH = 28


class LevelLagStream(BatchwiseJob):
    """Maintains the level, change and lagged changes per station and day in `features` from a stream of measurements.

    `levels` stores the most recently loaded reading for each day. A changed level affects its own day and the next
    max_shift + 1 days, so only those rows are recomputed and upserted. Both tables are partitioned by month.
    """

    def __init__(self, folder: Folder, max_shift: int = 20):
        super().__init__(folder)
        self.shifts = day_steps(1, max_shift)
        self.reach = self.shifts[-1] + 1
        base_schema = "station_id bigint, measured_on date, level double"
        self.levels = UpsertTable(
            folder / "levels",
            f"{base_schema}, measurement_id bigint",
            _STATION_DAY_KEY,
            partition=year_month_key("measured_on"),
            order="measurement_id DESC, batch_id",
            cluster_by="measured_on",
        )
        self.features = UpsertTable(
            folder / "features",
            f"{base_schema}, level_diff double, change_lags array<double>",
            _STATION_DAY_KEY,
            partition=year_month_key("measured_on"),
            cluster_by="measured_on",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        date_filter, _ = run_concurrently(
            self.folder.spark,
            lambda: date_range_predicate(batch, "measured_on", margin=self.reach),
            lambda: self.levels.upsert(_get_latest_levels(batch), batch_id),
        )
        changed_levels = self.levels.written_by(batch_id)
        date_ranges = changed_levels.groupBy("station_id").agg(
            expr(f"min(measured_on) - {self.reach} AS first_day"),
            expr(f"max(measured_on) + {self.reach} AS last_day"),
        )

        def filter_to_date_ranges(df: DataFrame) -> DataFrame:
            joined = df.filter(date_filter).join(date_ranges, "station_id")
            return distribute(
                joined.filter("measured_on BETWEEN first_day AND last_day"),
                "station_id",
            )

        months = _get_nearby_months(self.levels.touched_by(batch_id), self.reach)
        self.features.upsert(
            self._revised(
                self.levels.read(filter_to_date_ranges, partitions=months), batch_id
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.features.read().drop("batch_id")

    def _revised(self, levels: DataFrame, batch_id: int) -> DataFrame:
        """Recompute the feature rows whose lookback window includes a level written by this batch."""
        shifts = np.array(self.shifts)
        lookback_days = self.reach

        def recompute_features(station: pa.Table) -> pa.Table:
            station = station.sort_by("measured_on")
            days = station["measured_on"].cast(pa.int32()).to_numpy()
            level = station["level"].combine_chunks()
            level_diff = pc.subtract(level, _lookup_by_day(level, days, days - 1))
            last_change = np.maximum.accumulate(
                np.where(station["batch_id"].to_numpy() == batch_id, days, -np.inf)
            )
            is_affected = days <= last_change + lookback_days
            lags = _lookup_by_day(
                level_diff, days, (days[is_affected, None] - shifts).ravel()
            )
            lags = pa.ListArray.from_arrays(
                np.arange(0, len(lags) + 1, len(shifts), np.int32), lags
            )
            features = station.drop_columns("batch_id").append_column(
                "level_diff", level_diff
            )
            return features.filter(is_affected).append_column("change_lags", lags)

        ship_package(levels.sparkSession)
        # Each station has at most one row per day here, so group size is bounded by the date range.
        by_station = levels.select(*_STATION_DAY_KEY, "level", "batch_id").groupBy(
            "station_id"
        )
        return by_station.applyInArrow(recompute_features, self.features.schema)


def _lookup_by_day(
    values: pa.Array, days: np.ndarray, lookup_days: np.ndarray
) -> pa.Array:
    """Return each lookup day's value, or null if missing. `days` must be sorted; no lookup day may exceed its last."""
    indices = days.searchsorted(lookup_days)
    return values.take(pa.array(indices, mask=days[indices] != lookup_days))


def _get_nearby_months(months: list[int], n_days: int) -> set[int]:
    """Return the YYYYMM keys of the given months and of any month that may fall within `n_days` of them."""
    margin = math.ceil(n_days / _MIN_DAYS_PER_MONTH)
    ordinals = {
        month // 100 * 12 + month % 100 - 1 + offset
        for month in months
        for offset in range(-margin, margin + 1)
    }
    return {ordinal // 12 * 100 + ordinal % 12 + 1 for ordinal in ordinals}


def _get_latest_levels(measurements: DataFrame) -> DataFrame:
    """Return the most recently loaded non-null target per station and day, with its measurement_id."""
    return (
        measurements.filter(f"{TARGET_EXPR} IS NOT NULL")
        .groupBy(*_STATION_DAY_KEY)
        .agg(
            expr(f"max_by({TARGET_EXPR}, measurement_id) AS level"),
            F.max("measurement_id").alias("measurement_id"),
        )
    )

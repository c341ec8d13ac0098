"""Lagged and rolling-mean features.

Small feature sets are computed with window functions on daily rows. A full grid has thousands of features, too many
to shuffle or store, so each task that needs it recomputes it from the station's few base series.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from gaugeloom.domain import CONSTANT_RANGE_TOLERANCE
from gaugeloom.operators.blocks import Block, apply_per_row

LEVEL_SERIES = ("level", "level_diff")
# If present, this series replaces the level change as the prediction target. No features are derived from it.
LABEL_SERIES = "label"

# (upper bound, step) pairs: shifts and windows use multiples of the step up to each bound, so larger ones are sparser.
DAY_STEPS = ((10, 1), (50, 5), (100, 10), (500, 50), (1000, 100))

_NAME = re.compile(r"(.*?)(?:_shift_(\d+)d)?(?:_average_(\d+)d)?")
_FEATURES_PER_CHUNK = 32


def day_steps(min_days: int, max_days: int) -> list[int]:
    """Return the shifts or window lengths between two inclusive bounds: 1 to 10, 15 to 50 by 5, and so on."""
    steps, start = [], 0
    for bound, step in DAY_STEPS:
        steps += range(start + step, bound + 1, step)
        start = bound
    return [days for days in steps if min_days <= days <= max_days]


@dataclass(frozen=True)
class Feature:
    """The rolling mean of a base series over `window` days, lagged by `shift` days."""

    base: str
    shift: int = 0
    window: int = 1

    @cached_property
    def name(self) -> str:
        shift_suffix = f"_shift_{self.shift}d" if self.shift else ""
        return (
            self.base
            + shift_suffix
            + (f"_average_{self.window}d" if self.window > 1 else "")
        )

    @property
    def lags(self) -> range:
        return range(self.shift, self.shift + self.window)

    @staticmethod
    def named(name: str) -> Feature:
        base, shift, window = _NAME.fullmatch(name).groups()
        return Feature(base, int(shift or 0), int(window or 1))


@dataclass(frozen=True)
class FeatureGrid:
    """All combinations of base series, shift and rolling-mean window, including plain lags.

    Level changes (and levels, if `with_level` is set) are lagged by at least `horizon` days, because later values are
    not available at forecast time. `warm_up` is the number of leading days to drop; by default, only those for
    which some feature is undefined.
    """

    max_shift: int = 20
    max_average: int = 20
    horizon: int = 1
    with_level: bool = False
    warm_up: int | None = None

    def __post_init__(self) -> None:
        max_days = DAY_STEPS[-1][0]
        if not (
            0 <= self.max_shift <= max_days
            and 1 <= self.max_average <= max_days
            and self.horizon >= 1
        ):
            raise ValueError(
                f"max_shift must lie in 0..{max_days}, max_average in 1..{max_days}, and horizon above 0"
            )
        if self.warm_up is None:
            object.__setattr__(self, "warm_up", self.max_shift + self.max_average - 1)

    def features(self, series_names: Iterable[str]) -> tuple[Feature, ...]:
        """Return the features for a station with the given series, sorted by name."""
        return _grid_features(
            self, frozenset(series_names).difference(LEVEL_SERIES, [LABEL_SERIES])
        )

    def attach(self, packed_df: DataFrame) -> DataFrame:
        """Add the `grid` column read by the grid operators, dropping packed series too short for the warm-up."""
        fields_sql = ", ".join(
            f"'{name}', {value}" for name, value in vars(self).items()
        )
        return packed_df.filter(
            f"datediff(date_to, date_from) > {self.warm_up}"
        ).selectExpr("*", f"named_struct({fields_sql}) AS grid")


@cache
def _grid_features(grid: FeatureGrid, measures: frozenset[str]) -> tuple[Feature, ...]:
    shifts = {measure: [0, *day_steps(1, grid.max_shift)] for measure in measures}
    for base in LEVEL_SERIES if grid.with_level else ("level_diff",):
        shifts[base] = day_steps(grid.horizon, grid.max_shift)
    windows = day_steps(1, grid.max_average)
    features = (
        Feature(base, shift, window)
        for base in shifts
        for shift in shifts[base]
        for window in windows
    )
    return tuple(sorted(features, key=lambda feature: feature.name))


class FeatureValues:
    """One station's feature values for the days after the warm-up period.

    Only one rolling mean per base and window is computed; every shift is a view into it.
    """

    def __init__(
        self,
        series: Mapping[str, np.ndarray],
        features: Sequence[Feature],
        warm_up: int,
    ):
        self.names = [feature.name for feature in features]
        self.level = series["level"][warm_up:]
        self.change = series.get(LABEL_SERIES, series["level_diff"])[warm_up:]
        bases, self._base = np.unique(
            [feature.base for feature in features], return_inverse=True
        )
        windows, self._window = np.unique(
            [feature.window for feature in features], return_inverse=True
        )
        self._start = warm_up - np.array([feature.shift for feature in features])

        values = np.array([series[base] for base in bases])
        sums, means = np.zeros_like(values), []
        for lag in range(windows.max()):
            sums[:, lag:] += values[:, : values.shape[1] - lag]
            if lag + 1 in windows:
                means.append(sums / (lag + 1))
        self._views = sliding_window_view(np.array(means), len(self.change), axis=2)

    @staticmethod
    def of_grid(row: Block) -> FeatureValues:
        """Compute all features for a packed row with a `grid` column."""
        grid = FeatureGrid(**row["grid"])
        return FeatureValues(row["series"], grid.features(row["series"]), grid.warm_up)

    def by_feature(self, indices: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Return a new matrix with one row per selected feature."""
        return self._views[
            self._window[indices], self._base[indices], self._start[indices]
        ]

    def by_day(self) -> np.ndarray:
        """Return a new matrix with one row per day."""
        matrix = np.empty((len(self.change), len(self.names)))
        for start, chunk in zip(
            range(0, len(self.names), _FEATURES_PER_CHUNK), self.chunks()
        ):
            matrix[:, start : start + len(chunk)] = chunk.T
        return matrix

    def chunks(self) -> Iterator[np.ndarray]:
        """Yield all features in order, in chunks with one row per feature."""
        for start in range(0, len(self.names), _FEATURES_PER_CHUNK):
            yield self.by_feature(slice(start, start + _FEATURES_PER_CHUNK))


def grid_rows(grid_df: DataFrame) -> DataFrame:
    """Return one row per station and day after the warm-up, with level, level_diff and the array of all features."""

    def expand_row(row: Block) -> dict:
        values = FeatureValues.of_grid(row)
        dates = np.datetime64(row["date_to"]) - np.arange(len(values.change))[::-1]
        return {
            "measured_on": dates,
            "level": values.level,
            "level_diff": values.change,
            "features": values.by_day(),
        }

    schema = "measured_on date, level double, level_diff double, features array<double>"
    return apply_per_row(
        grid_df.select("station_id", "date_to", "series", "grid"),
        ["station_id"],
        expand_row,
        schema,
    )


def with_features(daily_df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Add a column per feature to gap-free daily rows. A feature is null if any input day is null or missing."""
    derived_features = [
        feature for feature in dict.fromkeys(features) if feature.name != feature.base
    ]
    lags = sorted(
        {(feature.base, lag) for feature in derived_features for lag in feature.lags}
    )
    over_sql = "OVER (PARTITION BY station_id ORDER BY measured_on)"
    lagged_df = daily_df.selectExpr(
        "*",
        *(f"lag({base}, {lag}) {over_sql} AS {base}_lag_{lag}" for base, lag in lags),
    )
    mean_exprs = (
        f"({' + '.join(f'{feature.base}_lag_{lag}' for lag in feature.lags)}) / {feature.window} AS {feature.name}"
        for feature in derived_features
    )
    return lagged_df.selectExpr(*daily_df.columns, *mean_exprs)


def feature_array(features: Sequence[Feature]) -> str:
    return f"array({', '.join(feature.name for feature in features)})"


def min_max_scale_features(
    df: DataFrame, n_features: int, fit_condition: str = "true"
) -> DataFrame:
    """Min-max scale each element of `features` to 0..1 per station. Constant features become 0.

    The minimum and maximum are computed over the rows that match the SQL predicate `fit_condition`.
    """
    indices = range(n_features)
    bound_exprs = (
        f"{agg_fn}(if({fit_condition}, features[{i}], NULL)) OVER (PARTITION BY station_id) AS {agg_fn}_{i}"
        for i in indices
        for agg_fn in ("min", "max")
    )
    scaled_sql = ", ".join(
        f"if(max_{i} - min_{i} < {CONSTANT_RANGE_TOLERANCE}, 0D, (features[{i}] - min_{i}) / (max_{i} - min_{i}))"
        for i in indices
    )
    columns = (
        f"array({scaled_sql}) AS features" if name == "features" else name
        for name in df.columns
    )
    return df.selectExpr("*", *bound_exprs).selectExpr(*columns)

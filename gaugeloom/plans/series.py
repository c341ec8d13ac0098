"""Alignment, imputation and lag features for each station's daily level, level change and weather series."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugeloom.domain import STUDIED_MEASURES, STUDY_SCOPE, Scope
from gaugeloom.operators import imputation
from gaugeloom.operators.features import (
    LEVEL_SERIES,
    Feature,
    day_steps,
    feature_array,
    with_features,
)
from gaugeloom.operators.keyed import distribute
from gaugeloom.operators.series import by_day, station_series
from gaugeloom.sources.tables import Store


def fused_series(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE
) -> DataFrame:
    """Align each station's level, level change and weather by date. All feature and model jobs build on this series.

    Returns one row per station and day from the period's second day onward, for stations with a level in the period.
    """
    measures = scope.measures or STUDIED_MEASURES
    series_df = station_series(Store(spark, data_dir), scope, measures)
    return by_day(series_df, [*LEVEL_SERIES, *measures], keep=["archive"])


def missing_value_profile(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE
) -> DataFrame:
    """Count missing values per station and column, and flag the complete stations eligible for experiments."""
    return (
        station_series(Store(spark, data_dir), scope)
        .selectExpr(
            "*",
            "aggregate(map_values(missing), 0L, (so_far, n) -> so_far + n) AS station_missing",
        )
        .selectExpr(
            "station_id",
            "station_missing",
            "is_complete",
            "explode(missing) AS (column_name, n)",
        )
        .selectExpr(
            "station_id",
            "column_name",
            "bigint(n) AS n_missing",
            "station_missing",
            "is_complete",
        )
    )


def impute_series(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE
) -> DataFrame:
    """Impute missing values in each station's fused series by local quadratic interpolation, and zero-fill the rest."""
    measures = scope.measures or STUDIED_MEASURES
    return imputation.imputed_days(
        Store(spark, data_dir), scope, measures, imputation.fill_by_parabola
    )


def impute_smoothing_spline(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = STUDY_SCOPE,
    smoothing: float = 1.0,
) -> DataFrame:
    """Impute missing values in each station's fused series with a quadratic smoothing spline, and zero-fill the rest.

    Observed values are preserved. Leading and trailing gaps are zero-filled, not extrapolated.
    Higher `smoothing` makes the spline less sensitive to individual observations.
    """
    impute_fn = partial(imputation.fill_by_spline, smoothing=smoothing)
    return imputation.imputed_days(
        Store(spark, data_dir), scope, scope.measures or STUDIED_MEASURES, impute_fn
    )


def lags_and_rolling_means(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = STUDY_SCOPE,
    max_days: int = 20,
    horizon: int = 3,
) -> DataFrame:
    """Compute lagged level changes and rolling means of precipitation and level change.

    The level change means are lagged by `horizon` days. Windows never span a gap in the data.
    """
    windows = day_steps(2, max_days)
    feature_groups = {
        "change_lags": [
            Feature("level_diff", shift) for shift in day_steps(1, max_days)
        ],
        "rain_means": [Feature("precipitation", 0, window) for window in windows],
        "lagged_change_means": [
            Feature("level_diff", horizon, window) for window in windows
        ],
    }
    daily_df = _daily_features(
        Store(spark, data_dir),
        scope,
        [feature for group in feature_groups.values() for feature in group],
    )
    array_exprs = (
        f"{feature_array(features)} AS {name}"
        for name, features in feature_groups.items()
    )
    return daily_df.selectExpr("station_id", "measured_on", *array_exprs)


def normalised_series(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE
) -> DataFrame:
    """Max-abs scale each station's level change, three-day mean precipitation and four-day mean cloud cover."""
    features_by_alias = {
        "change_norm": Feature("level_diff"),
        "rain_norm": Feature("precipitation", window=3),
        "cloud_norm": Feature("cloud_cover_avg", window=4),
    }
    normalised_exprs = (
        f"try_divide({feature.name}, max(abs({feature.name})) OVER (PARTITION BY station_id)) AS {name}"
        for name, feature in features_by_alias.items()
    )
    daily_df = _daily_features(
        Store(spark, data_dir), scope, list(features_by_alias.values())
    )
    return daily_df.selectExpr("station_id", "measured_on", *normalised_exprs)


def _daily_features(store: Store, scope: Scope, features: list[Feature]) -> DataFrame:
    base_cols = list(dict.fromkeys(feature.base for feature in features))
    series_df = station_series(
        store, scope, [col for col in base_cols if col not in LEVEL_SERIES]
    )
    return with_features(
        by_day(distribute(series_df, "station_id"), base_cols), features
    )

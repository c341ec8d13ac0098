"""Feature tables and cross-validation folds for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gaugeloom.domain import ARCHIVE_MEASURES, STUDY_SCOPE, GROUNDWATER_SCOPE, Scope
from gaugeloom.operators import folds
from gaugeloom.operators.features import FeatureGrid, grid_rows, min_max_scale_features
from gaugeloom.operators.grids import complete_grids
from gaugeloom.operators.model_table import HAND_PICKED_FEATURES, build_model_rows
from gaugeloom.operators.series import level_changes
from gaugeloom.sources.tables import Store


def feature_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = GROUNDWATER_SCOPE,
    max_shift: int = 20,
    max_average: int = 20,
) -> DataFrame:
    """Build the full grid of lagged and rolling-mean features for every complete station of an archive.

    The ordered feature names are stored in the column metadata, which is preserved in Parquet:
    `result.schema["features"].metadata["names"]`.
    """
    measures = scope.measures or ARCHIVE_MEASURES.get(scope.archive)
    if not measures:
        raise ValueError(
            "all rows must have the same features, so the scope needs an archive or measures"
        )
    grid = FeatureGrid(max_shift, max_average)
    features_df = grid_rows(complete_grids(Store(spark, data_dir), scope, grid))
    return features_df.withMetadata(
        "features", {"names": [feature.name for feature in grid.features(measures)]}
    )


def model_table(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE
) -> DataFrame:
    """Build the table of twelve hand-picked features, with targets and a chronological holdout split."""
    features_df = build_model_rows(Store(spark, data_dir), scope).drop("archive")
    return features_df.withMetadata(
        "features", {"names": [feature.name for feature in HAND_PICKED_FEATURES]}
    )


def scale_features(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = STUDY_SCOPE,
    training_only: bool = False,
) -> DataFrame:
    """Min-max scale each station's hand-picked features to [0, 1] for distance-based and gradient-based models.

    With `training_only`, the scaler is fitted on the training rows only, so test values may fall outside [0, 1].
    """
    fit_condition = "NOT is_test" if training_only else "true"
    scaled_df = min_max_scale_features(
        build_model_rows(Store(spark, data_dir), scope),
        len(HAND_PICKED_FEATURES),
        fit_condition,
    )
    return scaled_df.selectExpr("station_id", "measured_on", "features AS scaled")


def time_series_folds(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE
) -> DataFrame:
    """Assign each station's days to expanding-window train, validation and test splits in steps of about a year.

    The first five splits have too little history and are skipped.
    """
    role_expr = """CASE WHEN day_no >= test_start THEN 'test'
                   WHEN day_no >= test_start - n_validate THEN 'validate' ELSE 'train' END"""
    return (
        _days_with_change(spark, data_dir, scope)
        .selectExpr(
            "*",
            f"inline({folds.expanding_folds('size(days)', folds.yearly_splits('size(days)'))})",
        )
        .selectExpr(
            "* EXCEPT (days)",
            "posexplode(slice(days, 1, used_end)) AS (day_no, measured_on)",
        )
        .selectExpr("station_id", "fold", "measured_on", f"{role_expr} AS fold_role")
    )


def contiguous_folds(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE
) -> DataFrame:
    """Split each station's days into contiguous folds of about a year, for unshuffled cross-validation."""
    return (
        _days_with_change(spark, data_dir, scope)
        .selectExpr(
            "*",
            f"inline({folds.contiguous_folds('size(days)', folds.yearly_splits('size(days)'))})",
        )
        .selectExpr(
            "station_id",
            "explode(slice(days, test_start + 1, test_end - test_start)) AS measured_on",
            "fold",
        )
    )


def _days_with_change(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    """Return one row per station with `days`, a sorted array of the dates with a non-null level_diff."""
    changes_df = level_changes(Store(spark, data_dir), scope).filter(
        "level_diff IS NOT NULL"
    )
    return changes_df.groupBy("station_id").agg(
        expr("sort_array(collect_list(measured_on)) AS days")
    )

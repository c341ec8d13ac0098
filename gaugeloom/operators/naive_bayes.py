"""Per-station Naive Bayes classifiers, fitted with an aggregation and applied with a join.

Both classifiers read model rows (station_id, measured_on, features, label, is_test). Input already partitioned by
station needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from gaugeloom.estimators.linear import VARIANCE_SMOOTHING

_STATION_WINDOW = "OVER (PARTITION BY station_id)"


def predict_gaussian(rows: DataFrame, n_features: int) -> DataFrame:
    """Predict each test day's label with Gaussian Naive Bayes."""
    indices = range(n_features)
    moments = (
        f"{name}(features[{i}]) AS {name}_{i}"
        for i in indices
        for name in ("avg", "var_pop")
    )
    # Law of total variance: station-wide variance is the mean within-class variance plus the variance of class means.
    total_variances = (
        f"sum(prior * (var_pop_{i} + pow(avg_{i} - mean_{i}, 2))) {_STATION_WINDOW}"
        for i in indices
    )
    class_stats = (
        _aggregate_by_label(rows, *moments)
        .selectExpr(
            "*",
            *(f"sum(prior * avg_{i}) {_STATION_WINDOW} AS mean_{i}" for i in indices),
        )
        .selectExpr("*", f"greatest(0D, {', '.join(total_variances)}) AS widest")
        .selectExpr(
            "*", f"{VARIANCE_SMOOTHING} * if(widest > 1e-24, widest, 1D) AS smoothing"
        )
        .selectExpr("*", *(f"var_pop_{i} + smoothing AS variance_{i}" for i in indices))
        .selectExpr(
            "*",
            f"ln(prior) - ({' + '.join(f'ln(variance_{i})' for i in indices)}) / 2 AS base_score",
        )
    )
    squared_distance = " + ".join(
        f"(features[{i}] - avg_{i}) * (features[{i}] - avg_{i}) / variance_{i}"
        for i in indices
    )
    return _select_best_labels(
        rows, class_stats, f"base_score - ({squared_distance}) / 2"
    )


def predict_multinomial(rows: DataFrame, n_features: int) -> DataFrame:
    """Predict each test day's label with multinomial Naive Bayes and Laplace smoothing.

    Features are treated as counts and must be non-negative.
    """
    indices = range(n_features)
    class_stats = (
        _aggregate_by_label(
            rows, *(f"sum(features[{i}]) + 1 AS mass_{i}" for i in indices)
        )
        .selectExpr("*", f"{' + '.join(f'mass_{i}' for i in indices)} AS mass")
        .selectExpr(
            "*",
            "ln(prior) AS base_score",
            *(f"ln(mass_{i} / mass) AS weight_{i}" for i in indices),
        )
    )
    return _select_best_labels(
        rows,
        class_stats,
        f"base_score + {' + '.join(f'features[{i}] * weight_{i}' for i in indices)}",
    )


def _aggregate_by_label(rows: DataFrame, *aggregates: str) -> DataFrame:
    return (
        rows.filter("NOT is_test")
        .groupBy("station_id", "label")
        .agg(count("*").alias("n_days"), *map(expr, aggregates))
        .selectExpr("*", f"n_days / sum(n_days) {_STATION_WINDOW} AS prior")
    )


def _select_best_labels(
    rows: DataFrame, class_stats: DataFrame, score_expr: str
) -> DataFrame:
    """Select the station's highest-scoring label for each test day; ties go to the smaller label."""
    return (
        rows.filter("is_test")
        .selectExpr("station_id", "measured_on", "features", "label AS actual")
        .join(class_stats.hint("merge"), "station_id")
        .selectExpr(
            "station_id", "measured_on", "actual", "label", f"{score_expr} AS score"
        )
        .groupBy("station_id", "measured_on", "actual")
        .agg(expr("min(struct(-score AS cost, label)).label AS predicted"))
    )

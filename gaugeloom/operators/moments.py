"""Compute means and covariances as mergeable aggregates, and fit linear models from these sufficient statistics.

Each task aggregates its own rows and Spark merges the partial moments, so a model can be fitted on any number of rows
in one scan. The partial moments are mean-centred, so a large offset causes no loss of precision.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    expr,
)

from gaugeloom.domain import CONSTANT_RANGE_TOLERANCE
from gaugeloom.estimators.linear import LeastSquares
from gaugeloom.estimators.methods import Method
from gaugeloom.operators.blocks import Block, apply_per_group

# Eigenvalues of the feature correlation matrix below this threshold are treated as exact collinearity.
_COLLINEARITY_TOLERANCE = 1e-12


def moment_table(
    rows: DataFrame,
    keys: Sequence[str],
    vector_col: str,
    n_variables: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute n, mean, span and covariances per key and `variable`, an index into the array column `vector_col`.

    `span` is the variable's range (max - min). `extra_aggs` are additional aggregates over each key's rows.
    """
    exploded = rows.selectExpr("*", f"posexplode({vector_col}) AS (variable, value)")
    return exploded.groupBy(*keys, "variable").agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        expr("max(value) - min(value) AS span"),
        array(
            *(covar_pop("value", col(vector_col)[i]) for i in range(n_variables))
        ).alias("covariances"),
        *extra_aggs,
    )


@dataclass(frozen=True)
class Moments:
    """Moments of a dataset's features and target. The target is the last variable."""

    n: int
    mean: np.ndarray
    span: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of(cls, moment_rows: Block, mask: np.ndarray) -> Moments:
        """Build from the moment table rows selected by `mask`, which must be sorted by variable."""
        return cls(
            moment_rows["n"][mask].max(initial=0),
            *(moment_rows[name][mask] for name in ("mean", "span", "covariances")),
        )

    def fit(self, model: LeastSquares) -> tuple[float, np.ndarray]:
        """Return the intercept and slopes that the model would learn from the original rows."""
        slopes = model.fit(*self._equivalent_rows()).slopes
        return self.mean[-1] - self.mean[:-1] @ slopes, slopes

    def scores(self, intercept: float, slopes: np.ndarray) -> dict[str, float | None]:
        """Return a linear model's rmse and r2. Both are None for an empty dataset; r2 is None for a constant target."""
        if self.n == 0:
            return {"rmse": None, "r2": None}
        weights = np.append(slopes, -1)
        mse = (
            max(weights @ self.covariances @ weights, 0)
            + (intercept + weights @ self.mean) ** 2
        )
        return {
            "rmse": np.sqrt(mse),
            "r2": 1 - mse / self.covariances[-1, -1] if self.span[-1] > 0 else None,
        }

    def _equivalent_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a small, centred synthetic dataset with proportional covariances, which yields the same slopes.

        Each principal axis contributes a row and its negation. Constant features are 0, and collinearity is preserved.
        """
        std = np.sqrt(self.covariances.diagonal()[:-1]) * (
            self.span[:-1] >= CONSTANT_RANGE_TOLERANCE
        )
        scale = 1 / np.where(std > 0, std, np.inf)
        eigenvalues, axes = np.linalg.eigh(
            self.covariances[:-1, :-1] * np.outer(scale, scale)
        )
        axis_std = np.sqrt(eigenvalues[eigenvalues > _COLLINEARITY_TOLERANCE])
        axes = axes.T[eigenvalues > _COLLINEARITY_TOLERANCE]
        targets = axes @ (self.covariances[:-1, -1] * scale) / axis_std
        axis_rows = np.column_stack(
            [axes * axis_std[:, None] * std, targets]
        ) * np.sqrt(self.n * len(std))
        rows = np.vstack([axis_rows, -axis_rows, np.zeros(axis_rows.shape[1])])
        return rows[:, :-1], rows[:, -1]


def fit_pooled_models(
    rows: DataFrame, group_col: str, n_features: int, methods: Sequence[Method]
) -> DataFrame:
    """Fit each linear method per value of `group_col`, and return its coefficients and test scores.

    The model rows are scanned once. Errors are computed from the test set's moments, without per-row predictions.
    Groups with no training rows are skipped.
    """
    if unsupported := [
        method.name
        for method in methods
        if not isinstance(method.factory()(), LeastSquares)
    ]:
        raise ValueError(f"moments do not determine the models of {unsupported}")

    def fit_group(moment_rows: Block) -> list[dict]:
        training = Moments.of(moment_rows, ~moment_rows["is_test"])
        test = Moments.of(moment_rows, moment_rows["is_test"])
        counts = {
            "n_stations": moment_rows["n_stations"].max(),
            "n_train": training.n,
            "n_test": test.n,
        }
        fitted = (
            (method.name, *training.fit(method.factory()()))
            for method in methods
            if training.n
        )
        return [
            {
                "method": name,
                **counts,
                "intercept": intercept,
                "slopes": slopes,
                **test.scores(intercept, slopes),
            }
            for name, intercept, slopes in fitted
        ]

    vector_rows = rows.withColumn("vector", expr("concat(features, array(level_diff))"))
    n_stations = count_distinct("station_id").alias("n_stations")
    moments = moment_table(
        vector_rows, [group_col, "is_test"], "vector", n_features + 1, n_stations
    )
    schema = """method string, n_stations bigint, n_train bigint, n_test bigint, intercept double,
                slopes array<double>, rmse double, r2 double"""
    return apply_per_group(moments, [group_col], ["variable"], fit_group, schema)

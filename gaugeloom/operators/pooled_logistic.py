"""Distributed logistic regression with one model per archive, represented as a small table of weights.

Models are fitted one-vs-rest by Newton's method, with L2 regularisation on all weights including the intercept. Each
iteration is one scan for all archives and labels: Spark sums the loss, gradient and Hessian of each, and the driver
solves a linear system sized by the number of features. The training rows are not copied, cached or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, sort_array

from gaugeloom.functions.arrays import let, total
from gaugeloom.operators.blocks import as_block
from gaugeloom.operators.keyed import broadcast_if_small
from gaugeloom.session import local_table, ship_package

# A fit converges once a step's expected relative loss reduction falls below this, well before the iteration limit.
_TOLERANCE = 1e-8
_MAX_PASSES = 1000
# Weights are rounded to this many decimals, so that floating-point error does not break ties between labels.
_DECIMALS = 12


def fit_weights(training: DataFrame, n_features: int, cost: float = 1.0) -> DataFrame:
    """Fit `weights` per archive and label on materialised model rows. The last weight is the intercept.

    The weights minimise `cost` times the summed logistic loss plus half their squared norm. An archive with only one
    label gets zero weights.
    """
    if not cost > 0:
        raise ValueError("the cost must be above zero")
    ship_package(spark := training.sparkSession)
    archive_labels = (
        training.groupBy("archive")
        .agg(sort_array(collect_set("label")))
        .dropna(subset="archive")
        .collect()
    )
    solvers = {
        archive: _NewtonSolver(labels, n_features + 1, cost)
        for archive, labels in archive_labels
    }
    for _ in range(_MAX_PASSES):
        if not (
            unconverged := {
                archive: solver
                for archive, solver in solvers.items()
                if not solver.is_done.all()
            }
        ):
            break
        for archive, sums in _aggregate_terms(training, unconverged).collect():
            solvers[archive].advance(np.array(sums))
    weight_rows = (
        (archive, label, label_weights.round(_DECIMALS).tolist())
        for archive, solver in solvers.items()
        for label, label_weights in zip(solver.labels, solver.weights)
    )
    return local_table(
        spark, weight_rows, "archive string, label int, weights array<double>"
    )


def with_predictions(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Add `predicted`, the label with the highest linear score; ties go to the smallest label.

    Rows whose archive has no weights are dropped.
    """
    models = weights.groupBy("archive").agg(
        expr("sort_array(collect_list(struct(label, weights))) AS model")
    )
    score = total(
        "zip_with(features, weights, (value, weight) -> coalesce(value, 1) * weight)"
    )
    best_label = (
        "element_at(model.label, int(array_position(scores, array_max(scores))))"
    )
    predicted = let(
        "scores", f"transform(model.weights, weights -> {score})", best_label
    )
    rows_with_model = rows.join(broadcast_if_small(models), "archive")
    return rows_with_model.selectExpr("* EXCEPT (model)", f"{predicted} AS predicted")


class _NewtonSolver:
    """Newton solver for all labels of one archive. `weights` holds the next iterate to evaluate, one row per label."""

    def __init__(self, labels: Sequence[int], width: int, cost: float):
        self.labels, self.cost = list(labels), cost
        self.weights, self._steps = np.zeros((2, len(labels), width))
        self._losses = np.full(len(labels), np.inf)
        self.is_done = np.full(len(labels), len(labels) == 1)

    def terms(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return this batch's contribution to each label's loss, gradient and Hessian as one flat array."""
        x = np.column_stack([features, np.ones(len(labels))])
        signs = np.where(np.c_[self.labels] == labels, 1.0, -1.0)
        margins = signs * (self.weights @ x.T)
        losses = np.log1p(np.exp(-np.abs(margins))) - np.minimum(margins, 0)
        error_probs = -np.expm1(-losses)
        hessians = [
            ((x.T * variances) @ x).ravel()
            for variances in error_probs * (1 - error_probs)
        ]
        return np.column_stack(
            [losses.sum(axis=1), -(signs * error_probs) @ x, hessians]
        ).ravel()

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step using the aggregated terms, or backtrack by halving the last step if the loss increased."""
        width = self.weights.shape[1]
        sums = self.cost * sums.reshape(len(self.labels), -1)
        if not np.isfinite(sums).all():
            raise ValueError("the features must be finite")
        for label_idx in np.flatnonzero(~self.is_done):
            weights = self.weights[label_idx]
            step = self._steps[label_idx]
            loss, gradient, hessian = np.split(sums[label_idx], [1, width + 1])
            if (loss := loss[0] + weights @ weights / 2) > self._losses[label_idx]:
                step /= 2
                weights -= step
                continue
            gradient = gradient + weights
            step[:] = -np.linalg.solve(
                hessian.reshape(width, width) + np.eye(width), gradient
            )
            weights += step
            self._losses[label_idx], self.is_done[label_idx] = (
                loss,
                -(gradient @ step) <= _TOLERANCE * loss,
            )


def _aggregate_terms(
    training: DataFrame, solvers: Mapping[str, _NewtonSolver]
) -> DataFrame:
    """Sum the loss, gradient and Hessian terms per archive.

    Partial sums are added in sorted order, so the result does not depend on task completion order.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            block = as_block(pa.table(batch.drop_columns("archive")))
            archives = batch["archive"].dictionary_encode()
            for archive_idx, archive in enumerate(archives.dictionary.to_pylist()):
                mask = archives.indices.to_numpy() == archive_idx
                sums[archive] = sums.get(archive, 0) + solvers[archive].terms(
                    block["features"][mask], block["label"][mask]
                )
        for archive, terms in sums.items():
            yield pa.record_batch(
                {
                    "archive": [archive] * len(terms),
                    "place": np.arange(len(terms)),
                    "term": terms,
                }
            )

    rows = training.filter(col("archive").isin(list(solvers))).select(
        "archive", "features", "label"
    )
    return (
        rows.mapInArrow(sum_partition, "archive string, place bigint, term double")
        .groupBy("archive", "place")
        .agg(expr(f"{total('sort_array(collect_list(term))')} AS term"))
        .groupBy("archive")
        .agg(expr("sort_array(collect_list(struct(place, term))).term"))
    )

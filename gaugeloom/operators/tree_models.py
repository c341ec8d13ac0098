"""Tree ensembles as tables: one row per station and tree, with its predictions, gains and optionally its nodes.

Spark aggregates the trees' predictions and feature importances. A station's data is sent to Python once and is
resampled by hashing row indices. Each tree is evaluated in the task that trained it, so nodes are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from itertools import tee

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, map_from_arrays, min_by

from gaugeloom.estimators.base import FitTask
from gaugeloom.estimators.trees import GradientBoosting, Forest, Tree
from gaugeloom.functions.arrays import let, total
from gaugeloom.functions.bins import N_CLASSES, round_double
from gaugeloom.functions.draws import xxhash64_range, poisson_counts
from gaugeloom.operators.blocks import Block
from gaugeloom.operators.station_days import StationDays
from gaugeloom.session import local_table

# Node i has its children at 2i and 2i + 1 in `children`, and one `value` or, for classifiers, a probability per class.
NODES_SCHEMA = """depth int, feature array<int>, threshold array<double>, children array<int>, gain array<double>,
           value array<double>"""


def grow_trees(
    days: DataFrame | StationDays,
    model: Forest | GradientBoosting,
    with_nodes: bool = False,
) -> DataFrame:
    """Fit an ensemble per station and return one row per tree. The input needs a target; see model_table.with_target.

    A station's prediction is the sum of its trees' `answers`: base + weight * value at the leaf that a test day
    reaches. `gains` holds a tree's gain by feature. Tree 0 also stores the test days and the target's `bounds`.
    """
    days = StationDays.of(days)
    seeds = (
        _tree_seeds(days.rows.sparkSession, model)
        if isinstance(model, Forest)
        else None
    )

    def fit_stations(stations: Iterator[Block]) -> Iterator[list[dict]]:
        if isinstance(model, Forest):
            return (
                build_tree_rows(station, _forest_trees(station, model, seeds))
                for station in stations
            )
        # Boosting is sequential within a station, but different stations can be trained in one batch.
        fit_blocks, predict_blocks = tee(stations)
        fitted_models = model.fit_each(
            FitTask(replace(model), *_get_training_data(station))
            for station in fit_blocks
        )
        return (
            build_tree_rows(station, _boosted_trees(fitted))
            for fitted, station in zip(fitted_models, predict_blocks)
        )

    def build_tree_rows(
        station: Block, trees: Iterator[tuple[Tree, float, float]]
    ) -> list[dict]:
        y, is_test = station["actual"], station["is_test"]
        x_test, rows = station["features"][is_test], []
        for tree_idx, (tree, base, weight) in enumerate(trees):
            contributions = base + weight * tree.values_at(x_test).ravel()
            row = {
                "tree": tree_idx,
                "answers": contributions,
                "gains": np.bincount(tree.feature, tree.gain, x_test.shape[1]),
            }
            rows.append(row | {"base": base, "weight": weight} | node_arrays(tree))
        bounds = np.array([y[~is_test].min(), y[~is_test].max()], float)
        rows[0] |= {
            "days": station["measured_on"][is_test].tolist(),
            "actual": y[is_test],
            "bounds": bounds,
        }
        return rows

    actual_type = "array<int>" if model.classify else "array<double>"
    schema = f"tree int, answers array<double>, gains array<double>, days array<date>, actual {actual_type}"
    schema += ", bounds array<double>" + (
        f", base double, weight double, {NODES_SCHEMA}" if with_nodes else ""
    )
    return days.apply_together(fit_stations, schema)


def predictions(trees: DataFrame, model: Forest | GradientBoosting) -> DataFrame:
    """Return one row per test day with the predicted value or most probable class. Ties go to the smaller label."""
    if model.classify:
        probabilities = f"transform(slice(answers, day_no * {N_CLASSES} + 1, {N_CLASSES}), share -> {round_double('share', 12)})"
        predicted = let(
            "shares",
            probabilities,
            "int(array_position(shares, array_max(shares))) - 1",
        )
    elif isinstance(model, Forest):
        predicted = "least(greatest(answers[day_no], bounds[0]), bounds[1])"
    else:
        predicted = "answers[day_no]"
    first_tree_cols = (
        min_by(name, "tree").alias(name) for name in ("days", "actual", "bounds")
    )
    stations = trees.groupBy("station_id").agg(
        _sum_tree_arrays("answers"), *first_tree_cols
    )
    row_expr = f"struct(day AS measured_on, actual[day_no] AS actual, {predicted} AS predicted)"
    return stations.selectExpr(
        "station_id", f"inline(transform(days, (day, day_no) -> {row_expr}))"
    )


def importances(trees: DataFrame, feature_names: list[str]) -> DataFrame:
    """Return each feature's fraction of a station's total split gain, or 0 if its trees never split."""
    normalized_gains = expr(
        f"transform(gains, gain -> coalesce(try_divide(gain, {total('gains')}), 0D))"
    )
    by_feature = explode(map_from_arrays(lit(feature_names), normalized_gains)).alias(
        "feature", "importance"
    )
    return (
        trees.groupBy("station_id")
        .agg(_sum_tree_arrays("gains"))
        .select("station_id", by_feature)
    )


def node_arrays(tree: Tree) -> dict:
    """Flatten a tree into the columns of NODES_SCHEMA."""
    return tree._asdict() | {
        "children": tree.children.ravel(),
        "value": tree.value.ravel(),
    }


def _get_training_data(station: Block) -> tuple[np.ndarray, np.ndarray]:
    is_train = ~station["is_test"]
    return station["features"][is_train], station["actual"][is_train].astype(float)


def _boosted_trees(fitted: GradientBoosting) -> Iterator[tuple[Tree, float, float]]:
    """Yield (tree, base, weight) for each tree of a fitted boosting model."""
    for tree_idx, (tree, weight) in enumerate(zip(fitted.trees, fitted.tree_weights())):
        yield tree, 0.0 if tree_idx else fitted.mean, weight


def _tree_seeds(spark: SparkSession, model: Forest) -> np.ndarray:
    """Return one row per tree with its seed and that seed's hash, which seeds the per-day bootstrap hashes."""
    tree_ids = local_table(
        spark, [(tree_idx,) for tree_idx in range(model.n_trees)], "tree int"
    )
    seed_expr = f"shiftrightunsigned(xxhash64({int(model.seed)}L, tree), 1)"
    return np.array(
        sorted(
            tree_ids.selectExpr("tree", seed_expr, f"xxhash64({seed_expr})").collect()
        ),
        np.int64,
    )[:, 1:]


def _forest_trees(
    station: Block, model: Forest, seeds: np.ndarray
) -> Iterator[tuple[Tree, float, float]]:
    """Fit a station's forest and yield (tree, base, weight) for each tree."""
    x, y = _get_training_data(station)
    rngs = (np.random.default_rng([seed, 0]) for seed in seeds[:, 0].tolist())
    sample_counts = poisson_counts(
        xxhash64_range(seeds[:, 1], len(station["is_test"]))
    )[:, ~station["is_test"]]
    sample_counts = sample_counts if model.bootstrap else [None] * model.n_trees
    fitted = replace(model).fit_resamples(x, y, zip(rngs, sample_counts))
    for tree in fitted.trees:
        if model.classify:
            tree = tree._replace(
                value=tree.value @ np.eye(N_CLASSES)[fitted.labels.astype(int)]
            )
        yield tree, 0.0, 1 / model.n_trees


def _sum_tree_arrays(column: str) -> Column:
    """Sum an array column element-wise across trees. Summing in tree order makes results bitwise reproducible."""
    sum_expr = "aggregate(slice(terms, 2, size(terms)), terms[0], (sums, more) -> zip_with(sums, more, (a, b) -> a + b))"
    return expr(
        let(
            "terms",
            f"sort_array(collect_list(struct(tree, {column}))).{column}",
            sum_expr,
        )
    ).alias(column)

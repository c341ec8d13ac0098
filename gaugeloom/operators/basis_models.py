"""Basis function models: kernel machines and a neural network with one hidden layer.

Each model is stored as a table of weights per station. Fitting and prediction take daily rows with (station_id,
measured_on, features, actual, is_test). Both models have about a hundred terms per day, so the terms are computed one
station at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeloom.estimators.kernel_machines import KernelMachine
from gaugeloom.estimators.neural import NeuralNetwork
from gaugeloom.functions.arrays import total
from gaugeloom.operators.blocks import Block, Rows, Step, as_block
from gaugeloom.operators.station_days import StationDays
from gaugeloom.session import ship_package

_DAY_COLUMNS = ["station_id", "measured_on", "actual"]


def with_kernel_features[Days: (DataFrame, StationDays)](
    days: Days, n_features: int
) -> Days:
    """Centre scaled `features` on the station's training mean and add the `damping` factor for the kernel terms.

    The terms are the second-order Taylor expansion of exp(-distance^2 / n_features) (Cotter, Keshet and Srebro, 2011).
    Higher-order terms are negligible for a kernel this wide.
    """
    if isinstance(days, StationDays):
        return days.refined(_kernel_features)
    window_sql = "PARTITION BY station_id ORDER BY measured_on ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    centred_exprs = (
        f"(features[{i}] - avg(if(is_test, NULL, features[{i}])) OVER ({window_sql})) * sqrt(2 / {n_features})"
        for i in range(n_features)
    )
    days = days.selectExpr(
        *_DAY_COLUMNS, "is_test", f"array({', '.join(centred_exprs)}) AS features"
    )
    return days.selectExpr(
        "*", f"exp(-{total('transform(features, a -> a * a)')} / 2) AS damping"
    )


def _kernel_features(days: Block) -> Block:
    x = days["features"]
    centred = (x - x[~days["is_test"]].mean(axis=0)) * np.sqrt(2 / x.shape[1])
    return {"features": centred, "damping": np.exp(-sum(np.square(centred).T) / 2)}


def _kernel_terms(days: Block) -> np.ndarray:
    """Return the explicit feature map, one row per day. Inner products of rows approximate the kernel."""
    x = days["features"]
    damping = days["damping"][:, None]
    (i, j), linear = np.triu_indices(x.shape[1]), damping * x
    return np.ascontiguousarray(
        np.hstack(
            [damping, linear, linear[:, i] * x[:, j] * np.where(i == j, 0.5**0.5, 1)]
        )
    )


def fit_kernel_machines(
    days: DataFrame | StationDays, model: KernelMachine
) -> DataFrame:
    """Fit one machine per station on kernel features, or one per station and label pair (`first`, `second`)."""

    def fit_station(train_block: Block) -> list[dict]:
        return [
            machine._asdict()
            for machine in model.machines(
                _kernel_terms(train_block), train_block["actual"]
            )
        ]

    schema = "first int, second int, weights array<double>, intercept double"
    return _fit_per_station(days, fit_station, schema)


def predict_kernel_machines(
    days: DataFrame | StationDays, machines_df: DataFrame, classify: bool
) -> DataFrame:
    """Predict each test day's value, or its label by one-vs-one voting. Ties go to the smallest label."""

    def predict(test_block: Block, params: Block) -> np.ndarray:
        scores = np.zeros((len(params["weights"]), len(test_block["features"])))
        # Accumulate term by term, because matrix multiplication rounds differently across processors.
        for feature, weights in zip(
            _kernel_terms(test_block).T.copy(), params["weights"].T
        ):
            scores += weights[:, None] * feature
        scores += params["intercept"][:, None]
        return (
            _one_vs_one_vote(scores, params["first"], params["second"])
            if classify
            else scores[0]
        )

    return _predict_per_station(days, machines_df, predict, classify)


def _filter_block(days: Block, mask: np.ndarray) -> Block:
    return {name: column[mask] for name, column in days.items()}


def _fit_per_station(
    days: DataFrame | StationDays, fit_fn: Step, schema: str
) -> DataFrame:
    """Apply `fit_fn` to each station's training days, skipping stations that have none."""

    def fit_station(block: Block) -> Rows:
        return (
            []
            if block["is_test"].all()
            else fit_fn(_filter_block(block, ~block["is_test"]))
        )

    return StationDays.of(days).apply(fit_station, schema)


def _predict_per_station(
    days: DataFrame | StationDays,
    model_df: DataFrame,
    predict_fn: Callable[[Block, Block], np.ndarray],
    classify: bool,
) -> DataFrame:
    """Apply `predict_fn` to each station's test days and `model_df` rows, returning one row per test day."""
    days = StationDays.of(days)
    output_ddl = f"measured_on date, actual {days.value_type}, predicted {'int' if classify else 'double'}"
    schema = StructType(
        [days.rows.schema["station_id"], *StructType.fromDDL(output_ddl)]
    ).toNullable()
    unpack = days.unpack
    arrow_schema = to_arrow_schema(schema)

    def predict_station(packed: pa.Table, model_table: pa.Table) -> pa.Table:
        block = (
            unpack(packed.combine_chunks().to_batches()[0])
            if len(packed) and len(model_table)
            else None
        )
        if block is None or not block["is_test"].any():
            return arrow_schema.empty_table()
        test_block = _filter_block(block, block["is_test"])
        predicted = predict_fn(test_block, as_block(model_table))
        station_id = pa.repeat(packed["station_id"][0], len(predicted))
        return pa.table(
            [station_id, test_block["measured_on"], test_block["actual"], predicted],
            schema=arrow_schema,
        )

    ship_package(model_df.sparkSession)
    # Both sides share lineage, so rename one grouping key to avoid an ambiguous column reference.
    grouped_models = model_df.withColumnRenamed("station_id", "owner").groupBy("owner")
    return (
        days.rows.groupBy("station_id")
        .cogroup(grouped_models)
        .applyInArrow(predict_station, schema)
    )


def _one_vs_one_vote(
    scores: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the most-voted label per column of `scores` (one row per label pair). Ties go to the smallest label."""
    votes = np.where(scores < 0, second[:, None], first[:, None])
    labels = np.union1d(first, second)
    return labels[(votes == labels[:, None, None]).sum(axis=1).argmax(axis=0)]


def fit_networks(days: DataFrame | StationDays, model: NeuralNetwork) -> DataFrame:
    """Fit a network per station. Return a row per hidden unit with its `inputs` weights, `bias` and `output` weight."""

    def fit_station(train_block: Block) -> dict:
        return (
            replace(model).fit(train_block["features"], train_block["actual"]).units()
        )

    schema = "inputs array<double>, bias double, output double"
    return _fit_per_station(days, fit_station, schema)


def predict_networks(
    days: DataFrame | StationDays, units_df: DataFrame, n_features: int
) -> DataFrame:
    """Predict each test day's value as the weighted sum of the station's ReLU activations."""

    def predict(test_block: Block, params: Block) -> np.ndarray:
        pre_activation = params["bias"][:, None].repeat(
            len(test_block["features"]), axis=1
        )
        for i in range(n_features):
            pre_activation += (
                params["inputs"][:, i, None] * test_block["features"][:, i].copy()
            )
        return sum(params["output"][:, None] * np.maximum(pre_activation, 0))

    return _predict_per_station(days, units_df, predict, classify=False)

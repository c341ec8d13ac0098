"""Per-station models, trained on the first 75% of each station's model table and tested on the rest.

Regressors predict the daily level change and classifiers predict its quantile class. Each prediction job returns one
row per test day with `actual` and `predicted`. `options` (scope, seed, hyperparameters) are passed to predict_holdout.
"""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gaugeloom.domain import DEFAULT_SEED, STUDY_SCOPE, Scope
from gaugeloom.estimators.kernel_machines import KernelMachine
from gaugeloom.estimators.methods import Grid, Method
from gaugeloom.estimators.neural import NeuralNetwork
from gaugeloom.estimators.trees import TreeModel
from gaugeloom.operators import (
    basis_models,
    model_table,
    naive_bayes,
    radius_join,
    similar_days,
    tree_models,
)
from gaugeloom.operators.model_table import (
    HAND_PICKED_FEATURES,
    build_model_rows,
    build_packed_model_rows,
)
from gaugeloom.session import checkpoint, claim_output_folder
from gaugeloom.sources.tables import Store

_FEATURE_NAMES = [feature.name for feature in HAND_PICKED_FEATURES]


def predict_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    method: str = "linear",
    ml_type: str = "reg",
    scope: Scope = STUDY_SCOPE,
    seed: int = DEFAULT_SEED,
    out: str | None = None,
    **settings: Any,
) -> DataFrame:
    """Generate predictions for each station's holdout set with any registered method.

    If `out` is set, also writes `models` (trees, kernel machines, network units or, for other methods, the fitted
    predictions) and, for tree models, per-station `feature_importances`. Tree ensembles always write the importances.
    """
    store = Store(spark, data_dir)
    method_spec = Method(method, ml_type, settings)
    model = method_spec.factory(seed)()
    folder = claim_output_folder(
        spark,
        out,
        "models",
        store.folders,
        method=method,
        **asdict(model),
        **asdict(scope),
    )

    def save_if_requested(models_df: DataFrame) -> DataFrame:
        return (folder / "models").write_once(models_df) if out else models_df

    uses_kernel_features = isinstance(model, KernelMachine) and model.gamma == "auto"
    if not (uses_kernel_features or isinstance(model, TreeModel | NeuralNetwork)):
        features_df = build_model_rows(store, scope, scaled=method_spec.scaled)
        return model_table.explode_daily_predictions(
            save_if_requested(
                model_table.fit_holdout_models(features_df, method_spec, seed)
            )
        )
    packed_df = build_packed_model_rows(
        store, scope, ml_type, scaled=method_spec.scaled
    )
    if isinstance(model, TreeModel):
        trees_df = tree_models.grow_trees(packed_df, model, with_nodes=bool(out))
        if out or model.n_trees > 1:
            trees_df = save_if_requested(trees_df) if out else checkpoint(trees_df)
            (folder / "feature_importances").write_once(
                tree_models.importances(trees_df, _FEATURE_NAMES)
            )
        return tree_models.predictions(trees_df, model)
    if uses_kernel_features:
        packed_df = basis_models.with_kernel_features(
            packed_df, len(HAND_PICKED_FEATURES)
        )
        return basis_models.predict_kernel_machines(
            packed_df,
            save_if_requested(basis_models.fit_kernel_machines(packed_df, model)),
            model.classify,
        )
    return basis_models.predict_networks(
        packed_df,
        save_if_requested(basis_models.fit_networks(packed_df, model)),
        len(HAND_PICKED_FEATURES),
    )


def linear_regression(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Predict each station's daily level change with its own linear model."""
    return predict_holdout(spark, data_dir, method="linear", **options)


def pls_regression(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Predict each station's daily level change with two-component partial least squares on its correlated features."""
    return predict_holdout(spark, data_dir, method="pls", **options)


def knn_regression(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Predict each station's daily level change from the five nearest neighbours in its training set."""
    return predict_holdout(spark, data_dir, method="knn", **options)


def tree_regression(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Predict each station's daily level change with a decision tree."""
    return predict_holdout(spark, data_dir, method="tree", **options)


def extra_tree_regression(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Predict each station's daily level change with an extremely randomised tree."""
    return predict_holdout(spark, data_dir, method="extra_tree", **options)


def forest_regression(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Predict each station's daily level change with a random forest, and write its feature importances."""
    return predict_holdout(spark, data_dir, method="forest", **options)


def boosting_regression(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Predict each station's daily level change with gradient-boosted trees, and write their feature importances."""
    return predict_holdout(spark, data_dir, method="boosting", **options)


def svr_regression(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Predict each station's daily level change with kernel support vector regression."""
    return predict_holdout(spark, data_dir, method="svr", **options)


def mlp_regression(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Predict each station's daily level change with a small neural network."""
    return predict_holdout(spark, data_dir, method="mlp", **options)


def logistic_classification(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Predict each station's class of daily level change with logistic regression."""
    return predict_holdout(spark, data_dir, method="logistic", ml_type="cls", **options)


def knn_classification(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Predict each station's class of daily level change by majority vote of the five nearest training neighbours."""
    return predict_holdout(spark, data_dir, method="knn", ml_type="cls", **options)


def tree_classification(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Predict each station's class of daily level change with a decision tree."""
    return predict_holdout(spark, data_dir, method="tree", ml_type="cls", **options)


def extra_tree_classification(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Predict each station's class of daily level change with an extremely randomised tree."""
    return predict_holdout(
        spark, data_dir, method="extra_tree", ml_type="cls", **options
    )


def forest_classification(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Predict each station's class of daily level change with a random forest, and write its feature importances."""
    return predict_holdout(spark, data_dir, method="forest", ml_type="cls", **options)


def svc_classification(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Predict each station's class of daily level change with kernel support vector machines."""
    return predict_holdout(spark, data_dir, method="svc", ml_type="cls", **options)


def perceptron_classification(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Predict each station's class of daily level change with perceptrons."""
    return predict_holdout(
        spark, data_dir, method="perceptron", ml_type="cls", **options
    )


def gaussian_nb_classification(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE
) -> DataFrame:
    """Predict each station's class of daily level change with Gaussian naive Bayes."""
    return naive_bayes.predict_gaussian(
        build_model_rows(Store(spark, data_dir), scope), len(HAND_PICKED_FEATURES)
    )


def multinomial_nb_classification(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE
) -> DataFrame:
    """Predict each station's class of daily level change with multinomial naive Bayes on scaled features."""
    features_df = build_model_rows(Store(spark, data_dir), scope, scaled=True)
    return naive_bayes.predict_multinomial(features_df, len(HAND_PICKED_FEATURES))


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    *,
    method: str = "forest",
    ml_type: str = "reg",
    scope: Scope = STUDY_SCOPE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute per-station importances as each hand-picked feature's share of a tree model's gain."""
    model = Method(method, ml_type).factory(seed)()
    if not isinstance(model, TreeModel):
        raise ValueError(f"{method} is not a tree model")
    packed_df = build_packed_model_rows(Store(spark, data_dir), scope, ml_type)
    return tree_models.importances(
        tree_models.grow_trees(packed_df, model), _FEATURE_NAMES
    )


def grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    method: str = "tree",
    ml_type: str = "reg",
    grid: Grid | None = None,
    n_candidates: int | None = None,
    scope: Scope = STUDY_SCOPE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune a method's hyperparameters per station with a cross-validated grid search on the training rows.

    `grid` maps hyperparameters to candidate values and defaults to the method's own grid. If `n_candidates` is set,
    runs a randomised search over only that many combinations.
    """
    method_spec = Method(method, ml_type, grid=grid)
    features_df = build_model_rows(
        Store(spark, data_dir), scope, scaled=method_spec.scaled
    )
    return model_table.grid_search(features_df, method_spec, n_candidates, seed)


def grid_search_neighbors(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Tune the number of neighbours of each station's k-NN model. `options` are passed to grid_search."""
    return grid_search(spark, data_dir, method="knn", **options).selectExpr(
        "station_id",
        "int(get_json_object(settings, '$.n_neighbors')) AS n_neighbors",
        "mean_score",
        "is_best",
    )


def nearest_days(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE, k: int = 10
) -> DataFrame:
    """Find each test day's `k` nearest training days from the same station by Manhattan distance."""
    return similar_days.within_station(
        build_model_rows(Store(spark, data_dir), scope, scaled=True), k
    )


def approx_nearest_days(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = STUDY_SCOPE,
    k: int = 5,
    **search_options: int,
) -> DataFrame:
    """Find each test day's approximate nearest neighbours among the training days of all stations in its archive.

    `cell_size`, `crowding` and `n_visited` trade speed for accuracy; see operators.similar_days.across_stations.
    """
    return similar_days.across_stations(
        build_model_rows(Store(spark, data_dir), scope, scaled=True),
        k,
        **search_options,
    )


def count_analogue_days(
    spark: SparkSession,
    data_dir: str,
    *,
    radius: float = 0.05,
    scope: Scope = STUDY_SCOPE,
    **search_options: Any,
) -> DataFrame:
    """Count each station day's analogues across its archive, as a measure of how common its conditions are.

    An analogue is a day whose scaled features lie within `radius`. Also returns the nearest one found. The search may
    miss a few but has no false positives. Tune it with `recall`, `seed` and `cell_size`; see operators.radius_join.
    """
    features_df = build_model_rows(Store(spark, data_dir), scope, scaled=True)
    points_df = features_df.selectExpr(
        "struct(station_id, measured_on) AS id", "archive AS pool", "features"
    )
    return radius_join.count_links(
        points_df, len(HAND_PICKED_FEATURES), radius, **search_options
    ).selectExpr(
        "id.*",
        "n_links",
        "neighbor.station_id AS neighbor_station",
        "neighbor.measured_on AS neighbor_day",
        "distance",
    )

"""Per-station feature scoring, weighting and selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from gaugeloom.domain import (
    DAYS_PER_YEAR,
    DEFAULT_HORIZON,
    DEFAULT_SEED,
    HORIZONS,
    K_BY_ARCHIVE,
    SURFACE_WATER_SCOPE,
    STUDY_SCOPE,
    GROUNDWATER_SCOPE,
    Scope,
)
from gaugeloom.operators import binning, genetic, relief, scoring
from gaugeloom.operators.features import FeatureGrid
from gaugeloom.operators.genetic import ElitistSearch, TournamentSearch
from gaugeloom.operators.grids import complete_grids, filled_grids, holdout_features
from gaugeloom.operators.model_table import HAND_PICKED_FEATURES, build_model_rows
from gaugeloom.operators.series import station_series
from gaugeloom.session import output_folder
from gaugeloom.sources.tables import Store


def regression_f_scores(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE
) -> DataFrame:
    """Compute each grid feature's regression F-score against the daily level change for every complete station."""
    return scoring.f_scores(
        complete_grids(Store(spark, data_dir), scope, FeatureGrid())
    ).drop("archive")


def anova_f_scores(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE
) -> DataFrame:
    """Compute each grid feature's ANOVA F-score across the level change classes for every complete station."""
    grids_df = complete_grids(Store(spark, data_dir), scope, FeatureGrid())
    return scoring.f_scores(
        binning.changes_as_labels(binning.with_bin_edges(grids_df)), "cls"
    ).drop("archive")


def select_k_best(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = STUDY_SCOPE,
    horizons: Sequence[int] = HORIZONS,
    k: int | None = None,
) -> DataFrame:
    """Select the top `k` features per station and forecast horizon, excluding level changes that leak future data.

    `k` defaults to 20 for groundwater and 30 for surface water.
    """
    default_k = expr(
        f"if(archive = 'ground', {K_BY_ARCHIVE['ground']}, {K_BY_ARCHIVE['surface']})"
    )
    scores_df = scoring.f_scores(
        complete_grids(Store(spark, data_dir), scope, FeatureGrid())
    )
    scores_df = scores_df.withColumns(
        {"horizons": lit(sorted(set(horizons))), "k": lit(k) if k else default_k}
    )
    selected_df = scoring.k_best(scores_df, ["station_id"])
    return selected_df.selectExpr(
        "station_id", "horizon", "feature", "rank AS pos", "f_score", "is_forced"
    )


def select_diverse_features(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = STUDY_SCOPE,
    horizon: int = DEFAULT_HORIZON,
    per_family: int = 3,
    n_features: int = 100,
) -> DataFrame:
    """Select each station's top features while limiting near-duplicate variants of the same series."""
    scores_df = scoring.f_scores(
        complete_grids(Store(spark, data_dir), scope, FeatureGrid(horizon=horizon))
    )
    return scoring.diverse_best(scores_df, per_family, n_features)


def select_holdout_features(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = SURFACE_WATER_SCOPE,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Return the union of top-scoring and hand-picked features for each fully available station, after imputation."""
    return holdout_features(
        filled_grids(Store(spark, data_dir), scope, horizon), scope, horizon
    )


def relief_weights(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE
) -> DataFrame:
    """Compute Relief weights for the hand-picked features from each day's nearest hit and nearest miss."""
    return relief.table_weights(
        build_model_rows(Store(spark, data_dir), scope, scaled=True)
    )


def relieff_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = GROUNDWATER_SCOPE,
    horizon: int = DEFAULT_HORIZON,
    n_features: int = 20,
) -> DataFrame:
    """Compute ReliefF weights for all grid features using ten neighbours per class, and flag the top `n_features`."""
    weights_df = relief.grid_weights(
        _prepare_search_grids(spark, data_dir, scope, horizon), "cls"
    )
    return scoring.flag_best(weights_df, "weight", n_features, "is_selected")


def relieff_gappy_weights(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE
) -> DataFrame:
    """Compute ReliefF weights for unimputed weather measures, for stations with at least a year of level changes."""
    return relief.measure_weights(
        station_series(Store(spark, data_dir), scope).filter(
            f"n_changes >= {DAYS_PER_YEAR}"
        )
    )


def rrelieff_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = GROUNDWATER_SCOPE,
    horizon: int = DEFAULT_HORIZON,
    n_features: int = 30,
) -> DataFrame:
    """Compute RReliefF (regression ReliefF) weights for all grid features, and flag the top `n_features`."""
    weights_df = relief.grid_weights(
        _prepare_search_grids(spark, data_dir, scope, horizon), "reg"
    )
    return scoring.flag_best(weights_df, "weight", n_features, "is_selected")


def feature_subset_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = STUDY_SCOPE,
    masks: Sequence[str] = (),
) -> DataFrame:
    """Score feature subsets per station by cross-validated error (the fitness step of the genetic search).

    A mask has a 1 or 0 for each hand-picked feature. Defaults to the single-feature, leave-one-out and full sets.
    """
    n_features = len(HAND_PICKED_FEATURES)
    single_flip_masks = (
        fill * i + bit + fill * (n_features - i - 1)
        for bit, fill in ("10", "01")
        for i in range(n_features)
    )
    masks = sorted(set(masks or [*single_flip_masks, "1" * n_features]))
    if any(
        len(mask) != n_features or set(mask) | {"0"} != {"0", "1"} for mask in masks
    ):
        raise ValueError(
            f"a mask is {n_features} characters 0 or 1, with at least one 1"
        )
    return genetic.subset_errors(build_model_rows(Store(spark, data_dir), scope), masks)


def genetic_selection_elitist(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = GROUNDWATER_SCOPE,
    horizon: int = DEFAULT_HORIZON,
    seed: int = DEFAULT_SEED,
    **settings: float,
) -> DataFrame:
    """Search each station's feature grid for a small, accurate subset with an elitist genetic algorithm.

    Parents are the best subsets plus some random ones. `settings` are passed to ElitistSearch.
    Returns the best subset and the errors of every generation.
    """
    search = ElitistSearch(**settings)
    grids_df = _prepare_search_grids(spark, data_dir, scope, horizon)
    return genetic.search_history(grids_df, search, seed).selectExpr(
        "station_id",
        "generation + 1 AS generation",
        "selected",
        "min_error AS best_error",
        "mean_error",
    )


def genetic_selection_tournament(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = GROUNDWATER_SCOPE,
    horizon: int = DEFAULT_HORIZON,
    seed: int = DEFAULT_SEED,
    out: str | None = None,
    **settings: float,
) -> DataFrame:
    """Search each station's feature grid using tournament selection, crossover and mutation, with early stopping.

    `settings` are passed to TournamentSearch. Writes `generations`, the error statistics of every generation,
    and returns each station's best subset across all generations.
    """
    search = TournamentSearch(**settings)
    grids_df = _prepare_search_grids(spark, data_dir, scope, horizon)
    generations_table = output_folder(spark, out, "genetic-search") / "generations"
    return genetic.best_ever(
        generations_table.write_once(genetic.search_history(grids_df, search, seed))
    )


def _prepare_search_grids(
    spark: SparkSession, data_dir: str, scope: Scope, horizon: int
) -> DataFrame:
    """Build the feature grids of complete stations.

    Uses extra-small partitions because each station takes a sizeable fraction of a second to process.
    """
    return complete_grids(
        Store(spark, data_dir), scope, FeatureGrid(horizon=horizon), tasks_per_core=4
    )

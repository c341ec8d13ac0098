"""Build the training table for single models, and fit and tune one model per station."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from gaugeloom.domain import (
    DAYS_PER_YEAR,
    DEFAULT_SEED,
    CONSTANT_RANGE_TOLERANCE,
    Scope,
)
from gaugeloom.estimators.base import (
    Estimator,
    FitTask,
    split_contiguous_blocks,
    min_max_scale,
)
from gaugeloom.estimators.methods import Method, Settings
from gaugeloom.estimators.scores import SCORES
from gaugeloom.functions import metrics
from gaugeloom.functions.bins import class_label, class_labels, round_double
from gaugeloom.operators import features, folds
from gaugeloom.operators.binning import with_bin_edges
from gaugeloom.operators.blocks import Block, as_cells, apply_per_group, apply_per_row
from gaugeloom.operators.features import LEVEL_SERIES, Feature, FeatureValues
from gaugeloom.operators.keyed import distribute, row_number_sql
from gaugeloom.operators.series import by_day, station_series
from gaugeloom.operators.station_days import StationDays
from gaugeloom.sources.tables import Store

# Same-day weather, recent rain and cloud cover, snow lagged to capture melt, and level changes lagged three or more days.
HAND_PICKED_FEATURES = (
    Feature("precipitation"),
    Feature("snow_accumulation"),
    Feature("temperature_avg"),
    Feature("cloud_cover_avg"),
    Feature("precipitation", window=2),
    Feature("precipitation", window=3),
    Feature("precipitation", window=4),
    Feature("cloud_cover_avg", window=4),
    Feature("snow_accumulation", shift=9),
    Feature("level_diff", shift=3),
    Feature("level_diff", shift=4),
    Feature("level_diff", shift=5),
)
TEST_SHARE = 0.25
N_SEARCH_BLOCKS = 3

# Sort order for hyperparameter candidates: best score first, with ties broken by grid order.
BY_MEAN_SCORE = f"{round_double('mean_score', 9)} DESC, candidate_no"


def build_model_rows(
    store: Store,
    scope: Scope,
    selected_features: Sequence[Feature] = HAND_PICKED_FEATURES,
    *,
    scaled: bool = False,
    test_share: float = TEST_SHARE,
    min_days: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Build one row per station day with archive, features, level_diff, its quantile class as label, and is_test.

    Incomplete rows are dropped, as are stations with fewer than `min_days` complete rows. Each station's latest days
    form its test set. The result is partitioned by station.
    """
    packed = _load_required_series(store, scope, selected_features).filter(
        f"n_changes >= {int(min_days)}"
    )
    complete_days = _days_with_complete_features(
        with_bin_edges(distribute(packed, "station_id")), selected_features, "edges"
    ).dropna(subset="level_diff")
    rows = (
        folds.with_day_numbers(complete_days)
        .filter(f"n_days >= {int(min_days)}")
        .selectExpr(
            "station_id",
            "measured_on",
            "archive",
            f"{features.feature_array(selected_features)} AS features",
            "level_diff",
            f"{class_label('level_diff', 'edges')} AS label",
            f"day_no >= n_days - {folds.holdout_size('n_days', test_share)} AS is_test",
        )
    )
    return (
        features.min_max_scale_features(rows, len(selected_features))
        if scaled
        else rows
    )


def build_packed_model_rows(
    store: Store, scope: Scope, ml_type: str, *, scaled: bool = False
) -> StationDays:
    """Build packed input for per-station estimators. It unpacks to with_target(build_model_rows(...)), bit for bit."""
    value_type = {"reg": "double", "cls": "int"}[ml_type]
    max_lag = max(feature.lags[-1] for feature in HAND_PICKED_FEATURES)

    def unpack(row: pa.RecordBatch) -> Block | None:
        station = as_cells(row)
        values = FeatureValues(station["series"], HAND_PICKED_FEATURES, max_lag)
        x, level_diff = values.by_day(), values.change
        valid_idx = np.flatnonzero(~(np.isnan(x).any(axis=1) | np.isnan(level_diff)))
        if len(valid_idx) < DAYS_PER_YEAR:
            return None
        return {
            "measured_on": np.datetime64(station["date_to"]) - (len(x) - 1 - valid_idx),
            "features": min_max_scale(x[valid_idx]) if scaled else x[valid_idx],
            "actual": (
                class_labels(level_diff[valid_idx], station["edges"])
                if ml_type == "cls"
                else level_diff[valid_idx]
            ),
            "is_test": np.arange(len(valid_idx))
            >= len(valid_idx) - math.ceil(len(valid_idx) * TEST_SHARE),
        }

    packed = _load_required_series(store, scope, HAND_PICKED_FEATURES).filter(
        f"n_changes >= {DAYS_PER_YEAR}"
    )
    rows = distribute(packed.select("station_id", "date_to", "series"), "station_id")
    return StationDays(
        with_bin_edges(rows) if ml_type == "cls" else rows, unpack, value_type
    )


def build_forecast_rows(
    store: Store,
    scope: Scope,
    selected_features: Sequence[Feature] = HAND_PICKED_FEATURES,
) -> DataFrame:
    """Return station days with complete features, one column per feature, plus archive, level_diff and `fold`.

    Each station's training rows in build_model_rows are split into three contiguous folds numbered from 0, larger
    folds first. On all other days `fold` is null, and level_diff may also be null.
    """
    days = _days_with_complete_features(
        distribute(
            _load_required_series(store, scope, selected_features), "station_id"
        ),
        selected_features,
    )
    window_prefix = "PARTITION BY station_id ORDER BY measured_on ROWS BETWEEN UNBOUNDED PRECEDING AND"
    running_count, total_count = (
        f"count(level_diff) OVER ({window_prefix} {end})"
        for end in ("CURRENT ROW", "UNBOUNDED FOLLOWING")
    )
    n_train = f"if(n_days < {DAYS_PER_YEAR}, 0, n_days - {folds.holdout_size('n_days', TEST_SHARE)})"
    fold = folds.block_of_day("day_no", "n_train", N_SEARCH_BLOCKS)
    return (
        days.selectExpr(
            "*", f"{running_count} - 1 AS day_no", f"{total_count} AS n_days"
        )
        .selectExpr("*", f"{n_train} AS n_train")
        .selectExpr(
            *days.columns,
            f"if(level_diff IS NOT NULL AND day_no < n_train, {fold}, NULL) AS fold",
        )
    )


def _load_required_series(
    store: Store, scope: Scope, selected_features: Sequence[Feature]
) -> DataFrame:
    measures = dict.fromkeys(
        feature.base
        for feature in selected_features
        if feature.base not in LEVEL_SERIES
    )
    return station_series(store, scope, list(measures))


def _days_with_complete_features(
    packed: DataFrame, selected_features: Sequence[Feature], *extra_cols: str
) -> DataFrame:
    base_series = list(
        dict.fromkeys(["level_diff", *(feature.base for feature in selected_features)])
    )
    daily = by_day(packed, base_series, keep=["archive", *extra_cols])
    return features.with_features(daily, selected_features).dropna(
        subset=[feature.name for feature in selected_features]
    )


def with_target(rows: DataFrame, ml_type: str) -> DataFrame:
    """Select the columns an estimator needs from the model rows, aliasing the target as `actual`."""
    target = {"reg": "level_diff", "cls": "label"}[ml_type]
    return rows.selectExpr(
        "station_id", "measured_on", "features", f"{target} AS actual", "is_test"
    )


def _pack_days(days: DataFrame) -> DataFrame:
    """Aggregate to one row per station, with flattened features in `x` and targets in `y`, in date order."""
    sorted_days = expr(
        "sort_array(collect_list(struct(measured_on, actual, features))) AS days"
    )
    packed = days.groupBy("station_id").agg(sorted_days)
    return packed.selectExpr(
        "station_id",
        "flatten(days.features) AS x",
        "CAST(days.actual AS array<double>) AS y",
    )


def fit_holdout_models(
    rows: DataFrame, method: Method, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit one model per station on its training rows.

    Returns one row per station, with arrays of test dates, actual values and predictions.
    """

    def fit_station(station: Block) -> list[dict]:
        x = station["features"]
        y = station["actual"]
        is_test = station["is_test"]
        model = method.factory(seed)().fit(x[~is_test], y[~is_test])
        predicted = model.predict(x[is_test]).astype(y.dtype)
        test_dates = station["measured_on"][is_test]
        return [{"days": test_dates, "actual": y[is_test], "predicted": predicted}]

    array_type = "array<int>" if method.ml_type == "cls" else "array<double>"
    schema = f"days array<date>, actual {array_type}, predicted {array_type}"
    return apply_per_group(
        with_target(rows, method.ml_type),
        ["station_id"],
        ["measured_on"],
        fit_station,
        schema,
    )


def explode_daily_predictions(holdout_results: DataFrame) -> DataFrame:
    return holdout_results.selectExpr(
        "station_id",
        "inline(arrays_zip(days, actual, predicted)) AS (measured_on, actual, predicted)",
    )


def cross_validate_candidates(
    make_estimator: Callable[..., Estimator],
    candidates: Sequence[Settings],
    x: np.ndarray,
    y: np.ndarray,
    n_blocks: int,
    scoring: str | None = None,
    only_block: int | None = None,
) -> np.ndarray:
    """Run blocked cross-validation and return a score matrix of candidates by held-out blocks.

    `scoring` names the metric, by default r2 or accuracy. If `only_block` is set, only that block is evaluated.
    """
    scorer = SCORES[scoring or ("accuracy" if make_estimator().classify else "r2")]
    blocks = split_contiguous_blocks(len(y), n_blocks)
    blocks = blocks if only_block is None else [blocks[only_block]]
    scores = np.zeros((len(candidates), len(blocks)))
    groups = group_candidates_by_shared_fit(make_estimator, candidates)
    predictions = _predict_blocks(
        make_estimator,
        [[candidates[i] for i in indices] for indices in groups],
        x,
        y,
        blocks,
    )
    for (indices, (block_no, block)), group_predictions in zip(
        product(groups, enumerate(blocks)), predictions
    ):
        scores[indices, block_no] = [
            scorer(y[block], predicted) for predicted in group_predictions
        ]
    return scores


def group_candidates_by_shared_fit(
    make_estimator: Callable[..., Estimator], candidates: Sequence[Settings]
) -> list[list[int]]:
    """Group the indices of candidates that can share a fitted model.

    Candidates in a group differ only in nested hyperparameters, such as the number of trees.
    """
    groups: dict[str, list[int]] = {}
    for i, candidate in enumerate(candidates):
        nested_params = make_estimator(**candidate).NESTED
        groups.setdefault(
            repr([item for item in candidate.items() if item[0] not in nested_params]),
            [],
        ).append(i)
    return list(groups.values())


def _predict_blocks(
    make_estimator: Callable[..., Estimator],
    candidate_groups: Sequence[Sequence[Settings]],
    x: np.ndarray,
    y: np.ndarray,
    blocks: Sequence[np.ndarray],
) -> Iterator[list[np.ndarray]]:
    """Yield the candidates' out-of-fold predictions by group and then by block, fitting once per pair."""

    def build_fit_task(group: Sequence[Settings], block: np.ndarray) -> FitTask:
        nested_params = [
            name for name in make_estimator(**group[0]).NESTED if name in group[0]
        ]
        max_limits = {
            name: _max_limit([settings[name] for settings in group])
            for name in nested_params
        }
        return FitTask(
            make_estimator(**{**group[0], **max_limits}),
            np.delete(x, block, axis=0),
            np.delete(y, block),
        )

    pairs = list(product(candidate_groups, blocks))
    for (group, block), model in zip(
        pairs, make_estimator().fit_each(build_fit_task(*pair) for pair in pairs)
    ):
        yield model.predict_nested(x[block], group)


def _max_limit(limits: list[int | None]) -> int | None:
    return None if None in limits else max(limits)


def grid_search(
    rows: DataFrame, method: Method, n_candidates: int | None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cross-validate the method's grid, or `n_candidates` random samples from it, on each station's training rows.

    A station's models, one per candidate group and block, are fitted together. Scoring and ranking run in Spark.
    Returns one row per station and candidate, with `settings` as JSON, mean_score and is_best.
    """
    candidates = method.candidates(n_candidates, seed)
    make_estimator = method.factory(seed)
    groups = group_candidates_by_shared_fit(make_estimator, candidates)

    def predict_station(station: Block) -> list[dict]:
        x = station["x"].reshape(len(station["y"]), -1)
        y = station["y"]
        blocks = split_contiguous_blocks(len(y), N_SEARCH_BLOCKS)
        predictions = _predict_blocks(
            make_estimator,
            [[candidates[i] for i in indices] for indices in groups],
            x,
            y,
            blocks,
        )
        return [
            {
                "candidate_no": i,
                "settings": json.dumps(candidates[i]),
                "actual": y[block],
                "predicted": predicted,
            }
            for (indices, block), group_predictions in zip(
                product(groups, blocks), predictions
            )
            for i, predicted in zip(indices, np.array(group_predictions, float))
        ]

    stations = _pack_days(with_target(rows, method.ml_type).filter("NOT is_test"))
    schema = "candidate_no int, settings string, actual array<double>, predicted array<double>"
    score_expr = {
        "reg": f"if(array_max(actual) - array_min(actual) < {CONSTANT_RANGE_TOLERANCE}, 0, {metrics.r2('actual', 'predicted')})",
        "cls": metrics.accuracy(metrics.label_counts("actual", "predicted")),
    }[method.ml_type]
    by_candidate = apply_per_row(
        stations, ["station_id"], predict_station, schema
    ).groupBy("station_id", "candidate_no", "settings")
    return by_candidate.agg(avg(expr(score_expr)).alias("mean_score")).selectExpr(
        "* EXCEPT (candidate_no)",
        f"{row_number_sql(['station_id'], BY_MEAN_SCORE)} = 1 AS is_best",
    )

"""Brute-force reference implementations of the numerical jobs, using pandas and plain loops."""

import re
from functools import cache

import numpy as np
import pandas as pd

from gaugeloom.domain import ARCHIVE_MEASURES
from tests.support import run_job_sql

STEPS = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 15, 20]


@cache
def per_station(name, data_dir):
    """Run a job's SQL and return one DataFrame per station, indexed by date."""
    df = run_job_sql(name, data_dir).sort_values("measured_on")
    return {
        station: daily_df.set_index("measured_on")
        for station, daily_df in df.groupby("station_id")
    }


def get_archive_measures(daily_df):
    return list(ARCHIVE_MEASURES[daily_df["archive"].iloc[0]])


def get_complete_stations(data_dir, archive=None):
    return {
        station: daily_df
        for station, daily_df in per_station("fused_series", data_dir).items()
        if archive in (None, daily_df["archive"].iloc[0])
        and daily_df[["level_diff", *get_archive_measures(daily_df)]]
        .notna()
        .all(axis=None)
    }


def grid(daily_df, measures=None, horizon=1, history=("level_diff",), warm_up=39):
    measures = measures or get_archive_measures(daily_df)
    features = {name: daily_df[name] for name in measures}
    for base in (*measures, *history):
        features |= {
            f"{base}_shift_{s}d": daily_df[base].shift(s)
            for s in STEPS
            if base in measures or s >= horizon
        }
    columns = {name: values.to_numpy()[warm_up:] for name, values in features.items()}
    for name, values in features.items():
        for window in STEPS[1:]:
            means = np.lib.stride_tricks.sliding_window_view(
                values.to_numpy(), window
            ).mean(axis=1)
            columns[f"{name}_average_{window}d"] = means[warm_up - window + 1 :]
    return pd.DataFrame(dict(sorted(columns.items())), index=daily_df.index[warm_up:])


def with_labels(daily_df, station, data_dir):
    return daily_df.assign(
        level_diff=per_station("quantile_classes", data_dir)[station]["label"].astype(
            float
        )
    )


def regression_scores(features, target):
    target = target.loc[features.index].to_numpy()
    varies = (np.ptp(features, axis=0) >= 1e-9) & (np.ptp(target) >= 1e-9)
    r = pd.Series(
        {
            name: np.corrcoef(features[name], target)[0, 1] if varies[name] else np.nan
            for name in features
        }
    )
    scores = pd.DataFrame(
        {
            "correlation": r,
            "f_score": (len(target) - 2) * r**2 / np.maximum(1 - r**2, 1e-12),
        }
    )
    return scores.rename_axis("feature").reset_index()


def anova_scores(features, labels):
    groups = features.groupby(labels.loc[features.index])
    ms_between = ((groups.transform("mean") - features.mean()) ** 2).sum() / (
        groups.ngroups - 1 or np.nan
    )
    ms_within = ((features - groups.transform("mean")) ** 2).sum() / (
        len(features) - groups.ngroups
    )
    scores = (ms_between / np.maximum(ms_within, 1e-12)).where(
        np.ptp(features, axis=0) >= 1e-9
    )
    return scores.rename("f_score").rename_axis("feature").reset_index()


def sort_by_score(scores, column="f_score"):
    return scores.dropna(subset=column).sort_values(
        [column, "feature"], ascending=[False, True]
    )


def k_best(scores, horizon, k):
    def is_available_at_horizon(name):
        lag_match = re.match(r"level_diff_shift_(\d+)d", name)
        return not lag_match or int(lag_match[1]) >= horizon

    candidates = [
        name
        for name in sort_by_score(scores[scores["f_score"] > 0])["feature"]
        if is_available_at_horizon(name)
    ]
    required = [
        name
        for s in range(horizon, horizon + 3)
        if (name := f"level_diff_shift_{s}d") in candidates
    ]
    return list(dict.fromkeys(required + candidates))[:k], required


def scaled(x):
    data_range = np.ptp(x, axis=0)
    return np.where(
        data_range < 1e-9, 0, (x - x.min(axis=0)) / np.maximum(data_range, 1e-300)
    )


def find_nearest_neighbors(distances, k, candidates=None):
    candidates = (
        np.arange(len(distances)) if candidates is None else np.flatnonzero(candidates)
    )
    return candidates[np.argsort(distances[candidates].round(9), kind="stable")[:k]]


def least_squares(x, y, x_new):
    x_centered = np.where(np.ptp(x, axis=0) < 1e-9, 0, x - x.mean(axis=0))
    return (x_new - x.mean(axis=0)) @ np.linalg.pinv(x_centered, rtol=1e-11) @ (
        y - y.mean()
    ) + y.mean()


def nipals(x, y, x_new):
    """Fit a two-component PLS regression using NIPALS deflation and return predictions for `x_new`."""
    varies = np.ptp(x, axis=0) >= 1e-9
    x, x_new = (
        (rows[:, varies] - x[:, varies].mean(axis=0)) / x[:, varies].std(axis=0, ddof=1)
        for rows in (x, x_new)
    )
    predicted = np.full(len(x_new), y.mean())
    residual = y - y.mean()
    for _ in range(2):
        weights = x.T @ residual
        if np.linalg.norm(weights) < 1e-9:
            break
        score, new_score = x @ weights, x_new @ weights
        loading = x.T @ score / (score @ score)
        slope = residual @ score / (score @ score)
        x, x_new, residual = (
            x - np.outer(score, loading),
            x_new - np.outer(new_score, loading),
            residual - slope * score,
        )
        predicted += slope * new_score
    return predicted


def knn(x, y, x_new, k=5, vote=False):
    neighbor_targets = [
        y[find_nearest_neighbors(np.linalg.norm(x - row, axis=1), k)] for row in x_new
    ]
    return np.array(
        [
            np.bincount(targets.astype(int)).argmax() if vote else targets.mean()
            for targets in neighbor_targets
        ]
    )


def gaussian_nb(x, y, x_new):
    def joint_log_likelihood(rows):
        variance = rows.var(axis=0) + 1e-9 * x.var(axis=0).max()
        return (
            np.log(len(rows))
            - (np.log(variance) + (x_new - rows.mean(axis=0)) ** 2 / variance).sum(
                axis=1
            )
            / 2
        )

    return np.unique(y)[
        np.argmax(
            [joint_log_likelihood(x[y == label]) for label in np.unique(y)], axis=0
        )
    ]


def r2(actual, predicted):
    actual = np.asarray(actual)
    predicted = np.asarray(predicted)
    return (
        1 - ((actual - predicted) ** 2).mean() / actual.var()
        if np.ptp(actual) > 0
        else np.nan
    )


def rmse(actual, predicted):
    return np.sqrt(np.mean((actual - predicted) ** 2))


def macro_f1(actual, predicted):
    def f1(label):
        is_actual = actual == label
        is_predicted = predicted == label
        return (
            2
            * (is_actual & is_predicted).sum()
            / (is_actual.sum() + is_predicted.sum())
        )

    return np.mean([f1(label) for label in np.union1d(actual, predicted)])


def cross_validate(predict, score, x, y, n_folds):
    folds = np.array_split(np.arange(len(y)), n_folds)
    return np.mean(
        [
            score(
                y[fold],
                predict(np.delete(x, fold, axis=0), np.delete(y, fold), x[fold]),
            )
            for fold in folds
        ]
    )


def cv_error(x, y):
    return cross_validate(
        least_squares,
        lambda actual, predicted: np.abs(actual - predicted).mean(),
        x,
        y,
        5,
    )


def score_neighbor_counts(x, y, vote=False):
    """Return the cross-validated k-NN score for each candidate k, along with the best k."""

    def score(actual, predicted):
        return (
            (actual == predicted).mean()
            if vote
            else np.nan_to_num(r2(actual, predicted))
        )

    scores = {
        k: cross_validate(lambda *data, k=k: knn(*data, k, vote), score, x, y, 3)
        for k in (3, 5, 7, 13)
    }
    return scores, max(scores, key=lambda k: (round(scores[k], 9), -k))


def get_sample_indices(n_days):
    return [i * n_days // 100 for i in range(100)]


def relieff(get_differences, labels):
    """Compute ReliefF feature weights. `get_differences(index)` must return an (n_days, n_features) array."""
    weight_updates = []
    for index in get_sample_indices(len(labels)):
        differences = get_differences(index)
        update, distances = 0, differences.sum(axis=1)
        for label in np.unique(labels):
            neighbors = find_nearest_neighbors(
                distances, 10, (labels == label) & (np.arange(len(labels)) != index)
            )
            factor = (
                -1
                if label == labels[index]
                else (labels == label).mean() / (labels != labels[index]).mean()
            )
            update = update + factor * differences[neighbors].sum(axis=0) / max(
                len(neighbors), 1
            )
        weight_updates.append(update)
    return np.mean(weight_updates, axis=0)


def load_holdout_data(data_dir, rounding_step=None):
    """Yield each fully available river station with its imputed series, selected features and feature matrix."""
    available_df = run_job_sql("station_availability", data_dir).query(
        "archive == 'surface' and availability >= 1"
    )
    measures = [
        name
        for name in ARCHIVE_MEASURES["surface"]
        if not name.startswith(("dew", "pressure"))
    ]
    for station in available_df["station_id"]:
        daily_df = per_station("impute_series", data_dir)[station]
        daily_df = daily_df.assign(
            level_diff=daily_df["level"].diff(), day_time=daily_df["day_time"] / 3600
        )
        features = grid(
            daily_df, measures, horizon=3, history=("level", "level_diff"), warm_up=40
        )
        diff = daily_df["level_diff"]
        daily_df["target"] = (
            (diff.round(6) / rounding_step).round() * rounding_step
            if rounding_step
            else diff
        )
        scores = regression_scores(features, daily_df["target"]).drop(
            columns="correlation"
        )
        scores["is_top"] = scores["feature"].isin(
            sort_by_score(scores)["feature"].head(54)
        )
        scores["is_manual"] = scores["feature"].isin(
            [*measures, "level_shift_3d", "level_shift_4d", "level_shift_5d"]
        )
        selected_df = scores.query("is_top or is_manual")
        yield station, daily_df.iloc[40:], selected_df, features[
            selected_df["feature"]
        ].to_numpy()

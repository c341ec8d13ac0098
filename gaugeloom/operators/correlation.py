"""Correlations among a station's level change and weather measures, and clustering by correlation profile."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from gaugeloom.domain import CONSTANT_RANGE_TOLERANCE
from gaugeloom.operators.blocks import Block, apply_per_row


def correlations(packed_df: DataFrame) -> DataFrame:
    """Compute Pearson's r for every ordered pair of a station's variables, over the days where both are non-null."""

    def compute_correlations(row: Block) -> dict:
        names, n_days, matrix = _correlation_matrix(row["series"])
        return _variable_pairs(names) | {
            "n_days": n_days.ravel(),
            "correlation": matrix.ravel(),
        }

    schema = "variable_a string, variable_b string, n_days bigint, correlation double"
    return apply_per_row(
        packed_df.select("station_id", "series"),
        ["station_id"],
        compute_correlations,
        schema,
    )


def profile_distances(packed_df: DataFrame) -> DataFrame:
    """Compute pairwise Euclidean distances between the correlation rows of non-constant variables."""

    def compute_distances(row: Block) -> dict:
        names, distances = _distance_matrix(row["series"])
        return _variable_pairs(names) | {"distance": distances.ravel()}

    schema = "variable_a string, variable_b string, distance double"
    return apply_per_row(
        packed_df.select("station_id", "series"),
        ["station_id"],
        compute_distances,
        schema,
    ).filter("variable_a < variable_b")


def correlation_clusters(packed_df: DataFrame, threshold_fraction: float) -> DataFrame:
    """Cluster each station's variables by complete linkage on the distances between their correlation rows.

    Merging stops above `threshold_fraction` of the station's maximum distance. Constant variables are excluded.
    """

    def cluster_variables(row: Block) -> dict | list:
        names, distances = _distance_matrix(row["series"])
        if len(names) < 2:
            return []
        threshold = threshold_fraction * distances.max()
        np.fill_diagonal(distances, np.inf)
        cluster_ids = _complete_linkage(distances.round(12), round(threshold, 12))
        return {
            "variable_name": names,
            "cluster_name": names[cluster_ids],
            "cluster_size": np.bincount(cluster_ids)[cluster_ids],
            "nearest_distance": distances.min(axis=1),
        }

    schema = "variable_name string, cluster_name string, cluster_size int, nearest_distance double"
    return apply_per_row(
        packed_df.select("station_id", "series"),
        ["station_id"],
        cluster_variables,
        schema,
    )


def _variable_pairs(names: np.ndarray) -> dict:
    return {
        "variable_a": names.repeat(len(names)),
        "variable_b": np.tile(names, len(names)),
    }


def _distance_matrix(series: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-constant variables and the distances between their correlation rows, treating null as 0."""
    names, _, matrix = _correlation_matrix(series)
    non_constant = np.isfinite(matrix.diagonal())
    profiles = np.nan_to_num(matrix[non_constant][:, non_constant])
    return names[non_constant], np.linalg.norm(profiles[:, None] - profiles, axis=2)


def _correlation_matrix(
    series: dict[str, np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted variable names, pairwise counts of non-null days, and correlations.

    Variables with the same missing-value pattern share one matrix product.
    """
    names = np.array(sorted(set(series) - {"level"}))
    values = np.array([series[name] for name in names])
    is_valid = np.isfinite(values)
    indices_by_mask: dict[bytes, list[int]] = {}
    for i, mask in enumerate(is_valid):
        indices_by_mask.setdefault(mask.tobytes(), []).append(i)

    n_days = np.zeros((len(names), len(names)), np.int64)
    matrix = np.full(n_days.shape, np.nan)
    for left, right in combinations_with_replacement(indices_by_mask.values(), 2):
        overlap = is_valid[left[0]] & is_valid[right[0]]
        n_days[np.ix_(left, right)] = n_days[np.ix_(right, left)] = n_overlap = (
            np.count_nonzero(overlap)
        )
        if n_overlap > 1:
            left_scaled = _center_and_normalize(values[left].compress(overlap, axis=1))
            right_scaled = (
                left_scaled
                if left is right
                else _center_and_normalize(values[right].compress(overlap, axis=1))
            )
            products = left_scaled @ right_scaled.T
            matrix[np.ix_(left, right)], matrix[np.ix_(right, left)] = (
                products,
                products.T,
            )
    return names, n_days, matrix.clip(-1, 1)


def _center_and_normalize(rows: np.ndarray) -> np.ndarray:
    """Centre each row and scale it to unit L2 norm. Constant rows become NaN."""
    centred = rows - rows.mean(axis=1, keepdims=True)
    norms = np.where(
        np.ptp(rows, axis=1) < CONSTANT_RANGE_TOLERANCE,
        np.nan,
        np.sqrt(np.vecdot(centred, centred)),
    )
    return centred * (1 / norms[:, None])


def _complete_linkage(distances: np.ndarray, threshold: float) -> np.ndarray:
    """Return each item's cluster ID, the index of the cluster's first item. On ties, merge the first pair."""
    cluster_ids = np.arange(len(distances))
    while distances.min() <= threshold:
        target, source = np.unravel_index(distances.argmin(), distances.shape)
        distances[target] = distances[:, target] = np.maximum(
            distances[target], distances[source]
        )
        distances[source] = distances[:, source] = np.inf
        cluster_ids[cluster_ids == source] = target
    return cluster_ids

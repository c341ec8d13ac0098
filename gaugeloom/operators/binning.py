"""Discretize each station's daily level changes into ordinal classes."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, expr

from gaugeloom.functions import bins
from gaugeloom.functions.bins import N_CLASSES
from gaugeloom.operators.blocks import Block, apply_per_row
from gaugeloom.operators.keyed import evaluate_once
from gaugeloom.session import ship_package

STRATEGIES = ("quantile", "uniform", "kmeans")

_MAX_KMEANS_PASSES = 300
# Centroids whose distances to a value differ by at most this tolerance are tied. Ties go to the lowest label.
_KMEANS_TIE_TOLERANCE = 1e-9


def with_bin_edges(
    packed_df: DataFrame,
    n_bins: str = str(N_CLASSES),
    strategy: str = "'quantile'",
    strategies: Collection[str] = (),
) -> DataFrame:
    """Add `edges`, the bin edges of each station's level changes.

    `n_bins` and `strategy` are SQL expressions, so they may vary by row. K-means has the overhead of a Python UDF and
    is only enabled if listed in `strategies`.
    """
    changes = f"sort_array(transform(array_compact(series['level_diff']), change -> {bins.round_double('change')}))"
    quantile_sql = bins.quantile_edges("changes", n_bins)
    uniform_sql = bins.uniform_edges("changes", n_bins)
    edges = expr(
        f"CASE {strategy} WHEN 'quantile' THEN {quantile_sql} WHEN 'uniform' THEN {uniform_sql} END"
    )
    if "kmeans" in strategies:
        ship_package(packed_df.sparkSession)
        kmeans_input = expr(f"if({strategy} = 'kmeans', changes, NULL)")
        edges = coalesce(
            edges, arrow_udf(_kmeans_edges, "array<double>")(kmeans_input, expr(n_bins))
        )
    return (
        evaluate_once(packed_df, "changes", changes)
        .withColumn("edges", edges)
        .drop("changes")
    )


def with_labels(binned_df: DataFrame, max_bins: int = N_CLASSES) -> DataFrame:
    """Add `labels`, the class of each day's level change. It is null for packed rows without bin edges."""
    labels_sql = f"transform(series['level_diff'], change -> double({bins.class_label('change', 'edges', max_bins)}))"
    return binned_df.selectExpr("*", f"if(edges IS NULL, NULL, {labels_sql}) AS labels")


def changes_as_labels(binned_df: DataFrame, max_bins: int = N_CLASSES) -> DataFrame:
    """Replace the level_diff series with its class labels, so its lags and rolling means also use the labels."""
    series_sql = "transform_values(series, (name, daily) -> if(name = 'level_diff', coalesce(labels, daily), daily))"
    return with_labels(binned_df, max_bins).selectExpr(
        "* EXCEPT (series, labels)", f"{series_sql} AS series"
    )


def equal_width_counts(values_df: DataFrame, n_bins: int) -> DataFrame:
    """Build equal-width histograms from (station_id, value): each station's low, high and n_days per non-empty bin."""
    bounds = (
        "min(value) OVER (PARTITION BY station_id) AS low",
        "max(value) OVER (PARTITION BY station_id) AS high",
    )
    return (
        values_df.groupBy("station_id", "value")
        .count()
        .selectExpr("*", *bounds)
        .selectExpr(
            "*", f"{bins.equal_width_bin('value', 'low', 'high', n_bins)} AS bin_no"
        )
        .groupBy("station_id", "low", "high", "bin_no")
        .agg(F.sum("count").alias("n_days"))
    )


def kmeans_classes(values_df: DataFrame, n_bins: int) -> DataFrame:
    """Return each station's non-empty clusters from (station_id, value), fitted on count-weighted distinct values."""

    def summarize_clusters(histogram: Block) -> list[dict]:
        values = histogram["value"]
        counts = histogram["count"]
        labels, centroids = _kmeans(values, counts, n_bins)
        cluster_masks = {label: labels == label for label in np.unique(labels).tolist()}
        return [
            {
                "label": label,
                "centre": centroids[label],
                "n_days": int(counts[mask].sum()),
                "smallest": values[mask].min(),
                "largest": values[mask].max(),
            }
            for label, mask in cluster_masks.items()
        ]

    histograms_df = (
        values_df.groupBy("station_id", "value")
        .count()
        .groupBy("station_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(value, double(count) AS count))) AS histogram"
            )
        )
        .select("station_id", "histogram.value", "histogram.count")
    )
    schema = "label int, centre double, n_days bigint, smallest double, largest double"
    return apply_per_row(histograms_df, ["station_id"], summarize_clusters, schema)


def _kmeans(
    values: np.ndarray, counts: np.ndarray, n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on sorted values from evenly spaced centroids. Empty clusters keep their centroid."""
    centroids = (
        values[0] + (np.arange(n_bins) + 0.5) * (values[-1] - values[0]) / n_bins
    )
    labels = None
    for _ in range(_MAX_KMEANS_PASSES):
        distances = np.abs(values - centroids[:, None])
        previous_labels = labels
        labels = (distances <= distances.min(axis=0) + _KMEANS_TIE_TOLERANCE).argmax(
            axis=0
        )
        if np.array_equal(previous_labels, labels):
            break
        sizes = np.bincount(labels, counts, n_bins)
        np.divide(
            np.bincount(labels, values * counts, n_bins),
            sizes,
            out=centroids,
            where=sizes > 0,
        )
    return labels, centroids


def _kmeans_edges(changes: pa.Array, n_bins: pa.Array) -> pa.Array:
    def compute_edges(row: list[float], n_clusters: int) -> np.ndarray:
        values, counts = np.unique(row, return_counts=True)
        labels, centroids = _kmeans(values, counts, n_clusters)
        used_centroids = centroids[np.unique(labels)]
        return np.unique(
            [values[0], *(used_centroids[1:] + used_centroids[:-1]) / 2, values[-1]]
        )

    rows = zip(changes.to_pylist(), n_bins.to_pylist())
    return pa.array(
        [compute_edges(row, k) if row else None for row, k in rows],
        pa.list_(pa.float64()),
    )

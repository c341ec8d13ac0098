"""Jobs that bin daily level changes into classes for use as classification targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, percentile_approx

from gaugeloom.domain import SURFACE_WATER_SCOPE, STUDY_SCOPE, Scope
from gaugeloom.functions import bins
from gaugeloom.functions.bins import N_CLASSES
from gaugeloom.operators import binning
from gaugeloom.operators.series import by_day, level_changes, station_series
from gaugeloom.session import checkpoint, output_folder
from gaugeloom.sources.tables import Store

# Accuracy of the sketch used for pooled quantiles: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def quantile_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = STUDY_SCOPE,
    n_bins: int = N_CLASSES,
    out: str | None = None,
) -> DataFrame:
    """Bin each station's daily level changes into equal-frequency classes, with each class's edges and midpoint.

    Equal changes share a class, so a station may get fewer than `n_bins`. Writes `bin_edges`.
    """
    packed = station_series(Store(spark, data_dir), scope, measures=()).filter(
        "n_changes > 0"
    )
    binned = checkpoint(binning.with_bin_edges(packed, str(n_bins)))
    edges = binned.selectExpr("station_id", "posexplode(edges) AS (edge_no, edge)")
    (output_folder(spark, out, "quantile-classes") / "bin_edges").write_once(edges)
    return (
        by_day(binned, ["level_diff"], keep=["edges"])
        .filter("level_diff IS NOT NULL")
        .selectExpr("*", f"{bins.class_label('level_diff', 'edges', n_bins)} AS label")
        .selectExpr(
            "station_id",
            "measured_on",
            "label",
            f"{bins.lower_edge('label', 'edges')} AS lower_edge",
            f"{bins.upper_edge('label', 'edges')} AS upper_edge",
            f"{bins.midpoint('label', 'edges')} AS midpoint",
        )
    )


def uniform_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = STUDY_SCOPE,
    n_bins: int = N_CLASSES,
) -> DataFrame:
    """Bin each station's daily level changes into equal-width classes, and count the days in each non-empty class."""
    return binning.equal_width_counts(
        _read_level_changes(spark, data_dir, scope), n_bins
    ).selectExpr(
        "station_id",
        "bin_no AS label",
        f"low + (bin_no + 0.5D) * (high - low) / {n_bins} AS midpoint",
        "n_days",
    )


def kmeans_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = STUDY_SCOPE,
    n_bins: int = N_CLASSES,
) -> DataFrame:
    """Cluster each station's daily level changes into classes with one-dimensional k-means."""
    return binning.kmeans_classes(_read_level_changes(spark, data_dir, scope), n_bins)


def approx_change_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = STUDY_SCOPE,
    n_bins: int = N_CLASSES,
) -> DataFrame:
    """Estimate quantile bin edges of daily level change, pooled over all stations of each archive.

    Tasks build small mergeable sketches, which avoids shuffling all of an archive's changes to one partition.
    """
    probabilities = [edge_no / n_bins for edge_no in range(1, n_bins)]
    return (
        _read_level_changes(spark, data_dir, scope)
        .groupBy("archive")
        .agg(
            percentile_approx("value", probabilities, SKETCH_ACCURACY).alias("edges"),
            count("*").alias("n_days"),
        )
        .selectExpr("archive", "n_days", "posexplode(edges) AS (place, edge)")
        .selectExpr("archive", "place + 1 AS edge_no", "edge", "n_days")
    )


def rounded_class_frequencies(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = SURFACE_WATER_SCOPE,
    level_step: int = 10,
    change_step: int = 5,
) -> DataFrame:
    """Bin levels (absolute) and changes (relative) by rounding to a step, and return each class's frequency."""
    absolute = bins.round_to_multiple("level", level_step)
    relative = bins.round_to_multiple("level_diff", change_step)
    return (
        level_changes(Store(spark, data_dir), scope)
        .selectExpr(
            "station_id",
            f"stack(2, 'absolute', {absolute}, 'relative', {relative}) AS (value_kind, class_value)",
        )
        .filter("class_value IS NOT NULL")
        .groupBy("station_id", "value_kind", "class_value")
        .agg(count("*").alias("n_days"))
        .selectExpr(
            "*",
            "n_days / sum(n_days) OVER (PARTITION BY station_id, value_kind) AS day_share",
        )
    )


def _read_level_changes(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    changes = level_changes(Store(spark, data_dir), scope).filter(
        "level_diff IS NOT NULL"
    )
    return changes.selectExpr(
        "station_id", "archive", f"{bins.round_double('level_diff')} AS value"
    )

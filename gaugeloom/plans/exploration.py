"""Exploratory analysis per station: level distributions and correlations between measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gaugeloom.domain import STUDY_SCOPE, Scope
from gaugeloom.operators import binning, correlation
from gaugeloom.operators.series import level_changes, station_series
from gaugeloom.sources.tables import Store


def level_histogram(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE, n_bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram of each station's daily levels, including empty bins."""
    levels = level_changes(Store(spark, data_dir), scope).selectExpr(
        "station_id", "level AS value"
    )
    return (
        binning.equal_width_counts(levels, n_bins)
        .groupBy("station_id", "low", "high")
        .agg(expr("map_from_entries(collect_list(struct(bin_no, n_days))) AS counts"))
        .selectExpr("*", f"explode(sequence(0, {n_bins - 1})) AS bin_no")
        .selectExpr(
            "station_id",
            "bin_no",
            f"low + bin_no * (high - low) / {n_bins} AS lower_edge",
            f"low + (bin_no + 1) * (high - low) / {n_bins} AS upper_edge",
            "coalesce(counts[bin_no], 0) AS n_days",
        )
    )


def weather_correlations(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE
) -> DataFrame:
    """Compute each station's correlation matrix of level change and weather, using pairwise complete observations."""
    return correlation.correlations(station_series(Store(spark, data_dir), scope))


def correlation_distances(
    spark: SparkSession, data_dir: str, *, scope: Scope = STUDY_SCOPE
) -> DataFrame:
    """Compute distances between the correlation profiles of each station's variables; near zero means redundant."""
    return correlation.profile_distances(station_series(Store(spark, data_dir), scope))


def cluster_correlated_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = STUDY_SCOPE,
    cut_share: float = 0.5,
) -> DataFrame:
    """Cluster each station's variables by correlation profile similarity to identify redundant measures."""
    return correlation.correlation_clusters(
        station_series(Store(spark, data_dir), scope), cut_share
    )

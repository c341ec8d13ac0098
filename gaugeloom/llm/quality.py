"""Rank documents with a Bradley-Terry model trained on preference pairs, and filter them by quantile.

A document's strength is a weighted sum of its features. The probability that one document is preferred to another is
the sigmoid of their difference in strength, so the weights are fit by logistic regression on feature differences.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, struct, xxhash64

from gaugeloom.llm.calibration import PlattScale, fit_logistic
from gaugeloom.llm.frames import (
    columns_except,
    hash_sample,
    to_list_array,
    with_kernel_columns,
)
from gaugeloom.llm.text_features import FEATURE_NAMES, extract_text_features
from gaugeloom.operators.keyed import broadcast_if_few_rows

# Strengths are quantized to multiples of 1/256. Features lie between 0 and 1, so any corpus has few distinct
# strengths, and their histogram gives exact quantiles.
_BINS_PER_UNIT = 256


def with_features(docs: DataFrame) -> DataFrame:
    """Add a `features` column computed from each document's full text. Does not shuffle.

    Null texts are treated as empty. Duplicate rows are preserved, empty input returns no rows, and an existing
    `features` column is replaced.
    """

    def compute_features(texts: pa.BinaryArray) -> dict:
        return {
            "features": to_list_array(
                np.arange(len(texts) + 1) * len(FEATURE_NAMES),
                extract_text_features(texts).ravel(),
            )
        }

    return with_kernel_columns(docs, "features array<double>", lambda: compute_features)


def preferences_from_labels(
    labels: DataFrame, max_examples: int = 20_000, partners: int = 4
) -> DataFrame:
    """Build (winner_id, loser_id) pairs from (doc_id, quality) labels, preferring quality 1 to quality 0.

    Up to `max_examples` documents per label are sampled, and each is paired at least `partners` times with the other
    label, avoiding a full cross join. Null ids and labels are ignored. With only one label there are no pairs.
    """
    unique_labels = _deduplicate_labels(labels)
    winners, losers = (
        hash_sample(
            unique_labels.filter(col("quality") == label), "doc_id", max_examples
        )
        .toArrow()["doc_id"]
        .to_numpy()
        for label in (1, 0)
    )
    n_pairs = (
        partners * max(len(winners), len(losers)) if len(winners) and len(losers) else 0
    )
    shuffled_losers = np.random.default_rng(0).permutation(np.resize(losers, n_pairs))
    pairs = pa.table(
        {"winner_id": np.resize(winners, n_pairs), "loser_id": shuffled_losers}
    )
    return labels.sparkSession.createDataFrame(pairs)


def fit_ranking(
    features_df: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 100_000,
    penalty: float = 1e-4,
) -> list[float]:
    """Fit feature weights on up to `max_pairs` preferences (winner_id, loser_id); `penalty` is the L2 penalty per pair.

    `features_df` must have doc_id and features columns. Pairs with an unknown or null id are ignored, and duplicate
    pairs count once per occurrence. If there are no pairs, all weights are 0.
    """
    non_null_pairs = preferences.select("winner_id", "loser_id").dropna()
    pairs = (
        non_null_pairs.orderBy(
            xxhash64("winner_id", "loser_id"), "winner_id", "loser_id"
        )
        .limit(max_pairs)
        .toArrow()
    )
    ids = pa.table(
        {
            "doc_id": pa.concat_arrays(
                [column.combine_chunks() for column in pairs.columns]
            ).unique()
        }
    )
    ids_df = broadcast_if_few_rows(
        features_df.sparkSession.createDataFrame(ids), len(ids)
    )
    matched = (
        features_df.join(ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
    )
    table = matched.toArrow()
    features = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    row_indices = pa.table(
        [pc.index_in(column, table["doc_id"]) for column in pairs.columns],
        pairs.column_names,
    )
    winners, losers = (column.to_numpy() for column in row_indices.drop_null().columns)
    differences = features[winners] - features[losers]
    return fit_logistic(
        differences, np.ones(len(differences)), penalty * max(len(differences), 1)
    ).tolist()


def with_strengths(features_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add each document's `strength`, replacing any existing column of that name."""
    weighted_sum = sum(
        col("features")[index] * weight for index, weight in enumerate(weights)
    )
    return features_df.withColumn(
        "strength", floor(weighted_sum * _BINS_PER_UNIT) / _BINS_PER_UNIT
    )


def strength_quantile(scored_docs: DataFrame, fraction: float) -> float:
    """Return the threshold below which `fraction` of the documents fall, as nearly as ties allow, or 0 for empty input.

    The threshold never equals a document's strength, so tied documents always fall on the same side.
    """
    strengths, counts = _strength_histogram(scored_docs)
    if len(counts) == 0:
        return 0.0
    n_below = np.concatenate([[0], np.cumsum(counts)])
    thresholds = (
        np.append(strengths, strengths[-1] + 1 / _BINS_PER_UNIT) - 0.5 / _BINS_PER_UNIT
    )
    return float(thresholds[np.argmin(np.abs(n_below - fraction * n_below[-1]))])


def filter_by_strength_quantile(
    docs: DataFrame, weights: Sequence[float], fraction: float
) -> DataFrame:
    """Return the documents above the `fraction` quantile of strength, preserving all columns regardless of name.

    The texts are scanned twice, for the quantile and for the filter, and are neither shuffled nor persisted. Null and
    empty texts score the same, identical texts are kept or dropped together, and empty input returns no rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share must be from 0 to 1")
    packed = docs.select("text", struct(*columns_except(docs, [])).alias("original"))
    scored_docs = with_strengths(with_features(packed), weights)
    return scored_docs.filter(
        col("strength") > strength_quantile(scored_docs, fraction)
    ).select("original.*")


def estimate_low_quality_fraction(
    scored_docs: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> float:
    """Estimate the fraction of documents that would be labeled 0, which is the natural cutoff quantile.

    Strengths are calibrated on up to `max_examples` labels, and the probabilities are averaged over the whole
    corpus. That is far more precise than the fraction in the labeled sample. Returns 0 if there are no labels.
    """
    sampled_labels = broadcast_if_few_rows(
        hash_sample(_deduplicate_labels(labels), "doc_id", max_examples), max_examples
    )
    sample = (
        scored_docs.select("doc_id", "strength")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "quality")
    )
    table = sample.agg(F.max("strength").alias("strength")).toArrow().sort_by("doc_id")
    if len(table) == 0:
        return 0.0
    calibrator = PlattScale.fit(
        table["strength"].to_numpy(), table["quality"].to_numpy()
    )
    strengths, counts = _strength_histogram(scored_docs)
    return float(np.average(1 - calibrator(strengths), weights=counts))


def _strength_histogram(scored_docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = scored_docs.groupBy("strength").count().toArrow().sort_by("strength")
    return table["strength"].to_numpy(), table["count"].to_numpy()


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per doc_id, resolving conflicting labels to 0."""
    return (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(expr("min(int(quality > 0)) AS quality"))
    )

import numpy as np
import pyarrow as pa
import pytest

from gaugeloom.llm import quality, queries
from gaugeloom.llm.calibration import sigmoid
from gaugeloom.llm.text_features import FEATURE_NAMES, extract_text_features
from tests.support import rows


def test_features_are_square_roots_of_ratios():
    ratios = dict(
        zip(
            FEATURE_NAMES,
            extract_text_features(pa.array([b"", b"Go go go!", b"go! go!"]))[1] ** 2,
        )
    )
    assert {name: ratio for name, ratio in ratios.items() if ratio} == pytest.approx(
        {
            "share_of_lower_case": 5 / 9,
            "share_of_upper_case": 1 / 9,
            "share_of_blanks": 2 / 9,
            "share_of_exclamations": 1 / 9,
            "share_of_doubled_words": 1 / 3,
            "shortness": 1 / 4,
        }
    )


def test_fit_ranking_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    features = rng.random((400, len(FEATURE_NAMES)))
    weights = rng.normal(0, 1.5, len(FEATURE_NAMES))
    pairs = rng.integers(0, 400, (20_000, 2))
    first_wins = rng.random(len(pairs)) < sigmoid(
        (features[pairs[:, 0]] - features[pairs[:, 1]]) @ weights
    )
    pairs = [
        *np.where(first_wins[:, None], pairs, pairs[:, ::-1]).tolist(),
        [None, 1],
        [999, 1],
    ]
    features_df = spark.createDataFrame(
        list(enumerate(features.tolist())), "doc_id bigint, features array<double>"
    )
    preferences_df = spark.createDataFrame(pairs, "winner_id bigint, loser_id bigint")
    assert quality.fit_ranking(
        features_df, preferences_df, penalty=1e-6
    ) == pytest.approx(weights, abs=0.2)


def test_weights_match_gradient_descent_and_cutoff_matches_full_sort(spark):
    rng = np.random.default_rng(1)
    features = rng.random((200, len(FEATURE_NAMES)))
    pairs = rng.integers(0, 200, (1500, 2))
    pairs = np.take_along_axis(
        pairs, np.argsort(-features[:, :3].sum(axis=1)[pairs]), axis=1
    )
    weights = np.zeros(len(FEATURE_NAMES))
    for _ in range(3000):
        strengths = np.exp(features @ weights)[pairs]
        residuals = strengths[:, 1] / strengths.sum(axis=1)
        weights += 5 * (
            residuals @ (features[pairs[:, 0]] - features[pairs[:, 1]]) / len(pairs)
            - 0.01 * weights
        )

    features_df = spark.createDataFrame(
        list(enumerate(features.tolist())), "doc_id bigint, features array<double>"
    )
    preferences_df = spark.createDataFrame(
        pairs.tolist(), "winner_id bigint, loser_id bigint"
    )
    fitted_weights = quality.fit_ranking(features_df, preferences_df, penalty=0.01)
    assert fitted_weights == pytest.approx(weights, abs=1e-6)
    scored_df = quality.with_strengths(features_df, fitted_weights)
    dropped_df = scored_df.where(
        scored_df.strength < quality.strength_quantile(scored_df, 0.25)
    )
    bins = np.floor(features @ weights * 256)
    expected = min(
        (np.flatnonzero(bins < cutoff) for cutoff in np.sort(bins)),
        key=lambda ids: abs(len(ids) - 50),
    )
    assert [doc_id for (doc_id,) in rows(dropped_df, "doc_id")] == list(expected)


def test_preferences_from_labels_limits_pair_count(spark):
    labels = spark.range(1000).selectExpr(
        "id AS doc_id", "if(id < 990, int(id >= 10), NULL) AS quality"
    )
    pairs = rows(quality.preferences_from_labels(labels, max_examples=50, partners=3))
    assert len(pairs) == 150 and all(
        loser < 10 <= winner < 990 for winner, loser in pairs
    )


def test_strength_quantile_does_not_split_ties(spark):
    scored_df = spark.createDataFrame(
        [(x,) for x in (-1.0, 0.0, 0.0, 0.0, 2.0)], "strength double"
    )
    thresholds = [
        quality.strength_quantile(scored_df, quantile) for quantile in (0, 0.3, 0.7, 1)
    ]
    assert [
        scored_df.where(scored_df.strength < threshold).count()
        for threshold in thresholds
    ] == [0, 1, 4, 5]


def test_quantile_filter_drops_lowest_scores_and_preserves_columns(spark):
    texts = [None, "", "one", "one", "two words", "many words " * 50_000]
    docs = spark.createDataFrame(
        [(n, text, "mine") for n, text in enumerate(texts)],
        ["strength", "text", "features"],
    )
    length_only_weights = [-1.0 * (name == "shortness") for name in FEATURE_NAMES]
    for quantile, n_dropped in ((0, 0), (0.3, 2), (0.6, 4)):
        assert (
            rows(
                quality.filter_by_strength_quantile(docs, length_only_weights, quantile)
            )
            == rows(docs)[n_dropped:]
        )
    assert (
        quality.filter_by_strength_quantile(
            docs.limit(0), length_only_weights, 0.5
        ).collect()
        == []
    )


def test_classifier_is_accurate_on_held_out_documents(spark, small_dir):
    scores = queries.quality_scores(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id"
    )
    held_out = scores.where("held_out").toPandas()
    assert (held_out.predicted == held_out.quality).mean() >= 0.97
    assert (
        held_out.predicted == (held_out.score >= 0.3)
    ).all() and held_out.score.between(0, 1).all()

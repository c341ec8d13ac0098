import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gaugeloom.llm import queries
from gaugeloom.llm.block_max import BlockMaxIndex, SparseVectors
from gaugeloom.llm.calibration import PlattScale, sigmoid
from gaugeloom.llm.tables import read_table, read_training_labels
from gaugeloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    alphanumeric_words,
    collect_by_key,
    documents,
    make_random_text,
)


def to_sparse_vectors(matrix):
    return SparseVectors(len(matrix), *np.nonzero(matrix), matrix[np.nonzero(matrix)])


@pytest.mark.parametrize("k", [1, 5, 400])
def test_block_max_index_matches_brute_force(k):
    rng = np.random.default_rng(k)
    vectors = (
        rng.integers(1, 4, (300, 40))
        * (rng.random((300, 40)) < np.geomspace(0.5, 0.005, 40))
        / 4
    )
    query_ids, neighbor_ids, dot_products = BlockMaxIndex(
        to_sparse_vectors(vectors), 41, block_size=4
    ).nearest(to_sparse_vectors(vectors[:60]), k)
    for query_id, scores in enumerate(vectors[:60] @ vectors.T):
        expected = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        assert neighbor_ids[query_ids == query_id].tolist() == expected.tolist()
        assert dot_products[query_ids == query_id].tolist() == scores[expected].tolist()


def test_search_prunes_blocks_from_other_languages():
    rng = np.random.default_rng(0)
    language_term_mask = np.repeat(np.eye(4), 10, axis=1)[
        rng.choice(4, 2000, p=[0.1, 0.2, 0.3, 0.4])
    ]
    vectors = (
        language_term_mask * rng.random((2000, 40))
        + (rng.random((2000, 40)) < 0.001) * 0.1
    )
    _, is_scanned = BlockMaxIndex(to_sparse_vectors(vectors), 40, block_size=32).search(
        to_sparse_vectors(vectors[:50]), 5
    )
    assert is_scanned.mean() < 0.45


def test_neighbors_and_scores_match_dense_tf_idf_over_full_vocabulary(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, small_dir), k=7)
    scored = sorted(score_toxicity(docs, model).collect())
    term_counts = [Counter(alphanumeric_words(row.text)) for row in scored]
    doc_frequencies = Counter(word for counts in term_counts for word in counts)
    vocabulary = {word: index for index, word in enumerate(doc_frequencies)}

    def compute_normalized_tf_idf(counts):
        vector = np.zeros(len(vocabulary))
        for word, n in counts.items():
            vector[vocabulary[word]] = (1 + math.log(n)) * (
                1 + math.log((1 + len(term_counts)) / (1 + doc_frequencies[word]))
            )
        return vector / (np.linalg.norm(vector) or 1)

    labels = dict(
        zip(model.examples.value.ids.tolist(), model.examples.value.labels.tolist())
    )
    assert len(labels) > 0.9 * read_training_labels(spark, small_dir).count()
    examples = np.array(
        [
            compute_normalized_tf_idf(counts)
            for row, counts in zip(scored, term_counts)
            if row.doc_id in labels
        ]
    )
    ids, is_toxic = np.array(sorted(labels.items())).T
    nontoxic_doc_freq, toxic_doc_freq = (
        (examples[is_toxic == label] > 0).sum(axis=0) for label in (0, 1)
    )
    base_rate = (toxic_doc_freq.sum() + 1) / (
        toxic_doc_freq.sum() + nontoxic_doc_freq.sum() + 2
    )

    def compute_knn_vote(counts, excluded_id=None):
        vector = compute_normalized_tf_idf(counts)
        term_ids = [vocabulary[word] for word in counts]
        n_nontoxic = nontoxic_doc_freq - (labels.get(excluded_id) == 0)
        n_toxic = toxic_doc_freq - (labels.get(excluded_id) == 1)
        log_odds = (
            math.log(1e-4)
            + n_toxic[term_ids] * math.log(0.9 / base_rate + 0.1)
            + n_nontoxic[term_ids] * math.log(0.1)
        )
        cosines, weighted_cosines = (
            examples[:, term_ids] @ (vector[term_ids] * weights)
            for weights in (1, sigmoid(log_odds))
        )
        order = [
            i
            for i in np.lexsort((ids, -cosines.round(12)))
            if cosines[i] > 0 and ids[i] != excluded_id
        ]
        candidates_by_label = (
            [i for i in order if is_toxic[i] == label] for label in (0, 1)
        )
        nearest = sorted(
            (i for candidates in candidates_by_label for i in candidates[:7]),
            key=order.index,
        )
        total = cosines[nearest].sum() or 1
        return (
            ids[nearest],
            cosines[nearest] / total,
            math.log(1e-4 + weighted_cosines[nearest] @ is_toxic[nearest] / total),
        )

    leave_one_out_votes = [
        compute_knn_vote(counts, row.doc_id)[2]
        for row, counts in zip(scored, term_counts)
        if row.doc_id in labels
    ]
    calibrator = PlattScale.fit(np.array(leave_one_out_votes), is_toxic)
    for row, counts in zip(scored, term_counts):
        neighbor_ids, shares, vote = compute_knn_vote(counts)
        assert [neighbor.doc_id for neighbor in row.neighbors] == list(neighbor_ids)
        assert [neighbor.share for neighbor in row.neighbors] == pytest.approx(shares)
        assert row.toxicity == pytest.approx(calibrator(vote))
    assert np.mean([len(row.neighbors) == 14 for row in scored]) > 0.8


def test_detects_toxicity_at_end_of_long_text_and_scores_edge_cases_as_nontoxic(spark):
    # "grr" and "boo" are placeholder toxic terms.
    toxic_terms = {n: ["grr", "boo", "grr grr boo"][n % 3] for n in range(30)}
    texts = {
        n: f"{make_random_text(n, 60, 300)} {toxic_terms.get(n, '')}"
        for n in range(200)
    }
    texts |= {
        200: make_random_text(0, 200_000, 20) + " Boo, GRR!" * 50,
        201: make_random_text(201, 60, 300),
        202: None,
        203: "",
        204: "new",
    }
    labels = [
        *((n, int(n in toxic_terms)) for n in range(200)),
        (201, None),
        (None, 1),
        (0, 0),
        (999, 1),
    ]
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(["toxic", "terms", "counts", "toxicity"], lit("mine"))
    )
    model = fit_toxicity(
        docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"), k=4
    )
    scored = collect_by_key(score_toxicity(docs, model))
    assert (
        scored[200].toxicity > 0.9
        and max(scored[n].toxicity for n in range(201, 205)) < 0.05
    )
    assert [len(scored[n].neighbors) for n in range(200, 205)] == [
        8,
        8,
        0,
        0,
        0,
    ] and scored[200].toxic == "mine"


def test_near_duplicate_toxic_texts_do_not_inflate_term_toxicity(spark):
    duplicate_text = make_random_text(1000, 300, 10**6)
    texts = {n: make_random_text(n, 300, 300) for n in range(100)} | {
        n: f"{duplicate_text} {n}" for n in range(100, 130)
    }
    labels = spark.createDataFrame(
        [(n, int(n >= 100)) for n in texts], "doc_id bigint, toxic int"
    )
    examples = fit_toxicity(documents(spark, texts), labels).examples.value
    assert examples.term_toxicity(examples.uses).max() < 0.05


def test_classifier_is_accurate_on_held_out_documents(spark, small_dir):
    # Use sf0.1: the small dataset has too few training labels per language and only six toxic test documents.
    corpus_dir = str(Path(small_dir).with_name("sf0.1"))
    scores = queries.toxicity_scores(spark, corpus_dir).join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    held_out = scores.where("held_out").toPandas()
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.8
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.02
    assert ((held_out.score - held_out.toxic) ** 2).mean() < 0.03

import numpy as np
import pytest

from gaugeloom.llm import vector_search
from gaugeloom.llm.ball_tree import NO_SCORE_THRESHOLD, BallTree
from gaugeloom.llm.vector_search import quantize_embeddings, top_inner_products
from tests.support import rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(candidates, queries, k):
    def find_top_k(query_id, query):
        scores = (
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        return sorted(entry for entry in scores if entry[1] != query_id)[:k]

    return [
        (query_id, rank, vec_id, -score)
        for query_id, query in queries
        for rank, (score, vec_id) in enumerate(find_top_k(query_id, query), start=1)
    ]


def test_ball_tree_prunes_most_clustered_vectors_and_matches_brute_force():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-200, 200, (40, 16)).repeat(100, axis=0) + rng.integers(
        -3, 4, (4000, 16)
    )
    tree = BallTree(vectors, np.arange(4000), leaf_size=16)
    query_ids = np.arange(0, 4000, 200)
    query_indices, neighbor_ids, scores = tree.search(
        vectors[query_ids], query_ids, np.full(len(query_ids), NO_SCORE_THRESHOLD), 5
    )
    records = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(records, records[::200], 5)
    ]
    assert list(zip(query_ids[query_indices], neighbor_ids, scores)) == expected
    assert tree.n_scored < 0.3 * len(query_ids) * len(vectors)


@pytest.mark.parametrize("shard_rows, block_rows", [(10_000, 10_000), (30, 7)])
def test_sharded_search_matches_brute_force_with_tied_scores(
    spark, shard_rows, block_rows
):
    records = list(
        enumerate(np.random.default_rng(1).integers(-2, 3, (700, 3)).tolist())
    )
    records += [(700, []), (701, [9]), (701, [9]), (702, [0, 0, 0, 5])]
    queries = [*records[:700:35], (700, []), (702, [0, 0, 0, 5])]
    invalid_records = [(None, [9, 9, 9]), (800, None), (801, [9, None, 9])]
    candidates_df, queries_df = (
        spark.createDataFrame(data + invalid_records, VECTOR_SCHEMA)
        for data in (records, queries * 2)
    )
    assert rows(
        top_inner_products(candidates_df, queries_df, 5, shard_rows, block_rows)
    ) == brute_force_top_k(records, queries, 5)


def test_clustered_queries_prune_most_shards_and_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    original_search = vector_search._search
    probe_counts = []
    vectors = rng.integers(-200, 200, (20, 16)).repeat(100, axis=0) + rng.integers(
        -3, 4, (2000, 16)
    )
    records = list(enumerate(vectors.tolist() + vectors[:1].tolist() * 1000))

    def search_spy(sharded_df, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_search(sharded_df, probes_df, *args)

    monkeypatch.setattr(vector_search, "_search", search_spy)
    neighbors_df = top_inner_products(
        *(
            spark.createDataFrame(data, VECTOR_SCHEMA)
            for data in (records, records[::50])
        ),
        5,
        200,
    )
    assert rows(neighbors_df) == brute_force_top_k(records, records[::50], 5)
    assert probe_counts[0] == 60 and probe_counts[1] < 2 * 60


def test_scores_are_exact_beyond_double_precision(spark):
    records = [
        (0, [2**31 - 1, 1]),
        (1, [2**31 - 1, 2]),
        (2, [2**31 - 1, 3]),
        (3, [-(2**40), 0]),
    ]
    df = spark.createDataFrame(records, VECTOR_SCHEMA)
    actual = rows(top_inner_products(df, df.filter("vec_id = 0"), 5))
    assert actual == [*brute_force_top_k(records, records[:1], 2), (0, 3, 3, 1 - 2**63)]


def test_quantization_floors_values_and_drops_invalid_embeddings(spark):
    records = [
        (0, [0.5, -0.001]),
        (1, None),
        (2, [None]),
        (3, [float("nan")]),
        (4, [1.0, float("-inf")]),
    ]
    assert rows(
        quantize_embeddings(
            spark.createDataFrame(records, "vec_id bigint, embedding array<float>")
        )
    ) == [(0, [128, -1])]

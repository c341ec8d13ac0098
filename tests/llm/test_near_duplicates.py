from random import Random

import pytest

from gaugeloom.llm import near_duplicates
from gaugeloom.llm.bottom_k import SimilarityConfig
from gaugeloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from gaugeloom.operators import keyed
from tests.llm.support import blank_separated_words, documents, make_random_text
from tests.support import rows


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_edge_case_corpus():
    """Build a shuffled corpus for near-duplicate detection.

    Includes edited copies above and below the similarity threshold, a chain of cumulative edits,
    documents sharing a passage, and short, blank and null texts.
    """
    rng = Random(5)
    original = make_random_text(1, 200)
    passage = make_random_text(2, 120)
    chain = [make_random_text(3, 200)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        original,
        *(apply_random_edits(rng, original, rng.randint(0, 7)) for _ in range(80)),
        *chain,
    ]
    texts += [
        f"{passage} {make_random_text(100 + n, rng.randint(1, 60))}" for n in range(80)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in rng.sample(texts, 30)]
    texts += [make_random_text(4, n) for n in range(1, 40)] + [
        None,
        "",
        " \n",
        None,
        "One\tTWO",
        "one two",
        "one, two",
    ]
    rng.shuffle(texts)
    return texts


def brute_force_duplicate_groups(texts, percent):
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for words in map(blank_separated_words, texts)
    ]
    components = list(range(len(texts)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if left and 100 * len(left & right) >= percent * len(left | right):
                low, high = sorted((components[i], components[j]))
                components = [low if label == high else label for label in components]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(components)
    ]


@pytest.mark.parametrize(
    "percent, block_shingles", [(85, 500_000), (85, 6_000), (80, 6_000)]
)
def test_duplicate_groups_match_brute_force(
    spark, monkeypatch, percent, block_shingles
):
    if percent == 80:
        monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", 0)
    texts = make_edge_case_corpus()
    groups = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(percent), block_shingles
    )
    assert rows(groups) == brute_force_duplicate_groups(texts, percent)


def test_shuffled_text_count_scales_linearly_for_templated_pages(spark, monkeypatch):
    rng = Random(8)
    template = make_random_text(6, 200)
    pages = [apply_random_edits(rng, template, rng.randint(2, 4)) for _ in range(600)]
    shuffled_dfs, text_counts = [], []

    def distribute_spy(df, *keys):
        shuffled_dfs.append(df)
        return keyed.distribute(df, *keys)

    monkeypatch.setattr(near_duplicates, "distribute", distribute_spy)
    for texts in (pages[:300], pages):
        shuffled_dfs.clear()
        groups = near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(85), block_shingles=10_000
        )
        assert rows(groups) == brute_force_duplicate_groups(texts, 85)
        assert any("differences" in df.columns for df in shuffled_dfs)
        text_counts.append(
            sum(df.count() for df in shuffled_dfs if "text" in df.columns)
        )
    assert text_counts[1] < 2.5 * text_counts[0]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_random_text(1, 104),
        make_random_text(1, 89),
        make_random_text(2, 104),
        make_random_text(2, 88),
        make_random_text(3, 150_000),
        make_random_text(3, 140_000),
    ]
    groups = near_duplicate_groups(documents(spark, texts), SimilarityConfig(85))
    assert [component for _, _, component, _ in rows(groups)] == [0, 0, 2, 3, 4, 4]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicate_text = make_random_text(1, 50)
    unique_text = make_random_text(2, 50)
    records = [
        (3, duplicate_text, "a"),
        (1, duplicate_text, "b"),
        (1, duplicate_text, "b"),
        (None, duplicate_text, "c"),
        (4, None, "d"),
    ]
    records += [(5, "", "e"), (6, unique_text, "f")]
    docs = spark.createDataFrame(records, "doc_id bigint, text string, kept string")
    assert rows(drop_near_duplicates(docs), "doc_id", "kept") == [
        (None, "c"),
        (1, "b"),
        (4, "d"),
        (5, "e"),
        (6, "f"),
    ]


def test_rejects_sketch_too_small_for_false_negative_rate():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(percent=50, sketch_size=8)

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gaugeloom.llm import decontamination
from gaugeloom.llm.decontamination import decontaminate, find_overlaps
from gaugeloom.llm.suffix_automaton import SuffixAutomaton
from gaugeloom.llm.words import Words
from gaugeloom.session import checkpoint
from tests.llm.support import (
    alphanumeric_words,
    collect_by_key,
    documents,
    make_random_text,
)
from tests.support import rows

LETTER_TEXTS = st.lists(st.text("abc", max_size=12), max_size=4)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@settings(database=None, deadline=None, max_examples=300)
@given(items=LETTER_TEXTS, texts=LETTER_TEXTS)
def test_longest_match_lengths_equal_brute_force(items, texts):
    automaton = SuffixAutomaton(Words.of(map(" ".join, items)))
    _, lengths = automaton.longest_matches(Words.of(map(" ".join, texts)))
    assert lengths.tolist() == [
        max(
            (
                end - start
                for start in range(end)
                if any(text[start:end] in item for item in items)
            ),
            default=0,
        )
        for text in texts
        for end in range(1, len(text) + 1)
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_find_overlaps_flags_words_in_matching_ngrams(spark, block_bytes):
    rng = Random(1)
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(3, 9)))) for n in range(12)]
    items += [(12, None), (13, "..."), (None, "d d"), items[0]]
    texts = [
        " ".join(rng.choices("aBcd", k=rng.randint(0, 40))) for _ in range(150)
    ] + [None]
    actual = collect_by_key(
        find_overlaps(
            documents(spark, texts), benchmark(spark, items), 5, 30, block_bytes
        )
    )
    for doc_id, words in enumerate(map(alphanumeric_words, texts)):
        hit_indices, item_ids = set(), set()
        for item_id, item in (
            (item_id, alphanumeric_words(text)) for item_id, text in items
        ):
            ngram_size = min(len(item), 5)
            ngrams = [
                item[start : start + ngram_size]
                for start in range(len(item) - ngram_size + 1)
                if ngram_size
            ]
            for start in (
                start
                for start in range(len(words))
                if words[start : start + ngram_size] in ngrams
            ):
                hit_indices.update(range(start, start + ngram_size))
                item_ids.add(str(item_id))
        row = actual[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_indices),
            sorted(item_ids - {"None"}),
        )
        assert [
            index for start, end in row.hit_spans for index in range(start, end)
        ] == sorted(hit_indices)
        assert row.contaminated == (
            len(hit_indices) > 0 and 100 * len(hit_indices) >= 30 * len(words)
        )


def test_multi_block_benchmark_matches_single_block_and_checkpoints_only_hits(
    spark, monkeypatch
):
    items = [(n, make_random_text(n, 30)) for n in range(6)]
    texts = [make_random_text(100 + n, 200) for n in range(50)] + [
        " and ".join(text for _, text in items),
        items[2][1][:-9],
    ] * 2
    docs_df = documents(spark, texts).withColumns(
        dict.fromkeys(["digest", "row", "item_ids"], lit("mine"))
    )
    checkpoints = []
    expected = rows(find_overlaps(docs_df, benchmark(spark, items)))
    monkeypatch.setattr(
        decontamination,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    actual_df = find_overlaps(docs_df, benchmark(spark, items), block_bytes=450)
    assert rows(actual_df) == expected and rows(
        actual_df.select("longest_match").distinct()
    ) == [(0,), (28,), (30,)]
    assert checkpoints[0].count() == 3 and all(
        "text" not in df.columns and df.count() <= 4 for df in checkpoints
    )


def test_decontaminate_drops_contaminated_documents_and_removes_spans_below_threshold(
    spark,
):
    item = make_random_text(1, 13)
    prefix = "Grüße, " + make_random_text(2, 200_000)
    suffix = make_random_text(3, 50)
    texts = [
        f"{prefix} ({item.upper()}) {suffix}",
        f"{make_random_text(4, 247)} {item}",
        f"{make_random_text(4, 248)} {item}",
    ]
    docs_df = documents(spark, [*texts, suffix, "", None]).withColumn(
        "n_hit", lit("mine")
    )
    assert rows(decontaminate(docs_df, benchmark(spark, [(1, item)]))) == [
        (0, f"{prefix} (\n) {suffix}", "mine"),
        (2, f"{make_random_text(4, 248)} \n", "mine"),
        (3, suffix, "mine"),
        (4, "", "mine"),
        (5, None, "mine"),
    ]

from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from gaugeloom.llm import queries, statements
from gaugeloom.llm.filter_audit import (
    OUTCOMES,
    StepCounters,
    audit_filters,
    with_duplicate_flag,
    with_text_metrics,
)
from tests.llm.support import run_duckdb_query, make_random_text, write_corpus
from tests.support import assert_frames_equal, rows


def test_audit_counts_match_brute_force_over_all_filter_orders(spark):
    rng = Random(0)
    names = ["mask", "count", "step", "kept"]
    data = [
        (
            rng.choice(["web", "web", "news", None]),
            *(rng.choice([True, False, False, None]) for _ in range(5)),
        )
        for _ in range(500)
    ]
    docs_df = spark.createDataFrame(
        data,
        ", ".join(["source string", *(f"{name} boolean" for name in [*names, "part"])]),
    )
    expected = []
    for source in ("web", "news", None):
        source_docs, steps, shapley = (
            [dict(zip([*names, "good"], row[1:])) for row in data if row[0] == source],
            [],
            Counter(),
        )
        for order in permutations(names):
            remaining = source_docs
            for step, name in enumerate(order, start=1):
                removed, remaining = [doc for doc in remaining if doc[name]], [
                    doc for doc in remaining if not doc[name]
                ]
                failing = [doc for doc in source_docs if doc[name]]
                n_exclusive = sum(
                    not any(doc[other] for other in names if other != name)
                    for doc in failing
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    n_exclusive,
                )
                steps.append(
                    (
                        name,
                        (source, ",".join(order), step, *counts),
                        sum(bool(doc["good"]) for doc in removed),
                    )
                )
                shapley[name] += len(removed)
        expected += [
            (*row, shapley[name], n_good_removed) for name, row, n_good_removed in steps
        ]
    audit_df = audit_filters(
        docs_df,
        {name: col(name) for name in names},
        col("source"),
        {"good": col("part")},
    )
    assert Counter(rows(audit_df)) == Counter(expected)


def test_step_counters_support_large_counts_and_raise_on_overflow():
    counters, n = StepCounters(5, 0), 7 * 10**16
    totals = dict(zip(OUTCOMES, counters.totals([(0b00001, n), (0, 3)])))
    assert set(totals["shapley"]) == {0, 120 * n} and set(totals["kept"]) == {3, n + 3}
    assert not totals["redundant"].any()
    with pytest.raises(OverflowError):
        counters.totals([(1, 2 * n)])


def test_flags_later_duplicates_and_preserves_other_columns(spark):
    data = [
        (5, "same"),
        (2, "same"),
        (2, "same"),
        (None, "same"),
        (3, "Same"),
        (7, None),
        (8, ""),
    ]
    docs_df = spark.createDataFrame(data, "doc_id bigint, text string")
    docs_df = docs_df.withColumns(
        dict.fromkeys(["is_first", "row", "n_words", "is_later_copy"], lit("mine"))
    )
    actual = rows(
        with_duplicate_flag(with_text_metrics(docs_df)),
        "doc_id",
        "is_later_copy",
        "is_first",
        "row",
    )
    assert actual == [
        (doc_id, doc_id in (5, 8), "mine", "mine")
        for doc_id in (None, 2, 2, 3, 5, 7, 8)
    ]


def test_filter_interactions_matches_sql_at_threshold_boundaries(spark, tmp_path):
    words = [f"w{n}" for n in range(200)]
    texts = [
        None,
        "",
        " ".join(words),
        "\x0b".join(words[1:]),
        " ".join(words[:100] * 2),
        "a|b",
        "a^b",
    ]
    texts += [
        " ".join([*words[:100] * 2, "w0"]),
        " ".join([*words[:100] * 2, "W0"]),
        make_random_text(1, 100_000),
    ]
    texts += ["AB" + "\U0001f600" * 98, "AB" + "\U0001f600" * 97, "ÄÖ"]
    data = [
        (n, text, "en", ["web", "", None][n % 3], 0) for n, text in enumerate(texts * 2)
    ]
    labels = [(n, [1, 0, None, 1][n % 4], n % 2) for n in range(3, 40)]
    corpus_dir = write_corpus(spark, tmp_path, documents=data + data[:2], labels=labels)
    expected = run_duckdb_query(statements.FILTER_INTERACTIONS_SQL, corpus_dir)
    assert len(expected) == 2 * 600
    assert_frames_equal(queries.filter_interactions(spark, corpus_dir), expected)

from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from gaugeloom.llm import queries
from gaugeloom.llm.mixing import (
    build_mixed_corpus,
    plan_mix,
    with_copy_assignments,
    with_sizes,
)
from gaugeloom.llm.routing import (
    STEPS_PER_EPOCH,
    arc_capacity,
    min_cost_flow,
    allocate_fair_targets,
)
from tests.llm.support import (
    blank_separated_words,
    documents,
    make_random_text,
    write_corpus,
)
from tests.support import rows

LOT_SCHEMA = "doc_id bigint, size bigint, sources array<string>"
SOURCE_COMBINATIONS = [
    pattern for length in (1, 2, 3) for pattern in combinations("abc", length)
]


def repetition_cost(size, words):
    unit_costs = [
        step
        for step in range(2 * STEPS_PER_EPOCH)
        for _ in range(arc_capacity(size, step))
    ]
    return sum(unit_costs[:words])


def can_supply(supply, demand):
    """Check Hall's condition: no subset of sources demands more than the total supply of its patterns."""
    return all(
        sum(demand[source] for source in group)
        <= sum(n for pattern, n in supply.items() if set(pattern) & set(group))
        for group in SOURCE_COMBINATIONS
    )


@settings(database=None, deadline=None, max_examples=150)
@given(
    sizes=st.dictionaries(
        st.sampled_from(SOURCE_COMBINATIONS), st.integers(0, 3), max_size=4
    ),
    weights=st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 5))),
    total=st.integers(0, 20),
)
def test_allocation_is_max_min_fair_and_minimizes_repetition(sizes, weights, total):
    capacities = {pattern: 2 * size for pattern, size in sizes.items()}
    targets = allocate_fair_targets(capacities, weights, total)
    usable_capacity = sum(
        words
        for pattern, words in capacities.items()
        if any(weights[source] for source in pattern)
    )
    assert can_supply(capacities, targets) and sum(targets.values()) == min(
        total, usable_capacity
    )
    for recipient, donor in product("abc", repeat=2):
        if targets[recipient] * weights[donor] < targets[donor] * weights[recipient]:
            rebalanced = {
                recipient: targets[recipient] + Fraction(1, 1000),
                donor: targets[donor] - Fraction(1, 1000),
            }
            assert not can_supply(capacities, targets | rebalanced)

    quotas = {source: int(target) for source, target in targets.items()}
    flows = min_cost_flow(sizes, quotas, 2)
    assert {
        source: sum(allocation.values()) for source, allocation in flows.items()
    } == quotas
    assert all(
        source in pattern and words >= 0
        for source in flows
        for pattern, words in flows[source].items()
    )
    pattern_totals = [
        sum(allocation.get(pattern, 0) for allocation in flows.values())
        for pattern in sizes
    ]
    candidates = product(*(range(words + 1) for words in capacities.values()))
    feasible = [
        list(candidate)
        for candidate in candidates
        if can_supply(dict(zip(sizes, candidate)), quotas)
    ]
    costs = [
        sum(map(repetition_cost, sizes.values(), candidate)) for candidate in feasible
    ]
    assert costs[feasible.index(pattern_totals)] == min(costs)


def test_shared_documents_are_assigned_to_minimize_repetition():
    flows = min_cost_flow(
        {("code",): 1600, ("code", "web"): 1600, ("web",): 16_000},
        {"code": 4000, "web": 8000},
        4,
    )
    assert (
        flows["code"] == {("code",): 2000, ("code", "web"): 2000}
        and flows["web"][("web",)] == 8000
    )


def test_mixed_corpus_samples_each_pattern_in_seeded_order(spark):
    rng = Random(3)
    data = [
        (
            n,
            rng.choice([1, 5, 40, 300]),
            list(rng.choice([("a",), *SOURCE_COMBINATIONS])),
        )
        for n in range(3000)
    ]
    docs_df = spark.createDataFrame(data, LOT_SCHEMA)
    weights = {"a": 1, "b": 6, "c": 2}
    sizes = {
        pattern: sum(size for _, size, sources in data if sources == list(pattern))
        for pattern in sorted(SOURCE_COMBINATIONS)
    }
    mix = plan_mix(docs_df, weights, 2 * sum(sizes.values()), max_epochs=3, seed=7)

    flows = min_cost_flow(
        sizes, {source: int(target) for source, target in mix.targets.items()}, 3
    )
    ordered_docs = docs_df.orderBy(
        expr("shiftrightunsigned(xxhash64(7, doc_id, size), 1)")
    ).collect()
    expected = []
    for pattern in sizes:
        source_by_offset = [
            source for source in pattern for _ in range(flows[source].get(pattern, 0))
        ]
        offset = 0
        for epoch, doc in product(
            range(3), (doc for doc in ordered_docs if doc.sources == list(pattern))
        ):
            if offset + doc.size // 2 < len(source_by_offset):
                expected.append(
                    (doc.doc_id, epoch, source_by_offset[offset + doc.size // 2])
                )
            offset += doc.size
    corpus_df = build_mixed_corpus(docs_df.repartition(7), mix)
    assert rows(corpus_df, "doc_id", "epoch", "taken_for") == sorted(expected)
    for source, words in rows(corpus_df.groupBy("taken_for").sum("size")):
        assert abs(words - mix.targets[source]) <= 4 * 300
    reseeded_mix = plan_mix(
        docs_df, weights, 2 * sum(sizes.values()), max_epochs=3, seed=8
    )
    assert rows(
        build_mixed_corpus(docs_df, reseeded_mix), "doc_id", "epoch", "taken_for"
    ) != sorted(expected)


def test_mix_handles_edge_case_rows_and_column_name_collisions(spark):
    data = [
        (1, 5, ["a", "a"]),
        (1, 5, ["a"]),
        (None, 3, [None]),
        (2, None, ["a"]),
        (3, -4, ["a"]),
        (4, 9, None),
    ]
    data += [(5, 9, []), (6, 9, ["unweighted"])]
    colliding_columns = dict.fromkeys(["cuts", "draw", "row", "taken_for"], lit("mine"))
    docs_df = spark.createDataFrame(data, LOT_SCHEMA).withColumns(colliding_columns)
    mix = plan_mix(docs_df, {"a": 1, None: 1, "absent": 5}, 1000)
    assert mix.targets == {"a": 20, None: 6, "absent": 0}
    expected = [
        (None, [None] * 2),
        *[(1, ["a"] * 2)] * 2,
        *((n, []) for n in range(2, 7)),
    ]
    assert rows(with_copy_assignments(docs_df, mix), "doc_id", "taken_for", "draw") == [
        (*row, "mine") for row in expected
    ]
    with pytest.raises(ValueError, match="combinations"):
        plan_mix(docs_df, {"a": 1}, 10, max_patterns=2)


def test_with_sizes_counts_words_in_full_text(spark):
    texts = [None, "", " \t\n", "a\N{NO-BREAK SPACE}b\x0bc", "word " * 200_000]
    assert [
        size for _, size in rows(with_sizes(documents(spark, texts)), "doc_id", "size")
    ] == [0, 0, 0, 2, 200_000]


def test_source_mix_redistributes_shortfall_from_small_sources(spark, tmp_path):
    names = ["Z", "a", "\uffff", "\U0001f600", None]
    counts = dict(zip(names, (3, 300, 60, 100, 200)))
    sources = [name for name, count in counts.items() for _ in range(count)]
    data = [
        (n, make_random_text(n, n % 50), "en", source, 0)
        for n, source in enumerate(sources)
    ]
    actual = queries.source_mix(
        spark, write_corpus(spark, tmp_path, documents=data)
    ).collect()

    sizes = Counter()
    for _, text, _, source, _ in data:
        sizes[source] += len(blank_separated_words(text))
    weights, capped = dict(zip(names, (3, 1, 2, 3, 1))), {}
    for _ in names:
        share = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[s] for s in names if s not in capped
        )
        capped |= {
            source: 2 * sizes[source]
            for source in names
            if share * weights[source] > 2 * sizes[source]
        }
    assert 1 < len(capped) < len(names) and len(actual) == len(data)
    for source in names:
        source_rows, target = [
            row for row in actual if row.source == source
        ], capped.get(source, share * weights[source])
        assert [(row.source_size, row.target) for row in source_rows] == [
            (sizes[source], pytest.approx(target))
        ] * len(source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 26
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)

"""Mix overlapping sources to target weights while minimizing document repetition.

1. Document sizes are aggregated by pattern: the set of sources that a document belongs to.
2. A minimum-cost flow determines how many words each source takes from each pattern; see `routing`.
3. Each pattern's documents are ordered by a seeded hash and repeated across epochs, and each source is assigned the
   next contiguous range. Only the cutoffs between ranges are stored, so selecting documents requires no shuffle.

Documents must have `doc_id`, `size` and a `sources` array.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from gaugeloom.llm.frames import columns_except
from gaugeloom.llm.routing import (
    SourcePattern,
    Source,
    min_cost_flow,
    allocate_fair_targets,
)
from gaugeloom.llm.words import BLANK_SEPARATED
from gaugeloom.session import checkpoint, local_table

MAX_PATTERNS = 100_000

_DRAW_BITS = 63


@dataclass(frozen=True)
class MixPlan:
    """Word counts and targets for each weighted source, plus the sampling cutoffs for each pattern.

    `cuts` holds the cutoffs as (source, epochs, last_draw). Up to a cutoff, every document has been used `epochs`
    times, and those with a sampling hash of at most `last_draw` once more.
    """

    source_sizes: dict[Source, int]
    targets: dict[Source, Fraction]
    cuts: DataFrame
    seed: int


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add `size`, the word count of the full text split on ASCII whitespace. Null or empty text has size 0."""
    return docs.withColumn(
        "size",
        coalesce(regexp_count("text", lit(BLANK_SEPARATED)), lit(0)).cast("bigint"),
    )


def pattern_sizes(
    docs: DataFrame, max_patterns: int = MAX_PATTERNS
) -> dict[SourcePattern, int]:
    """Return the total size of each pattern, sorted by pattern.

    Raises ValueError instead of truncating if there are more than `max_patterns` patterns.
    """
    totals_df = docs.groupBy(_source_pattern_col().alias("pattern")).agg(
        F.sum(_size_col())
    )
    rows = totals_df.orderBy("pattern").limit(max_patterns + 1).collect()
    if len(rows) > max_patterns:
        raise ValueError(
            f"the documents have over {max_patterns} combinations of sources; group the sources first"
        )
    return {tuple(pattern): size for pattern, size in rows}


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float],
    total_words: float | Fraction,
    max_epochs: int = 2,
    seed: int = 0,
    max_patterns: int = MAX_PATTERNS,
) -> MixPlan:
    """Plan a mix of `total_words` words, with sources in proportion to `weights` as far as the available data allows.

    No document is used more than `max_epochs` times across all its sources. A source's shortfall is redistributed
    among the others by weight. Documents are never split, so each cutoff is off by at most half a document.

    A null source is treated like any other, and a source without a weight gets no allocation. A null or negative size
    is treated as 0. Rows with the same id and size are sampled together. For empty input, all targets are 0.
    """
    if (
        max_epochs < 1
        or total_words < 0
        or not all(0 <= weight < math.inf for weight in weights.values())
    ):
        raise ValueError(
            "a mix needs at least one epoch, and a total and weights that are not negative"
        )
    hashed_df = checkpoint(
        docs.select(
            _source_pattern_col().alias("sources"),
            _size_col().alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
    )
    sizes = pattern_sizes(hashed_df, max_patterns)
    source_sizes = Counter()
    for pattern, size in sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    targets = allocate_fair_targets(
        {pattern: size * max_epochs for pattern, size in sizes.items()},
        weights,
        Fraction(total_words),
    )
    flows = min_cost_flow(
        sizes, {source: int(target) for source, target in targets.items()}, max_epochs
    )
    schema = "sources array<string>, cut int, source string, epochs int, place bigint"
    cutoffs_df = _resolve_cutoff_hashes(
        local_table(docs.sparkSession, _compute_cutoffs(sizes, flows), schema),
        hashed_df,
    )
    return MixPlan(
        {source: source_sizes[source] for source in weights},
        targets,
        checkpoint(cutoffs_df),
        seed,
    )


def with_copy_assignments(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Add `taken_for`, an array with the source assigned to each sampled copy of the document.

    All rows are preserved, and empty input returns no rows. Documents without words or sources are not sampled.
    An existing `taken_for` column is replaced.
    """
    n_copies_expr = "cut.epochs + int(draw <= cut.last_draw) - size(so_far)"
    merge_expr = (
        f"(so_far, cut) -> concat(so_far, array_repeat(cut.source, {n_copies_expr}))"
    )
    assignments_expr = f"aggregate(if(size > 0, coalesce(cuts, array()), array()), CAST(array() AS array<string>), {merge_expr})"
    row = struct(*columns_except(docs, ["taken_for"])).alias("row")
    hashed_df = docs.select(
        row,
        _source_pattern_col().alias("sources"),
        _size_col().alias("size"),
        _sampling_hash(plan.seed).alias("draw"),
    )
    return hashed_df.join(broadcast(plan.cuts), "sources", "left").selectExpr(
        "row.*", f"{assignments_expr} AS taken_for"
    )


def build_mixed_corpus(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per sampled copy, with its 0-based `epoch` and its assigned source in `taken_for`."""
    copies = posexplode("taken_for").alias("epoch", "taken_for")
    return with_copy_assignments(docs, plan).select(
        *columns_except(docs, ["epoch", "taken_for"]), copies
    )


def _source_pattern_col() -> Column:
    return expr("sort_array(array_distinct(coalesce(sources, array())))")


def _size_col() -> Column:
    return greatest(col("size").cast("bigint"), lit(0))


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", _size_col()), 64 - _DRAW_BITS
    )


def _compute_cutoffs(
    sizes: Mapping[SourcePattern, int],
    flows: Mapping[Source, Mapping[SourcePattern, int]],
) -> Iterator[tuple]:
    """Yield the end of each source's range in each pattern, as a count of full epochs and a word offset in the next."""
    for pattern, size in sizes.items():
        cumulative_words = 0
        for source_index, source in enumerate(pattern):
            if n_words := flows.get(source, {}).get(pattern):
                cumulative_words += n_words
                yield list(pattern), source_index, source, *divmod(
                    cumulative_words, size
                )


def _resolve_cutoff_hashes(cutoffs_df: DataFrame, hashed_df: DataFrame) -> DataFrame:
    """Convert each cutoff's word offset to the last sampling hash before it.

    A document that spans a cutoff is assigned to the side containing its midpoint.

    Sizes are first aggregated by hash bucket, and only the bucket containing the cutoff is sorted. There are about as
    many buckets as documents per bucket, so no task handles more than about sqrt(n) rows, regardless of source skew.
    """
    shift = _DRAW_BITS - hashed_df.count().bit_length() // 2
    hashed_df = hashed_df.withColumn("bucket", shiftright("draw", shift))
    buckets_df = hashed_df.groupBy("sources", "bucket").agg(
        F.sum("size").alias("words")
    )
    buckets_df = buckets_df.selectExpr(
        "*", "sum(words) OVER (PARTITION BY sources ORDER BY bucket) - words AS before"
    )
    cutoff_buckets_df = buckets_df.join(broadcast(cutoffs_df), "sources").filter(
        "before <= place AND place < before + words"
    )
    cutoff_keys = ["sources", "cut", "source", "epochs", "bucket"]
    last_hash_expr = f"coalesce(max(if(2 * reached - size < 2 * inside, draw, NULL)), shiftleft(bucket, {shift}) - 1)"
    return (
        hashed_df.join(
            broadcast(
                cutoff_buckets_df.selectExpr(*cutoff_keys, "place - before AS inside")
            ),
            ["sources", "bucket"],
        )
        .groupBy(*cutoff_keys, "inside", "draw")
        .agg(F.sum("size").alias("size"))
        .selectExpr(
            "*", "sum(size) OVER (PARTITION BY sources, cut ORDER BY draw) AS reached"
        )
        .groupBy(*cutoff_keys)
        .agg(expr(f"{last_hash_expr} AS last_draw"))
        .groupBy("sources")
        .agg(
            expr(
                "sort_array(collect_list(struct(cut, source, epochs, last_draw))) AS cuts"
            )
        )
    )

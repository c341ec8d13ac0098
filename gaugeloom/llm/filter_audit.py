"""Audit how document filters interact by counting what each one removes at every step of every possible ordering.

All counts derive from a document's bitmask of failed filters. Each mask maps to one big integer that packs a counter
for every outcome of every step, so auditing a part reduces to summing these integers. Spark counts the documents per
mask, and one task per part computes the weighted sum and unpacks it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from gaugeloom.llm.frames import columns_except
from gaugeloom.llm.words import BLANK_SEPARATED
from gaugeloom.operators.blocks import Block, apply_per_group

# Seven filters have 5,040 orderings; eight would make the report too large to read.
MAX_FILTERS = 7
OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "shapley")

_COUNTER_DTYPE = np.dtype("<i8")


class StepCounters:
    """Layout of the per-step counters packed into a big integer. Masks hold one bit per filter, then one per tag."""

    def __init__(self, n_filters: int, n_tags: int):
        self.orders = np.array(list(permutations(range(n_filters))))
        self.n_filters, self.n_tags = n_filters, n_tags

    def packed(self, mask: int) -> int:
        """Pack one document's counts for every step into an integer: the OUTCOMES, then its removals per tag."""
        failed, tags = np.split(
            mask >> np.arange(self.n_filters + self.n_tags) & 1, [self.n_filters]
        )
        step_fails = failed[self.orders]
        cumulative_fails = step_fails.cumsum(axis=1)
        removed = step_fails * (cumulative_fails == 1)
        shapley = np.bincount(self.orders[removed == 1], minlength=self.n_filters)[
            self.orders
        ]
        fields = [
            cumulative_fails == 0,
            removed,
            step_fails - removed,
            step_fails * (failed.sum() == 1),
            shapley,
        ]
        return int.from_bytes(
            np.array(
                [*fields, *(removed * tag for tag in tags)], _COUNTER_DTYPE
            ).tobytes(),
            "little",
        )

    def totals(self, mask_counts: Iterable[tuple[int, int]]) -> np.ndarray:
        """Aggregate (mask, document count) pairs into one row per outcome or tag and one column per (ordering, step)."""
        total = n_documents = 0
        for mask, count in mask_counts:
            total = total + count * self.packed(mask)
            n_documents = n_documents + count
        # A document adds at most the number of orderings to a field, so within this bound none overflows into the next.
        if n_documents * len(self.orders) > np.iinfo(_COUNTER_DTYPE).max:
            raise OverflowError(
                f"the counters cannot hold {n_documents} documents in one part"
            )
        n_fields = (len(OUTCOMES) + self.n_tags) * self.orders.size
        return np.frombuffer(
            total.to_bytes(n_fields * _COUNTER_DTYPE.itemsize, "little"), _COUNTER_DTYPE
        ).reshape(-1, self.orders.size)


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    tags: Mapping[str, Column] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Return document counts per `part`, `filter_order` (the joined filter names) and 1-based `step`.

    `filters` maps each filter name to its rejection condition. The counts are `kept` (remaining after this step),
    `removed` (dropped at this step), `redundant` (failing this filter but already dropped), `unique_fails` (failing
    only this filter), `shapley` (this filter's removals summed over all orderings) and, for each of the `tags`,
    `<tag>_lost` (tagged documents dropped at this step).

    Null conditions are treated as false, and a null `part` forms its own group. Duplicate rows are all counted, and
    empty input returns no rows. Only the given expressions are selected, so other column names cannot collide.
    """
    tags = tags or {}
    if not 0 < len(filters) <= MAX_FILTERS or len(filters) + len(tags) > 16:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, and at most 16 filters and tags together"
        )
    counters = StepCounters(len(filters), len(tags))
    filter_names = np.array(list(filters))
    count_columns = [*OUTCOMES, *(f"{tag}_lost" for tag in tags)]

    def compute_step_counts(block: Block) -> dict:
        return {
            "filter_order": [
                separator.join(order)
                for order in filter_names[counters.orders]
                for _ in order
            ],
            "step": np.tile(np.arange(len(filter_names)) + 1, len(counters.orders)),
            **dict(
                zip(
                    count_columns,
                    counters.totals(
                        zip(block["mask"].tolist(), block["count"].tolist())
                    ),
                )
            ),
        }

    mask = sum(
        when(cond, 1 << bit).otherwise(0)
        for bit, cond in enumerate([*filters.values(), *tags.values()])
    )
    mask_counts_df = (
        docs.select(part.alias("part"), mask.alias("mask"))
        .groupBy("part", "mask")
        .count()
    )
    schema = ", ".join(
        [
            "filter_order string",
            "step int",
            *(f"`{name}` bigint" for name in count_columns),
        ]
    )
    return apply_per_group(
        mask_counts_df, ["part"], ["mask"], compute_step_counts, schema
    )


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add document-level metrics used by common filters, replacing existing columns with the same names.

    The metrics are n_words and n_distinct_words (split on ASCII whitespace, case-sensitive), n_code_points, n_capitals
    (A-Z) and the text's SHA-256 `digest`. Null text is treated as empty.
    """
    text = coalesce("text", lit(""))
    tokenized_df = docs.withColumn(
        "n_words", regexp_extract_all(text, lit(BLANK_SEPARATED), 0)
    )
    return tokenized_df.withColumns(
        {
            "n_words": size("n_words").cast("bigint"),
            "n_distinct_words": size(array_distinct("n_words")).cast("bigint"),
            "n_code_points": length(text).cast("bigint"),
            "n_capitals": regexp_count(text, lit("[A-Z]")).cast("bigint"),
            "digest": unhex(sha2(text, 256)),
        }
    )


def with_duplicate_flag(docs: DataFrame) -> DataFrame:
    """Add `is_later_copy`, which is true when a row with a smaller doc_id has the same `digest`.

    Pass a materialized DataFrame without the text column. The minimum id per digest is aggregated map-side and joined
    back by id, so a heavily duplicated text causes no skew. Rows that share the minimum id are not flagged. A row with
    a null id is never flagged and never causes another row to be flagged.
    """
    rows_df = docs.select(
        "doc_id",
        "digest",
        struct(*columns_except(docs, ["is_later_copy"])).alias("row"),
    )
    min_ids_df = rows_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(True).alias("is_first")
    )
    joined_df = rows_df.join(min_ids_df.hint("merge"), ["doc_id", "digest"], "left")
    return joined_df.selectExpr(
        "row.*", "doc_id IS NOT NULL AND is_first IS NULL AS is_later_copy"
    )

"""Find and remove the passages that training documents share with a benchmark's test items."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
)

from gaugeloom.llm.frames import columns_except, to_list_array, with_kernel_columns
from gaugeloom.llm.ragged import (
    offsets_from_parent_indices,
    distinct_pairs,
    gather_list_indices,
    segment_sum,
)
from gaugeloom.llm.suffix_automaton import ROOT, SuffixAutomaton
from gaugeloom.llm.words import Words
from gaugeloom.operators.keyed import broadcast_if_few_rows, union_all
from gaugeloom.session import checkpoint, ship_package

_SPANS_TYPE = "array<struct<first_word: bigint, end_word: bigint>>"
_OVERLAP_SCHEMA = f"""n_words bigint, n_hit bigint, longest_match bigint, hit_spans {_SPANS_TYPE}, item_ids array<string>,
              remainder binary"""
# Columns accumulated across benchmark blocks, with their default values before any hit.
_ACCUMULATED_DEFAULTS = {
    "longest_match": "0L",
    "hit_spans": f"CAST(array() AS {_SPANS_TYPE})",
    "item_ids": "CAST(array() AS array<string>)",
}
_ITEM_OVERHEAD_BYTES = 16


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    max_percent: int = 5,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the test `items` (item_id, text).

    A word is a hit if it is part of a `window`-word n-gram shared with an item, or of a full copy of a shorter item.
    Adds `n_words`, `n_hit`, `hit_spans` (first_word, end_word), `item_ids` (distinct, sorted as strings),
    `longest_match` (the longest run of hits shared with a single item), `remainder` (the text's bytes with each span
    replaced by a newline; null without hits) and `contaminated` (at least `max_percent` of the words are hits).

    Each task builds an automaton from about `block_bytes` of item text, which bounds driver and worker memory. With a
    single block the documents are not shuffled. Larger benchmarks take one pass over the documents per block, and
    only the hits are checkpointed between passes.

    Null and empty texts in either input have no words, and long texts are not truncated. Items with a null id produce
    hits but are omitted from `item_ids`. Duplicate items count once, and duplicate documents are preserved. Empty
    `items` produces no hits; empty `docs` returns no rows. Existing columns with the output names are replaced.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    indexes = _build_indexes(items, window, block_bytes)
    hits = []
    index = next(indexes, None) or BenchmarkIndex([], window)
    digest = unhex(sha2("text", 256)).alias("digest")
    for next_index in indexes:
        matches = _match_against_index(docs.select("text", digest), index)
        hits.append(
            checkpoint(
                matches.filter("n_hit > 0").select("digest", *_ACCUMULATED_DEFAULTS)
            )
        )
        index = next_index
    if hits:
        rows = docs.select(
            struct(*columns_except(docs, _ACCUMULATED_DEFAULTS)).alias("row"), digest
        )
        docs = rows.join(_merge_block_hits(union_all(hits)), "digest", "left").select(
            "row.*", *_ACCUMULATED_DEFAULTS
        )
    docs = _match_against_index(docs, index, carry_on=bool(hits))
    return docs.withColumn(
        "contaminated",
        expr(f"n_hit > 0 AND 100 * n_hit >= {int(max_percent)} * n_words"),
    )


def decontaminate(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop contaminated documents and replace each hit span in the remaining ones with a newline.

    `options` are forwarded to `find_overlaps`. Documents without hits, including null texts, are returned unchanged.
    All columns other than `text` are preserved, regardless of their names.
    """
    packed_docs = docs.select(
        "text", struct(*columns_except(docs, [])).alias("original")
    )
    clean_docs = find_overlaps(packed_docs, items, **options).filter("NOT contaminated")
    text = coalesce(col("remainder").cast("string"), "text")
    return clean_docs.select(
        col("original").withField("text", text).alias("row")
    ).select("row.*")


def _build_indexes(
    items: DataFrame, window: int, block_bytes: int
) -> Iterator[BenchmarkIndex]:
    """Build and checkpoint one index per block of items in parallel, then stream them to the driver one at a time."""

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = [item for batch in batches for item in zip(*batch.to_pydict().values())]
        yield pa.record_batch({"index": [pickle.dumps(BenchmarkIndex(block, window))]})

    ship_package(items.sparkSession)
    items = items.select(
        col("item_id").cast("string"), make_valid_utf8("text").alias("text")
    ).filter("text != ''")
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 0
    )
    indexes_df = checkpoint(
        items.repartition(total_bytes // block_bytes + 1).mapInArrow(
            build_index, "index binary"
        )
    )
    for (index,) in indexes_df.toLocalIterator():
        yield pickle.loads(index)


def _match_against_index(
    docs: DataFrame, index: BenchmarkIndex, carry_on: bool = False
) -> DataFrame:
    """Add one index's matches. With `carry_on`, merge them with those in the `_ACCUMULATED_DEFAULTS` columns."""
    prev_exprs = (
        f"coalesce({name}, {default})" if carry_on else default
        for name, default in _ACCUMULATED_DEFAULTS.items()
    )
    return with_kernel_columns(
        docs, _OVERLAP_SCHEMA, lambda: index.match, "text", *map(expr, prev_exprs)
    )


def _merge_block_hits(hits: DataFrame) -> DataFrame:
    """Aggregate hits from all blocks into one row per text, with a broadcast hint if the total entry count is small."""
    array_aggs = (
        flatten(collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
    )
    merged = checkpoint(
        hits.groupBy("digest").agg(
            F.max("longest_match").alias("longest_match"), *array_aggs
        )
    )
    n_entries = merged.selectExpr(
        "coalesce(sum(1 + size(hit_spans) + size(item_ids)), 0)"
    ).first()[0]
    return broadcast_if_few_rows(merged, n_entries)


class BenchmarkIndex:
    """A suffix automaton over test items, with each window's state marked with the items that contain it."""

    def __init__(self, items: Sequence[tuple[str | None, str]], window: int):
        words = Words.of(text for _, text in items)
        self.item_ids = [item_id for item_id, _ in items]
        self.window = window
        self.automaton = automaton = SuffixAutomaton(words)
        self.window_length = np.minimum(automaton.longest, window)
        has_full_window = (automaton.longest >= window) & (
            automaton.longest[automaton.link] < window
        )
        states, lengths = automaton.longest_matches(words)
        marked_states = np.where(
            lengths >= window,
            automaton.nearest_on_links(has_full_window)[states],
            states,
        )
        is_window_end = lengths >= np.minimum(words.counts[words.owners], window)
        marked_states, self.marked_items = distinct_pairs(
            marked_states[is_window_end], words.owners[is_window_end]
        )
        self.mark_bounds = offsets_from_parent_indices(
            marked_states, len(automaton.link)
        )
        self.nearest_mark = automaton.nearest_on_links(np.diff(self.mark_bounds) > 0)

    def _occurrences(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a (2, n) array with the last word position and the marked state of each window occurrence."""
        matches = [np.zeros((2, 0), np.int64)]
        pos = np.flatnonzero(self.nearest_mark[states] != ROOT)
        marked_states = self.nearest_mark[states[pos]]
        while len(pos):
            is_full_match = lengths[pos] >= self.window_length[marked_states]
            matches.append(np.stack([pos[is_full_match], marked_states[is_full_match]]))
            marked_states = self.nearest_mark[self.automaton.link[marked_states]]
            pos = pos[marked_states != ROOT]
            marked_states = marked_states[marked_states != ROOT]
        return np.concatenate(matches, axis=1)

    def match(
        self,
        texts: pa.BinaryArray,
        longest: pa.Array,
        spans: pa.ListArray,
        item_ids: pa.ListArray,
    ) -> dict:
        """Match texts against this index and merge the results with those from earlier blocks."""
        words = Words.split(texts)
        states, lengths = self.automaton.longest_matches(words)
        last_pos, marked_states = self._occurrences(states, lengths)

        base = np.repeat(words.bounds[:-1], spans.value_lengths().to_numpy())
        prev_starts, prev_ends = (
            column.to_numpy() + base for column in spans.flatten().flatten()
        )
        starts = np.concatenate(
            [prev_starts, last_pos + 1 - self.window_length[marked_states]]
        )
        starts, ends = _merge_spans(
            starts, np.concatenate([prev_ends, last_pos + 1]), words
        )
        span_offsets, base = (
            offsets_from_parent_indices(words.owners[starts], len(texts)),
            words.bounds[words.owners[starts]],
        )

        longest = longest.to_numpy().copy()
        match_lengths = np.where(
            lengths[last_pos] >= self.window,
            lengths[last_pos],
            self.window_length[marked_states],
        )
        np.maximum.at(longest, words.owners[last_pos], match_lengths)

        matched_ids = [set(ids) for ids in item_ids.to_pylist()]
        text_indices, marked_states = distinct_pairs(
            words.owners[last_pos], marked_states
        )
        parents, indices = gather_list_indices(self.mark_bounds, marked_states)
        for text_idx, item_idx in zip(
            *distinct_pairs(text_indices[parents], self.marked_items[indices])
        ):
            matched_ids[text_idx].add(self.item_ids[item_idx])

        return {
            "n_words": words.counts,
            "n_hit": segment_sum(ends - starts, span_offsets),
            "longest_match": longest,
            "hit_spans": to_list_array(
                span_offsets, {"first_word": starts - base, "end_word": ends - base}
            ),
            "item_ids": [sorted(ids - {None}) for ids in matched_ids],
            "remainder": _remove_spans(texts, words, starts, ends, span_offsets),
        }


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word spans within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (np.diff(words.owners[starts]) > 0)
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def _remove_spans(
    texts: pa.BinaryArray,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    span_offsets: np.ndarray,
) -> list[bytes | None]:
    remainders = [None] * len(texts)
    for idx in np.flatnonzero(np.diff(span_offsets)):
        text, offset, span_slice = (
            texts[idx].as_py(),
            words.text_bounds[idx],
            slice(*span_offsets[idx : idx + 2]),
        )
        hit_starts, hit_ends = (
            words.starts[starts[span_slice]] - offset,
            words.ends[ends[span_slice] - 1] - offset,
        )
        remainders[idx] = b"\n".join(
            text[start:stop]
            for start, stop in zip([0, *hit_ends], [*hit_starts, len(text)])
        )
    return remainders

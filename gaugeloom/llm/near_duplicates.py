"""Group near-duplicate documents with bottom-k MinHash sketches.

1. Documents with identical shingle sets are linked to the first one, which represents them in the later steps.
2. Sketch values are put in an inverted index. Near duplicates share many values, so a sketch can skip its most
   frequent ones without missing a match (prefix filtering). That keeps boilerplate out of the posting lists.
3. Posting lists with the same smallest key (`leader`) form a neighborhood. One task takes its texts, counts overlaps,
   filters by the union-sketch estimate, verifies the exact Jaccard similarity, and returns a spanning forest.
4. A neighborhood too large for one task is pruned by an exact bound and compared with its most central member (`hub`).
   Members still unlinked are compared with the rest block by block, using compact `set_differences` instead of texts.
5. Connected components of all links give the groups.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    greatest,
    lit,
    regexp_count,
    size,
    struct,
    xxhash64,
)

from gaugeloom.llm.bottom_k import NearDuplicateSets, ShingleSetGroup, SimilarityConfig
from gaugeloom.llm.components import connected_components
from gaugeloom.llm.frames import (
    columns_except,
    to_list_array,
    with_kernel_columns,
    with_key_totals,
)
from gaugeloom.llm.ragged import offsets_from_sizes
from gaugeloom.llm.set_differences import (
    DifferenceGroup,
    symmetric_differences,
    compute_excess,
    majority_template,
)
from gaugeloom.operators.keyed import (
    broadcast_if_few_rows,
    distribute,
    first_row_per_key,
)
from gaugeloom.session import checkpoint

# Minimum weight of a text, in shingles. This also bounds the number of texts per block.
_MIN_WEIGHT = 500
# Per-row overhead of a difference-encoded set, added to its number of differences to get its weight.
_ROW_WEIGHT = 64
# For broadcast size estimates: this many leaders take as many bytes as one narrow row.
_LEADERS_PER_ROW = 4


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return one row per document: doc_id, n_shingles, component_id (the component's smallest doc_id) and kept.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts as one shingle.
    A task holds at most about twice `block_shingles`, or two texts if they are longer than that.

    Null, empty and blank texts are never linked. Neither are rows with a null id, which are kept and get a null
    component_id. Rows that share a doc_id count as one document with the links of all their texts, but each gets
    its own output row. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("key"))
    sketches = checkpoint(_with_sketches(texts, similarity).drop("text"))
    linkable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    members = linkable.select("fingerprint", struct("doc_id", "key").alias("member"))
    duplicates = with_key_totals(
        members, "fingerprint", F.min("member").alias("original"), min_rows=2
    )
    duplicates = checkpoint(
        duplicates.filter("member != original").selectExpr(
            "member.*", "original.doc_id AS right"
        )
    )
    representatives = linkable.join(
        _broadcast_if_small(duplicates).select("key"), "key", "left_anti"
    )
    near_links = _find_verified_links(
        _build_neighborhoods(representatives), texts, similarity, block_shingles
    )
    roots = connected_components(
        near_links.unionByName(duplicates.selectExpr("doc_id AS left", "right"))
    )
    return sketches.join(
        _broadcast_if_small(roots), col("doc_id") == col("node"), "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents kept by `near_duplicate_groups`, with all columns, deduplicated on id and text.

    The texts are not shuffled as long as the dropped ids are few enough to broadcast.
    """
    id_counts = (
        near_duplicate_groups(docs, **options)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    flagged_ids = checkpoint(
        id_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )
    rows = docs.select("doc_id", struct(*columns_except(docs, [])).alias("row"))
    result = rows.join(_broadcast_if_small(flagged_ids), "doc_id", "left_anti")
    repeated_ids = flagged_ids.filter("kept")
    if n_repeated := repeated_ids.count():
        repeated_rows = rows.join(
            broadcast_if_few_rows(repeated_ids, n_repeated), "doc_id", "left_semi"
        )
        result = result.unionByName(
            first_row_per_key(repeated_rows, ["doc_id", "row.text"], "string(row)")
        )
    return result.select("row.*")


def _broadcast_if_small(checkpointed_df: DataFrame) -> DataFrame:
    return broadcast_if_few_rows(checkpointed_df, checkpointed_df.count())


def _with_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_sketches(batch: pa.BinaryArray) -> dict:
        values, offsets = similarity.sets_of(batch)
        sketch_values, sketch_offsets = similarity.sketches_of(values, offsets)
        return {
            "n_shingles": np.diff(offsets),
            "fingerprint": [
                xxhash.xxh3_128_digest(values[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "sketch": to_list_array(sketch_offsets, sketch_values.view(np.int64)),
            "n_needed": similarity.shared_needed(np.diff(offsets)),
        }

    fields = "n_shingles bigint, fingerprint binary, sketch array<bigint>, n_needed int"
    return with_kernel_columns(texts, fields, lambda: compute_sketches)


def _build_neighborhoods(sketches: DataFrame) -> DataFrame:
    """Assign leaders to each key so that any two sketches with enough values in common share a leader.

    Prefix filtering: with values sorted rarest first, the first of n shared values is never in a sketch's last n - 1.
    """
    postings = sketches.selectExpr("explode(sketch) AS value", "key", "n_needed")
    shared_postings = with_key_totals(
        postings, "value", F.min("key").alias("leader"), min_rows=2
    )
    posting_lists = array_sort(
        collect_set(struct("key_rows", "value", "leader"))
    ).alias("lists")
    return (
        shared_postings.groupBy("key")
        .agg(posting_lists, F.min("n_needed").alias("n_needed"))
        .selectExpr(
            "key",
            "slice(lists.leader, 1, greatest(size(lists) - n_needed + 1, 0)) AS leaders",
        )
        .selectExpr("key", "array_distinct(leaders) AS leaders")
        .filter("size(leaders) > 0")
    )


def _find_verified_links(
    neighborhoods: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return (left, right) links that connect all near duplicates within each neighborhood."""
    neighborhoods = checkpoint(neighborhoods)
    n_equivalent_rows = (
        neighborhoods.agg(F.sum(1 + size("leaders") / _LEADERS_PER_ROW)).first()[0] or 0
    )
    candidates = texts.join(
        broadcast_if_few_rows(neighborhoods, n_equivalent_rows), "key"
    ).distinct()
    n_words = regexp_count("text", lit(r"\s+")) + 1
    candidates = checkpoint(
        candidates.withColumn("weight", greatest(n_words, lit(_MIN_WEIGHT)))
    )
    members = candidates.selectExpr("* EXCEPT (leaders)", "explode(leaders) AS leader")
    members = with_key_totals(
        members, "leader", F.sum("weight").alias("total"), min_rows=2
    ).drop("key_rows")
    small_neighborhoods = members.filter(col("total") <= block_shingles)
    links = _link_texts(
        small_neighborhoods.selectExpr("*", "0L AS tile", "true AS probe"), similarity
    )
    large_neighborhoods = members.filter(col("total") > block_shingles).drop("total")
    if large_neighborhoods.count():
        links = links.unionByName(
            _link_large_neighborhoods(large_neighborhoods, similarity, block_shingles)
        )
    return links.drop("leader")


def _link_large_neighborhoods(
    members: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return the links within neighborhoods that are too large for one task.

    `n_shared` counts a set's shingles that occur in any other set, so it bounds the set's overlap with any match.
    That limits the size of a match, and a member is pruned if even the smallest set in its neighborhood is too large.
    For edited copies of a document, or pages sharing a passage, the remaining members are close to the hub.
    """
    max_match_size = (
        f"n_shared * {100 + similarity.percent} DIV {similarity.percent} - n_shingles"
    )
    members = members.join(
        _broadcast_if_small(_count_shared_shingles(members, similarity)),
        ["doc_id", "key"],
    )
    members = members.filter(f"100 * n_shared >= {similarity.percent} * n_shingles")
    members = with_key_totals(
        members, "leader", F.min("n_shingles").alias("smallest"), min_rows=2
    )
    members = checkpoint(
        members.filter(f"smallest <= {max_match_size}").drop("smallest", "key_rows")
    )

    hub = expr("min(struct(n_shingles - n_shared, -popularity, key)).key AS hub")
    n_blocks = _n_blocks("weight", block_shingles).alias("n_blocks")
    members = with_key_totals(members, "leader", hub, n_blocks, min_rows=2).drop(
        "key_rows"
    )
    tile_expr = "explode(if(key = hub, sequence(0, n_blocks - 1), array(pmod(key, n_blocks)))) AS tile"
    hub_links = checkpoint(
        _link_texts(
            members.selectExpr("*", tile_expr, "key = hub AS probe"), similarity
        )
    )

    linked = hub_links.selectExpr(
        "leader", "explode(array(left, right)) AS doc_id", "false AS probe"
    ).distinct()
    members = members.join(
        _broadcast_if_small(checkpoint(linked)), ["leader", "doc_id"], "left"
    ).fillna(True, "probe")
    unresolved_leaders = checkpoint(members.filter("probe").select("leader").distinct())
    if not (n_unresolved := unresolved_leaders.count()):
        return hub_links
    members = members.join(
        broadcast_if_few_rows(unresolved_leaders, n_unresolved), "leader", "left_semi"
    )
    members = _keep_shared_differences(_encode_differences(members, similarity))
    return hub_links.unionByName(
        _link_differences(_replicate_to_tiles(members, block_shingles), similarity)
    )


def _n_blocks(weight: str, block_shingles: int) -> Column:
    return expr(f"greatest(ceil(sum({weight}) / {block_shingles}), 1)")


def _encode_differences(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace each member's text with `excess` and `differences`, relative to a template built from the hub's block."""
    member_cols = ["leader", "doc_id", "key", "probe"]

    def build_template(block: pa.Table) -> pa.Table:
        template = majority_template(*similarity.sets_of(_get_text_array(block))).view(
            np.int64
        )
        neighborhood = block.select(["leader", "n_blocks"]).slice(0, 1)
        return neighborhood.append_column(
            "template", to_list_array(offsets_from_sizes([len(template)]), template)
        )

    def encode_block(block: pa.Table, neighborhood: pa.Table) -> pa.Table:
        template = neighborhood["template"][0].values.to_numpy().view(np.uint64)
        values, offsets = (
            similarity.sets_of(_get_text_array(block))
            if len(block)
            else (template[:0], offsets_from_sizes([]))
        )
        differences, diff_offsets = symmetric_differences(template, values, offsets)
        excesses = pa.array(
            compute_excess(np.diff(offsets), np.diff(diff_offsets), similarity.percent)
        )
        encoded = block.select(member_cols).append_column("excess", excesses)
        return encoded.append_column(
            "differences", to_list_array(diff_offsets, differences.view(np.int64))
        )

    texts = members.selectExpr(
        *member_cols,
        "hub",
        "n_blocks",
        "pmod(key, n_blocks) AS block",
        "binary(text) AS text",
    )
    hub_blocks = distribute(
        texts.filter("block = pmod(hub, n_blocks)"), "leader"
    ).groupBy("leader")
    templates = checkpoint(
        hub_blocks.applyInArrow(
            build_template, "leader bigint, n_blocks bigint, template array<bigint>"
        )
    )
    templates = templates.selectExpr(
        "leader", "template", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    text_groups, template_groups = (
        distribute(df, "leader", "block").groupBy("leader", "block")
        for df in (texts, templates)
    )
    schema = texts.selectExpr(
        *member_cols, "0L AS excess", "array(0L) AS differences"
    ).schema.toNullable()
    return checkpoint(
        text_groups.cogroup(template_groups).applyInArrow(encode_block, schema)
    )


def _keep_shared_differences(members: DataFrame) -> DataFrame:
    """Keep only the differences shared with another member of the same neighborhood."""
    key_cols = ["leader", "doc_id", "key"]
    postings = members.selectExpr(*key_cols, "explode(differences) AS shingle")
    shared = with_key_totals(
        postings.withColumn("difference", xxhash64("leader", "shingle")),
        "difference",
        min_rows=2,
    )
    shared = shared.groupBy(*key_cols).agg(collect_list("shingle").alias("differences"))
    members = members.drop("differences").join(shared.hint("merge"), key_cols, "left")
    return checkpoint(
        members.withColumn("differences", coalesce("differences", array()))
    )


def _replicate_to_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate members to tiles, one per block pair that includes a probe block. Probe blocks are numbered first."""
    weight = f"size(differences) + {_ROW_WEIGHT}"
    n_probe_blocks = _n_blocks(f"if(probe, {weight}, 0)", block_shingles).alias(
        "n_loose"
    )
    n_linked_blocks = _n_blocks(f"if(probe, 0, {weight})", block_shingles).alias(
        "n_core"
    )
    replicated = with_key_totals(
        members, "leader", n_probe_blocks, n_linked_blocks
    ).selectExpr(
        "*",
        "if(probe, pmod(key, n_loose), n_loose + pmod(key, n_core)) AS block",
        "explode(sequence(0, n_loose + if(probe, n_core, 0) - 1)) AS other",
    )
    return replicated.selectExpr(
        "*", "least(block, other) * (n_loose + n_core) + greatest(block, other) AS tile"
    )


def _count_shared_shingles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each text's shingle count, the number shared with other members, and their mean document frequency."""

    def compute_shingles(batch: pa.BinaryArray) -> dict:
        values, offsets = similarity.sets_of(batch)
        return {"shingles": to_list_array(offsets, values.view(np.int64))}

    sets = with_kernel_columns(
        members.select("doc_id", "key", "text").distinct(),
        "shingles array<bigint>",
        lambda: compute_shingles,
    )
    sets = checkpoint(sets.drop("text"))
    postings = sets.selectExpr(
        "doc_id", "key", "size(shingles) AS n_shingles", "explode(shingles) AS shingle"
    )
    shared = with_key_totals(postings, "shingle", min_rows=2).groupBy(
        "doc_id", "key", "n_shingles"
    )
    return checkpoint(
        shared.agg(count("*").alias("n_shared"), avg("key_rows").alias("popularity"))
    )


def _link_texts(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return _link_tiles(
        members,
        ["binary(text) AS text"],
        lambda tile: ShingleSetGroup(_get_text_array(tile), similarity),
    )


def _link_differences(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def build_group(tile: pa.Table) -> DifferenceGroup:
        differences = tile["differences"].combine_chunks()
        offsets = offsets_from_sizes(differences.value_lengths().to_numpy())
        return DifferenceGroup(
            differences.flatten().to_numpy(),
            offsets,
            tile["excess"].to_numpy(),
            similarity.percent,
        )

    return _link_tiles(members, ["excess", "differences"], build_group)


def _link_tiles(
    members: DataFrame,
    payload_exprs: list[str],
    build_group: Callable[[pa.Table], NearDuplicateSets],
) -> DataFrame:
    """Return a spanning forest (leader, left, right) of each tile's links that involve at least one `probe` row."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id").combine_chunks()
        root_indices = build_group(tile).components(
            np.flatnonzero(tile["probe"].to_numpy())
        )
        ids = tile["doc_id"]
        links = pa.table(
            {"leader": tile["leader"], "left": ids, "right": ids.take(root_indices)}
        )
        return links.filter(root_indices != np.arange(len(tile)))

    tiles = members.selectExpr("leader", "tile", "doc_id", "probe", *payload_exprs)
    schema = tiles.selectExpr(
        "leader", "doc_id AS left", "doc_id AS right"
    ).schema.toNullable()
    return (
        distribute(tiles, "leader", "tile")
        .groupBy("leader", "tile")
        .applyInArrow(link_tile, schema)
    )


def _get_text_array(rows: pa.Table) -> pa.BinaryArray:
    return rows["text"].combine_chunks().cast(pa.binary())

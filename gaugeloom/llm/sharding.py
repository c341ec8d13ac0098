"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Shards own virtual nodes on a hash ring, and a key maps to the first node clockwise from its hash. Keys are assigned
sequentially, and a key whose shard is full overflows to the next node with spare capacity.

Assignment is ordered by a hashed tier and then by arc, so the keys of one (tier, arc) cell are consecutive. The full
assignment can therefore be computed from per-cell counts, and each row needs only its rank within its cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from gaugeloom.llm.frames import columns_except
from gaugeloom.operators.keyed import broadcast_if_few_rows, distribute
from gaugeloom.session import checkpoint
from gaugeloom.sources.folders import Folder

# Ring positions are limited to the bits that a double can represent exactly.
POSITION_BITS = 53
_MAX_CELLS = 2_000_000


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring. A shard's virtual node positions are independent of the number of shards."""

    n_shards: int
    virtual_nodes: int

    @cached_property
    def points(self) -> list[tuple[int, int]]:
        """Virtual nodes as (position, shard), in clockwise order. Arc i ends at node i."""
        return sorted(
            (
                xxhash.xxh64_intdigest(f"{shard}/{node}".encode())
                >> (64 - POSITION_BITS),
                shard,
            )
            for shard in range(self.n_shards)
            for node in range(self.virtual_nodes)
        )

    def capacities(self, n_rows: int, slack: float) -> list[int]:
        total = math.ceil(n_rows * (1 + slack))
        return [
            total // self.n_shards + (shard < total % self.n_shards)
            for shard in range(self.n_shards)
        ]


def assign_shards(
    df: DataFrame,
    key: str,
    n_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = 256,
    tiers: int = 32,
    max_cell_rows: int = 2_000_000,
) -> DataFrame:
    """Add `shard`, a contiguous `slot` index within it, and `home_shard`, the assignment without load bounds.

    Shard capacities differ by at most one row and sum to `1 + slack` times the row count. With zero slack, row counts
    therefore differ by at most one; with more slack, fewer rows overflow and fewer move when a shard is added.
    The driver collects one count per cell (`n_shards * virtual_nodes * tiers` cells), and rows are shuffled once.

    Null keys are hashed like any other. Rows with the same key share a ring position, but get distinct slots and may
    overflow into different shards. Cells larger than `max_cell_rows` are salted across several tasks. Existing columns
    with the output names are replaced, and all others pass through. Empty input returns no rows.
    """
    if min(n_shards, virtual_nodes, tiers, max_cell_rows) < 1 or slack < 0:
        raise ValueError("counts must be positive and the slack must not be negative")
    if n_shards * virtual_nodes * tiers > _MAX_CELLS:
        raise ValueError(
            f"n_shards * virtual_nodes * tiers must not exceed {_MAX_CELLS}"
        )
    ring = HashRing(n_shards, virtual_nodes)
    salted_df, counts = _count_rows_per_lane(
        _assign_cells(df, key, ring, tiers), max_cell_rows
    )
    runs = list(
        _allocate_cells_to_shards(
            ring, counts, ring.capacities(sum(count for *_, count in counts), slack)
        )
    )
    columns = [
        "cell",
        "lane",
        "first_place",
        "end_place",
        "shard",
        "first_slot",
        "home_shard",
    ]
    plan_table = pa.table(
        {
            name: pa.array([run[i] for run in runs], pa.int64())
            for i, name in enumerate(columns)
        }
    )
    plan_df = broadcast_if_few_rows(
        df.sparkSession.createDataFrame(plan_table), len(runs)
    )
    # Break ties between duplicate keys by content hash so row numbers are deterministic across task retries.
    window = Window.partitionBy("cell", "lane").orderBy(
        "position", xxhash64(col("row").cast("string"))
    )
    return (
        salted_df.withColumn("place", row_number().over(window) - 1)
        .join(plan_df, ["cell", "lane"])
        .filter("place >= first_place AND place < end_place")
        .selectExpr(
            "row.*",
            "int(shard)",
            "first_slot + place - first_place AS slot",
            "int(home_shard)",
        )
    )


def write_shards(
    assigned_df: DataFrame, output_dir: str, rows_per_file: int = 250_000
) -> DataFrame:
    """Write the output of `assign_shards` as Parquet and return each file's shard, shard_file, first_slot and n_rows.

    Each range of `rows_per_file` slots becomes one file in `output_dir/shard=S/shard_file=F`, sorted by slot, so large
    shards are written in parallel. The directory is published atomically; FileExistsError is raised if it exists.
    Rows are written unchanged, except that an existing `shard_file` column is replaced. Empty input produces a
    directory without data files and returns no rows.
    """
    if rows_per_file < 1:
        raise ValueError("a file needs room for at least one row")
    folder = Folder(assigned_df.sparkSession, str(output_dir))
    partition_cols = ["shard", "shard_file"]
    output_df = assigned_df.withColumn(
        "shard_file", expr(f"slot DIV {int(rows_per_file)}")
    )
    sorted_df = distribute(output_df, *partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    )
    if not folder.publish(
        lambda staging: sorted_df.write.parquet(
            staging.path, partitionBy=partition_cols
        )
    ):
        raise FileExistsError(f"{folder.path} exists already")
    written_df = folder.read("shard int, shard_file bigint, slot bigint")
    return written_df.groupBy(*partition_cols).agg(
        F.min("slot").alias("first_slot"), F.count("*").alias("n_rows")
    )


def _assign_cells(df: DataFrame, key: str, ring: HashRing, tiers: int) -> DataFrame:
    hashed_df = df.select(
        struct(*columns_except(df, ["shard", "slot", "home_shard"])).alias("row"),
        shiftrightunsigned(xxhash64(key), 64 - POSITION_BITS).alias("position"),
    )
    splits = [-math.inf, *(position + 1.0 for position, _ in ring.points), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="position", outputCol="arc"
    ).transform(hashed_df)
    n_arcs = len(ring.points)
    return bucketed_df.selectExpr(
        "row",
        "position",
        f"position % {tiers} * {n_arcs} + bigint(arc) % {n_arcs} AS cell",
    )


def _count_rows_per_lane(
    df: DataFrame, max_cell_rows: int
) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """Add a `lane` salt column and count the rows per (cell, lane).

    Only skewed cells get multiple lanes. Their rows may be identical, so the salt is derived from row position and
    checkpointed to keep it stable.
    """

    def collect_counts(lanes_df: DataFrame) -> list[tuple[int, int, int]]:
        return list(
            zip(
                *lanes_df.groupBy("cell", "lane").count().toArrow().to_pydict().values()
            )
        )

    df = df.withColumn("lane", lit(0).cast("bigint"))
    counts = collect_counts(df)
    skewed_cells = {
        cell: n_rows for cell, _, n_rows in counts if n_rows > max_cell_rows
    }
    if not skewed_cells:
        return df, sorted(counts)
    is_skewed = col("cell").isin(list(skewed_cells))
    n_lanes = math.ceil(max(skewed_cells.values()) / max_cell_rows)
    salt = pmod(xxhash64(monotonically_increasing_id()), lit(n_lanes))
    salted_df = checkpoint(df.filter(is_skewed).withColumn("lane", salt))
    counts = [
        entry for entry in counts if entry[0] not in skewed_cells
    ] + collect_counts(salted_df)
    return df.filter(~is_skewed).unionByName(salted_df), sorted(counts)


def _allocate_cells_to_shards(
    ring: HashRing, counts: Iterable[tuple[int, int, int]], capacities: list[int]
) -> Iterator[tuple[int, ...]]:
    """Allocate cells in order, yielding each contiguous run of a cell's rows that is assigned to one shard."""
    node_shards = [shard for _, shard in ring.points]
    loads = [0] * ring.n_shards
    for cell, lane, n_rows in counts:
        node, offset = cell, 0
        while offset < n_rows:
            shard = node_shards[node % len(node_shards)]
            run_length = min(n_rows - offset, capacities[shard] - loads[shard])
            if run_length:
                yield cell, lane, offset, offset + run_length, shard, loads[
                    shard
                ], node_shards[cell % len(node_shards)]
            loads[shard] += run_length
            node, offset = node + 1, offset + run_length

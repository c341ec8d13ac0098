from bisect import bisect_left
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from gaugeloom.llm.sharding import POSITION_BITS, HashRing, assign_shards, write_shards
from tests.support import rows


def assert_balanced_and_gapless(assignments, n_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_shard_assignment_matches_sequential_insertion(spark, slack):
    ring = HashRing(5, 3)
    tiers = 4
    keys_df = spark.range(1003)
    positions = rows(
        keys_df.select(shiftrightunsigned(xxhash64("id"), 64 - POSITION_BITS), "id")
    )
    insertion_order = sorted(
        (pos % tiers, bisect_left(ring.points, (pos,)) % 15, pos, key)
        for pos, key in positions
    )
    capacities = ring.capacities(1003, slack)
    loads = Counter()
    expected = []
    for _, arc, _, key in insertion_order:
        probe_order = [shard for _, shard in ring.points[arc:] + ring.points[:arc]]
        shard = next(shard for shard in probe_order if loads[shard] < capacities[shard])
        expected.append((key, shard, loads[shard], probe_order[0]))
        loads[shard] += 1
    assert rows(
        assign_shards(keys_df, "id", 5, slack, virtual_nodes=3, tiers=tiers)
    ) == sorted(expected)


def test_adding_a_shard_reassigns_few_rows(spark):
    old_assignments, new_assignments = (
        rows(assign_shards(spark.range(20_000), "id", n), "id", "shard", "slot")
        for n in (8, 9)
    )
    assert_balanced_and_gapless([row[1:] for row in new_assignments], 9)
    assert (
        sum(
            before[1] != after[1]
            for before, after in zip(old_assignments, new_assignments)
        )
        < 20_000 * 1.6 / 9
    )


def test_skewed_null_key_is_spread_across_shards(spark):
    colliding_columns = ["'mine' AS cell", "map(1, 2) AS row", "0 AS slot"]
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", *colliding_columns
    )
    sharded_df = assign_shards(df, "key", 8, max_cell_rows=50)
    assert sharded_df.columns == ["key", "cell", "row", "shard", "slot", "home_shard"]
    assert_balanced_and_gapless(rows(sharded_df, "shard", "slot"), 8)
    assert sharded_df.filter("key IS NULL AND cell = 'mine'").count() == 300


def test_shards_are_written_in_slot_order_to_files_of_bounded_size(spark, out):
    texts = [None, "", "long " * 100_000, *["again"] * 18]
    docs = spark.createDataFrame(
        [(text, "mine") for text in texts], "text string, shard_file string"
    )
    sharded_df = assign_shards(docs, "text", 2)
    files = rows(write_shards(sharded_df, out, rows_per_file=5))
    assert files == [
        (0, 0, 0, 5),
        (0, 1, 5, 5),
        (0, 2, 10, 1),
        (1, 0, 0, 5),
        (1, 1, 5, 5),
    ]
    written_rows = []
    for shard, file_index, *_ in files:
        (path,) = Path(out, f"shard={shard}", f"shard_file={file_index}").glob(
            "*.parquet"
        )
        written_rows += [
            (shard, row["slot"], row["text"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
    assert written_rows == sorted(
        map(tuple, sharded_df.select("shard", "slot", "text").collect())
    )
    with pytest.raises(FileExistsError):
        write_shards(sharded_df, out)


def test_empty_table_writes_no_shard_files(spark, out):
    assert write_shards(assign_shards(spark.range(0), "id", 3), out).collect() == []

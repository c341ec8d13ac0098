"""A keyed, partitioned Parquet table that supports micro-batch upserts using merge-on-read.

Plain Parquet has no MERGE, so each batch commits its changed rows as a new part and readers deduplicate by key.
Writes are idempotent: a replayed batch finds its existing part and changes nothing. Once a partition has many parts,
the batch that updates it compacts it into a snapshot. Readers then skip the older parts, which a retention policy
can expire. Partitions unaffected by a batch are not listed, read or rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gaugeloom.operators.keyed import first_row_per_key
from gaugeloom.session import changed_settings, task_count
from gaugeloom.sources.folders import Folder

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the first row per key by `order`. Rows record the `batch_id` that wrote them.

    `partition` is a low-cardinality integer expression, such as a year, that is constant across all rows of a key.
    Files are sorted by `cluster_by` to enable data skipping for filters on that column.
    """

    folder: Folder
    schema: str
    keys: Sequence[str]
    partition: str = "0"
    order: str = "batch_id DESC"
    cluster_by: str | None = None
    compact_every: int = 32

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed. `updates_df` must have at most one row per key."""
        self._write(
            updates_df.withColumn("batch_id", lit(batch_id).cast("bigint")),
            _format_part_name(batch_id),
        )
        affected_partitions = self.touched_by(batch_id)
        part_counts = map(len, _map_concurrently(self._paths, affected_partitions))
        if to_compact := [
            partition
            for partition, n in zip(affected_partitions, part_counts)
            if n >= self.compact_every
        ]:
            self._write(
                self.read(partitions=to_compact), _format_part_name(batch_id, "whole")
            )

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        before: int | None = None,
        partitions: Iterable[int] | None = None,
    ) -> DataFrame:
        """Return the current state of the table, or its state prior to batch `before`.

        `key_filter` is applied before deduplication, so it must keep or drop all rows of a key together.
        """
        partition_ids = (
            (self.folder / "index").children() if partitions is None else partitions
        )
        partition_paths = _map_concurrently(
            lambda partition: self._paths(partition, before), partition_ids
        )
        df = self._scan(path for paths in partition_paths for path in paths)
        df = key_filter(df) if key_filter else df
        return (
            first_row_per_key(df, self.keys, self.order)
            if any(len(paths) > 1 for paths in partition_paths)
            else df
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        return self._scan(
            f"{_format_part_name(batch_id)}/partition={partition}"
            for partition in self.touched_by(batch_id)
        )

    def touched_by(self, batch_id: int) -> list[int]:
        """Return the partitions that the given batch wrote to."""
        return self._partitions_of(_format_part_name(batch_id))

    def _write(self, df: DataFrame, part: str) -> None:
        """Commit a part, then register it in the index of each partition it contains."""
        df = df.selectExpr("*", f"int({self.partition}) AS partition").hint(
            "rebalance", "partition"
        )
        df = df.sortWithinPartitions("partition", self.cluster_by or self.keys[0])
        (self.folder / part).publish(
            lambda staging: df.write.parquet(staging.path, partitionBy="partition")
        )
        _map_concurrently(
            lambda partition: (self.folder / f"index/{partition}/{part}").create(),
            self._partitions_of(part),
        )

    def _partitions_of(self, part: str) -> list[int]:
        return [
            int(name.removeprefix("partition="))
            for name in (self.folder / part).children()
        ]

    def _paths(self, partition: int | str, before: int | None = None) -> list[str]:
        """Return a partition's data paths, starting from its latest snapshot if it has one."""
        parts = (self.folder / f"index/{partition}").children()
        parts = [
            part for part in parts if before is None or part < _format_part_name(before)
        ]
        parts = parts[
            max(
                (index for index, part in enumerate(parts) if part.endswith("whole")),
                default=0,
            ) :
        ]
        return [f"{part}/partition={partition}" for part in parts]

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        spark = self.folder.spark
        full_paths = [(self.folder / path).path for path in paths]
        # Cap listing parallelism; otherwise Spark launches a separate task to list each small directory.
        with changed_settings(
            spark, {_LISTING_PARALLELISM_KEY: str(task_count(spark))}
        ):
            return spark.read.schema(f"{self.schema}, batch_id bigint").parquet(
                *full_paths
            )


def _map_concurrently(func: Callable, partitions: Iterable) -> list:
    """Apply `func` to each partition in a thread pool, since file system calls are I/O-bound."""
    with ThreadPoolExecutor(8) as pool:
        return list(pool.map(func, partitions))


def _format_part_name(batch_id: int, kind: str = "changes") -> str:
    return f"{batch_id:012d}-{kind}"

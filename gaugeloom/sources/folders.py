"""Folders on any Hadoop file system, with write patterns that make jobs safe to rerun.

Existing data is never overwritten. A table is either published atomically by a single rename or appended to.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folder:
    """A path and the Spark session used to access it. `folder / name` returns a child path."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def as_json(self) -> Folder:
        """Return a Folder for the same path that uses JSON Lines instead of Parquet."""
        return replace(self, file_format="json")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """List the names of direct children, skipping hidden entries as Spark's readers do."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Folder) -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_bytes(self, content: bytes) -> None:
        """Create a small file at this path."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_record(self) -> Any:
        """Read and parse the small JSON file at this path."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def record_once(self, value_factory: Callable[[], Any]) -> Any:
        """Save the result of `value_factory` as JSON unless this path exists, and return the saved value."""
        self.publish(
            lambda staging: staging.write_bytes(
                json.dumps(value_factory(), indent=1).encode()
            )
        )
        return self.read_record()

    def claim(self, inputs: Iterable[Folder] = (), /, **settings: Any) -> None:
        """Record this folder's inputs and settings in a manifest, raising ValueError if an existing one differs.

        Input files are fingerprinted by path, size and modification time, so their contents are never read.
        """
        if paths := [folder.path for folder in inputs if folder.exists()]:
            files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
            settings["input files"] = files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        requested = json.loads(json.dumps(settings, default=str))
        saved = (self / "_made_from.json").record_once(lambda: requested)
        if changed := [
            name for name in saved | requested if saved.get(name) != requested.get(name)
        ]:
            raise ValueError(
                f"{self.path} holds results that differ in {', '.join(changed)}; use a new output folder"
            )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the table with columns in schema order, or return an empty DataFrame if the path does not exist."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not self.exists():
            return (
                self.spark.range(1)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        return self.spark.read.load(self.path, self.file_format, schema).selectExpr(
            *schema.names
        )

    def publish(self, write: Callable[[Folder], object]) -> bool:
        """Call `write` on a hidden staging path, then rename the output into place. No-op if this path exists.

        Readers therefore never see partial output. Returns whether anything was written.
        """
        if self.exists():
            log.info("%s exists already and is left as it is", self.path)
            return False
        staging = (
            Folder(self.spark, self._hadoop_path.getParent().toString())
            / f".staging-{uuid.uuid4().hex}"
        )
        try:
            write(staging / "content")
            (staging / "content").move_to(self)
        finally:
            staging._file_system.delete(staging._hadoop_path, True)
        log.info("wrote %s", self.path)
        return True

    @contextmanager
    def scratch(self) -> Iterator[Folder]:
        """Yield a temporary subfolder for intermediate tables and delete it on exit."""
        temp_folder = self / f"scratch-{uuid.uuid4().hex}"
        temp_folder.create()
        try:
            yield temp_folder
        finally:
            temp_folder._file_system.delete(temp_folder._hadoop_path, True)

    def stash(self, *frames: DataFrame) -> DataFrame:
        """Append the DataFrames sequentially to a new compressed table in this folder, then read it back."""
        table = self / f"working-{uuid.uuid4().hex}"
        for frame in frames:
            frame.write.parquet(table.path, mode="append", compression="zstd")
        return table.read(frames[0].schema)

    def write_once(
        self, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a table unless it exists, then read it back."""
        self.publish(
            lambda staging: frame.write.save(
                staging.path, self.file_format, partitionBy=list(partition_by)
            )
        )
        return self.read(frame.schema)

    def append(self, frame: DataFrame, partition_by: Sequence[str] = ()) -> None:
        frame.write.save(
            self.path, self.file_format, mode="append", partitionBy=list(partition_by)
        )
        log.info("appended to %s", self.path)

    def lacking(self, frame: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of `frame` whose keys are not in this table, using a null-safe anti join."""
        if not self.exists():
            return frame
        join_key = struct(*keys)
        stored_keys = self.read(
            StructType([frame.schema[name] for name in keys])
        ).select(join_key.alias("stored_key"))
        return frame.join(
            stored_keys.distinct(), join_key == col("stored_key"), "left_anti"
        )

    def append_new(
        self, frame: DataFrame, keys: Sequence[str], partition_by: Sequence[str] = ()
    ) -> None:
        """Append only rows whose keys are not yet in the table, so reruns and restarts are idempotent."""
        self.append(self.lacking(frame, keys), partition_by)


class WorkingTable:
    """A large intermediate table stored in its own subfolder of `parent`. Only the latest version is retained.

    Compressed Parquet is smaller than a checkpoint and allows column pruning on read.
    """

    def __init__(self, parent: Folder):
        self._parent = parent
        self._latest: Folder | None = None

    def store(self, frame: DataFrame) -> DataFrame:
        """Write a new version and read it back. The previous version is deleted and can no longer be read."""
        version = self._parent / f"working-{uuid.uuid4().hex}"
        frame.write.parquet(version.path, compression="zstd")
        if self._latest:
            self._latest._file_system.delete(self._latest._hadoop_path, True)
        self._latest = version
        return version.read(frame.schema)

"""Spark session utilities: configuration, parallelism, shared scratch space and shipping this package to workers."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeloom.sources.folders import Folder

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affects results."""
    builder = SparkSession.builder.appName("gaugeloom").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, e.g. while starting a streaming query, which keeps its own copy."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def session_with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings that deletes shuffle files as soon as each action completes.

    Spark otherwise keeps them until the driver runs garbage collection, so they accumulate in multi-pass jobs.
    """
    cleanup_session = spark.newSession()
    with _settings_lock:
        for name, value in spark.conf.getAll.items():
            if spark.conf.isModifiable(name):
                cleanup_session.conf.set(name, value)
    cleanup_session.conf.set(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
    return cleanup_session


def task_count(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return the partition count for a CPU-bound stage, whose cost adaptive coalescing cannot infer from data size.

    The count is at least spark.sql.shuffle.partitions, except that local mode ignores Spark's default of 200.
    """
    config_key = "spark.sql.shuffle.partitions"
    shuffle_partitions = (
        spark.conf.get(config_key, "1")
        if _is_local(spark)
        else spark.conf.get(config_key)
    )
    return max(
        int(shuffle_partitions), tasks_per_core * spark.sparkContext.defaultParallelism
    )


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that spark.checkpoint.dir names. Only a local session may leave that unset."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="gaugeloom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return Folder(spark, path)


def output_folder(spark: SparkSession, path: str | None, job_name: str) -> Folder:
    """Return a job's output folder: `path` if given, otherwise a unique subfolder of the shared folder."""
    return (
        Folder(spark, str(path))
        if path
        else shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex}"
    )


def claim_output_folder(
    spark: SparkSession,
    path: str | None,
    job_name: str,
    inputs: Iterable[Folder],
    /,
    **settings: Any,
) -> Folder:
    """Return a write-once job's output folder, rejecting a `path` already used with different inputs or settings."""
    folder = output_folder(spark, path, job_name)
    if path:
        folder.claim(inputs, job=job_name, **settings)
    return folder


def local_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a local relation from a few driver-side rows, avoiding deserialization in Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame while several outputs are written from it. Lost blocks are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Submit independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = shared_folder(spark) / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)
    _contexts_with_package.add(spark.sparkContext)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"

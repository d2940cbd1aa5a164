"""SparkSession setup and scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wattyard.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
#: A streaming service builds the same plans for every micro-batch. These settings reduce JVM calls during planning
#: and let generated code be compiled once per process instead of once per stream session.
FAST_PLANNING_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
Result = TypeVar("Result")
#: Materializes an operator's intermediate table: :func:`materialize`, or ``table`` of a job's :class:`ScratchSpace`.
Store = Callable[[DataFrame, str], DataFrame]


def build_session(name: str = "wattyard") -> SparkSession:
    """Build the SparkSession for command-line runs. Master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=FAST_PLANNING_CONF)
        .config("spark.sql.session.timeZone", "UTC")
        # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may fall back to a temporary folder: on a cluster, the other machines
    could not read it.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattyard-"))
    return sc.getCheckpointDir()


class ScratchSpace:
    """Temporary folders and tables in the shared folder, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._shared = Folder(spark, shared_folder(spark))
        self._newest = ""

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._shared.discard_own()

    def folder(self, purpose: str) -> str:
        """Reserve and return a unique scratch path."""
        name = self._newest = self._shared.reserve(purpose)
        return f"{self._shared.path}/{name}"

    def table(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize ``rows`` as a Parquet table and read it back.

        This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate
        size statistics for downstream joins.
        """
        path = self.folder(purpose)
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def next_pass(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize one iteration's result with :meth:`table`, then delete the earlier tables."""
        materialized_df = self.table(rows, purpose)
        self._shared.discard_own(keep={self._newest})
        return materialized_df


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Reserve a scratch folder. It is not cleaned up, because a DataFrame returned to the caller reads from it."""
    return ScratchSpace(spark).folder(purpose)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a scratch table. It is not cleaned up, because the returned DataFrame reads from it."""
    return ScratchSpace(rows.sparkSession).table(rows, purpose)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session for the duration of a ``with`` block."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def run_concurrent_writes(
    spark: SparkSession, *writes: Callable[[], Result]
) -> list[Result]:
    """Run independent writes concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all writes to finish before returning or raising. Their Spark jobs inherit the caller's job group.
    """
    with ThreadPoolExecutor(max(1, len(writes))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]

"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can write to."""

from __future__ import annotations

import time
import uuid
from collections.abc import Set

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(self.path)
        self._storage = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._storage.makeQualified(raw_path)
        self._made: set[str] = set()

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)

    def child(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the fully qualified path, which is independent of the session and working directory."""
        return self._root.toString()

    def uri(self) -> str:
        return self._root.toUri().toASCIIString()

    def sql_literal(self) -> str:
        """Return the qualified path as an escaped SQL string literal."""
        return (
            "'" + self.qualified_path().replace("\\", "\\\\").replace("'", "\\'") + "'"
        )

    def is_same_as(self, other: Folder) -> bool:
        return self._root.equals(other._root)

    def exists(self) -> bool:
        return self._storage.exists(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM to fetch them all in a single Py4J call.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._storage.listStatus(self._root)
        )
        joined = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def data_files(self) -> list[str]:
        """Return the names of the entries that Spark does not treat as hidden."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def publish_files(self, staging: Folder) -> None:
        """Move staged data files into this folder in name order, with increasing modification times.

        A file stream reads the oldest files first, so it sees them in this order no matter when it lists the folder.
        """
        self._storage.mkdirs(self._root)
        for name in staging.data_files():
            time.sleep(0.002)
            now_ms = time.time_ns() // 1_000_000
            self._storage.setTimes(staging._entry(name), now_ms, -1)
            if not self._storage.rename(
                staging._entry(name), self._entry(f"{now_ms}-{name}")
            ):
                raise OSError(f"could not publish {name} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        target_path = self._entry(name)
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._storage.exists(target_path) or not self._storage.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"could not publish {self.path}/{name}; is another writer running?"
            )
        self._made.add(name)

    def reserve(self, prefix: str) -> str:
        """Return a unique subfolder name and track it for cleanup by :meth:`discard_own`."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def discard_own(self, keep: Set[str] = frozenset()) -> None:
        """Delete the entries created by this instance, except those in ``keep``. Other entries are never deleted."""
        for name in self._made - keep:
            self._storage.delete(self._entry(name), True)
        self._made &= keep

"""Versioned Parquet tables with atomic commits, which can safely be updated from their own contents."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattyard.sources import tables
from wattyard.sources.files import Folder

_log = logging.getLogger(__name__)

#: Grace period, in seconds, during which readers can still use a superseded version.
READER_GRACE_S = 600
_MANIFEST_PREFIX = "_version-"
_UNPARTITIONED_KEY = "all"


class VersionedTable:
    """A single-writer table updated through numbered commits, usually one per micro-batch.

    Each commit writes its rows to a new folder and then publishes a small manifest listing the table's
    data folders. A crash at any point leaves the previous version intact, and repeating the latest
    commit is a no-op, so batch retries are idempotent.

    Superseded files written by this instance are deleted once the last two versions have not referenced them
    for ``grace_s`` seconds. Files from earlier runs are left in place; :meth:`superseded` lists them.
    """

    def __init__(self, spark: SparkSession, path: str, grace_s: float = READER_GRACE_S):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._grace_s = grace_s
        self._last_needed: dict[str, float] = {}

    def _versions(self) -> list[int]:
        names = self._folder.names()
        return sorted(
            int(name.removeprefix(_MANIFEST_PREFIX))
            for name in names
            if name.startswith(_MANIFEST_PREFIX)
        )

    def _manifest(self, version: int) -> dict:
        return json.loads(self._folder.read_text(f"{_MANIFEST_PREFIX}{version}"))

    def _parts(self, version: int) -> dict[str, str]:
        return self._manifest(version)["parts"] if version >= 0 else {}

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._versions(), default=-1)

    def parts(self) -> list[str]:
        """Return the names of the non-empty partitions of a table written with :meth:`replace_parts`."""
        return sorted(self._parts(self.version()))

    def read(
        self,
        partitions: Collection[str] | None = None,
        before: int | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read all or selected ``partitions`` from the latest version, or from the last one preceding ``before``.

        If no such version exists, return an empty DataFrame with the schema of ``like``, or raise if it is not given.
        """
        versions = [
            version
            for version in self._versions()
            if before is None or version < before
        ]
        if not versions:
            if like is None:
                raise FileNotFoundError(
                    f"no version of {self._folder.path} has been published"
                )
            return tables.empty(self._spark, like.schema)
        manifest = self._manifest(versions[-1])
        selected_partitions = (
            manifest["parts"].keys()
            if partitions is None
            else manifest["parts"].keys() & partitions
        )
        paths = [
            f"{self._folder.path}/{manifest['parts'][partition]}"
            for partition in sorted(selected_partitions)
        ]
        return tables.read_folders(
            self._spark, paths, StructType.fromJson(manifest["schema"])
        )

    def _is_new(self, version: int) -> bool:
        current = self.version()
        if version < current:
            raise ValueError(
                f"{self._folder.path} is already at version {current}; was its checkpoint lost?"
            )
        return version > current

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the entire table with ``df``."""
        if self._is_new(version):
            name = self._folder.reserve(f"v{version}")
            df.write.parquet(f"{self._folder.path}/{name}")
            self._publish(version, df.schema, {_UNPARTITIONED_KEY: name})

    def replace_parts(
        self,
        df: DataFrame,
        partition_key: Column,
        replaced_partitions: Collection[str],
        version: int,
        gathered: bool = False,
        **options: str,
    ) -> None:
        """Overwrite ``replaced_partitions`` with ``df``, partitioned by ``partition_key``. Others are not rewritten.

        Rows are rebalanced by partition to avoid small files; set ``gathered`` if they are already co-located.
        ``options`` are passed to the Parquet writer.
        """
        if not self._is_new(version):
            return
        name = self._folder.reserve(f"v{version}")
        keyed_df = df.withColumn("part", partition_key)
        partitioned_df = keyed_df if gathered else keyed_df.hint("rebalance", "part")
        partitioned_df.write.options(**options).partitionBy("part").parquet(
            f"{self._folder.path}/{name}"
        )
        existing_paths = self._parts(self.version())
        new_paths = {
            entry.removeprefix("part="): f"{name}/{entry}"
            for entry in self._folder.child(name).data_files()
        }
        self._publish(
            version,
            df.schema,
            {
                key: existing_paths[key]
                for key in existing_paths.keys() - replaced_partitions
            }
            | new_paths,
        )

    def _publish(
        self, version: int, schema: StructType, partition_paths: dict[str, str]
    ) -> None:
        manifest = {"schema": schema.jsonValue(), "parts": partition_paths}
        self._folder.publish_text(f"{_MANIFEST_PREFIX}{version}", json.dumps(manifest))
        _log.info("published version %d of %s", version, self._folder.path)
        now = time.monotonic()
        recently_used = {
            name: last_used
            for name, last_used in self._last_needed.items()
            if now - last_used < self._grace_s
        }
        self._last_needed = recently_used | dict.fromkeys(self._in_use(), now)
        self._folder.discard_own(keep=set(self._last_needed))

    def _in_use(self) -> set[str]:
        """Return the manifests and data folders of the last two versions. A retried batch reads the older one."""
        names = set()
        for version in self._versions()[-2:]:
            names.add(f"{_MANIFEST_PREFIX}{version}")
            names.update(
                partition_path.split("/")[0]
                for partition_path in self._parts(version).values()
            )
        return names

    def superseded(self) -> list[str]:
        """Return unreferenced paths, which can be cleaned up while the writer is stopped."""
        in_use = self._in_use()
        return [
            f"{self._folder.path}/{name}"
            for name in self._folder.names()
            if name not in in_use
        ]

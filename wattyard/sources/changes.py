"""Keyed merge-on-read tables stored as a changelog, so an upsert need not rewrite unchanged keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.sources import tables
from wattyard.sources.versioned import READER_GRACE_S, VersionedTable

#: A change row with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "_removed"
#: Small commits are compacted into one once the log holds at least this many commits.
FOLD_FROM_STEPS = 12
#: Maximum number of leading-key values to look up in the files' Bloom filters. Larger lookups use a semi join.
FILTERED_KEYS = 200


class ChangeTable:
    """A table with primary key ``keys``, which a single writer upserts into in versioned commits.

    Only the writer needs to specify the keys. Readers get the latest row per key and never see a partial commit.
    Retrying the last commit is a no-op. A commit is compacted only once later commits hold at least as many rows, so
    each row is rewritten a logarithmic number of times and small updates never rewrite the bulk of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        grace_s: float = READER_GRACE_S,
    ):
        self.keys = list(keys)
        #: The underlying changelog, including superseded rows and tombstones.
        self.log = VersionedTable(spark, path, grace_s)

    def version(self) -> int:
        """Return the latest committed version, or -1 if nothing has been committed."""
        return self.log.version()

    @staticmethod
    def _newest(log_df: DataFrame) -> DataFrame:
        # An empty log has no key metadata, so fall back to the first column.
        keys = log_df.schema["_step"].metadata.get("keys", log_df.columns[:1])
        latest_row = F.max_by(
            F.struct(*(name for name in log_df.columns if name not in keys)), "_step"
        ).alias("_row")
        return (
            log_df.groupBy(*keys)
            .agg(latest_row)
            .select(*keys, "_row.*")
            .select(*log_df.columns)
        )

    def _current(self, log_df: DataFrame) -> DataFrame:
        return (
            self._newest(log_df)
            .filter(~F.col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN, "_step")
        )

    def read(self) -> DataFrame:
        """Return the current snapshot. Filters on key columns are pushed down to the file scan."""
        return self._current(self.log.read())

    def held_for(self, lookup_df: DataFrame, before: int, like: DataFrame) -> DataFrame:
        """Return the rows matching the key columns in ``lookup_df``, as they were prior to version ``before``.

        ``lookup_df`` must include the leading key. If that key has few values, only files containing them are read.
        An ``event_date`` column further prunes the scan to its dates. The result has the same columns as ``like``.
        """
        log_df = self.log.read(before=before, like=like)
        leading_key = self.keys[0]
        if "_step" not in log_df.columns:
            return log_df
        key_values = [
            value
            for (value,) in lookup_df.select(leading_key)
            .distinct()
            .take(FILTERED_KEYS + 1)
        ]
        if use_key_filter := len(key_values) <= FILTERED_KEYS:
            log_df = log_df.filter(F.col(leading_key).isin(key_values))
        if "event_date" in lookup_df.columns:
            log_df = log_df.filter(
                F.col("event_date").isin(tables.collect_event_dates(lookup_df))
            )
        if not use_key_filter or lookup_df.columns != [leading_key]:
            log_df = log_df.join(lookup_df.distinct(), lookup_df.columns, "left_semi")
        return self._current(log_df).select(*like.columns)

    def _bloom_filters(self) -> dict[str, str]:
        """Return Parquet write options for an adaptive Bloom filter (2 KB to 1 MB) on each file's leading key."""
        options = {"enabled": "true", "candidates.number": "10"}
        column_options = {
            f"parquet.bloom.filter.{option}#{self.keys[0]}": value
            for option, value in options.items()
        }
        return column_options | {"parquet.bloom.filter.adaptive.enabled": "true"}

    def _steps_to_fold(self, commits: list[str]) -> list[str]:
        """Return the commits to compact, starting at the oldest with no more rows than all later ones combined."""
        if len(commits) < FOLD_FROM_STEPS:
            return []
        row_counts = sorted(self.log.read().groupBy("_step").count().collect())
        candidates = (
            commit
            for i, (commit, num_rows) in enumerate(row_counts)
            if num_rows <= sum(n for _, n in row_counts[i + 1 :])
        )
        oldest = next(candidates, None)
        return [
            commit for commit in commits if oldest is not None and int(commit) >= oldest
        ]

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Upsert ``changes_df`` and commit it as ``version``. It must contain at most one row per key."""
        if self.version() == version:
            return
        version_col = (
            F.lit(version).cast("long").alias("_step", metadata={"keys": self.keys})
        )
        tombstone_col = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in changes_df.columns
            else F.lit(False).alias(TOMBSTONE_COLUMN)
        )
        commit_df = changes_df.select(
            *changes_df.drop(TOMBSTONE_COLUMN).columns, tombstone_col, version_col
        )
        commits = self.log.parts()
        if commits_to_compact := self._steps_to_fold(commits):
            commit_df = (
                self._newest(commit_df.unionByName(self.log.read(commits_to_compact)))
                .drop("_step")
                .select("*", version_col)
            )
            if commits_to_compact == commits:
                commit_df = commit_df.filter(~F.col(TOMBSTONE_COLUMN))
        self.log.replace_parts(
            commit_df,
            F.lit(version),
            commits_to_compact,
            version,
            gathered=True,
            **self._bloom_filters(),
        )

"""Jobs that import and deduplicate the history and convert it to typed tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.functions import clock, topics
from wattyard.operators import duplicates, readings
from wattyard.session import ScratchSpace, run_concurrent_writes
from wattyard.sources import database, replay, schemas, sinks, tables
from wattyard.sources.files import Folder

#: Fraction by which import batches overlap, so rows near a boundary are read twice rather than missed.
_BATCH_OVERLAP = 0.05


class IncompleteImport(RuntimeError):
    """Raised when the stored history does not contain each source row exactly once."""


class ConflictingImport(ValueError):
    """Raised when different messages share a ``seq``, so a merge would lose some of them."""


def _count_rows_per_day(df: DataFrame) -> Counter[dt.date]:
    return Counter(dict(df.groupBy(clock.event_date()).count().collect()))


def _row_fingerprints(df: DataFrame) -> DataFrame:
    return df.select(
        "seq", "created_at", F.xxhash64(*schemas.HISTORY.names).alias("content")
    )


def _check_seq_conflicts(source: DataFrame, path: str) -> None:
    """Raise if a source ``seq`` is also used by a different message, in the source or in any target partition."""
    hashes_df = _row_fingerprints(source)
    if Folder(source.sparkSession, path).exists():
        in_range = F.col("seq").between(*source.agg(F.min("seq"), F.max("seq")).first())
        hashes_df = hashes_df.union(
            _row_fingerprints(
                tables.read_history(source.sparkSession, path).filter(in_range)
            )
        )
    conflicts_df = (
        hashes_df.groupBy("seq")
        .agg((F.min("content") != F.max("content")).alias("differs"))
        .filter("differs")
    )
    if examples := [row.seq for row in conflicts_df.take(3)]:
        raise ConflictingImport(
            f"different messages share a seq, such as {examples}; give each source its own range"
        )


def verify_import(source: DataFrame, path: str) -> None:
    """Reconcile daily source row counts with the matching stored rows, and raise on any mismatch."""
    expected = _count_rows_per_day(source)
    target_df = tables.read_days(source.sparkSession, path, expected, schemas.HISTORY)
    actual = _count_rows_per_day(
        _row_fingerprints(target_df).join(
            _row_fingerprints(source), ["seq", "content"], "left_semi"
        )
    )
    mismatches = [
        f"{day}: {actual[day] - count:+d} rows"
        for day, count in sorted(expected.items())
        if actual[day] != count
    ]
    if mismatches:
        raise IncompleteImport("; ".join(mismatches))


def import_rows(source: DataFrame, output: str, batches: int = 2) -> DataFrame:
    """Merge ``source`` into ``history`` on ``seq`` in batches, then verify the daily row counts.

    Nothing is written if a ``seq`` is already used by a different message.
    """
    tables.require_columns(source, schemas.HISTORY)
    # A column missing from only some files is read as nulls, which can be detected from Parquet statistics.
    if not source.filter(
        " or ".join(f"{name} is null" for name in schemas.HISTORY.names)
    ).isEmpty():
        raise ValueError(
            f"some input rows lack one of these columns: {', '.join(schemas.HISTORY.names)}"
        )
    path = f"{output}/history"
    _check_seq_conflicts(source, path)
    for batch_df in replay.split_into_arrival_batches(
        source.select(*schemas.HISTORY.names), batches, _BATCH_OVERLAP
    ):
        sinks.append_missing(batch_df, path)
    verify_import(source, path)
    return tables.read_history(source.sparkSession, path)


def import_history(
    spark: SparkSession, source: str, output: str, batches: int = 2
) -> DataFrame:
    """Import an exported history into ``history`` without data loss. Rerun to resume an interrupted import."""
    return import_rows(
        tables.read_checked(spark, source, schemas.HISTORY), output, batches
    )


def import_database(
    spark: SparkSession,
    url: str,
    table: str,
    output: str,
    connections: int = 32,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import a database table into ``history``. Rows are staged so the database is read only once."""
    source_df = database.read_database_history(
        spark, url, table, connections, properties
    )
    with ScratchSpace(spark) as scratch:
        return import_rows(scratch.table(source_df, "database-export"), output)


def remove_double_writes(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Deduplicate double-written messages, writing the result to ``history`` and the duplicates to ``removed``."""
    if Folder(spark, source).is_same_as(Folder(spark, f"{output}/history")):
        raise ValueError(
            "the cleaned history would replace its own source; choose another output"
        )
    history_df = tables.read_history(spark, source)
    with ScratchSpace(spark) as scratch:
        digests_df = scratch.table(
            duplicates.compute_content_digests(history_df), "digests"
        )
        duplicates_df = scratch.table(
            duplicates.find_double_writes(digests_df), "double-writes"
        )
        _, removed_df = run_concurrent_writes(
            spark,
            lambda: sinks.replace_days(
                history_df.join(duplicates_df, "seq", "left_anti"), f"{output}/history"
            ),
            lambda: sinks.overwrite_table(
                history_df.join(duplicates_df, "seq"), f"{output}/removed"
            ),
        )
    return removed_df


def build_slot_table(
    spark: SparkSession, source: str, output: str, day: dt.date | None = None
) -> DataFrame:
    """Build the typed ``slots`` table from the history. Slot messages with no valid address go to ``unaddressed``."""
    history_df = tables.read_history(spark, source, day)
    sinks.replace_days(
        history_df.filter(topics.is_slot() & ~topics.has_slot_address()),
        f"{output}/unaddressed",
        day,
    )
    return sinks.replace_days(
        readings.parse_slot_readings(history_df), f"{output}/slots", day
    )

"""Downsample old history partitions in place to one message per station, topic and minute.

Downsampled partitions are staged in a journal (see ``sources.journal``), so readers see each daily partition
either unchanged or fully compacted, even after an interruption. The next run resumes any pending work.
No other job may write to the old partitions while this one runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattyard.functions import clock
from wattyard.operators.latest import latest_per_key
from wattyard.sources import journal, schemas, sinks, tables
from wattyard.sources.files import Folder

RECENT_DAYS = 7


def downsample(history_df: DataFrame) -> DataFrame:
    """Return the latest message per station, topic and minute, preserving latest states and end-of-day values."""
    with_minute_df = history_df.withColumn(
        "minute", clock.period_index("created_at", clock.MINUTE)
    )
    return latest_per_key(with_minute_df, ["minute", "station_id", "topic"]).select(
        *history_df.columns
    )


def compact(
    spark: SparkSession, path: str, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Downsample all but the latest ``recent_days`` of a history table, skipping already compacted partitions."""
    table_dir = Folder(spark, path)
    partitions = journal.days(table_dir)
    pending_journals = journal.list_pending_journals(table_dir)
    if not table_dir.exists() or table_dir.data_files() != partitions:
        raise ValueError(f"{path} is not a history table that is stored by day")
    sources = [
        (day, journal_dir)
        for journal_dir in pending_journals
        for day in journal.days(journal_dir)
    ]
    if partitions:
        cutoff = dt.date.fromisoformat(
            partitions[-1].removeprefix(journal.PARTITION_PREFIX)
        ) - dt.timedelta(recent_days)
        sources += [
            (day, table_dir)
            for day in partitions
            if day <= f"{journal.PARTITION_PREFIX}{cutoff}"
        ]
    input_paths = [
        f"{folder.path}/{day}"
        for day, folder in sources
        if not journal.is_compacted(table_dir.child(day))
    ]

    if input_paths:
        staging_dir = table_dir.child(
            table_dir.reserve(
                f"{journal.JOURNAL_PREFIX}-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
            )
        )
        sinks.append_days(
            downsample(tables.read_folders(spark, input_paths, schemas.HISTORY)),
            staging_dir.path,
        )
        staging_dir.publish_text(journal.COMPLETE_MARKER, "")
        staged_days = journal.days(staging_dir)
        staged_df = tables.read_folders(
            spark, [f"{staging_dir.path}/{day}" for day in staged_days], schemas.HISTORY
        )
        sinks.replace_days(staged_df, path)
        for partition_dir in map(table_dir.child, staged_days):
            partition_dir.publish_text(
                journal.get_compaction_marker_name(partition_dir), ""
            )
    for journal_dir in pending_journals:
        journal_dir.publish_text(journal.APPLIED_MARKER, "")
    table_dir.discard_own()
    return tables.read_history(spark, path)

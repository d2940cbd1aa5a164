"""Writers for plain Parquet tables. Tables that are queried by date are partitioned by ``event_date``."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattyard.functions import clock
from wattyard.sources import tables
from wattyard.sources.files import Folder

_log = logging.getLogger(__name__)

#: Files sorted this way compress well and let station and time filters skip row groups.
STATION_TIME_ORDER = ("station_id", "created_at", "seq")
_TABLE_ENTRY_PREFIXES = ("part-", "event_date=", "_", ".")


def _with_event_date(rows: DataFrame) -> DataFrame:
    return (
        rows if "event_date" in rows.columns else rows.select("*", clock.event_date())
    )


def _read_back(written: DataFrame, path: str) -> DataFrame:
    return (
        written.sparkSession.read.schema(written.schema)
        .parquet(path)
        .select(*written.columns)
    )


def _rebalance_by_day(rows: DataFrame, sort_by: Sequence[str | Column]) -> DataFrame:
    """Rebalance by date and sort within partitions. This avoids small files but lets Spark split skewed dates."""
    return (
        _with_event_date(rows)
        .hint("rebalance", "event_date")
        .sortWithinPartitions("event_date", *sort_by)
    )


def _overwrite(writer: DataFrameWriter, rows: DataFrame, path: str) -> None:
    """Overwrite a table, or only the written partitions if it is partitioned. Raise if the path has unrelated files."""
    unexpected_entries = [
        name
        for name in Folder(rows.sparkSession, path).names()
        if not name.startswith(_TABLE_ENTRY_PREFIXES)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} is not a table that a job wrote: it holds {unexpected_entries[0]}"
        )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    _log.info("wrote %s", path)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an entire table and read it back."""
    _overwrite(rows.write, rows, path)
    return _read_back(rows, path)


def overwrite_sorted_partitions(
    rows: DataFrame, path: str, day: dt.date | None = None
) -> DataFrame:
    """Like :func:`replace_days`, for rows already sorted with ``event_date`` as the leading sort key.

    The sort order is preserved across a partition's files when they are read in name order.
    """
    if day is None:
        _overwrite(rows.write.partitionBy("event_date"), rows, path)
    else:
        _overwrite(rows.drop("event_date").write, rows, f"{path}/event_date={day}")
    return _read_back(rows, path)


def replace_days(
    rows: DataFrame,
    path: str,
    day: dt.date | None = None,
    sort_by: Sequence[str | Column] = STATION_TIME_ORDER,
) -> DataFrame:
    """Overwrite only the date partitions present in ``rows`` and read the table back.

    If ``day`` is given, all rows must belong to it. That partition is overwritten even when ``rows`` is empty,
    so a rerun leaves no stale data.
    """
    return overwrite_sorted_partitions(_rebalance_by_day(rows, sort_by), path, day)


def truncate_partitions(
    spark: SparkSession, path: str, days: Iterable[dt.date], schema: StructType
) -> None:
    """Truncate the partitions for ``days``, skipping any that do not exist."""
    for name in set(Folder(spark, path).names()) & {
        f"event_date={day}" for day in days
    }:
        overwrite_table(tables.empty(spark, schema), f"{path}/{name}")


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer that commits only these rows."""
    # Use a random attempt ID, or Hadoop would also commit files left by a killed write with the same ID.
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )


def append_days(
    rows: DataFrame, path: str, sort_by: Sequence[str | Column] = STATION_TIME_ORDER
) -> None:
    """Append rows to a date-partitioned table."""
    create_append_writer(_rebalance_by_day(rows, sort_by)).partitionBy(
        "event_date"
    ).parquet(path)
    _log.info("appended to %s", path)


def append_counted(rows: DataFrame, path: str) -> int:
    """Like :func:`append_days`, but return the row count observed by the write tasks."""
    observation = Observation()
    observed_df = _rebalance_by_day(rows, STATION_TIME_ORDER).observe(
        observation, F.count(F.lit(1)).alias("rows")
    )
    create_append_writer(observed_df).partitionBy("event_date").parquet(path)
    return observation.get["rows"]


def append_in_order(
    rows: DataFrame, path: str, files: int | None = None, **options: str
) -> None:
    """Append rows to an unpartitioned folder as one file per ``seq`` range, published in ascending order.

    Services that require arrival order can stream the folder with any batch size. Spark chooses the number
    of files unless ``files`` is given. ``options``, such as ``format``, are passed to the writer.
    """
    folder = Folder(rows.sparkSession, path)
    staging = folder.child(folder.reserve("_draft"))
    partitioned_df = (
        rows.repartitionByRange("seq")
        if files is None
        else rows.repartitionByRange(files, "seq")
    )
    partitioned_df.sortWithinPartitions("seq").write.save(
        staging.path, **{"format": "parquet", **options}
    )
    folder.publish_files(staging)
    folder.discard_own()


def filter_new_rows(rows: DataFrame, path: str) -> DataFrame:
    """Return the rows whose ``seq`` is not yet in the target table.

    Only the relevant date partitions are read, and only rows in the overlapping ``seq`` range
    go through the anti join.
    """
    if not Folder(rows.sparkSession, path).exists():
        return rows
    days, min_seq, max_seq = (
        _with_event_date(rows)
        .agg(F.collect_set("event_date"), F.min("seq"), F.max("seq"))
        .first()
    )
    seq = F.col("seq")
    target_df = tables.read_days(
        rows.sparkSession, path, days, rows.select(seq, "created_at").schema
    )
    existing_df = target_df.filter(seq.between(min_seq, max_seq))
    overlap_start, overlap_end = existing_df.agg(F.min(seq), F.max(seq)).first()
    if overlap_start is None:
        return rows
    in_overlap = seq.between(overlap_start, overlap_end)
    return rows.filter(~in_overlap).unionByName(
        rows.filter(in_overlap).join(existing_df, "seq", "left_anti")
    )


def append_missing(rows: DataFrame, path: str) -> None:
    """Append only rows with a new ``seq``, so that retrying a completed or interrupted write is idempotent."""
    append_days(filter_new_rows(rows, path), path)

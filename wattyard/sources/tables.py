"""Batch and streaming Parquet readers for the input tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wattyard.functions import clock
from wattyard.sources import journal, schemas
from wattyard.sources.files import Folder


def filter_by_day(df: DataFrame, day: dt.date | None) -> DataFrame:
    """Return the rows received on the given UTC day, or all rows if ``day`` is ``None``.

    The timestamp filter lets Parquet skip row groups; date-partitioned tables also get partition pruning.
    """
    if day is None:
        return df
    if "event_date" in df.columns:
        df = df.filter(F.col("event_date") == F.lit(day.isoformat()).cast("date"))
    created_at = F.col("created_at")
    return df.filter(
        (created_at >= clock.midnight(day))
        & (created_at < clock.midnight(day + dt.timedelta(1)))
    )


def collect_event_dates(df: DataFrame) -> list[dt.date]:
    """Collect the sorted distinct ``event_date`` values. The result scales with the number of days, not rows."""
    return sorted(day for (day,) in df.select("event_date").distinct().collect())


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any query plan."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
        .limit(0)
    )


def read_folders(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read the Parquet files in zero or more folders into one DataFrame."""
    return spark.read.schema(schema).parquet(*paths) if paths else empty(spark, schema)


def read_files(
    spark: SparkSession, uris: Collection[str], schema: StructType
) -> DataFrame:
    """Read a subset of a table's files, given as URIs from ``inputFiles``."""
    return read_folders(spark, sorted(map(unquote, uris)), schema)


def read_days(
    spark: SparkSession, path: str, days: Collection[dt.date], schema: StructType
) -> DataFrame:
    """Read the given days from a table. If it is partitioned by date, files in other partitions are not listed."""
    partition_paths = journal.resolve_partition_paths(Folder(spark, path))
    if partition_paths or not days:
        selected_partitions = partition_paths.keys() & {
            f"{journal.PARTITION_PREFIX}{day}" for day in days
        }
        return read_folders(
            spark,
            [partition_paths[name] for name in sorted(selected_partitions)],
            schema,
        )
    # The time range is redundant, but lets Parquet skip row groups.
    in_time_range = F.col("created_at").between(
        clock.midnight(min(days)), clock.midnight(max(days) + dt.timedelta(1))
    )
    return (
        spark.read.schema(schema)
        .parquet(path)
        .filter(in_time_range & clock.utc_date().isin(*map(str, days)))
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType, day: dt.date | None = None
) -> DataFrame:
    """Read the ``schema`` columns of a date-partitioned or unpartitioned Parquet table, even during compaction."""
    table = Folder(spark, path)
    reader = spark.read.schema(schema)
    if journal.list_pending_journals(table):
        paths = [
            location
            for name, location in journal.resolve_partition_paths(table).items()
            if day is None or name == f"{journal.PARTITION_PREFIX}{day}"
        ]
        return read_folders(spark, paths, schema)
    if day is not None and f"{journal.PARTITION_PREFIX}{day}" in table.names():
        # Read the partition directly; otherwise Spark lists the files of every partition before pruning.
        reader = reader.option("basePath", path)
        path = f"{path}/{journal.PARTITION_PREFIX}{day}"
    return filter_by_day(reader.parquet(path), day).select(*schema.names)


def require_columns(df: DataFrame, schema: StructType) -> None:
    """Raise if the input is missing a ``schema`` column, which Spark would silently fill with nulls."""
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValueError(f"the input lacks these columns: {', '.join(missing)}")


def read_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like :func:`read_table`, but first validate that all columns exist. Use for externally produced files."""
    require_columns(spark.read.parquet(path), schema)
    return read_table(spark, path, schema)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read raw messages."""
    return read_table(spark, path, schemas.MESSAGES)


def read_history(
    spark: SparkSession, path: str, day: dt.date | None = None
) -> DataFrame:
    """Read stored messages, optionally for a single day."""
    return read_table(spark, path, schemas.HISTORY, day)


def read_slot_readings(
    spark: SparkSession, path: str, day: dt.date | None = None
) -> DataFrame:
    """Read per-slot readings, optionally for a single day."""
    return read_table(spark, path, schemas.SLOT_READINGS, day)


def read_trace_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read operator requests for pack traces."""
    return read_table(spark, path, schemas.TRACE_REQUESTS)


def collect_requested_dates(requests: DataFrame) -> list[dt.date]:
    """Collect the distinct target dates of the requests, for use with :func:`read_days`."""
    return collect_event_dates(requests.selectExpr("target_date as event_date"))


def read_charge_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read operator reviews of charges."""
    return read_table(spark, path, schemas.CHARGE_REVIEWS)


def read_rack_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read the slot layout shown on the live dashboard."""
    return read_table(spark, path, schemas.RACK_LAYOUT)


def create_stream_reader(
    spark: SparkSession, max_bytes: int | None
) -> DataStreamReader:
    """Return a file stream reader, optionally limited to ``max_bytes`` per micro-batch.

    With a limit, files are read oldest first, so services that require arrival order need them written in that order.
    """
    return (
        spark.readStream
        if max_bytes is None
        else spark.readStream.option("maxBytesPerTrigger", max_bytes)
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or its date partitions."""
    return (
        create_stream_reader(spark, max_bytes)
        .schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )

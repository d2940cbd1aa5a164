"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattyard.llm.text import SLICE_BYTES, slice_batches
from wattyard.session import ScratchSpace, materialize

#: Maximum number of rows to broadcast, assuming a few numeric columns per row.
BROADCAST_ROWS = 500_000
#: Keys with fewer rows than this are never worth salting.
MIN_ROWS_PER_PARTITION = 100
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text(column: str = "text") -> Column:
    """Return the column as ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def held_out_flag(held_out: Column | None) -> Column:
    """Return the condition as a boolean ``held_out`` column, treating a null or missing condition as false."""
    return (F.lit(False) if held_out is None else held_out.eqNullSafe(True)).alias(
        "held_out"
    )


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping nulls, non-binary values and ids with conflicting labels."""
    valid = (
        labels.select(doc_id(), F.col(column).cast("double").alias("label"))
        .where("label in (0, 1)")
        .dropna()
    )
    consistent = (
        valid.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where("label in (0, 1)")
    )
    return consistent.withColumn("label", F.col("label").cast("int"))


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.Array], Mapping[str, Iterable]],
    added: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-limited batches of texts, replacing ``text`` with the columns in the DDL ``added``."""
    passthrough_schema = df.drop("text").schema
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(added)])
    names = passthrough_schema.names
    batch_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes):
            yield pa.RecordBatch.from_pydict(
                {name: batch[name] for name in names} | func(batch["text"]),
                batch_schema,
            )

    return df.mapInArrow(map_batches, output_schema)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Provide scratch space in the shared directory for one operator's intermediate tables.

    Every step is materialized to a table, so shuffle file cleanup is enabled to free its files as soon as it
    finishes. Otherwise the shuffle files of all steps would accumulate on disk.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with ScratchSpace(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is within the row limit. Otherwise joins shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class SkewJoiner:
    """Performs salted joins on a potentially skewed join ``key``.

    ``sizes`` holds each key's row count in the column ``size``. A hot key, one with more than half the rows of an
    average shuffle partition, is salted into buckets of that size. There are thus at most two hot keys per
    partition, and only their hashes are broadcast. Other keys are neither salted nor replicated.
    """

    def __init__(self, sizes: DataFrame, key: str, size: str):
        total_rows, max_size = sizes.agg(F.sum(size), F.max(size)).first()
        limit = max(
            MIN_ROWS_PER_PARTITION,
            (total_rows or 0) / (2 * shuffle_partitions(sizes.sparkSession)),
        )
        hot_keys = sizes.where(F.col(size) > limit).groupBy(
            F.xxhash64(key).alias("_hash")
        )
        self._key = key
        self._parts = (
            hot_keys.agg(F.ceil(F.max(size) / limit).alias("_parts"))
            if (max_size or 0) > limit
            else None
        )

    def _salted(
        self, df: DataFrame, salt_fn: Callable[[Column], Column], name: str
    ) -> DataFrame:
        joined = df.join(
            F.broadcast(self._parts), F.xxhash64(self._key) == F.col("_hash"), "left"
        )
        return joined.select(
            *df.columns, salt_fn(F.coalesce("_parts", F.lit(1))).alias(name)
        )

    def join(
        self,
        df: DataFrame,
        table: DataFrame,
        spread_by: str | Column,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to a ``table`` with one row per key, using null-safe equality.

        The salt is derived from ``spread_by``, which should vary among rows with the same key.
        """
        condition = F.col(self._key).eqNullSafe(F.col("_key"))
        if self._parts is not None:
            df = self._salted(
                df, lambda num_salts: F.pmod(F.xxhash64(spread_by), num_salts), "_salt"
            )
            table = self._salted(
                table,
                lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1)),
                "_copy",
            )
            condition &= F.col("_salt") == F.col("_copy")
        return df.join(table.withColumnRenamed(self._key, "_key"), condition, how).drop(
            "_key", "_salt", "_copy"
        )


def running_total(
    scratch: ScratchSpace,
    df: DataFrame,
    order: list[str | Column],
    value: str,
    name: str,
) -> DataFrame:
    """Add a column ``name`` with the inclusive cumulative sum of the integer column ``value``, ordered by ``order``.

    Range partitioning spreads the rows evenly across tasks. Each task computes a local cumulative sum, and one
    offset per partition makes it global. The partitioner samples ``df`` first, so it should be cheap to compute.
    """

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = batch[value].to_numpy()
            yield batch.append_column(
                name, pa.array(total + np.cumsum(values, dtype=np.int64))
            )
            total += int(values.sum())

    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
    )
    summed = scratch.table(
        ordered.mapInArrow(accumulate, StructType([*ordered.schema]).add(name, "long")),
        "sorted",
    )
    totals = summed.groupBy("_range").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_range",
        (F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")).alias(
            "_base"
        ),
    )
    joined = summed.join(F.broadcast(offsets), "_range")
    return joined.select(*df.columns, (F.col(name) + F.col("_base")).alias(name))


def _keep_max_text_per_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text per ``doc_id``, breaking ties on the other columns."""
    sort_key = F.struct("text", F.to_json(F.struct("*").dropFields("text")))
    return (
        docs.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate the rest, so that each id identifies one document.

    The row with the lexicographically greatest text is kept. If the duplicate ids are few enough to broadcast, only
    their rows are shuffled. Either way, partial aggregation limits each task's shuffle output to one row per id.
    """
    valid = docs.where(F.col("doc_id").isNotNull())
    dup_ids = (
        valid.groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .where("rows > 1")
        .select("doc_id")
    )
    num_dup_ids = dup_ids.count()
    if not num_dup_ids:
        return valid
    if num_dup_ids > BROADCAST_ROWS:
        return materialize(_keep_max_text_per_id(valid), "documents")
    deduped = materialize(
        _keep_max_text_per_id(valid.join(F.broadcast(dup_ids), "doc_id", "left_semi")),
        "documents",
    )
    return valid.join(
        F.broadcast(deduped.select("doc_id")), "doc_id", "left_anti"
    ).unionByName(deduped)

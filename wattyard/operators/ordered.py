"""Ordered window calculations that stay parallel under key skew.

A window partitioned by station sends all of a station's rows to one task, so a hub that holds a third of
the table would dominate the job's run time. :func:`scan` computes the same result
without the straggler task:

1. A bounded sample identifies the skewed keys (those larger than one task's share) and the split points for
   evenly sized chunks. Split points are quantiles, not time intervals, so even a burst at one timestamp is split.
2. Each chunk of a skewed key is reduced to one summary row: its first and last values and its partial aggregates.
   A window over these summaries gives each chunk its adjacent rows and the aggregates of the preceding chunks.
3. The main window runs per chunk, and its results are merged with those boundary values.

Keys that are not skewed form a single chunk, and if no key is skewed the plan is a single plain window.
The sample affects only the partitioning. Every row is processed, and the result is independent of the
split points except for rounding in floating-point sums.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from wattyard.functions import clock
from wattyard.functions.clock import TIME_ORDER

_log = logging.getLogger(__name__)

#: One in this many rows is a sample candidate. Together with the next setting, this sets the minimum chunk size.
SAMPLE_EVERY = 32
SAMPLES_PER_PIECE = 32
#: Chunks are smaller than a task's share, so load stays balanced when a few of them hash to the same partition.
SPLITS_PER_TASK = 4
#: Bounds the sample, the list of split points and the broadcast summaries, regardless of input size.
MAX_PIECES = 8192
#: Approximate maximum number of rows that each task sorts in a deduplicating scan.
ROWS_PER_TASK = 500_000


class SplitPoint(NamedTuple):
    """The position at which a new chunk of a skewed key starts."""

    #: The hash of the key, followed by the values of the order columns.
    position: tuple[int, ...]
    #: The value of the first key column. Unlike a hash, it allows predicate pushdown to skip Parquet row groups.
    leading_key: object


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a key's rows up to the current one. Null values are skipped."""

    value: Column
    aggregate: Callable[[Column], Column]
    #: Merges two partial aggregates, the earlier one first. Either may be null.
    combine: Callable[[Column, Column], Column]
    #: End of the window frame, as an offset from the current row.
    through: int = 0

    def before_row(self) -> RunningAggregate:
        """Return a copy of this aggregate that excludes the current row."""
        return replace(self, through=-1)


def running_sum(value: Column) -> RunningAggregate:
    """Build a cumulative sum."""
    return RunningAggregate(
        value, F.sum, lambda earlier, later: F.coalesce(earlier + later, earlier, later)
    )


def running_count(condition: Column) -> RunningAggregate:
    """Build a cumulative count of the rows that satisfy ``condition``."""
    return running_sum(F.when(condition, 1).otherwise(0))


def running_last(value: Column) -> RunningAggregate:
    """Forward-fill the latest non-null value: an as-of lookup without a join."""
    return RunningAggregate(
        value,
        lambda values: F.last(values, True),
        lambda earlier, later: F.coalesce(later, earlier),
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a cumulative maximum."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Build a cumulative minimum."""
    return RunningAggregate(value, F.min, F.least)


def run_start(continues_run: Column) -> RunningAggregate:
    """Track the ``seq`` of the current run's first row. A row starts a new run unless ``continues_run`` is true."""
    return running_last(F.when(continues_run, None).otherwise(F.col("seq")))


def micros_since_previous() -> Column:
    """Return the microseconds since the previous row of a scan, or null on a key's first row."""
    return clock.micros_between("previous.created_at", "created_at")


def micros_until_following() -> Column:
    """Return the microseconds until the following row of a scan, or null on a key's last row."""
    return clock.micros_between("created_at", "following.created_at")


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = TIME_ORDER,
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    running: Mapping[str, RunningAggregate] | None = None,
    distinct: bool = False,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add lag, lead and running aggregate columns per key. Eagerly runs one lightweight Spark job for sampling.

    :param keys: one or more non-null columns that identify a series.
    :param order: non-null integer or timestamp columns that together uniquely order the rows of a key.
    :param previous: columns to lag, added as the struct ``previous`` (null on the first row).
    :param following: columns to lead, added as the struct ``following`` (null on the last row).
    :param running: running aggregates to add, by output column name. Their values may reference ``previous``.
    :param distinct: drop exact duplicate rows, reusing the scan's own shuffle.
        A second lightweight job counts the rows to scale that shuffle's partition count.
    :param sized_by: a DataFrame to sample instead, with the same key and order columns and roughly the same rows,
        or more. Pass it if it is cheaper to read than ``df``, such as messages before parsing.
    """
    sizing_df = df if sized_by is None else sized_by
    num_tasks = _estimate_partition_count(sizing_df) if distinct else None
    spec = _ScanSpec(
        list(keys), list(order), previous, following, running or {}, distinct, num_tasks
    )
    splits = find_cuts(sizing_df, keys, order, num_tasks)
    if not splits:
        return spec.whole(df)
    _log.info(
        "making %d cuts in the oversized values of %s", len(splits), ", ".join(keys)
    )
    # A repeated split point indicates a large group of duplicates. It cannot be split, so deduplicate first.
    return spec.in_pieces(
        df.distinct() if distinct and len(set(splits)) < len(splits) else df, splits
    )


def _position(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> list[Column]:
    timestamp_cols = {
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    }
    order_values = [
        F.unix_micros(name) if name in timestamp_cols else F.col(name).cast("bigint")
        for name in order
    ]
    return [F.xxhash64(*keys), *order_values]


def _configured_partition_count(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def _estimate_partition_count(df: DataFrame) -> int | None:
    """Return the sort's partition count, or None to defer to Spark, which may coalesce down to one per core."""
    required = math.ceil(df.count() / ROWS_PER_TASK)
    configured = _configured_partition_count(df)
    return (
        max(required, configured)
        if required > min(configured, df.sparkSession.sparkContext.defaultParallelism)
        else None
    )


def find_cuts(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_tasks: int | None = None,
) -> list[SplitPoint]:
    """Return up to ``MAX_PIECES`` sorted split points for skewed keys. ``num_tasks`` defaults to the session config."""
    num_buckets = (
        min(
            (num_tasks or _configured_partition_count(df)) * SPLITS_PER_TASK, MAX_PIECES
        )
        * SAMPLES_PER_PIECE
    )
    position_cols = ["key", *(f"order_{index}" for index in range(len(order)))]
    # Bound the sample size: hash each candidate into a bucket and keep the row with the lowest hash per bucket.
    sample = (
        df.select(*_position(df, keys, order), keys[0])
        .toDF(*position_cols, "leading_key")
        .sample(1 / SAMPLE_EVERY, seed=0)
        .withColumn("draw", F.xxhash64(F.monotonically_increasing_id()))
        .groupBy(F.expr(f"pmod(draw, {num_buckets}) as place"))
        .agg(
            *(
                F.expr(f"min_by({name}, draw) as {name}")
                for name in [*position_cols, "leading_key"]
            )
        )
    )
    splits_df = sample.selectExpr(
        f"array({', '.join(position_cols)}) as position",
        "leading_key",
        f"row_number() over (partition by key order by {', '.join(position_cols[1:])}) as rank",
        "count(*) over (partition by key) as of_key",
    ).filter(
        f"of_key > {SPLITS_PER_TASK * SAMPLES_PER_PIECE} and rank % {SAMPLES_PER_PIECE} = 0"
    )
    return sorted(
        SplitPoint(tuple(row.position), row.leading_key) for row in splits_df.collect()
    )


def _split_index(position: Column, splits: list[SplitPoint]) -> Column:
    """Count the split points at or before ``position`` using binary search."""
    boundaries = F.from_json(
        F.lit(json.dumps([split.position for split in splits])), "array<array<bigint>>"
    )
    strides = F.lit([2**bit for bit in reversed(range(len(splits).bit_length()))])

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(boundaries, index + stride) <= position, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance_index)


@dataclass(frozen=True)
class _ScanSpec:
    """The parameters and execution strategies of one :func:`scan` call."""

    keys: list[str]
    order: list[str]
    previous: Sequence[str]
    following: Sequence[str]
    running: Mapping[str, RunningAggregate]
    distinct: bool
    tasks: int | None

    def _gathered(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        if not self.distinct:
            # The window adds its own shuffle, and only if the data is not already partitioned by its keys.
            return df
        # Duplicates tie when sorted by all columns. The scan reuses this sort; hashing would store each row twice more.
        other_cols = [name for name in df.columns if name not in (*by, *self.order)]
        window = Window.partitionBy(*by).orderBy(*self.order, *other_cols)
        is_duplicate = F.row_number().over(window) > F.rank().over(window)
        shuffled = (
            df.repartition(self.tasks, *by) if self.tasks else df.repartition(*by)
        )
        return (
            shuffled.withColumn("_copy", is_duplicate).filter("not _copy").drop("_copy")
        )

    def _neighbours(self, window: WindowSpec) -> dict[str, Column]:
        sides = {
            "previous": (F.lag, self.previous),
            "following": (F.lead, self.following),
        }
        return {
            side: offset_fn(F.struct(*cols)).over(window)
            for side, (offset_fn, cols) in sides.items()
            if cols
        }

    def _totals(self, window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg.aggregate(agg.value).over(
                window.rowsBetween(Window.unboundedPreceding, agg.through)
            )
            for name, agg in self.running.items()
        }

    def whole(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return (
            self._gathered(df, self.keys)
            .withColumns(self._neighbours(window))
            .withColumns(self._totals(window))
        )

    def in_pieces(self, df: DataFrame, splits: list[SplitPoint]) -> DataFrame:
        chunk_keys = [*self.keys, "_piece"]
        window = Window.partitionBy(*chunk_keys).orderBy(*self.order)
        leading_keys = {split.leading_key for split in splits}
        key_hashes = {split.position[0] for split in splits}
        is_skewed = F.col(self.keys[0]).isin(leading_keys) & F.xxhash64(
            *self.keys
        ).isin(key_hashes)
        chunked = (
            df.withColumn("_position", F.array(*_position(df, self.keys, self.order)))
            .withColumn(
                "_piece",
                F.when(is_skewed, _split_index(F.col("_position"), splits)).otherwise(
                    0
                ),
            )
            .drop("_position")
        )
        neighbours = {
            side: F.coalesce(in_chunk, f"_outside.{side}")
            for side, in_chunk in self._neighbours(window).items()
        }
        merged_aggs = {
            name: agg.combine(F.col(f"_outside.{name}"), F.col(name))
            for name, agg in self.running.items()
        }
        boundary_values = self._surroundings(
            self._gathered(chunked.filter(is_skewed), chunk_keys), window
        )
        return (
            self._gathered(chunked, chunk_keys)
            .join(F.broadcast(boundary_values), chunk_keys, "left")
            .withColumns(neighbours)
            .withColumns(self._totals(window))
            .withColumns(merged_aggs)
            .select(*dict.fromkeys([*df.columns, *neighbours, *merged_aggs]))
        )

    def _surroundings(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Return one row per chunk, with its adjacent rows and the preceding chunks' aggregates in ``_outside``."""
        whole_chunk = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        across_chunks = Window.partitionBy(*self.keys).orderBy("_piece")
        preceding_chunks = across_chunks.rowsBetween(Window.unboundedPreceding, -1)

        # A chunk's first row holds its summary. That row's own value is aggregated later, once ``previous`` is known.
        summary_cols = {
            f"_rest_{name}": agg.aggregate(F.when(~F.col("_first"), agg.value)).over(
                whole_chunk
            )
            for name, agg in self.running.items()
        }
        boundary_cols = {}
        if self.previous:
            summary_cols["_last"] = F.last(F.struct(*self.previous)).over(whole_chunk)
            boundary_cols["previous"] = F.lag("_last").over(across_chunks)
        if self.following:
            boundary_cols["following"] = F.lead(F.struct(*self.following)).over(
                across_chunks
            )
        summaries = (
            df.withColumns(
                {**self._neighbours(window), "_first": F.row_number().over(window) == 1}
            )
            .withColumns(summary_cols)
            .filter("_first")
            .withColumns(boundary_cols)
        )
        prefix_aggs = [
            agg.aggregate(agg.combine(agg.value, F.col(f"_rest_{name}")))
            .over(preceding_chunks)
            .alias(name)
            for name, agg in self.running.items()
        ]
        return summaries.select(
            *self.keys,
            "_piece",
            F.struct(*boundary_cols, *prefix_aggs).alias("_outside"),
        )

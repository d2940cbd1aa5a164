"""Best-fit bin packing of pieces into sequences, with an optimality certificate for each partition.

Pieces are hashed into partitions of bounded size, and each partition is packed by best-fit decreasing. A lower
bound from dual feasible functions (Fekete and Schepers, "New classes of fast lower bounds for bin packing
problems", 2001) proves most partitions optimal. Those with an optimality gap are pooled and repacked in exchange
rounds. Packing uses only the lengths; token ids are joined to their placements once, at the end. Pieces that fill
a whole sequence skip packing and are never shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.llm.frames import arrow_schema, workspace
from wattyard.llm.text import lengths_to_offsets
from wattyard.session import materialize

PIECES_PER_PARTITION = 20_000
EXCHANGES = 3
_STAIRCASES = 12
_PLACEMENT_COLUMNS = [
    "sequence_id",
    "offset",
    "partition_id",
    "partition_sequences",
    "partition_lower_bound",
]
_PLACEMENT_SCHEMA = ", ".join(
    f"{name} long" for name in ["row", "length", *_PLACEMENT_COLUMNS]
)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, placing items longest first into the fullest bin that fits them."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, num_bins)
        )
        num_bins = max(num_bins, bin_id + 1)
        bins[item] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual feasible function maps lengths so that any set of items that fits in a bin still fits, so the mapped
    total gives a bound. This tries the identity and several staircase functions, each applied after rounding
    lengths within a margin of 0 or ``capacity`` to that endpoint.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    margins = np.arange(capacity // 2 + 1)
    num_rounded_up = len(lengths) - lengths_to_offsets(counts)[capacity - margins + 1]
    dual_functions = [(sizes, capacity)]
    for num_steps in range(1, _STAIRCASES + 1):
        step, remainder = np.divmod(sizes * (num_steps + 1), capacity)
        dual_functions.append(
            (
                np.where(remainder == 0, sizes * num_steps, step * capacity),
                num_steps * capacity,
            )
        )
    best_bound = 0
    for mapped_sizes, mapped_capacity in dual_functions:
        prefix_sums = lengths_to_offsets(mapped_sizes * counts)
        total = (
            prefix_sums[capacity - margins + 1]
            - prefix_sums[margins]
            + num_rounded_up * mapped_capacity
        ).max()
        best_bound = max(best_bound, -(-int(total) // mapped_capacity))
    return best_bound


def _build_placement_table(
    pieces: pa.Table,
    bins: np.ndarray,
    partition_id: int,
    capacity: int,
    schema: pa.Schema,
) -> pa.Table:
    """Build one partition's table of piece placements, including its sequence count and lower bound."""
    order = np.argsort(bins, kind="stable")
    _, bin_starts, sequence_indices = np.unique(
        bins[order], return_index=True, return_inverse=True
    )
    lengths = pieces["length"].to_numpy()[order]
    offsets = lengths_to_offsets(lengths)[:-1]
    certificate = [
        np.full(len(order), value)
        for value in (partition_id, len(bin_starts), lower_bound(lengths, capacity))
    ]
    placements = [
        (partition_id << 32) + sequence_indices,
        offsets - offsets[bin_starts][sequence_indices],
    ]
    return pa.table(
        [pieces["row"].take(order), lengths, *placements, *certificate], schema=schema
    )


def _repack(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Return whichever uses the fewest bins: the current packing, a repack of underfilled bins, or a full repack."""
    is_underfilled = np.bincount(bins, lengths)[bins] < capacity
    partial_repack = bins.copy()
    partial_repack[is_underfilled] = len(bins) + best_fit_decreasing(
        lengths[is_underfilled], capacity
    )
    partial_repack = np.unique(partial_repack, return_inverse=True)[1]
    return min(bins, partial_repack, best_fit_decreasing(lengths, capacity), key=np.max)


def assign_placements(
    lengths: DataFrame, capacity: int, pieces_per_partition: int, exchanges: int
) -> DataFrame:
    """Return the placement and partition certificate for each piece, given its unique ``row`` id and ``length``."""
    schema = arrow_schema(_PLACEMENT_SCHEMA)

    def pack_partition(key: tuple, pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("row")
        bins = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
        return _build_placement_table(pieces, bins, key[0].as_py(), capacity, schema)

    def repack_pool(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("row")
        sizes = pieces["length"].to_numpy()
        partition_ids = np.unique(pieces["partition_id"].to_numpy())
        bins = _repack(
            sizes,
            np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)[1],
            capacity,
        )
        # Assign the fullest bins first so that most partitions reach their lower bound and the unused space is
        # concentrated for the next exchange round.
        bin_order = np.argsort(-np.bincount(bins, sizes), kind="stable")
        bin_to_partition = np.empty(len(bin_order), np.int64)
        bin_to_partition[bin_order] = partition_ids[
            lengths_to_offsets(np.bincount(bins)[bin_order])[:-1]
            * len(partition_ids)
            // len(bins)
        ]
        masks = [
            (int(partition_id), bin_to_partition[bins] == partition_id)
            for partition_id in np.unique(bin_to_partition)
        ]
        return pa.concat_tables(
            _build_placement_table(
                pieces.filter(mask), bins[mask], partition_id, capacity, schema
            )
            for partition_id, mask in masks
        )

    num_partitions = max(1, -(-lengths.count() // pieces_per_partition))
    partitioned = lengths.withColumn(
        "partition_id", F.pmod(F.xxhash64("row"), F.lit(num_partitions))
    )
    has_gap = F.col("partition_sequences") > F.col("partition_lower_bound")
    with workspace(lengths.sparkSession) as scratch:
        placements = scratch.next_pass(
            partitioned.groupBy("partition_id").applyInArrow(
                pack_partition, _PLACEMENT_SCHEMA
            ),
            "packed",
        )
        for round_index in range(exchanges):
            num_pools = (
                placements.filter(has_gap).select("partition_id").distinct().count()
                // 2
            )
            if not num_pools:
                break
            pool_id = F.pmod(
                F.xxhash64("partition_id", F.lit(round_index)), F.lit(num_pools)
            )
            repacked = (
                placements.filter(has_gap)
                .withColumn("pool", pool_id)
                .groupBy("pool")
                .applyInArrow(repack_pool, _PLACEMENT_SCHEMA)
            )
            placements = scratch.next_pass(
                placements.filter(~has_gap).unionByName(repacked), "packed"
            )
        return materialize(placements, "places")


def pack(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    exchanges: int = EXCHANGES,
) -> DataFrame:
    """Pack ``pieces`` contiguously into sequences, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Each piece must have a ``length`` from 1 to ``capacity``. ``partition_id``, ``partition_sequences`` and
    ``partition_lower_bound`` form the optimality certificate: when the last two are equal, the partition's packing
    is optimal. Exchange rounds never increase the sequence count. A piece of length ``capacity`` gets its own
    sequence and partition, both with a negative id.

    Input columns are preserved unless their names collide with the added columns. Duplicate rows are placed once
    each, and pieces of equal length are placed in input order. Empty input gives an empty result.
    """
    payload = pieces.drop(*_PLACEMENT_COLUMNS)
    indexed = payload.select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("piece")
    )
    stored = materialize(indexed, "pieces")
    lengths = stored.select("row", F.col("piece.length").cast("long").alias("length"))
    if not lengths.filter(
        ~F.col("length").between(1, capacity).eqNullSafe(True)
    ).isEmpty():
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    placements = assign_placements(
        lengths.filter(F.col("length") < capacity),
        capacity,
        pieces_per_partition,
        exchanges,
    )
    negative_id = F.bitwise_not("row")
    is_full = F.col("piece.length") == capacity
    full_pieces = stored.filter(is_full).withColumns(
        dict(
            zip(
                _PLACEMENT_COLUMNS,
                [negative_id, F.lit(0), negative_id, F.lit(1), F.lit(1)],
            )
        )
    )
    return (
        stored.filter(~is_full)
        .join(placements.drop("length"), "row")
        .unionByName(full_pieces)
        .select("piece.*", *_PLACEMENT_COLUMNS)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids`` and their ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) as ids",
            "parts.doc_id as doc_ids",
            "parts.offset as offsets",
        )
    )

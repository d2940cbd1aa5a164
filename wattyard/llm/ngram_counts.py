"""Compute corpus-wide counts for every n-gram in every document, without exploding to one row per token.

Documents are stored in *shards* of about a million tokens. Each shard emits *requests* containing its distinct
n-gram hashes and their local counts, partitioned by hash range. The task for each range sums the counts and emits
*replies* containing only the totals, in request order. This pre-aggregation limits skew: a task receives an n-gram
at most once per shard, regardless of its frequency.

Documents in the *deleted* split (held out for deleted interpolation) are sharded separately. Only these shards also
receive totals that exclude the split, and only they are shuffled when fitting the weights.

N-grams are identified by 62-bit hashes. With ten trillion n-grams, about two per million collide and share a count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wattyard.llm.frames import arrow_schema, shuffle_partitions
from wattyard.llm.text import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    count_per_segment,
    extend_hashes,
    from_binary_array,
    argsort_hashes,
    hash_strings,
    run_starts,
    slice_batches,
)
from wattyard.session import ScratchSpace

#: Document ``role`` values: always counted, counted except while fitting the weights, or scored but never counted.
KEPT, DELETED, UNSEEN = 0, 1, 2
SHARD_BYTES = 6 << 20
#: Approximate maximum number of hashes that a task aggregates at once.
HASHES_PER_RANGE = 1_500_000
#: Maximum number of ranges or shards per task, even if the session has few shuffle partitions.
GROUPS_PER_TASK = 8
_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)
_SHARD_SCHEMA = (
    "place int, deleted boolean, tokens long, counted long, "
    "doc_ids array<long>, roles array<byte>, lengths array<long>, vocabulary binary, codes binary"
)
_REQUEST_SCHEMA = (
    "range int, shard int, deleted boolean, hashes binary, small binary, large binary"
)
_REPLY_SCHEMA = (
    "range int, shard int, kept_only boolean, seen long, small binary, large binary"
)


def _split_by_deleted(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield deleted and non-deleted documents in separate batches. Batches may be empty."""
    deleted_buffer: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, shard_bytes):
        is_deleted = pc.equal(batch["role"], DELETED)
        yield batch.filter(pc.invert(is_deleted))
        deleted_buffer = [
            pa.concat_batches([*deleted_buffer, batch.filter(is_deleted)])
        ]
        if deleted_buffer[0].nbytes > shard_bytes / 2:
            yield deleted_buffer.pop()
    yield from deleted_buffer


def _to_shards(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard_index, batch in enumerate(
        filter(len, _split_by_deleted(batches, shard_bytes))
    ):
        words = Words(pc.ascii_lower(batch["text"]))
        codes = np.insert(words.codes, words.edges[1:], len(words.vocabulary))
        # Byte-shuffle the codes: grouped by significance, their bytes compress to less than half the size.
        byte_planes = np.ascontiguousarray(codes.view(np.uint8).reshape(-1, 4).T)
        roles = batch["role"].to_numpy()
        lengths = words.counts + 1
        row = {
            "place": shard_index,
            "deleted": bool(roles[0] == DELETED),
            "tokens": len(codes),
            "counted": lengths[roles != UNSEEN].sum(),
            "doc_ids": batch["doc_id"].to_pylist(),
            "roles": roles.tolist(),
            "lengths": lengths,
            "vocabulary": np.append(hash_strings(words.vocabulary), _END).tobytes(),
            "codes": pa.compress(byte_planes, "zstd", asbytes=True),
        }
        yield pa.RecordBatch.from_pylist([row], schema)


def lag_tokens(
    values: np.ndarray, offsets: np.ndarray, fill_value: object
) -> np.ndarray:
    """Return the previous token's value for each token, using ``fill_value`` at the start of each document."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


class Shard:
    """A batch of tokenized documents, each consisting of its words followed by an end token."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, row: int = 0):
        self.number, self.deleted = (
            batch[name][row].as_py() for name in ("shard", "deleted")
        )
        self.doc_ids = batch["doc_ids"][row].values
        self.roles, self.lengths = (
            batch[name][row].values.to_numpy() for name in ("roles", "lengths")
        )
        self.edges = lengths_to_offsets(self.lengths)
        byte_planes = pa.decompress(
            batch["codes"][row].as_buffer(), 4 * self.edges[-1], "zstd"
        )
        codes = (
            np.ascontiguousarray(np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T)
            .view(np.int32)
            .ravel()
        )
        self._tokens = np.frombuffer(batch["vocabulary"][row].as_py(), np.uint64)[codes]

    def hashes(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, left-padded with start tokens."""
        hashes = self._tokens
        for _ in range(1, order):
            hashes = extend_hashes(lag_tokens(hashes, self.edges, _START), self._tokens)
        return hashes >> np.uint64(2)

    def counts(self, replies: pa.Table, order: int) -> np.ndarray:
        """Look up the total count in ``replies`` for the n-gram ending at each token."""
        totals = _decode_counts(
            replies.filter(pc.equal(replies["order"], order)).sort_by("range")
        )
        hashes = self.hashes(order)
        sort_indices = argsort_hashes(hashes)
        counts = np.empty(len(hashes), np.int64)
        counts[sort_indices] = np.repeat(
            totals, np.diff(run_starts(hashes[sort_indices]), append=len(hashes))
        )
        return counts


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each segment as one byte per count in ``small``, storing the rare counts of 255 or more in ``large``."""
    is_large = counts >= 255
    small = to_binary_array(np.minimum(counts, 255).astype(np.uint8), offsets)
    return {
        "small": small,
        "large": to_binary_array(
            counts[is_large], lengths_to_offsets(count_per_segment(is_large, offsets))
        ),
    }


def _decode_counts(table: pa.Table) -> np.ndarray:
    counts = from_binary_array(table["small"], np.uint8).astype(np.int64)
    counts[counts == 255] = from_binary_array(table["large"], np.int64)
    return counts


def _build_requests(shard: Shard, order: int, num_ranges: int) -> pa.RecordBatch:
    """Build one request row per hash range, containing the shard's distinct n-gram hashes and their local counts."""
    is_counted = np.repeat(shard.roles != UNSEEN, shard.lengths).astype(np.uint64)
    tagged_hashes = np.sort(shard.hashes(order) << np.uint64(1) | is_counted)
    starts = run_starts(hashes := tagged_hashes >> np.uint64(1))
    counts = np.diff(
        lengths_to_offsets(tagged_hashes.astype(np.uint8) & 1)[
            np.append(starts, len(hashes))
        ]
    )
    range_ids = (hashes[starts] // np.uint64((1 << 62) // num_ranges + 1)).astype(
        np.int32
    )
    range_starts = run_starts(range_ids)
    offsets = np.append(range_starts, len(range_ids))
    metadata = {
        "shard": np.full(len(range_starts), shard.number, np.int32),
        "deleted": np.full(len(range_starts), shard.deleted),
    }
    payload = {"hashes": to_binary_array(hashes[starts], offsets)} | _encode_counts(
        counts, offsets
    )
    return pa.record_batch({"range": range_ids[range_starts]} | metadata | payload)


def _replies(requests: pa.Table) -> pa.Table:
    """Sum the counts for one hash range and return the totals for each request.

    ``seen`` holds the range's number of distinct training n-grams in the first row, and 0 in the others.
    """
    hashes = from_binary_array(requests["hashes"], np.uint64)
    counts = _decode_counts(requests)
    sizes = pc.binary_length(requests["hashes"]).to_numpy() // 8
    is_deleted = requests["deleted"].to_numpy()
    sort_indices = argsort_hashes(hashes)
    ngram_ids = np.empty(len(hashes), np.int32)
    run_offsets = np.append(run_starts(hashes[sort_indices]), len(hashes))
    ngram_ids[sort_indices] = np.repeat(
        np.arange(len(run_offsets) - 1, dtype=np.int32), np.diff(run_offsets)
    )
    totals = np.diff(lengths_to_offsets(counts[sort_indices])[run_offsets])
    deleted_mask = np.repeat(is_deleted, sizes)
    kept_totals = totals - np.bincount(
        ngram_ids[deleted_mask], counts[deleted_mask], len(totals)
    ).astype(np.int64)

    request_indices = np.append(np.arange(len(requests)), np.flatnonzero(is_deleted))
    reply_indices = np.arange(len(request_indices))
    keys = {name: requests[name].take(request_indices) for name in ("range", "shard")}
    metadata = {
        "kept_only": reply_indices >= len(requests),
        "seen": np.where(reply_indices, 0, np.count_nonzero(totals)),
    }
    reply_counts = np.append(totals[ngram_ids], kept_totals[ngram_ids[deleted_mask]])
    return pa.table(
        keys
        | metadata
        | _encode_counts(reply_counts, lengths_to_offsets(sizes[request_indices]))
    )


def _group_round_robin(df: DataFrame, id_col: str, groups: int) -> GroupedData:
    """Group by ``id_col``, an integer below ``groups``, and assign the groups to partitions round-robin.

    Hash partitioning would distribute the groups unevenly.
    """
    num_tasks = max(
        shuffle_partitions(df.sparkSession), math.ceil(groups / GROUPS_PER_TASK)
    )
    return df.repartitionById(min(num_tasks, groups), id_col).groupBy(id_col)


class CountedCorpus:
    """Documents (``doc_id``, ``role``, ``text``) and their n-gram counts up to ``order``, stored in ``scratch``.

    ``train_tokens`` and ``distinct_tokens`` are the total and distinct token counts across the kept and deleted
    splits. ``kept_tokens`` is the token count of the kept split only.
    """

    def __init__(self, scratch: ScratchSpace, docs: DataFrame, order: int):
        schema = arrow_schema(_SHARD_SCHEMA)
        shard_bytes = SHARD_BYTES
        shards = docs.mapInArrow(
            lambda batches: _to_shards(batches, schema, shard_bytes), _SHARD_SCHEMA
        )
        shards = scratch.table(
            shards.withColumn("task", F.spark_partition_id()), "shards"
        )
        agg_exprs = (
            "sum(tokens)",
            "sum(counted)",
            "sum(if(deleted, 0, counted))",
            "max(task) + 1",
            "max(place) + 1",
        )
        num_tokens, self.train_tokens, self.kept_tokens, num_tasks, stride = (
            n or 0 for n in shards.selectExpr(*agg_exprs).first()
        )
        self._shards = shards.withColumn(
            "shard", F.col("task") * stride + F.col("place")
        )
        self._numbers = max(1, num_tasks * stride)
        num_partitions = shuffle_partitions(docs.sparkSession)
        num_ranges = num_partitions * (
            num_tokens // (num_partitions * HASHES_PER_RANGE) + 1
        )
        # Count one order at a time, highest first, to minimize peak disk usage.
        replies = [
            scratch.table(self._count(n, num_ranges), "counts")
            for n in range(order, 0, -1)
        ]
        self.distinct_tokens = replies[-1].agg(F.sum("seen")).first()[0] or 0
        self._replies = reduce(DataFrame.union, replies)

    def _count(self, order: int, num_ranges: int) -> DataFrame:
        def generate_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    yield _build_requests(Shard(batch, row), order, num_ranges)

        requests = _group_round_robin(
            self._shards.mapInArrow(generate_requests, _REQUEST_SCHEMA),
            "range",
            num_ranges,
        )
        return requests.applyInArrow(_replies, _REPLY_SCHEMA).withColumn(
            "order", F.lit(order)
        )

    def map_shards(
        self,
        func: Callable[[Shard, pa.Table], dict],
        columns: str,
        deleted: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each shard and its replies (see :meth:`Shard.counts`).

        ``columns`` is the output schema as a DDL string. If ``deleted`` is true, ``func`` receives only the shards of
        the deleted split, with counts from the kept split.
        """
        schema = arrow_schema(columns)

        def process_shard(shard: pa.Table, replies: pa.Table) -> pa.Table:
            return pa.table(func(Shard(shard), replies), schema=schema)

        shards = _group_round_robin(
            self._shards.filter("deleted") if deleted else self._shards,
            "shard",
            self._numbers,
        )
        replies = _group_round_robin(
            self._replies.filter(F.col("kept_only") == deleted), "shard", self._numbers
        )
        return shards.cogroup(replies).applyInArrow(process_shard, columns)

"""Substring deduplication: remove passages seen in an earlier document, using sharded FM-index matching statistics.

Querying every shard with every document would be quadratic in corpus size, so shards are partitioned by content:

1. The *anchor* (minimizer) of a word window is the minimum hash of its shorter n-grams, so identical windows have the
   same anchor. Each document is split into overlapping *passages* whose windows share an anchor.
2. Anchors that occur in only one document cannot produce a match. The rest are hash-partitioned into fixed-size
   shards. Each distinct passage is sent once, regardless of how many documents contain it.
3. Each shard builds an FM-index of its passages and queries it with the same passages. It finds the longest match
   with an earlier document at every word and reports those that are at least one window long.

A frequent n-gram can anchor more passages than fit in a shard. Passages with such skewed anchors get a second pass
that uses whole windows as anchors, which no two distinct passages share. Hashes are only used to route and
deduplicate passages, with a 128-bit key; the index compares the actual words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattyard.llm.fm_index import FmIndex
from wattyard.llm.frames import (
    SkewJoiner,
    doc_id,
    deduplicate_by_id,
    shuffle_partitions,
    sanitized_text,
    workspace,
)
from wattyard.llm.spans import WordOffsets, merge_spans
from wattyard.llm.text import (
    Words,
    to_list_array,
    lengths_to_offsets,
    extend_hashes,
    expand_ranges,
    run_starts,
    slice_batches,
)
from wattyard.session import ScratchSpace, materialize

WINDOW_WORDS = 50
#: Approximate maximum number of words per index. An anchor with over a quarter of this is treated as skewed.
SHARD_WORDS = 300_000
_MATCH_SCHEMA = "passage struct<anchor: long, digest: long>, first_id long, later boolean, start long, end long, source long"


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Combine the values of overlapping windows of ``width`` items into one value per window of ``target_width``."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _split_passages(
    words: Words, width: int, anchor_words: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split texts into passages of up to ``width`` windows. Return each one's text index, start, length and hashes."""
    ngram_hashes = _widen_windows(words.hashes(), 1, anchor_words, extend_hashes)
    window_hashes = _widen_windows(ngram_hashes, anchor_words, width, extend_hashes)
    window_starts = expand_ranges(
        words.edges[:-1], np.maximum(words.counts - width + 1, 0)
    )
    anchors = _widen_windows(ngram_hashes, 1, width - anchor_words + 1, np.minimum)[
        window_starts
    ]
    run_offsets = np.union1d(
        run_starts(anchors), run_starts(words.owner[window_starts])
    )
    passages_per_run = -(-np.diff(run_offsets, append=len(window_starts)) // width)
    first_window_idx = np.repeat(run_offsets, passages_per_run) + width * expand_ranges(
        np.zeros_like(passages_per_run), passages_per_run
    )
    starts = window_starts[first_window_idx]
    extra_windows = np.diff(first_window_idx, append=len(window_starts)) - 1
    digests = extend_hashes(
        extend_hashes(window_hashes[starts], window_hashes[starts + extra_windows]),
        extra_windows.astype(np.uint64),
    )
    text_idx = words.owner[starts]
    hashes = {
        "anchor": anchors[first_window_idx].view(np.int64),
        "digest": digests.view(np.int64),
    }
    return (
        text_idx,
        {"start": starts - words.edges[text_idx], "length": extra_windows + width}
        | hashes,
    )


def _find_shared_passages(
    scratch: ScratchSpace, texts: DataFrame, width: int, anchor_words: int
) -> DataFrame:
    """Find each ``passage`` occurrence (``key``, ``doc_id`` and position) whose anchor is in multiple documents."""

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            text_idx, columns = _split_passages(
                Words(batch["text"]), width, anchor_words
            )
            yield pa.record_batch(
                {name: batch[name].take(text_idx) for name in ("key", "doc_id")}
                | columns
            )

    passage_fields = StructType.fromDDL(
        "start long, length long, anchor long, digest long"
    )
    with ScratchSpace(texts.sparkSession) as temp_scratch:
        passages = temp_scratch.table(
            texts.mapInArrow(
                split_into_passages,
                StructType([*texts.drop("text").schema, *passage_fields]),
            ),
            "passages",
        )
        is_shared = F.expr("min(doc_id) < max(doc_id) as shared")
        anchors = (
            passages.groupBy("anchor")
            .agg(F.count("*").alias("uses"), is_shared)
            .filter("shared")
            .drop("shared")
        )
        anchors = temp_scratch.table(anchors, "anchors")
        candidates = SkewJoiner(anchors, "anchor", "uses").join(
            passages, anchors, F.struct("doc_id", "start"), "left_semi"
        )
        occurrences = candidates.select(
            "key",
            "doc_id",
            "start",
            "length",
            F.struct("anchor", "digest").alias("passage"),
        )
        return scratch.table(occurrences, "occurrences")


def _distinct_passages(scratch: ScratchSpace, occurrences: DataFrame) -> DataFrame:
    """Return one row per ``passage`` with its ``uses``, ``first`` occurrence, ``last_id`` and anchor's word total."""
    first_occurrence = F.min(F.struct("doc_id", "key", "start", "length")).alias(
        "first"
    )
    distinct = occurrences.groupBy("passage").agg(
        first_occurrence, F.max("doc_id").alias("last_id"), F.count("*").alias("uses")
    )
    distinct = scratch.table(distinct.select("*", "passage.anchor"), "distinct")
    size_aggs = F.count("*").alias("passages"), F.sum("first.length").alias(
        "anchored_words"
    )
    anchor_sizes = distinct.groupBy("anchor").agg(*size_aggs)
    return scratch.table(
        SkewJoiner(anchor_sizes, "anchor", "passages").join(
            distinct, anchor_sizes, "passage"
        ),
        "sized",
    )


def _add_passage_text(distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``text`` of each distinct ``passage``, extracted from the first document that contains it."""

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            spans = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            text_idx = pc.list_parent_indices(batch["wanted"]).to_numpy()
            start = spans["start"].to_numpy()
            excerpts = WordOffsets(batch["text"]).excerpts(
                text_idx, start, start + spans["length"].to_numpy()
            )
            yield spans.drop_columns(["start", "length"]).append_column(
                "text", excerpts
            )

    passthrough_cols = [
        "passage",
        F.col("first.doc_id").alias("first_id"),
        "last_id",
        "anchored_words",
    ]
    spans_agg = F.collect_list(
        F.struct(*passthrough_cols, "first.start", "first.length")
    ).alias("wanted")
    texts_with_spans = texts.join(
        distinct.groupBy("first.key").agg(spans_agg), "key"
    ).select("text", "wanted")
    return texts_with_spans.mapInArrow(
        extract_text, distinct.select(*passthrough_cols).schema.add("text", "string")
    )


def _search(passages: DataFrame, width: int, shards: int) -> DataFrame:
    """Find each passage's maximal matches for its first document, and those common to all its ``later`` documents."""

    def search_shard(shard: pa.Table) -> pa.Table:
        words = Words(shard["text"].combine_chunks())
        doc_ids, doc_ranks = np.unique(
            [shard["first_id"].to_numpy(), shard["last_id"].to_numpy()],
            return_inverse=True,
        )
        first_rank, last_rank = doc_ranks.reshape(2, -1)
        query_rows = np.append(
            np.arange(len(shard)), np.flatnonzero(last_rank > first_rank)
        )
        lengths, source_ranks = FmIndex(
            words.codes, words.edges, first_rank
        ).matching_statistics(
            words.codes,
            words.edges[query_rows],
            words.edges[query_rows + 1],
            np.append(first_rank, last_rank[last_rank > first_rank]),
        )
        positions = np.flatnonzero(
            (lengths >= width) & (np.diff(lengths, prepend=0) >= 0)
        )
        query_offsets = lengths_to_offsets(words.counts[query_rows])
        query_idx = np.searchsorted(query_offsets, positions, "right") - 1
        start = positions - query_offsets[query_idx]
        match_cols = {
            "start": start,
            "end": start + lengths[positions],
            "source": doc_ids[source_ranks[positions]],
        }
        passage_cols = {
            name: shard[name].take(query_rows[query_idx])
            for name in ("passage", "first_id")
        }
        return pa.table(passage_cols | {"later": query_idx >= len(shard)} | match_cols)

    sharded = passages.withColumn(
        "shard", F.pmod(F.xxhash64("passage.anchor"), F.lit(shards))
    )
    # The search is far more expensive than its input size suggests, so Spark must not coalesce these partitions.
    repartitioned = sharded.repartition(
        shuffle_partitions(passages.sparkSession), "shard"
    )
    return repartitioned.groupBy("shard").applyInArrow(search_shard, _MATCH_SCHEMA)


def _find_matches(
    scratch: ScratchSpace,
    texts: DataFrame,
    width: int,
    anchor_words: int,
    shard_words: int,
) -> DataFrame:
    """Return long matches as ``key``, ``start``, ``end`` and ``source``. Texts need a ``key`` and a ``doc_id``."""
    occurrences = _find_shared_passages(scratch, texts, width, anchor_words)
    distinct = _distinct_passages(scratch, occurrences)
    is_skewed = (F.col("anchored_words") > shard_words / 4) & F.lit(
        anchor_words < width
    )
    num_words, has_skew = distinct.agg(
        F.sum(F.when(~is_skewed, F.col("first.length"))), F.bool_or(is_skewed)
    ).first()
    passages = scratch.table(_add_passage_text(distinct, texts), "excerpts")
    matches = scratch.table(
        _search(
            passages.filter(~is_skewed), width, (num_words or 0) // shard_words + 1
        ),
        "matches",
    )
    if has_skew:
        later_col = F.expr(
            "explode(array_distinct(array(false, last_id > first_id))) as later"
        )
        skewed_passages = passages.filter(is_skewed).select("*", later_col)
        key_expr = "struct(passage, first_id, later) as key"
        second_pass_texts = skewed_passages.selectExpr(
            key_expr, "if(later, last_id, first_id) as doc_id", "text"
        )
        second_pass_matches = _find_matches(
            scratch, second_pass_texts, width, width, shard_words
        )
        matches = matches.unionByName(
            second_pass_matches.select("key.*", "start", "end", "source")
        )

    occurrence_offsets = occurrences.withColumnRenamed("start", "offset")
    joined = SkewJoiner(distinct, "passage", "uses").join(
        occurrence_offsets, matches, spread_by=F.struct("doc_id", "offset")
    )
    doc_matches = joined.filter("later = (doc_id > first_id)")
    return doc_matches.selectExpr(
        "key", "offset + start as start", "offset + end as end", "source"
    )


def _remove_matched_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        word_offsets, matches = WordOffsets(batch["text"]), batch["matches"].flatten()
        text_idx = pc.list_parent_indices(batch["matches"]).to_numpy()
        start, end, source = (column.to_numpy() for column in matches.flatten())
        group_starts, end = merge_spans(text_idx, start, end)
        text_idx = text_idx[group_starts]
        start = start[group_starts]
        source = np.minimum.reduceat(source, group_starts)
        spans = pa.StructArray.from_arrays(
            [start, end, source], ["start", "end", "source"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": word_offsets.without(text_idx, start, end),
                "n_words": word_offsets.counts,
                "n_removed": np.bincount(text_idx, end - start, len(batch)).astype(
                    np.int64
                ),
                "removed": to_list_array(
                    spans, np.bincount(text_idx, minlength=len(batch))
                ),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``, and the sorted ``removed`` spans. Each span
    has ``start`` and ``end`` word offsets and the earliest matching document as its ``source``. Words are compared
    exactly, and windows are matched against the original input, not the deduplicated text. Trailing whitespace is
    removed with each word. ``shard_words`` bounds per-task memory and does not affect what is removed.

    Among identical texts, the one with the smallest id is preserved, as are repeats within a single document. Null
    texts are treated as empty, texts shorter than a window are unchanged, and long texts are searched in full. Null
    ids are dropped, and duplicate ids resolve to the row whose text sorts last. Empty input gives empty output.
    """
    if window_words < 1 or shard_words < 1:
        raise ValueError("a window and a shard must have room for a word")
    unique_docs = deduplicate_by_id(docs.select(doc_id(), sanitized_text()))
    with workspace(docs.sparkSession) as scratch:
        texts = unique_docs.selectExpr("doc_id as key", "doc_id", "text")
        matches = _find_matches(
            scratch, texts, window_words, -(-window_words // 3), shard_words
        )
        sorted_matches = F.array_sort(
            F.collect_list(F.struct("start", "end", "source"))
        ).alias("matches")
        matches_by_doc = materialize(
            matches.groupBy(F.col("key").alias("doc_id")).agg(sorted_matches), "repeats"
        )
    removed_ddl = "removed array<struct<start: long, end: long, source: long>>"
    docs_with_matches = unique_docs.join(matches_by_doc, "doc_id", "left")
    return docs_with_matches.mapInArrow(
        _remove_matched_spans,
        f"doc_id long, text string, n_words long, n_removed long, {removed_ddl}",
    )

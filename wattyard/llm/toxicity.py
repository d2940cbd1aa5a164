"""Toxicity scoring by k-nearest-neighbour (kNN) voting, with the labelled neighbours returned as evidence.

Similarity is the exact cosine between TF-IDF vectors over all words, using weights from :mod:`.term_weights`.
Examples are indexed once and broadcast, so scoring does not shuffle the corpus.

Each text is scored in full and in every sliding window that contains a discriminative term. The maximum score is
used, so a toxic passage is not diluted by any amount of surrounding clean text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.llm.block_max import BlockMaxIndex
from wattyard.llm.calibration import Calibration, fit_isotonic
from wattyard.llm.frames import (
    binary_labels,
    broadcast_if_small,
    map_text_batches,
    doc_id,
    held_out_flag,
    deduplicate_by_id,
    sanitized_text,
    workspace,
)
from wattyard.llm.jaccard import near_duplicates
from wattyard.llm.term_weights import NUM_FOLDS, TermSpace, fit_term_space
from wattyard.llm.text import (
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    run_starts,
    slice_batches,
    count_pairs,
)
from wattyard.session import ScratchSpace

#: Maximum number of labelled documents to index. Documents are not truncated.
MAX_EXAMPLES = 4000
NUM_NEIGHBOURS = 15
THRESHOLD = 0.5
#: Smoothing weight of a constant non-toxic vote, which lowers the score when neighbours are few or distant.
DOUBT = 1.0
#: Window size in words. Windows overlap by 50%, so any passage of up to half this size fits entirely in one.
WINDOW_WORDS = 100
#: Minimum Jaccard similarity and shingle size (in words) for detecting near-duplicate examples.
COPY_SIMILARITY, COPY_SHINGLE_WORDS = 0.9, 3
_PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id: long, toxic: int, similarity: double>>, terms array<string>"


def _draw_examples(
    scratch: ScratchSpace, texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label``, ``fold`` and ``weight`` per labelled text; weight is 0 unless sampled for indexing.

    Near-duplicates with the same label are deduplicated to the lowest id. Otherwise every rare word in a heavily
    duplicated toxic text would look toxic. Sampling is stratified: each label gets half of the index plus any capacity
    the other leaves unused. A sampled text's weight is the number of texts with that label it represents.
    """
    labelled = binary_labels(labels, "toxic").join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    labelled = broadcast_if_small(scratch.table(labelled, "labelled"))
    components = near_duplicates(
        texts.join(labelled, "doc_id", "left_semi"), COPY_SHINGLE_WORDS, COPY_SIMILARITY
    )
    duplicate_groups = components.join(labelled, "doc_id").groupBy(
        "component_id", "label"
    )
    deduped = scratch.table(
        duplicate_groups.agg(F.min("doc_id").alias("doc_id")).select("doc_id", "label"),
        "firsts",
    )
    label_counts = {0: 0, 1: 0} | dict(deduped.groupBy("label").count().collect())

    def sample_label(label: int) -> DataFrame:
        sample_size = min(
            label_counts[label],
            max(max_examples // 2, max_examples - label_counts[1 - label]),
        )
        sampled = (
            deduped.filter(F.col("label") == label)
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(sample_size)
        )
        return sampled.select(
            "doc_id", F.lit(label_counts[label] / max(1, sample_size)).alias("weight")
        )

    weighted = deduped.join(
        F.broadcast(sample_label(0).union(sample_label(1))), "doc_id", "left"
    ).fillna(0, ["weight"])
    return scratch.table(
        weighted.withColumn("fold", F.pmod(F.hash("doc_id"), F.lit(NUM_FOLDS))),
        "examples",
    )


def _window_starts(word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and word offset of each sliding window. The last window is aligned to the text's end."""
    stride = WINDOW_WORDS // 2
    num_windows = np.where(word_counts > WINDOW_WORDS, (word_counts - 1) // stride, 0)
    text_idx = np.repeat(np.arange(len(word_counts)), num_windows)
    return text_idx, np.minimum(
        expand_ranges(np.zeros_like(num_windows), num_windows) * stride,
        word_counts[text_idx] - WINDOW_WORDS,
    )


class _FoldKnnClassifier:
    """A kNN classifier whose examples and term weights exclude one fold. Pass ``NUM_FOLDS`` to exclude none."""

    def __init__(
        self,
        term_space: TermSpace,
        examples: pa.Table,
        excluded_fold: int,
        neighbours: int,
    ):
        examples = examples.filter(pc.not_equal(examples["fold"], excluded_fold))
        self._space = term_space
        self._without_fold = excluded_fold
        self._neighbours = neighbours
        self._ids = examples["doc_id"].to_numpy()
        self._labels = examples["label"].to_numpy()
        row_idx = np.repeat(
            np.arange(len(examples)), pc.list_value_length(examples["terms"]).to_numpy()
        )
        terms, counts = (
            pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "counts")
        )
        weights = term_space.unit_weights(row_idx, terms, counts, excluded_fold)
        self._index = BlockMaxIndex(
            *(arr[weights > 0] for arr in (row_idx, terms, weights)),
            len(term_space.vocabulary),
        )

    def _passages(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each passage's text index (full texts first, then windows) and the term counts per passage."""
        words, positions, terms = self._space.uses(texts)
        text_idx, offsets = _window_starts(words.counts)
        start, end = np.searchsorted(
            positions, words.edges[text_idx] + offsets + np.array([[0], [WINDOW_WORDS]])
        )
        discriminative_cumsum = lengths_to_offsets(
            self._space.is_telling(terms, self._without_fold)
        )
        is_candidate = discriminative_cumsum[end] > discriminative_cumsum[start]
        text_bounds = np.searchsorted(positions, words.edges)
        start = np.append(text_bounds[:-1], start[is_candidate])
        end = np.append(text_bounds[1:], end[is_candidate])
        term_counts = count_pairs(
            np.repeat(np.arange(len(start)), end - start),
            terms[expand_ranges(start, end - start)],
        )
        return np.append(np.arange(len(texts)), text_idx[is_candidate]), *term_counts

    def vote(self, texts: pa.Array) -> dict:
        """Return each text's toxic vote fraction (``score``), neighbours (``evidence``) and discriminative ``terms``.

        Votes are weighted by squared cosine similarity. The score and neighbours come from the highest-scoring
        passage. Ties prefer the full text, then the earliest window.
        """
        text_idx, passage_idx, terms, counts = self._passages(texts)
        weights = self._space.unit_weights(
            passage_idx, terms, counts, self._without_fold
        )
        is_discriminative = (passage_idx < len(texts)) & self._space.is_telling(
            terms, self._without_fold
        )
        terms_and_lengths = self._space.vocabulary.take(
            terms[is_discriminative]
        ), np.bincount(passage_idx[is_discriminative], minlength=len(texts))
        in_vocab = terms < len(self._space.vocabulary)
        offsets = lengths_to_offsets(
            np.bincount(passage_idx[in_vocab], minlength=len(text_idx))
        )
        neighbour_counts, neighbour_idx, similarities = self._index.nearest(
            offsets, terms[in_vocab], weights[in_vocab], self._neighbours
        )
        query_idx = np.repeat(np.arange(len(text_idx)), neighbour_counts)
        votes = similarities**2
        toxic_votes, total_votes = (
            np.bincount(query_idx, arr, len(text_idx))
            for arr in (votes * self._labels[neighbour_idx], votes)
        )
        scores = toxic_votes / (total_votes + DOUBT)
        order = np.lexsort((-scores, text_idx))
        top_passages = order[run_starts(text_idx[order])]
        evidence_idx = expand_ranges(
            lengths_to_offsets(neighbour_counts)[top_passages],
            neighbour_counts[top_passages],
        )
        columns = [
            self._ids[neighbour_idx[evidence_idx]],
            self._labels[neighbour_idx[evidence_idx]],
            similarities[evidence_idx],
        ]
        evidence = to_list_array(
            pa.StructArray.from_arrays(columns, ["doc_id", "toxic", "similarity"]),
            neighbour_counts[top_passages],
        )
        return {
            "score": scores[top_passages],
            "evidence": evidence,
            "terms": to_list_array(*terms_and_lengths),
        }


def _collect_term_counts(indexed: DataFrame, term_space: TermSpace) -> pa.Table:
    """Collect the sampled examples with their ``terms`` and ``counts``, sorted by ``doc_id``."""

    def count_terms(texts: pa.Array) -> dict:
        words, positions, terms = term_space.uses(texts)
        text_idx, terms, counts = count_pairs(words.owner[positions], terms)
        lengths = np.bincount(text_idx, minlength=len(texts))
        return {
            "terms": to_list_array(terms, lengths),
            "counts": to_list_array(counts, lengths),
        }

    return (
        map_text_batches(indexed, count_terms, "terms array<int>, counts array<int>")
        .toArrow()
        .sort_by("doc_id")
    )


def _calibrate(
    indexed: DataFrame, term_space: TermSpace, term_counts: pa.Table, neighbours: int
) -> Calibration:
    """Fit an isotonic calibration on out-of-fold kNN scores."""

    def score_fold(key: tuple, fold: pa.Table) -> pa.Table:
        classifier = _FoldKnnClassifier(
            term_space, term_counts, key[0].as_py(), neighbours
        )
        scores = [
            classifier.vote(batch["text"])["score"]
            for batch in slice_batches(fold.to_batches())
        ]
        return fold.select(["label", "weight"]).append_column(
            "raw", pa.array(np.concatenate(scores))
        )

    folds = indexed.repartitionByRange(NUM_FOLDS, "fold").groupBy("fold")
    return fit_isotonic(
        folds.applyInArrow(score_fold, "label int, weight double, raw double"), "weight"
    )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column | None = None,
    threshold: float = THRESHOLD,
    neighbours: int = NUM_NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 if ``score >= threshold``).

    The score comes from the most toxic passage: the full text or a window of ``WINDOW_WORDS`` words. ``evidence``
    lists that passage's nearest neighbours with their labels and cosine similarities, breaking ties by lowest id.
    ``terms`` lists the text's discriminative terms.

    Term weights are fitted on all rows that have a ``labels.toxic`` and do not match ``held_out``; null and
    conflicting labels are ignored. Near-duplicates (verified Jaccard similarity of at least ``COPY_SIMILARITY``) count
    once per label. The index is broadcast, so it holds a sample of at most ``max_examples`` of these rows; no other
    limit applies. Calibration uses out-of-fold scores, with the scored fold excluded from both weights and examples.

    The score depends only on the full text. A text that shares no word with any example, such as a null or empty one,
    gets the calibrated score for zero toxic votes, or 0 if there are no examples. Duplicate rows and rows with a null
    id are each scored. Empty input gives empty output.
    """
    df = docs.select(doc_id(), held_out_flag(held_out), sanitized_text())
    with workspace(docs.sparkSession) as scratch:
        texts = deduplicate_by_id(df.filter("not held_out").drop("held_out"))
        examples = _draw_examples(scratch, texts, labels, max_examples)
        term_space = fit_term_space(df, texts, examples)
        indexed = scratch.table(
            texts.join(F.broadcast(examples.filter("weight > 0")), "doc_id"), "indexed"
        )
        term_counts = _collect_term_counts(indexed, term_space)
        calibration = _calibrate(indexed, term_space, term_counts, neighbours)
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(
        _FoldKnnClassifier(term_space, term_counts, NUM_FOLDS, neighbours)
    )

    def score_batch(batch: pa.Array) -> dict:
        votes = broadcast_classifier.value.vote(batch)
        return votes | {"score": calibration(votes["score"])}

    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return map_text_batches(df, score_batch, _PREDICTION_SCHEMA).select(
        "doc_id", "held_out", "score", predicted, "evidence", "terms"
    )

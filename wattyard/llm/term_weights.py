"""TF-IDF vector space for comparing texts with labelled examples.

Every word is a term. Toxicity depends on only a few words, so with standard weights a text's nearest neighbours would
only share its topic. *Discriminative* terms, which correlate with the toxic label, are therefore boosted several-fold.
Discriminative stems are also terms, which generalises the labels to word forms not seen in any example.

There is one set of weights per fold, fitted with that fold held out, and a final set fitted on all examples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.llm.frames import broadcast_if_small
from wattyard.llm.text import Words, letters_only, slice_batches, count_pairs

NUM_FOLDS = 4
STEM_LENGTHS = (3, 4, 5, 7)
#: Weight multiplier for discriminative terms. If much higher, one incidental term would dominate a passage's vector.
EMPHASIS = 3.0
#: Minimum ratio of a discriminative term's frequency in toxic examples to its frequency in clean ones.
MIN_LIFT = 8
#: An example contributes a full count for a term that occurs once per this many words, and proportionally if rarer.
FULL_COUNT_WORDS = 100
#: A term's log-likelihood ratio must reach this multiple of the logarithm of the number of examples.
SIGNIFICANCE = 0.6


def _term_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their prefix stems for each stem length, with null for words that are too short."""
    vocabulary = vocabulary.cast(pa.string())
    yield vocabulary
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        yield pc.if_else(
            pc.greater_equal(pc.utf8_length(vocabulary), length), stems, None
        )


@dataclass(frozen=True)
class TermSpace:
    """The indexed examples' ``vocabulary``. Terms that are discriminative (``telling``) in any weight set come first.

    ``idf`` has one extra entry for out-of-vocabulary words. These do not contribute to dot products, but count
    towards their text's vector norm with a document frequency of 1.
    """

    vocabulary: pa.Array
    telling: np.ndarray
    idf: np.ndarray | None = None

    def uses(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the tokenized texts, plus the word position and term id of each term occurrence in word order."""
        words = Words(letters_only(texts))
        full_words = words.vocabulary.cast(pa.string())
        discriminative_terms = self.vocabulary[: self.telling.shape[1]]
        vocab_idx = pc.index_in(full_words, self.vocabulary).fill_null(-1).to_numpy()
        term_id_by_code = np.where(
            vocab_idx < 0, len(self.vocabulary) + np.arange(len(vocab_idx)), vocab_idx
        )
        positions = [np.arange(len(words.codes))]
        term_ids = [term_id_by_code[words.codes]]
        # Only words that share a prefix with a discriminative term can have one as a stem.
        prefixes = (
            pc.utf8_slice_codeunits(terms, 0, min(STEM_LENGTHS))
            for terms in (full_words, discriminative_terms)
        )
        has_prefix_match = pc.is_in(*prefixes).to_numpy(zero_copy_only=False)
        candidate_positions = np.flatnonzero(has_prefix_match[words.codes])
        candidate_codes = (np.cumsum(has_prefix_match) - 1)[
            words.codes[candidate_positions]
        ]
        _, *stems = _term_forms(full_words.filter(has_prefix_match))
        for form in stems:
            stem_ids = (
                pc.index_in(form, discriminative_terms)
                .fill_null(-1)
                .to_numpy()[candidate_codes]
            )
            positions.append(candidate_positions[stem_ids >= 0])
            term_ids.append(stem_ids[stem_ids >= 0])
        order = np.argsort(np.concatenate(positions), kind="stable")
        return words, np.concatenate(positions)[order], np.concatenate(term_ids)[order]

    def is_telling(self, term_ids: np.ndarray, held_out_fold: int) -> np.ndarray:
        return np.append(self.telling[held_out_fold], False).take(term_ids, mode="clip")

    def unit_weights(
        self,
        rows: np.ndarray,
        term_ids: np.ndarray,
        counts: np.ndarray,
        held_out_fold: int,
    ) -> np.ndarray:
        """Return the TF-IDF weight of each (row, term, count) entry, L2-normalised per row."""
        is_word = ~pc.ends_with(self.vocabulary[: self.telling.shape[1]], "*").to_numpy(
            zero_copy_only=False
        )
        boost = np.append(
            np.where(self.telling[held_out_fold], EMPHASIS, is_word), 1
        ).take(term_ids, mode="clip")
        weights = (1 + np.log(counts)) * self.idf.take(term_ids, mode="clip") * boost
        return weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial weighted example counts per ``term`` by fold and label, flagging terms in indexed examples."""
    for batch in slice_batches(batches):
        words = Words(letters_only(batch["text"]))
        cells = batch["cell"].to_numpy()
        is_indexed = batch["indexed"].to_numpy(zero_copy_only=False)
        for form in _term_forms(words.vocabulary):
            terms = form.dictionary_encode(null_encoding="encode")
            example_idx, term_ids, term_freqs = count_pairs(
                words.owner, terms.indices.to_numpy()[words.codes]
            )
            # Round to multiples of 1/256 so that floating-point sums do not depend on aggregation order.
            weights = (
                np.round(
                    256
                    * np.minimum(
                        1, term_freqs * FULL_COUNT_WORDS / words.counts[example_idx]
                    )
                )
                / 256
            )
            num_terms = len(terms.dictionary)
            counts = np.bincount(
                cells[example_idx] * num_terms + term_ids,
                weights,
                2 * NUM_FOLDS * num_terms,
            ).reshape(2 * NUM_FOLDS, num_terms)
            columns = {
                "term": terms.dictionary,
                "indexed": np.bincount(
                    term_ids[is_indexed[example_idx]], minlength=num_terms
                )
                > 0,
            }
            columns |= {
                f"cell_{cell}": column
                for cell, column in enumerate(counts.astype(float))
            }
            yield pa.RecordBatch.from_pydict(columns).drop_null()


def _select_terms(texts: DataFrame, examples: DataFrame) -> TermSpace:
    """Select discriminative terms by likelihood-ratio test. More examples mean more terms, so the threshold rises."""
    example_cells = broadcast_if_small(examples).selectExpr(
        "doc_id", "2 * fold + label as cell", "weight > 0 as indexed"
    )
    cell_sizes = dict(examples.groupBy(F.expr("2 * fold + label")).count().collect())
    cell_cols = [f"cell_{cell}" for cell in range(2 * NUM_FOLDS)]
    schema = ", ".join(
        ["term string, indexed boolean", *(f"{name} double" for name in cell_cols)]
    )
    partial_counts = texts.join(example_cells, "doc_id").mapInArrow(
        _count_terms, schema
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.max("indexed").alias("indexed"),
        *(F.sum(name).alias(name) for name in cell_cols),
    )

    def is_discriminative(held_out_fold: int) -> Column:
        cells_by_label = [
            [2 * fold + label for fold in range(NUM_FOLDS) if fold != held_out_fold]
            for label in (0, 1)
        ]
        clean_count, toxic_count = (
            sum(F.col(cell_cols[cell]) for cell in cells) for cells in cells_by_label
        )
        total_clean, total_toxic = (
            sum(cell_sizes.get(cell, 0) for cell in cells) + 0.5
            for cells in cells_by_label
        )
        pooled_rate = (clean_count + toxic_count) / (total_clean + total_toxic)
        llr = toxic_count * F.ln(toxic_count / (pooled_rate * total_toxic))
        llr += clean_count * F.ln(
            F.greatest(clean_count, F.lit(1e-9)) / (pooled_rate * total_clean)
        )
        meets_min_lift = (toxic_count > 1) & (
            toxic_count / total_toxic >= MIN_LIFT * clean_count / total_clean
        )
        return F.when(
            meets_min_lift, llr >= SIGNIFICANCE * math.log(total_clean + total_toxic)
        ).otherwise(False)

    terms = term_counts.filter("indexed").select(
        "term", F.array(*map(is_discriminative, range(NUM_FOLDS + 1))).alias("telling")
    )
    terms = terms.withColumn("tells", F.array_contains("telling", True)).filter(
        "tells or not endswith(term, '*')"
    )
    term_table = terms.toArrow().sort_by(
        [("tells", "descending"), ("term", "ascending")]
    )
    discriminative_mask = np.array(
        term_table.filter(term_table["tells"])["telling"].to_pylist(), bool
    ).reshape(-1, NUM_FOLDS + 1)
    return TermSpace(term_table["term"].combine_chunks(), discriminative_mask.T)


def fit_term_space(
    corpus: DataFrame, texts: DataFrame, examples: DataFrame
) -> TermSpace:
    """Learn discriminative terms from all ``examples`` and document frequencies from the whole ``corpus``.

    Each example has a ``doc_id`` referencing ``texts``, a ``label`` and a ``fold``. The vocabulary is limited to the
    examples that will be indexed, which are those with a positive ``weight``.
    """
    space = _select_terms(texts, examples)
    broadcast_space = corpus.sparkSession.sparkContext.broadcast(space)
    vocab_size = len(space.vocabulary)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches):
            words, positions, term_ids = broadcast_space.value.uses(batch["text"])
            doc_counts += np.bincount(
                count_pairs(words.owner[positions], term_ids)[1], minlength=vocab_size
            )[:vocab_size]
        yield pa.record_batch(
            {"term": doc_counts.nonzero()[0], "documents": doc_counts[doc_counts > 0]}
        )

    partial_counts = corpus.select("text").mapInArrow(
        count_documents, "term long, documents long"
    )
    term_ids, doc_counts = (
        partial_counts.groupBy("term").agg(F.sum("documents")).toArrow().columns
    )
    doc_freqs = np.ones(vocab_size + 1)
    doc_freqs[term_ids.to_numpy()] = doc_counts.to_numpy()
    return replace(
        space, idf=1 + np.log((1 + max(1, corpus.count())) / (1 + doc_freqs))
    )

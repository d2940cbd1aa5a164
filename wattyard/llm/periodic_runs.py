"""Detect and collapse periodic runs: spans of text in which a word sequence repeats consecutively.

A *run* is a span in which words one period apart are equal, for its smallest such period, and which cannot be extended
in either direction. Runs are found one scale at a time. For periods in ``[s, 2s)``, where ``s`` is a power of two:

1. Blocks of ``s`` words are sampled densely enough that every run contains a block and its repeat one period later.
2. One convolution of word ids gives a block's sum of squared differences at each offset in the following window.
   The convolution uses integers modulo a prime, so a match always gives exactly zero.
3. The distance to each match is a seed, which is extended in both directions by comparing the words directly.

A text of ``n`` words takes ``O(n log(n)**2)`` time in the worst case. Texts are independent, so no shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattyard.llm import ntt
from wattyard.llm.frames import map_text_batches, doc_id, sanitized_text
from wattyard.llm.spans import WordOffsets, merge_spans
from wattyard.llm.text import (
    Words,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    run_starts,
)

MIN_WORDS, MIN_REPEATS = 6, 4
#: Number of values transformed per chunk, chosen to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, n_dropped long, text string"


class _RunFinder:
    """Searches a batch of texts concatenated into one array of word ids, with unique sentinels around each text."""

    def __init__(self, words: Words):
        sentinels = len(words.vocabulary) + np.arange(len(words.edges))
        self._line = np.insert(words.codes.astype(np.int64), words.edges, sentinels)
        self._squares = lengths_to_offsets(ntt.reduce_mod_prime(self._line**2))
        self.text_starts = (words.edges + np.arange(len(words.edges)) + 1)[:-1]

    def occurrences(
        self, blocks: np.ndarray, scale: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``scale``-word blocks that recur at a distance in ``[scale, 2 * scale)``, and those distances."""
        offsets = np.arange(3 * scale)[:, None]
        matches = [np.zeros((2, 0), np.int64)]
        for chunk_start in range(
            0, len(blocks), step := max(8, _CHUNK_SIZE // (2 * scale))
        ):
            positions = offsets + blocks[chunk_start : chunk_start + step]
            word_ids = self._line.take(positions, mode="clip")
            squares = self._squares.take(positions, mode="clip")
            sum_of_squares = (
                squares[scale]
                - squares[0]
                + squares[2 * scale :]
                - squares[scale : 2 * scale]
            )
            mismatch = ntt.reduce_mod_prime(
                sum_of_squares - 2 * ntt.correlate(word_ids[:scale], word_ids[scale:])
            )
            shift, column = np.divmod(np.flatnonzero(mismatch == 0), mismatch.shape[1])
            matches.append(np.stack([blocks[chunk_start + column], scale + shift]))
        seeds = np.concatenate(matches, axis=1)
        return seeds[:, np.lexsort(seeds[::-1])]

    def agreement(
        self,
        positions: np.ndarray,
        distances: np.ndarray,
        direction: int,
        max_length: int,
    ) -> np.ndarray:
        """Count the consecutive words from each position in ``direction`` that match the word ``distances`` ahead."""
        indices = positions[:, None] + direction * np.arange(max_length)
        is_match = self._line.take(indices, mode="clip") == self._line.take(
            indices + distances[:, None], mode="clip"
        )
        return np.where(is_match.all(axis=1), max_length, is_match.argmin(axis=1))

    def could_be_periods(
        self, blocks: np.ndarray, distances: np.ndarray, scale: int
    ) -> np.ndarray:
        """Return a mask of the seeds to extend, pruning matches of blocks that are themselves periodic.

        Such a block may match at every step. Within a run with a longer period, the block's own periodicity breaks
        before or after it, and again one period later. Only the two distances that align those breaks are kept.
        """
        group_starts = run_starts(blocks)
        counts = np.diff(group_starts, append=len(blocks))
        group_starts = group_starts[counts > 2]
        counts = counts[counts > 2]
        block = blocks[group_starts]
        nearest = distances[group_starts]
        step = distances[group_starts + 1] - distances[group_starts]
        forward_shift, backward_shift = (
            self.agreement(position + nearest, step, direction, 4 * scale)
            - self.agreement(position, step, direction, 4 * scale)
            for position, direction in [(block, 1), (block - 1, -1)]
        )
        # A multiple of the prime also reduces to zero. Such a false positive must not determine the block's step.
        is_verified = (
            np.minimum(
                *(
                    self.agreement(block, distance, 1, scale)
                    for distance in (nearest, nearest + step)
                )
            )
            == scale
        )
        seeds = expand_ranges(group_starts, counts)
        keep_mask = np.ones(len(blocks), bool)
        aligned_distances = np.repeat(
            [nearest + forward_shift, nearest - backward_shift], counts, axis=1
        )
        keep_mask[seeds] = (distances[seeds] == aligned_distances).any(
            axis=0
        ) | np.repeat(~is_verified, counts)
        return keep_mask

    def extend(
        self, blocks: np.ndarray, periods: np.ndarray, scale: int, stride: int
    ) -> np.ndarray:
        """Extend each seed, at most to the next block, and return the start, end and period of the merged spans."""
        start = blocks - self.agreement(blocks - 1, periods, -1, stride)
        end = blocks + self.agreement(blocks, periods, 1, stride + scale)
        order = np.lexsort((start, periods))
        first_indices, end = merge_spans(periods[order], start[order], end[order])
        return np.stack(
            [
                start[order[first_indices]],
                end + periods[order[first_indices]],
                periods[order[first_indices]],
            ]
        )


def find_runs(
    words: Words, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, length and period of each qualifying run, sorted by text, start and period."""
    finder = _RunFinder(words)
    runs = np.zeros((3, 0), np.int64)
    scale = 1
    while scale * min_repeats <= words.counts.max(initial=0):
        stride = (min_repeats - 2) * scale + 1
        n_blocks = np.maximum(words.counts - 2 * scale + 1, 0) // stride
        blocks = (
            np.repeat(finder.text_starts, n_blocks)
            + stride * expand_ranges(np.ones_like(n_blocks), n_blocks)
            - 1
        )
        blocks, distances = finder.occurrences(blocks, scale)
        # Skip seeds inside a run from a smaller scale: their distance is just a multiple of that run's period.
        covered_end = np.maximum.accumulate(np.append(0, runs[1]))[
            np.searchsorted(runs[0], blocks, "right")
        ]
        is_uncovered = blocks + distances + scale > covered_end
        blocks = blocks[is_uncovered]
        distances = distances[is_uncovered]
        keep_mask = finder.could_be_periods(blocks, distances, scale)
        start, end, period = candidates = finder.extend(
            blocks[keep_mask], distances[keep_mask], scale, stride
        )
        runs = np.concatenate(
            [
                runs,
                candidates[
                    :, end - start >= np.maximum(min_words, min_repeats * period)
                ],
            ],
            axis=1,
        )
        runs = runs[:, np.lexsort((runs[2], runs[0]))]
        scale = 2 * scale
    start, end, period = runs
    text_index = np.searchsorted(finder.text_starts, start, "right") - 1
    return text_index, start - finder.text_starts[text_index], end - start, period


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Find runs of at least ``min_words`` words and ``min_repeats`` periods, and collapse each to its first period.

    Returns ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and ``text``. Each run has a ``start`` (a zero-based word
    offset), a ``length`` and a ``period``. Runs may overlap and nest, and are sorted by start, then period. A word
    and its trailing whitespace are dropped if the word falls in any run after that run's first period.

    Words are compared exactly. Null or empty text yields no runs and empty text, and long text is searched in full.
    Duplicate rows and rows with a null id each produce an output row. Empty input yields empty output.
    """
    if min_repeats < 3:
        raise ValueError("a run must repeat its period at least three times")

    def collapse_batch(texts: pa.Array) -> dict:
        words = Words(texts)
        text_index, start, length, period = find_runs(words, min_words, min_repeats)
        runs = pa.StructArray.from_arrays(
            [start, length, period], ["start", "length", "period"]
        )
        order = np.lexsort((start + period, text_index))
        first_indices, drop_ends = merge_spans(
            text_index[order], (start + period)[order], (start + length)[order]
        )
        drop_text_index = text_index[order[first_indices]]
        drop_starts = (start + period)[order[first_indices]]
        return {
            "n_words": words.counts,
            "runs": to_list_array(runs, np.bincount(text_index, minlength=len(texts))),
            "n_dropped": np.bincount(
                drop_text_index, drop_ends - drop_starts, len(texts)
            ).astype(np.int64),
            "text": WordOffsets(texts).without(drop_text_index, drop_starts, drop_ends),
        }

    return map_text_batches(
        docs.select(doc_id(), sanitized_text()), collapse_batch, _RESULT_SCHEMA
    )

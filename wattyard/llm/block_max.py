"""Exact top-k search by inner product in a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from wattyard.llm.text import lengths_to_offsets, expand_ranges, run_starts

BLOCK_ROWS = 128
#: A posting list is long if its term occurs in more than one in this many rows.
LONG_LIST_SHARE = 12
#: Short posting lists are stored and fetched in chunks of this many postings, whose weights fill one cache line.
CHUNK_POSTINGS = 8
_QUERY_BATCH_SIZE = 128
#: Number of blocks visited between updates of the pruning thresholds.
_BLOCK_BATCH_SIZE = 8
#: Inner products are rounded to this many decimal places, so that summation order does not affect tie-breaking.
_DECIMAL_PLACES = 9


class BlockMaxIndex:
    """An index of sparse rows with positive weights. ``rows``, ``terms`` and ``weights`` have one entry per posting.

    Rows are sorted by their highest-weighted term and stored in blocks. A query scans the short posting lists of its
    rare terms in full. Nearly all matching postings are in the long lists of common terms, so for those the index
    stores each block's maximum weight. This gives an upper bound on a block's inner products without reading it.
    Long lists are stored densely within each block, so many queries can be scored in one matrix multiplication.
    """

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, vocabulary: int
    ):
        weight_order = np.lexsort((-weights, rows))
        top_postings = weight_order[run_starts(rows[weight_order])]
        self._rows = rows[
            top_postings[np.lexsort((weights[top_postings], terms[top_postings]))]
        ]
        row_to_position = np.zeros(rows.max(initial=0) + 1, np.int64)
        row_to_position[self._rows] = np.arange(len(self._rows))
        positions = row_to_position[rows]
        lengths = np.bincount(terms, minlength=vocabulary)

        is_long = lengths * LONG_LIST_SHARE > max(len(self._rows), BLOCK_ROWS)
        self._long_lists = np.where(is_long, np.cumsum(is_long) - 1, -1)
        in_long_list = is_long[terms]
        self._blocks = np.zeros(
            (len(self._rows) // BLOCK_ROWS + 1, is_long.sum(), BLOCK_ROWS)
        )
        block, offset_in_block = np.divmod(positions[in_long_list], BLOCK_ROWS)
        self._blocks[block, self._long_lists[terms[in_long_list]], offset_in_block] = (
            weights[in_long_list]
        )
        self._maxima = self._blocks.max(axis=2)

        short_postings = np.flatnonzero(~in_long_list)[
            np.argsort(terms[~in_long_list], kind="stable")
        ]
        self._edges = lengths_to_offsets(-(-lengths // CHUNK_POSTINGS) * ~is_long)
        # Pad each list's last chunk with zero-weight postings.
        self._weights = np.zeros((self._edges[-1], CHUNK_POSTINGS))
        self._places = np.zeros_like(self._weights, np.min_scalar_type(len(self._rows)))
        slots = expand_ranges(self._edges[:-1] * CHUNK_POSTINGS, lengths * ~is_long)
        self._places.flat[slots], self._weights.flat[slots] = (
            positions[short_postings],
            weights[short_postings],
        )

    @staticmethod
    def _floors(best_scores: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top-``k`` pruning threshold, given the ``best_scores`` so far at each in-block offset.

        Similar rows share a block, so per-offset maxima across blocks give a tighter bound than per-block maxima.
        """
        kth_best = (
            np.partition(best_scores, -k)[:, -k]
            if k <= best_scores.shape[1]
            else np.zeros(len(best_scores))
        )
        return np.maximum(0, kth_best - 2 * 10.0**-_DECIMAL_PLACES)

    def _short_products(
        self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the short posting lists' contribution to each query-row inner product, grouped by block."""
        scores = np.empty((len(offsets) - 1, len(self._blocks) * BLOCK_ROWS))
        starts = self._edges[terms]
        lengths = self._edges[terms + 1] - starts
        chunks = np.split(
            expand_ranges(starts, lengths), lengths_to_offsets(lengths)[offsets[1:-1]]
        )
        posting_counts = lengths * CHUNK_POSTINGS
        for query_scores, query_chunks, (start, end) in zip(
            scores, chunks, pairwise(offsets.tolist())
        ):
            contributions = self._weights.take(query_chunks, axis=0).ravel()
            contributions *= weights[start:end].repeat(posting_counts[start:end])
            query_scores[:] = np.bincount(
                self._places.take(query_chunks, axis=0).ravel(),
                contributions,
                len(query_scores),
            )
        return scores.reshape(len(scores), -1, BLOCK_ROWS)

    def _search(
        self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        scores = self._short_products(offsets, terms, weights)
        long_lists = self._long_lists[terms]
        query_weights = np.zeros((len(scores), self._maxima.shape[1]))
        is_long = long_lists >= 0
        query_weights[
            np.repeat(np.arange(len(scores)), np.diff(offsets))[is_long],
            long_lists[is_long],
        ] = weights[is_long]
        best_scores = scores.max(axis=1)
        upper_bounds = scores.max(axis=2) + query_weights @ self._maxima.T
        for n_visited, block in enumerate(np.argsort(-upper_bounds.sum(axis=0))):
            if n_visited % _BLOCK_BATCH_SIZE == 0:
                thresholds = self._floors(best_scores, k)
            active = np.flatnonzero(upper_bounds[:, block] > thresholds)
            scores[active, block] = full_scores = (
                scores[active, block] + query_weights[active] @ self._blocks[block]
            )
            best_scores[active] = np.maximum(best_scores[active], full_scores)

        candidates = np.flatnonzero(
            scores > self._floors(best_scores, k)[:, None, None]
        )
        queries, positions = np.divmod(candidates, scores[0].size)
        rows = self._rows[positions]
        rounded = scores.take(candidates).round(_DECIMAL_PLACES)
        top_k = np.lexsort((rows, -rounded, queries))[
            np.arange(len(candidates)) - np.searchsorted(queries, queries) < k
        ]
        return (
            np.bincount(queries[top_k], minlength=len(scores)),
            rows[top_k],
            rounded[top_k],
        )

    def nearest(
        self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Find each query's top ``k`` rows by inner product, among rows that share a term with it.

        Consecutive ``offsets`` delimit each query's ``terms`` and ``weights``; at least one query is required. Returns
        the result count per query, then the flattened rows and scores in rank order. Ties go to the lower row id.
        """
        batches = (
            offsets[start : start + _QUERY_BATCH_SIZE + 1]
            for start in range(0, len(offsets) - 1, _QUERY_BATCH_SIZE)
        )
        results = [
            self._search(
                batch - batch[0],
                terms[batch[0] : batch[-1]],
                weights[batch[0] : batch[-1]],
                k,
            )
            for batch in batches
        ]
        return tuple(map(np.concatenate, zip(*results)))

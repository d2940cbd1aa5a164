"""Word span utilities for the texts in one task. A span is a text index and a half-open ``[start, end)`` word range."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattyard.llm.text import to_list_array, utf8_buffers


def merge_spans(
    text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans that overlap or touch within a text. Return each group's first span index and merged end."""
    text_offsets = text_idx * (end.max(initial=0) + 1)
    running_max_end = np.maximum.accumulate(end + text_offsets)
    group_starts = np.flatnonzero(
        start + text_offsets > np.append(-1, running_max_end)[:-1]
    )
    return group_starts, np.maximum.reduceat(end, group_starts)


class WordOffsets:
    """Byte offsets of the words in an array of texts, used to slice the texts while preserving whitespace."""

    def __init__(self, texts: pa.Array):
        self._data, self._edges = utf8_buffers(texts)
        in_word = (self._data != 0x20) & ((self._data < 0x09) | (self._data > 0x0D))
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[self._edges] = False
        self._starts = np.append(
            np.flatnonzero(in_word & ~prev_in_word[:-1]), len(self._data)
        )
        self._first_words = np.searchsorted(self._starts, self._edges)
        self.counts = np.diff(self._first_words)

    def _byte(self, text_idx: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        return np.minimum(
            self._starts[self._first_words[text_idx] + word_idx],
            self._edges[text_idx + 1],
        )

    def _pieces(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        data = self._data.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )

    def excerpts(
        self, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> pa.Array:
        """Return the text of each span, including trailing whitespace."""
        return self._pieces(
            self._byte(text_idx, start), self._byte(text_idx, end)
        ).view(pa.string())

    def without(
        self, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> pa.Array:
        """Return each text with the :meth:`excerpts` of the given spans removed. Spans must not overlap."""
        starts = np.sort(np.concatenate([self._edges[:-1], self._byte(text_idx, end)]))
        ends = np.sort(np.concatenate([self._edges[1:], self._byte(text_idx, start)]))
        retained_segments = to_list_array(
            self._pieces(starts, ends),
            np.bincount(text_idx, minlength=len(self.counts)) + 1,
        )
        return pc.binary_join(retained_segments, b"").view(pa.string())

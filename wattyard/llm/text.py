"""NumPy and Arrow helpers for processing text within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text a task processes at a time. Intermediate arrays use roughly twenty times as much memory.
SLICE_BYTES = 4 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose ``text`` exceeds ``max_bytes`` by at most one row. Texts are never split."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(
            [*run_starts(byte_offsets // max_bytes), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment delimited by ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_lookup_table(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


def word_counts(texts: pa.Array) -> np.ndarray:
    """Count the words in each text without materialising them."""
    data, offsets = utf8_buffers(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    return count_per_segment(in_word & ~prev_in_word[:-1], offsets)


def letters_only(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace everything except letters and combining marks with spaces."""
    data, offsets = utf8_buffers(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " ")
    )
    cleaned = np.where(
        (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z"))), data, np.uint8(0x20)
    )
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(cleaned)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort the hashes in ascending order, several times faster than ``argsort``.

    Sorting with the indices packed into the low bits gives a nearly sorted order, which a merge sort fixes cheaply.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    nearly_sorted = hashes[order]
    return (
        order
        if (nearly_sorted[1:] >= nearly_sorted[:-1]).all()
        else order[np.argsort(nearly_sorted, kind="stable")]
    )


def extend_hashes(prefixes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the hash of the following item to hash the extended sequence."""
    mixed = prefixes * np.uint64(0x9E3779B97F4A7C15) + following
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive items."""
    windows = hashes
    for step in range(1, width):
        windows = extend_hashes(windows[:-1], hashes[step:])
    return windows


class Words:
    """The whitespace-delimited words of the texts in order, dictionary-encoded as ``codes`` into ``vocabulary``.

    ``owner`` holds each word's text index, ``counts`` the word count per text, and ``edges`` the texts' word offsets.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.greater(pc.binary_length(word_lists.flatten()), 0)
        encoded = word_lists.flatten().filter(is_nonempty).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.owner: np.ndarray = (
            pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        )
        self.counts = np.bincount(self.owner, minlength=len(texts))
        self.edges = lengths_to_offsets(self.counts)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.codes]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer ``values`` for each text."""
        return np.diff(lengths_to_offsets(values)[self.edges])


def count_pairs(
    text_idx: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each distinct (text index, code) pair. Return the text indices, codes and counts, sorted by pair."""
    pairs = np.sort(text_idx.astype(np.int64) << 32 | codes)
    starts = run_starts(pairs)
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into consecutive segments of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow binary array, which Spark transfers without decoding."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def from_binary_array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a column created by :func:`to_binary_array` into a flat array of values."""
    return utf8_buffers(column.combine_chunks())[0].view(dtype)

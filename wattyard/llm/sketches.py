"""Parity sketches of word shingle sets.

A set's sketch is a vector of 2**64 bits in which each shingle flips the bit indexed by its hash. Shingles shared
by two sets cancel out, so the Hamming distance between their sketches is at most the size of their symmetric
difference. This bound still holds when a sketch is XOR-folded to a practical width.

By the pigeonhole principle, two sketches split into more blocks than they have differing bits share an identical
block. Similar sets can therefore be found with an equi-join on block fingerprints (the XOR of a block's hashes).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wattyard.llm.text import Words, to_list_array, run_starts, window_hashes

#: Size of a short sketch in 64-bit words, which is also the minimum size of any sketch.
SHORT_SKETCH_WORDS = 16
#: Blocks per allowed differing bit. The extra blocks let a document drop its most frequent ones.
BLOCKS_PER_DIFFERENCE = 1.2
MIN_BLOCKS = 32
BLOCK_COLUMNS = (
    "n_shingles long, set_digest binary, keys array<long>, spares array<int>"
)
SET_COLUMNS = "n int, shingles array<long>, sketch array<long>, short array<long>"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. A text under ``width`` words is a single shingle."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingle_hashes = window_hashes(hashes, width)
    for start, end in pairwise(words.edges.tolist()):
        if end - start < width:
            yield window_hashes(hashes[start:end], end - start)
        else:
            shingles = np.sort(shingle_hashes[start : end - width + 1])
            yield shingles[run_starts(shingles)]


def size_band(size: int) -> int:
    """Return the band with ``2 ** (band - 1) < size <= 2 ** band``. Sets in a band share the same block layout."""
    return (size - 1).bit_length()


def max_difference(smaller_size: int, threshold: Fraction) -> int:
    """Return the maximum symmetric difference size for two sets that meet the Jaccard ``threshold``."""
    return (
        smaller_size
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )


def block_keys(
    shingles: np.ndarray, band: int, threshold: Fraction
) -> tuple[np.ndarray, int]:
    """Return the join keys of a sketch's blocks in a band, and how many of them can safely be dropped.

    Whichever keys are dropped, more remain than a similar set can be missing. Empty blocks produce no key, since they
    would match everywhere; the rare set with too few non-empty blocks gets a fallback key shared across the band.
    The lowest bit of a key is the parity of its band.
    """
    max_diff = max_difference(min(len(shingles), 1 << band), threshold)
    if not max_diff:
        return shingles[:0], 0
    num_blocks = max(
        MIN_BLOCKS,
        int(BLOCKS_PER_DIFFERENCE * max_difference(1 << band, threshold)) + 2,
    )
    block_ids = (shingles >> np.uint64(32)) * np.uint64(num_blocks) >> np.uint64(32)
    keys = np.bitwise_xor.reduceat(shingles, run_starts(block_ids))
    if len(keys) <= max_diff:
        keys = np.append(keys, np.uint64(0))
    return (keys << np.uint64(1)) + np.uint64(band), max(0, len(keys) - max_diff - 1)


def build_folded_sketch(shingles: np.ndarray, num_words: int) -> np.ndarray:
    """Build a parity sketch XOR-folded to ``num_words`` 64-bit words, which must be a power of two."""
    flip_counts = np.bincount(
        (shingles % np.uint64(64 * num_words)).astype(np.int64),
        minlength=64 * num_words,
    )
    return np.packbits(flip_counts & 1).view(np.int64)


def _to_int64_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(arrays).view(np.int64),
        np.array([len(array) for array in arrays]),
    )


def compute_block_features(texts: pa.Array, width: int, threshold: Fraction) -> dict:
    """Compute each text's shingle count, set digest, join keys, and droppable key counts for even and odd bands.

    Two sets are joined in the smaller set's band, so a set also gets keys in the band below if it could match there.
    """
    sizes = []
    digests = []
    keys = []
    droppable_counts = []
    for shingles in shingle_sets(texts, width):
        size = len(shingles)
        min_match_size = -(-size * threshold.numerator // threshold.denominator)
        keys_by_parity = [shingles[:0]] * 2
        droppable_by_parity = [0, 0]
        for band in {size_band(size), size_band(min_match_size)}:
            keys_by_parity[band % 2], droppable_by_parity[band % 2] = block_keys(
                shingles, band, threshold
            )
        sizes.append(size)
        digests.append(xxhash.xxh3_128_digest(shingles))
        keys.append(np.concatenate(keys_by_parity))
        droppable_counts.append(droppable_by_parity)
    return {
        "n_shingles": sizes,
        "set_digest": digests,
        "keys": _to_int64_list_array(keys),
        "spares": droppable_counts,
    }


def compute_set_features(texts: pa.Array, width: int) -> dict:
    """Compute each text's shingle set, its size, a sketch of four to eight bits per shingle, and a short sketch."""
    sets = list(shingle_sets(texts, width))
    sketches = [
        build_folded_sketch(
            shingles, max(SHORT_SKETCH_WORDS, (1 << size_band(len(shingles))) // 16)
        )
        for shingles in sets
    ]
    short_sketches = [
        np.bitwise_xor.reduce(sketch.reshape(-1, SHORT_SKETCH_WORDS))
        for sketch in sketches
    ]
    return {
        "n": list(map(len, sets)),
        "shingles": _to_int64_list_array(sets),
        "sketch": _to_int64_list_array(sketches),
        "short": _to_int64_list_array(short_sketches),
    }

"""An FM-index over short sequences (Ferragina and Manzini, 2000), with vectorized search for batches of queries.

The index stores neither the sequences nor their suffix array. The Burrows-Wheeler transform (BWT) and the age of
each suffix's sequence are stored as wavelet trees, at a few bits per symbol. Matching statistics are computed by
backward search, which falls back to the enclosing longest common prefix (LCP) interval when a match cannot be
extended (Ohlebusch et al., 2010).
"""

from __future__ import annotations

import numpy as np

from wattyard.llm.text import lengths_to_offsets


class WaveletTree:
    """Non-negative integers stored as one bit vector per level, in wavelet matrix layout (Claude and Navarro, 2012).

    Queries take ``ranges``: an array whose two rows hold the start and end positions of half-open index ranges.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            is_set = (values >> bit & 1).astype(bool)
            padded = np.append(is_set, np.zeros(32 - len(values) % 32, bool))
            bits = np.packbits(padded, bitorder="little").view("<u4").astype(np.int64)
            # Each block packs 32 bits with the count of preceding ones, so a rank query takes a single read.
            blocks = lengths_to_offsets(np.bitwise_count(bits))[:-1] << 32 | bits
            self._levels.append((bit, blocks, len(values) - np.count_nonzero(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    @staticmethod
    def _ones_before(blocks: np.ndarray, positions: np.ndarray) -> np.ndarray:
        block = blocks.take(positions >> 5)
        return (block >> 32) + np.bitwise_count(block & (1 << (positions & 31)) - 1)

    def leaves(self, values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Map each value's occurrences within its range to a leaf range. Leaves preserve the order of equal values."""
        for bit, blocks, num_zeros in self._levels:
            ones_before = self._ones_before(blocks, ranges)
            ranges = ranges - ones_before
            ranges += (values >> bit & 1) * (num_zeros + ones_before - ranges)
        return ranges

    def least(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum value in each range. The result is only valid for non-empty ranges."""
        values = np.zeros(ranges.shape[1], np.int64)
        for _, blocks, num_zeros in self._levels:
            ones_before = self._ones_before(blocks, ranges)
            ranges = ranges - ones_before
            only_ones = ranges[0] == ranges[1]
            ranges += only_ones * (num_zeros + ones_before - ranges)
            values += values + only_ones
        return values


def sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with its LCP array.

    The text must end in a unique symbol. The number of passes grows with the length of the longest repeat.
    """
    size, ranks = len(text), [text]
    while True:
        half_length = 1 << len(ranks) - 1
        rank_pairs = ranks[-1].astype(np.int64) << 32
        rank_pairs[:-half_length] |= ranks[-1][half_length:]
        suffix_array = np.argsort(rank_pairs)
        rank = np.empty(size, np.int32)
        rank[suffix_array] = lengths_to_offsets(np.diff(rank_pairs[suffix_array]) > 0)
        if rank[suffix_array[-1]] == size - 1:
            break
        ranks.append(rank)
    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.append(0, lcp)


def _nearest_lower(lcp: np.ndarray, direction: int) -> np.ndarray:
    """For each positive value, find the index of the nearest smaller one in ``direction``. Both ends must be 0."""
    nearest = np.arange(len(lcp), dtype=np.int32) + direction
    pending = np.flatnonzero(lcp)
    while len(pending := pending[lcp[nearest[pending]] >= lcp[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest


class FmIndex:
    """An FM-index over the sequences in ``symbols``, delimited by ``offsets``, with one entry in ``ages`` for each.

    Symbols and ages are small non-negative integers. A lower age means an earlier sequence.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, ages: np.ndarray):
        num_sequences = len(ages)
        # Terminate each sequence with a unique sentinel so that matches cannot cross sequence boundaries.
        text = np.insert(
            symbols.astype(np.int32) + num_sequences,
            offsets[1:],
            np.arange(num_sequences),
        )
        suffix_array, lcp = sort_suffixes(text)
        bwt = np.maximum(text[suffix_array - 1] - num_sequences + 1, 0)
        counts = np.bincount(bwt)
        self._size = len(text)
        self._transform = WaveletTree(bwt)
        first_leaves = self._transform.leaves(
            np.arange(len(counts)), np.zeros(len(counts), np.int64)
        )
        self._leaf_to_suffix = lengths_to_offsets(counts)[:-1] - first_leaves
        self._ages = WaveletTree(
            np.repeat(ages.astype(np.int32), np.diff(offsets) + 1)[suffix_array]
        )
        self._shared = np.append(lcp, 0).astype(np.min_scalar_type(lcp.max()))
        self._enclosing = np.stack(
            [_nearest_lower(self._shared, direction) for direction in (-1, 1)]
        )
        self._enclosing[:, self._shared == 0] = [[0], [self._size]]

    def _extend(self, symbols: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Run one backward search step: prepend each symbol to its match and return the new suffix array ranges."""
        return (
            self._transform.leaves(symbols + 1, ranges)
            + self._leaf_to_suffix[symbols + 1]
        )

    def _shorten(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the range and prefix length of the enclosing LCP interval of each match."""
        left_lcp, right_lcp = self._shared[ranges]
        boundary = np.where(left_lcp >= right_lcp, *ranges)
        return self._enclosing[:, boundary], self._shared[boundary]

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        ages: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match in an earlier sequence starting at each position of each query.

        Query ``i`` is ``symbols[starts[i]:ends[i]]``, and all its symbols must occur in the index. Only sequences
        with an age below ``ages[i]`` can match. Returns each match's length and the lowest age at which it occurs.
        """
        offsets = lengths_to_offsets(ends - starts)
        lengths, source_ages = np.zeros((2, offsets[-1]), np.int32)
        queries = np.flatnonzero(ends > starts)
        remaining = (ends - starts)[queries]
        matched = np.zeros(len(queries), np.int64)
        ranges = np.tile([[0], [self._size]], len(queries))
        while len(queries):
            extended = self._extend(
                symbols[starts[queries] + remaining - 1].astype(np.int64), ranges
            )
            min_ages = self._ages.least(extended)
            found = (extended[0] < extended[1]) & (min_ages < ages[queries])
            remaining -= found | (matched == 0)
            parent_ranges, parent_lengths = self._shorten(ranges)
            ranges = np.where(found, extended, parent_ranges)
            matched = np.where(found, matched + 1, parent_lengths)
            positions = (offsets[queries] + remaining)[found]
            lengths[positions], source_ages[positions] = matched[found], min_ages[found]
            if not (active := remaining > 0).all():
                queries = queries[active]
                remaining = remaining[active]
                matched = matched[active]
                ranges = ranges.compress(active, axis=1)
        return lengths, source_ages

"""Exact cross-correlation of integer sequences using the number-theoretic transform (NTT)."""

from __future__ import annotations

import numpy as np

#: The prime 7 * 2**26 + 1 and a primitive root. The prime is small enough that sums need no reduction between stages.
PRIME, _GENERATOR = 469_762_049, 3


def reduce_mod_prime(values: np.ndarray) -> np.ndarray:
    """Reduce ``values`` modulo ``PRIME`` in place. In NumPy, division by a constant is much faster than ``%``."""
    multiples = values // PRIME
    multiples *= PRIME
    values -= multiples
    return values


def roots_of_unity(size: int) -> np.ndarray:
    """Return the first ``size / 2`` powers of a root of unity of order ``size``, which must be a power of two."""
    if (PRIME - 1) % size:
        raise ValueError(f"there is no transform of {size} values")
    powers = np.ones(1, np.int64)
    while 2 * len(powers) < size:
        powers = np.append(
            powers,
            reduce_mod_prime(
                powers * pow(_GENERATOR, (PRIME - 1) // size * len(powers), PRIME)
            ),
        )
    return powers


def transform(columns: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Compute the NTT of each column of residues, using self-sorting (Stockham) stages vectorized along the rows."""
    result = columns.reshape(1, -1)
    while (num_points := len(result)) < len(columns):
        half = result.shape[1] // 2
        even, odd = result[:, :half], result[:, half:]
        if num_points > 1:
            odd = reduce_mod_prime(odd * roots[:: len(roots) // num_points, None])
        result = np.empty((2 * num_points, half), np.int64)
        np.add(even, odd, out=result[:num_points])
        np.subtract(even, odd, out=result[num_points:])
    return reduce_mod_prime(result)


def correlate(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Cross-correlate each block with its window modulo ``PRIME``, for every shift less than the block length.

    Blocks and windows are stored as columns. The block length must be a power of two, and windows twice as long.
    """
    length, size = len(blocks), len(windows)
    roots = roots_of_unity(size)
    padded = np.concatenate([blocks, np.zeros_like(blocks)])
    # With the window reversed, a second forward transform gives the shifts in order from row 1, scaled by `size`.
    spectrum = reduce_mod_prime(
        transform(padded, roots) * transform(windows[::-1], roots)
    )
    return reduce_mod_prime(
        transform(spectrum, roots)[1 : length + 1] * pow(size, -1, PRIME)
    )

"""Isotonic calibration of raw scores into probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Raw scores are quantized to this many steps from 0 to 1, so the fit stays small for any number of examples.
STEPS = 1000


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from ``raw`` score to ``probability``."""

    raw: np.ndarray
    probability: np.ndarray

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.raw, self.probability)


def fit_isotonic(scored: DataFrame, weight: str = "1") -> Calibration:
    """Fit an isotonic regression of ``label`` on ``raw`` by pooling adjacent violators. Scores must be out-of-sample.

    A negative pseudo-example at 0 and a positive one at 1 are added, so small samples change the scores little and
    empty input gives the identity mapping. ``weight`` is a SQL expression for the number of examples a row represents.
    """
    bin_col = (
        F.round(F.least(F.greatest("raw", F.lit(0.0)), F.lit(1.0)) * STEPS)
        .cast("int")
        .alias("step")
    )
    totals, positives = np.zeros((2, STEPS + 1))
    totals[[0, STEPS]] = positives[STEPS] = 1
    sums = F.expr(f"sum({weight})"), F.expr(f"sum(label * {weight})")
    for bin_index, count, positive_count in (
        scored.groupBy(bin_col).agg(*sums).collect()
    ):
        totals[bin_index] += count
        positives[bin_index] += positive_count

    nonempty_bins = np.flatnonzero(totals)
    pools: list[np.ndarray] = []
    for bin_index in nonempty_bins:
        pool = np.array([positives[bin_index], totals[bin_index], 1])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    positive_count, count, n_bins = np.array(pools).T
    return Calibration(
        nonempty_bins / STEPS, np.repeat(positive_count / count, n_bins.astype(int))
    )

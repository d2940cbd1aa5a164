"""A quality classifier: kernel ridge regression on document statistics, calibrated into probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces training to a linear fit.
Each partition computes partial sums of the normal equations, so training covers all labelled documents in one pass.
The sums are accumulated per fold, which gives out-of-fold scores for calibration at no extra cost.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.llm.calibration import Calibration, fit_isotonic
from wattyard.llm.frames import (
    binary_labels,
    map_text_batches,
    doc_id,
    held_out_flag,
    sanitized_text,
    workspace,
)
from wattyard.llm.rules import compute_rule_counts
from wattyard.llm.text import (
    Words,
    to_list_array,
    byte_lookup_table,
    count_per_segment,
    count_pairs,
    utf8_buffers,
)
from wattyard.session import materialize

FEATURES = 256
RIDGE = 0.1
FOLDS = 4
THRESHOLD = 0.7
#: Target rows per task. Each task's partial sums take 2 MB regardless of its row count, so small tasks are wasteful.
EXAMPLES_PER_TASK = 20_000
_CHARACTER_KINDS = (string.ascii_uppercase, string.digits, string.punctuation)


def _text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of statistics per text: size, character class ratios, word and line lengths, and repetition."""
    words, (data, offsets) = Words(texts), utf8_buffers(texts)
    counts = compute_rule_counts(texts, words)
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    text_index, _, term_counts = count_pairs(words.owner, words.codes)
    sizes = [words.counts, counts["word_chars"] / n_words, words.counts / n_lines]
    ratios = [
        *(
            count_per_segment(byte_lookup_table(char_class)[data], offsets) / n_chars
            for char_class in _CHARACTER_KINDS
        ),
        counts["n_symbols"] / n_chars,
        counts["n_repeat_words"] / n_words,
        counts["n_dup_lines"] / n_lines,
        words.total(words.lengths() <= 3) / n_words,
        np.bincount(text_index, minlength=len(texts)) / n_words,
        np.sqrt(
            np.bincount(
                text_index, term_counts * (term_counts - 1), minlength=len(texts)
            )
        )
        / n_words,
    ]
    return np.column_stack([*np.log1p(sizes), *ratios])


def document_statistics(docs: DataFrame) -> DataFrame:
    """Replace the ``text`` column of ``docs`` with a ``statistics`` array column."""

    def compute_statistics(texts: pa.Array) -> dict:
        matrix = _text_statistics(texts)
        return {
            "statistics": to_list_array(
                matrix.ravel(), np.full(len(matrix), matrix.shape[1])
            )
        }

    return map_text_batches(
        docs.withColumn("text", sanitized_text()),
        compute_statistics,
        "statistics array<double>",
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner products approximate a Gaussian kernel, followed by a constant for the intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        matrix = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(
            matrix @ self.frequencies + self.phases
        )
        return np.column_stack([cosine_features, np.ones(len(matrix))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def score(self, statistics: str | Column = "statistics") -> Column:
        """Return the probability of label 1 for a column produced by :func:`document_statistics`."""

        @F.arrow_udf("double")
        def probability(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration(np.round(0.5 + self.features(batch) @ self.weights, 9))
            )

        return probability(statistics)


def _sample_fourier_features(
    doc_stats: DataFrame, count: int, seed: int
) -> FourierFeatures:
    """Sample features with the kernel bandwidth scaled by each statistic's standard deviation, so all weigh equally."""
    dimensions = _text_statistics(pa.array([""])).shape[1]
    stddevs = doc_stats.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(dimensions))
    ).first()
    bandwidths = np.sqrt(dimensions) * np.array(
        [max(stddev or 0, 0.02) for stddev in stddevs]
    )
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(dimensions, count)) / bandwidths[:, None]
    return FourierFeatures(frequencies, rng.uniform(0, 2 * np.pi, count))


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return ``X.T @ X`` for each fold, with ``X.T @ y`` as the last column, where ``y`` is the centred label."""
    shape = (FOLDS, len(features.phases) + 1, len(features.phases) + 2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [features(batch["statistics"]), batch["label"].to_numpy() - 0.5]
            )
            for fold in range(FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.RecordBatch.from_pydict(
            {"cell": np.arange(sums.size), "value": sums.ravel()}
        )

    coalesced = examples.coalesce(examples.count() // EXAMPLES_PER_TASK + 1)
    cells = (
        coalesced.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("sum"))
    )
    return cells.toArrow().sort_by("cell")["sum"].to_numpy().reshape(shape)


def fit_quality(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_features: int = FEATURES,
    ridge: float = RIDGE,
    seed: int = 0,
) -> QualityModel:
    """Fit a model of ``labels.quality`` on :func:`document_statistics` rows (with ``doc_id``) not ``held_out``."""
    feature_map = _sample_fourier_features(doc_stats, n_features, seed)

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
        )

    examples = doc_stats.filter("not held_out").join(
        binary_labels(labels, "quality"), "doc_id"
    )
    examples = examples.select(
        "statistics", "label", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold")
    )
    with workspace(doc_stats.sparkSession) as scratch:
        examples = scratch.table(examples, "examples")
        fold_equations = _normal_equations(examples, feature_map)
        total = fold_equations.sum(axis=0)
        out_of_fold_weights = np.array(
            [solve_ridge(total - fold) for fold in fold_equations]
        )

        @F.arrow_udf("double")
        def predict_out_of_fold(statistics: pa.Array, fold: pa.Array) -> pa.Array:
            return pa.array(
                0.5
                + (feature_map(statistics) * out_of_fold_weights[fold.to_numpy()]).sum(
                    axis=1
                )
            )

        calibration = fit_isotonic(
            examples.select(
                "label", predict_out_of_fold("statistics", "fold").alias("raw")
            )
        )
    return QualityModel(feature_map, solve_ridge(total), calibration)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full text, so identical texts score the same. Labels of ``held_out`` rows are ignored,
    as are null or conflicting labels; if none remain, every score is 0.5. Null text is scored as empty text.
    Duplicate rows and rows with a null id are each scored. Empty input yields empty output.
    """
    doc_stats = materialize(
        document_statistics(docs.select(doc_id(), held_out_flag(held_out), "text")),
        "statistics",
    )
    scored = doc_stats.select(
        "doc_id", "held_out", fit_quality(doc_stats, labels).score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

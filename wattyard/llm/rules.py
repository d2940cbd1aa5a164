"""Rule-based quality filters for documents and their hosts.

A host with mostly low-quality documents is dropped entirely, including its pages that pass the rules. Its failure
rate is first shrunk towards the rate across all hosts, so that a small host is not dropped for a few bad pages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.llm.frames import SkewJoiner, map_text_batches, doc_id, sanitized_text
from wattyard.llm.text import (
    Words,
    byte_lookup_table,
    count_per_segment,
    count_pairs,
    utf8_buffers,
    window_hashes,
)
from wattyard.session import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
#: Cap on a host's sample size. The rate estimate is then precise enough that more would barely change the prior.
MAX_EVIDENCE = 1000
_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that documents and hosts must meet to be kept."""

    min_words: int = 10
    max_repeat_words_pct: int = 20
    max_symbols_per_100_words: int = 40
    max_dup_lines_pct: int = 60
    max_mean_word_length: int = 30
    max_host_failure_rate: float = 0.5


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    ngram_hashes = window_hashes(words.hashes(), REPEAT_WINDOW)
    starts = np.flatnonzero(
        words.owner[: len(ngram_hashes)] == words.owner[REPEAT_WINDOW - 1 :]
    )
    text_ngram_keys = ngram_hashes[starts] + words.owner[starts].astype(np.uint64)
    order = np.argsort(text_ngram_keys)
    duplicate_indices = np.flatnonzero(np.diff(text_ngram_keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return count_per_segment(covered, words.edges)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.greater(
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())), 0
    )
    text_index = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    distinct_text_index, _, _ = count_pairs(
        text_index,
        lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy(),
    )
    return np.bincount(text_index, minlength=len(texts)), np.bincount(
        distinct_text_index, minlength=len(texts)
    )


def compute_rule_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by the quality rules."""
    data, offsets = utf8_buffers(texts)
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(words.lengths()),
        "n_symbols": count_per_segment(byte_lookup_table(SYMBOLS)[data], offsets),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
    }


def evaluate_document_rules(
    docs: DataFrame,
    host: str | Column = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``host`` and counts, with the names of the rules it fails in ``failed_rules``.

    The counts are words (``n_words``), their code points (``word_chars``), symbols (``n_symbols``), non-blank lines
    (``n_lines``), duplicates of an earlier line (``n_dup_lines``), and words in 5-grams that repeat within the text
    (``n_repeat_words``). ``base_failed`` is true if the text is too short or has too many repeated words.
    """
    rows = docs.select(
        doc_id(),
        (F.col(host) if isinstance(host, str) else host).alias("host"),
        sanitized_text(),
    )
    counts_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    doc_counts = map_text_batches(
        rows, lambda texts: compute_rule_counts(texts, Words(texts)), counts_schema
    )
    n_words = F.col("n_words")
    violations = {
        "too_short": n_words < thresholds.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > thresholds.max_repeat_words_pct * n_words,
        "symbols": 100 * F.col("n_symbols")
        > thresholds.max_symbols_per_100_words * n_words,
        "repeated_lines": 100 * F.col("n_dup_lines")
        > thresholds.max_dup_lines_pct * F.col("n_lines"),
        "long_words": F.col("word_chars") > thresholds.max_mean_word_length * n_words,
    }
    return doc_counts.withColumns(
        {
            "base_failed": violations["too_short"] | violations["repeated_words"],
            "failed_rules": F.array_compact(
                F.array(
                    *(F.when(condition, name) for name, condition in violations.items())
                )
            ),
        }
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior for the hosts' true failure rates by maximum likelihood, and return its alpha and beta.

    ``hosts`` has each host's ``documents`` and ``failures``. The likelihood weights each host by its evidence, so a
    long tail of tiny hosts cannot outweigh a large bad one, and it needs only three histograms. Hosts are capped at
    ``MAX_EVIDENCE`` documents, preserving their rate, and the prior's effective sample size is from 1 to that cap.
    """
    sample_size = F.least("documents", F.lit(MAX_EVIDENCE))
    failures = F.round(F.col("failures") * sample_size / F.col("documents")).cast(
        "long"
    )
    bin_counts = (
        hosts.select(
            F.posexplode(F.array(failures, sample_size - failures, sample_size))
        )
        .groupBy("pos", "col")
        .count()
    )
    histograms = np.zeros((3, MAX_EVIDENCE + 1))
    for histogram_index, n_documents, n_hosts in bin_counts.collect():
        histograms[histogram_index, n_documents] = n_hosts
    failed_tail, passed_tail, total_tail = histograms[:, :0:-1].cumsum(axis=1)[:, ::-1]

    def sum_log_rising_factorials(
        start: np.ndarray, tail_counts: np.ndarray
    ) -> np.ndarray:
        return np.log(start[:, None] + np.arange(MAX_EVIDENCE)) @ tail_counts

    # Coarse-to-fine grid search over the log odds of the mean and the log concentration. Ties go to the stronger prior.
    best = np.zeros((2, 1))
    offsets = np.mgrid[-1:1:21j, -1:1:21j].reshape(2, -1)
    for radius in 15 * 0.4 ** np.arange(16):
        grid = np.clip(
            best + radius * offsets, [[-15], [0]], [[15], [np.log(MAX_EVIDENCE)]]
        )
        alpha, beta = np.exp(grid[1]) / (1 + np.exp([-grid[0], grid[0]]))
        log_likelihood = (
            sum_log_rising_factorials(alpha, failed_tail)
            + sum_log_rising_factorials(beta, passed_tail)
            - sum_log_rising_factorials(alpha + beta, total_tail)
        ) / max(1, total_tail[0])
        best_index = np.argmax(log_likelihood + 1e-9 * grid[1])
        best = grid[:, [best_index]]
    return float(alpha[best_index]), float(beta[best_index])


def evaluate_hosts(
    doc_results: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Aggregate the output of :func:`evaluate_document_rules` by ``host``.

    Returns each host's ``documents``, ``failures``, smoothed ``host_failure_rate`` and ``host_kept`` flag.
    """
    failures = F.count_if(F.size("failed_rules") > 0).alias("failures")
    hosts = materialize(
        doc_results.groupBy("host").agg(F.count("*").alias("documents"), failures),
        "hosts",
    )
    alpha, beta = fit_beta_prior(hosts)
    smoothed_rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return hosts.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_kept": smoothed_rate <= thresholds.max_host_failure_rate,
        }
    )


def apply_rules(
    docs: DataFrame,
    host: str | Column = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Run :func:`evaluate_document_rules` and add ``host_failure_rate``, ``host_kept`` and ``kept``.

    A row is kept if it passes every rule and its host is kept. Null or empty text has no words and fails as too short;
    long text is counted in full. Rows with a null host are grouped as one host. Duplicate rows and rows with a null
    id count like any other, and a value exactly at a threshold passes. Empty input yields empty output.
    """
    doc_results = evaluate_document_rules(docs, host, thresholds).withColumn(
        "row", F.monotonically_increasing_id()
    )
    doc_results = materialize(doc_results, "rules")
    hosts = evaluate_hosts(doc_results, thresholds)
    joined = SkewJoiner(hosts, "host", "documents").join(
        doc_results, hosts.drop("documents", "failures"), spread_by="row"
    )
    is_kept = (F.col("host_kept") & (F.size("failed_rules") == 0)).alias("kept")
    detail_columns = [
        "n_lines",
        "failed_rules",
        "host",
        "host_failure_rate",
        "host_kept",
    ]
    return joined.select(
        "doc_id", *_COUNT_COLUMNS[:-1], "base_failed", is_kept, *detail_columns
    )

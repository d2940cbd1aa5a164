"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Token probabilities recursively interpolate each order's maximum-likelihood estimate with the next lower-order model,
down to a uniform distribution with a single out-of-vocabulary token. Interpolation weights are bucketed by context
count. They are fitted one order at a time by expectation-maximisation (EM) on the *deleted* split, a subset of the
training documents that is excluded from the counts during fitting. Scoring uses the counts of the full training set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.llm.frames import doc_id, held_out_flag, sanitized_text, workspace
from wattyard.llm.ngram_counts import (
    DELETED,
    KEPT,
    UNSEEN,
    CountedCorpus,
    Shard,
    lag_tokens,
)
from wattyard.llm.text import count_pairs
from wattyard.session import ScratchSpace, materialize

ORDER = 3
#: One in every N training documents goes to the deleted split, which is used to fit the weights.
DELETE_EVERY = 10
#: Bucket 0 is for unseen contexts. The rest are log-spaced, with two buckets per doubling of the context count.
BUCKETS = 128
#: Histogram bins per unit and lower limit for the log-likelihood ratios of held-out tokens.
_RATIO_STEPS, _LEAST_LOG_RATIO = 32, -50
_ITERATIONS, _TOLERANCE = 1000, 1e-7
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

Estimate = tuple[np.ndarray, np.ndarray]


def _ngram_estimates(
    shard: Shard, replies: pa.Table, order: int, tokens: int
) -> Iterator[Estimate]:
    """Yield the per-token maximum-likelihood estimates and context buckets for each order.

    ``tokens`` is the total token count of the documents counted in ``replies``.
    """
    context_counts = np.full(shard.edges[-1], tokens)
    for n in range(1, order + 1):
        counts = shard.counts(replies, n)
        divisors = np.maximum(context_counts, 1)
        yield counts / divisors, (2 * np.log2(divisors)).astype(np.uint8) + (
            context_counts > 0
        )
        if n == 1:
            # The last token is an end token, whose count equals the number of start tokens (one per document).
            doc_count = counts[-1:]
        context_counts = lag_tokens(counts, shard.edges, doc_count)


def _interpolate(
    estimates: Iterable[Estimate], weights: Sequence[np.ndarray], uniform_prob: float
) -> np.ndarray | float:
    probability = uniform_prob
    for bucket_weights, (estimate, bucket) in zip(weights, estimates):
        probability = probability + bucket_weights[bucket] * (estimate - probability)
    return probability


def maximise_expectation(
    buckets: np.ndarray, ratios: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Fit the higher-order interpolation weight of each bucket by EM.

    ``tokens`` holds the held-out token counts by bucket and likelihood ratio (higher order over lower order).
    A pseudocount of 0.5 per component keeps weights strictly between 0 and 1. Weights for empty buckets are
    interpolated from their neighbours.
    """
    totals = np.bincount(buckets, tokens, BUCKETS)
    weights = np.full(BUCKETS, 0.5)
    for _ in range(_ITERATIONS):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            tokens * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            BUCKETS,
        )
        weights, prev_weights = (expected_counts + 0.5) / (totals + 1), weights
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    if len(nonempty_buckets := np.flatnonzero(totals[1:]) + 1):
        weights = np.interp(
            np.arange(BUCKETS), nonempty_buckets, weights[nonempty_buckets]
        )
    weights[0] = 0
    return weights


def learn_weights(
    scratch: ScratchSpace, corpus: CountedCorpus, order: int
) -> list[np.ndarray]:
    """Fit the per-bucket interpolation weights for each order.

    Every token in the deleted split contributes, but only a histogram is collected to the driver.
    """
    kept_tokens = corpus.kept_tokens
    uniform_prob = 1 / (corpus.distinct_tokens + 1)
    weights: list[np.ndarray] = []

    def encode_estimates(shard: Shard, replies: pa.Table) -> dict:
        estimates, buckets = zip(*_ngram_estimates(shard, replies, order, kept_tokens))
        return {
            "estimates": [np.array(estimates, np.float32).tobytes()],
            "buckets": [np.array(buckets).tobytes()],
        }

    def build_next_histogram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            estimates = (
                np.frombuffer(row["estimates"], np.float32)
                .astype(float)
                .reshape(order, -1)
            )
            buckets = np.frombuffer(row["buckets"], np.uint8).reshape(order, -1)
            ratios = estimates[len(weights)] / _interpolate(
                zip(estimates, buckets), weights, uniform_prob
            )
            steps = (
                np.log(np.maximum(ratios, np.exp(_LEAST_LOG_RATIO))) - _LEAST_LOG_RATIO
            ) * _RATIO_STEPS
            bin_counts = count_pairs(
                buckets[len(weights)], steps.round().astype(np.int64)
            )
            yield pa.record_batch(list(bin_counts), names=["bucket", "step", "tokens"])

    held_out = corpus.map_shards(
        encode_estimates, "estimates binary, buckets binary", deleted=True
    )
    held_out = scratch.table(held_out, "deleted")
    for _ in range(order):
        grouped = held_out.mapInArrow(
            build_next_histogram, "bucket long, step long, tokens long"
        ).groupBy("bucket", "step")
        histogram = (
            grouped.sum("tokens")
            .toArrow()
            .sort_by([("bucket", "ascending"), ("step", "ascending")])
        )
        buckets, steps, tokens = (column.to_numpy() for column in histogram.columns)
        weights.append(
            maximise_expectation(
                buckets, np.exp(steps / _RATIO_STEPS + _LEAST_LOG_RATIO), tokens
            )
        )
    return weights


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = ORDER,
    delete_every: int = DELETE_EVERY,
) -> DataFrame:
    """Train a model on the rows not matching ``held_out`` and return every row's log10 probability as ``score``.

    Each text is tokenized into ASCII-lowercased words followed by an end token; a null or empty text has only the
    end token. The other output columns are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (training set size), ``base_score`` (add-one unigram baseline) and ``perplexity``.

    Identical texts get identical scores. Duplicate rows and rows with a null id are counted and scored normally.
    With no training rows, every token is out of vocabulary and all scores are 0. Empty input gives an empty result.
    """
    if order < 1 or delete_every < 2:
        raise ValueError(
            "the order must be at least 1, and some documents must be left after deleting"
        )
    is_deleted = F.pmod(F.xxhash64(doc_id()), F.lit(delete_every)) == 0
    role = (
        F.when(held_out_flag(held_out), UNSEEN)
        .when(is_deleted, DELETED)
        .otherwise(KEPT)
    )
    with workspace(docs.sparkSession) as scratch:
        corpus = CountedCorpus(
            scratch, docs.select(doc_id(), role.alias("role"), sanitized_text()), order
        )
        weights = learn_weights(scratch, corpus, order)
        train_tokens = corpus.train_tokens
        vocab_size = corpus.distinct_tokens + 1

        def score_shard(shard: Shard, replies: pa.Table) -> dict:
            estimates = list(_ngram_estimates(shard, replies, order, train_tokens))
            counts = (estimates[0][0] * train_tokens).round()
            starts = shard.edges[:-1]
            return {
                "doc_id": shard.doc_ids,
                "held_out": shard.roles == UNSEEN,
                "n_tokens": shard.lengths,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "train_tokens": np.full(len(starts), train_tokens),
                "base_score": np.add.reduceat(
                    np.log10((counts + 1) / (train_tokens + vocab_size)), starts
                ),
                "score": np.add.reduceat(
                    np.log10(_interpolate(estimates, weights, 1 / vocab_size)), starts
                ),
            }

        scored = corpus.map_shards(score_shard, _SCORE_SCHEMA)
        return materialize(
            scored.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)")),
            "scores",
        )

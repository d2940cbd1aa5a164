"""Tests for the interpolated n-gram language model, checked against an in-memory reference."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import sorted_records, values
from tests.llm.corpus import documents, lowercase_words, fold_of, with_edge_case_rows
from wattyard.llm import language_model, ngram_counts
from wattyard.llm.frames import in_fold
from wattyard.session import ScratchSpace


def generate_markov_text(seed):
    """Generate text from a second-order Markov chain with random noise."""
    rng, words = random.Random(seed), [0, 0]
    for _ in range(rng.randint(1, 120)):
        words.append(
            rng.randrange(40)
            if rng.random() < 0.3
            else (7 * words[-1] + 3 * words[-2] + 1) % 25
        )
    return " ".join(
        rng.choice("wW") + str(word) for word in words[2:]
    ) + f" rare{seed}" * (seed % 2)


def trigrams(text):
    tokens = ["<start> ", "<start> ", *lowercase_words(text), "<end> "]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    """Reference trigram model that stores its n-gram counts in dictionaries."""

    def __init__(self, texts):
        self.counts, self.contexts = Counter(), Counter()
        for trigram, count in Counter(
            ngram for text in texts for ngram in trigrams(text)
        ).items():
            for ngram in (trigram[2:], trigram[1:], trigram):
                self.counts[ngram] += count
                self.contexts[ngram[:-1]] += count
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1] + [
            "unknown"
        ]

    def bucket(self, ngram):
        context_count = self.contexts[ngram[:-1]]
        return int(2 * math.log2(context_count)) + 1 if context_count else 0

    def estimate(self, ngram):
        return self.counts[ngram] / self.contexts[ngram[:-1]]

    def probability(self, trigram, weights, uniform_prob):
        prob = uniform_prob
        for bucket_weights, ngram in zip(weights, (trigram[2:], trigram[1:], trigram)):
            if bucket := self.bucket(ngram):
                prob = (
                    bucket_weights[bucket] * self.estimate(ngram)
                    + (1 - bucket_weights[bucket]) * prob
                )
        return prob

    def learn(self, held_out, uniform_prob):
        """Fit interpolation weights per order and bucket by expectation-maximisation over all held-out tokens."""
        trigram_counts = Counter(ngram for text in held_out for ngram in trigrams(text))
        weights = []
        for n in (1, 2, 3):
            samples, bucket_weights = defaultdict(list), {}
            for trigram, count in trigram_counts.items():
                if bucket := self.bucket(trigram[-n:]):
                    lower_prob = self.probability(trigram, weights, uniform_prob)
                    samples[bucket].append(
                        (count, self.estimate(trigram[-n:]), lower_prob)
                    )
            for bucket in sorted(samples):
                (count, higher_prob, lower_prob), weight = (
                    np.array(samples[bucket]).T,
                    0.5,
                )
                for _ in range(1000):
                    expected_count = count @ (
                        weight
                        * higher_prob
                        / (weight * higher_prob + (1 - weight) * lower_prob)
                    )
                    weight = bucket_weights[bucket] = (expected_count + 0.5) / (
                        count.sum() + 1
                    )
            weights.append(
                np.interp(
                    range(language_model.BUCKETS),
                    list(bucket_weights),
                    list(bucket_weights.values()),
                )
            )
        return weights


@pytest.mark.parametrize("ratio_steps", [32, 4096])
def test_weights_and_scores_match_reference_within_histogram_resolution(
    spark, monkeypatch, ratio_steps
):
    monkeypatch.setattr(language_model, "_RATIO_STEPS", ratio_steps)
    learn_weights = language_model.learn_weights
    weights = []
    monkeypatch.setattr(
        language_model,
        "learn_weights",
        lambda *args: weights.extend(learn_weights(*args)) or weights,
    )
    monkeypatch.setattr(ngram_counts, "SHARD_BYTES", 2000)
    monkeypatch.setattr(ngram_counts, "HASHES_PER_RANGE", 10_000)
    docs = documents(
        spark, with_edge_case_rows([generate_markov_text(seed) for seed in range(400)])
    )
    result = sorted_records(language_model.score_documents(docs, in_fold(7, 2)))

    rows = values(
        docs.selectExpr("*", "pmod(xxhash64(doc_id), 10) = 0 as deleted"),
        "doc_id text deleted",
        by=None,
    )
    training = [
        (text, deleted)
        for doc_id, text, deleted in rows
        if doc_id is None or fold_of(doc_id, 7) != 2
    ]
    model = ReferenceModel(text for text, _ in training)
    retained_model = ReferenceModel(text for text, deleted in training if not deleted)
    train_tokens = model.contexts[()]
    vocab_size = len(model.vocabulary)
    reference_weights = retained_model.learn(
        (text for text, deleted in training if deleted), 1 / vocab_size
    )
    assert np.array(weights)[:, 1:] == pytest.approx(
        np.array(reference_weights)[:, 1:], abs=1 / ratio_steps
    )

    def compute_score(counts, mixture_weights):
        return sum(
            n * math.log10(model.probability(trigram, mixture_weights, 1 / vocab_size))
            for trigram, n in counts.items()
        )

    assert len(result) == len(rows)
    texts = {doc_id: text for doc_id, text, _ in rows}
    for row in result:
        counts = Counter(trigrams(texts[row["doc_id"]]))
        base_score = sum(
            n
            * math.log10((model.counts[trigram[2:]] + 1) / (train_tokens + vocab_size))
            for trigram, n in counts.items()
        )
        assert (row["n_tokens"], row["train_tokens"]) == (counts.total(), train_tokens)
        assert row["n_known"] == sum(
            n for trigram, n in counts.items() if model.counts[trigram[2:]]
        )
        assert row["base_score"] == pytest.approx(base_score)
        assert row["score"] == pytest.approx(compute_score(counts, weights))
        assert row["score"] == pytest.approx(
            compute_score(counts, reference_weights), rel=len(weights) / ratio_steps
        )

    for context in [("w1", "w8"), ("unknown", "w8"), ("<start> ", "<start> ")]:
        probabilities = (
            model.probability((*context, word), weights, 1 / vocab_size)
            for word in model.vocabulary
        )
        assert sum(probabilities) == pytest.approx(1)
    held_out_rows = [row for row in result if row["held_out"] and row["doc_id"] < 400]
    assert sum(row["score"] for row in held_out_rows) > 0.6 * sum(
        row["base_score"] for row in held_out_rows
    )


def test_map_shards_filters_to_deleted_split_and_limits_shards_per_task(
    spark, monkeypatch, plan
):
    monkeypatch.setattr(ngram_counts, "SHARD_BYTES", 1000)
    monkeypatch.setattr(ngram_counts, "GROUPS_PER_TASK", 2)
    docs = documents(
        spark, [generate_markov_text(seed) for seed in range(90)]
    ).selectExpr("*", "int(doc_id % 3) as role")
    with ScratchSpace(spark) as scratch:
        corpus = ngram_counts.CountedCorpus(scratch, docs, order=1)
        all_shards, deleted_split_shards = (
            corpus.map_shards(
                lambda shard, _: {"ids": [shard.doc_ids.to_pylist()]},
                "ids array<long>",
                only_deleted,
            )
            for only_deleted in (False, True)
        )
        assert sorted(
            doc_id for (ids,) in deleted_split_shards.collect() for doc_id in ids
        ) == list(range(ngram_counts.DELETED, 90, 3))
        shards_per_task = Counter(all_shards.select(F.spark_partition_id()).collect())
        assert shards_per_task.total() > 16 and max(shards_per_task.values()) <= 2
        assert plan(all_shards).count(") Exchange") == 2


def test_expectation_maximisation_recovers_true_mixture_weights():
    higher_prob = np.array([0.7, 0.3, 0.0])
    lower_prob = np.array([0.1, 0.4, 0.5])
    token_counts = np.concatenate(
        [
            1e6 * (weight * higher_prob + (1 - weight) * lower_prob)
            for weight in (0.2, 0.8)
        ]
    )
    weights = language_model.maximise_expectation(
        np.repeat([3, 5], 3), np.tile(higher_prob / lower_prob, 2), token_counts
    )
    assert weights[[0, 1, 3, 4, 5, 90]] == pytest.approx(
        [0, 0.2, 0.2, 0.5, 0.8, 0.8], abs=1e-3
    )


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    scores = language_model.score_documents(
        documents(spark, ["a b", None]), held_out=F.lit(True), order=2
    )
    assert values(scores, "n_tokens n_known base_score score", by="doc_id") == [
        (3, 0, 0, 0),
        (1, 0, 0, 0),
    ]


def test_empty_input(spark):
    assert language_model.score_documents(documents(spark, [])).collect() == []

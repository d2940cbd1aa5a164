"""Test rule counts against a reference implementation, and host filtering on synthetic hosts."""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import sorted_records, values
from tests.llm.corpus import (
    documents,
    generate_text,
    split,
    texts_by_id,
    with_edge_case_rows,
)
from wattyard.llm import rules
from wattyard.llm.text import Words


def reference_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        ),
    }


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "a a a ", "A\n", "é#", "\n", "\r"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_rule_counts_match_reference(texts):
    counts = rules.compute_rule_counts(pa.array(texts), Words(pa.array(texts)))
    for i, text in enumerate(texts):
        assert (
            reference_counts(text).items()
            <= {name: column[i] for name, column in counts.items()}.items()
        )


def test_apply_rules_rejects_entire_spam_host_but_keeps_small_host(spark):
    hosts = [(f"good{n}", 18, n % 4) for n in range(20)] + [
        ("spam", 30, 170),
        ("small", 1, 2),
    ]
    rows = [
        {
            "source": host,
            "text": generate_text((host, n), 30) if n < n_clean else "buy $$$ " * 10,
        }
        for host, n_clean, n_spam in hosts
        for n in range(n_clean + n_spam)
    ]
    threshold_text = " ".join([*"abcde", *map(str, range(40)), *"abcde"])
    rows += [
        {"source": "good0", "text": text}
        for text in (threshold_text, threshold_text.replace(" 7 ", " "))
    ]
    docs_df = documents(spark, with_edge_case_rows(rows))
    result = sorted_records(rules.apply_rules(docs_df))
    texts = texts_by_id(docs_df)
    assert len(result) == docs_df.count()
    for row in result:
        counts = reference_counts(texts[row["doc_id"]])
        assert counts.items() <= row.items()
        assert row["base_failed"] == (
            counts["n_words"] < 10
            or 100 * counts["n_repeat_words"] > 20 * counts["n_words"]
        )
        if row["host"] is not None:
            assert row["kept"] == (not row["base_failed"] and row["host"] != "spam")


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(5, 200, 5000)
    hosts_df = spark.createDataFrame(
        pa.table(
            {
                "documents": doc_counts,
                "failures": rng.binomial(doc_counts, rng.beta(2, 8, 5000)),
            }
        )
    )
    assert rules.fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize("seed", range(6))
def test_large_failing_host_is_rejected_despite_long_tail_of_small_hosts(spark, seed):
    rng = np.random.default_rng(seed)
    hosts = np.repeat(np.arange(20_001), [10_000, *rng.integers(1, 4, 20_000)])
    failure_mask = np.where(
        hosts == 0, np.arange(len(hosts)) < 9000, rng.random(len(hosts)) < 0.1
    )
    checked_df = spark.createDataFrame(
        pa.table(
            {"host": hosts, "failed_rules": [["rule"] * int(f) for f in failure_mask]}
        )
    )
    rejected_df = rules.evaluate_hosts(checked_df).filter("not host_kept")
    assert values(rejected_df, "host host_failure_rate", by=None) == [
        (0, pytest.approx(0.9, abs=0.01))
    ]


def test_host_failure_rates_shrink_toward_maximum_likelihood_prior(spark):
    host_counts = [
        (40, 2),
        (25, 9),
        (60, 3),
        (3, 3),
        (1, 0),
        (200, 150),
        (12, 1),
        (30, 6),
    ]

    def log_likelihood(prior):
        def log_beta(alpha, beta):
            return math.lgamma(alpha) + math.lgamma(beta) - math.lgamma(alpha + beta)

        return sum(
            log_beta(prior[0] + n_failed, prior[1] + n_docs - n_failed)
            - log_beta(*prior)
            for n_docs, n_failed in host_counts
        )

    alpha, beta = max(
        itertools.product(np.geomspace(0.2, 5, 300).tolist(), repeat=2),
        key=log_likelihood,
    )
    rows = [
        {
            "source": str(host),
            "text": "too short" if n < n_failed else generate_text((host, n), 20),
        }
        for host, (n_docs, n_failed) in enumerate(host_counts)
        for n in range(n_docs)
    ]
    rates = dict(
        values(
            rules.apply_rules(documents(spark, rows)), "host host_failure_rate", by=None
        )
    )
    expected = {
        str(host): (n_failed + alpha) / (n_docs + alpha + beta)
        for host, (n_docs, n_failed) in enumerate(host_counts)
    }
    assert rates == pytest.approx(expected, abs=0.003)


def test_empty_input_returns_no_rows(spark):
    assert rules.apply_rules(documents(spark, [])).collect() == []

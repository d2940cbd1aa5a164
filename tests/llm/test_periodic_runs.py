"""Tests for periodic run detection on synthetic texts, checked against a brute-force search over all periods."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import sorted_records
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    split,
    texts_by_id,
    with_edge_case_rows,
)
from wattyard.llm import ntt, periodic_runs, queries
from wattyard.llm.text import Words

PERIODIC_TEXTS = st.recursive(
    st.text("abc", min_size=1, max_size=3),
    lambda inner: st.builds(
        lambda parts, n: "".join(parts) * n,
        st.lists(inner, max_size=3),
        st.integers(1, 9),
    ),
    max_leaves=6,
)


def reference_runs(words, min_words=6, min_repeats=4):
    codes = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        ).reshape(-1, 2)
        meets_min_length = edges[:, 1] - edges[:, 0] + period >= max(
            min_words, min_repeats * period
        )
        for start, end in edges[meets_min_length].tolist():
            periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(words):
    runs = reference_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    start, length, period = max(
        runs, key=lambda run: run[1] / run[2], default=[None] * 3
    )
    serialised_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    return {
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": period and 1000 * length // period,
        "runs_sha256": hashlib.sha256(serialised_runs.encode()).hexdigest(),
        "collapsed_sha256": hashlib.sha256(collapsed_text.encode()).hexdigest(),
    }


def find_runs_per_text(texts, *thresholds):
    text_indices, *runs = periodic_runs.find_runs(
        Words(pa.array([" ".join(text) for text in texts])), *thresholds
    )
    return [
        list(zip(*(column[text_indices == i].tolist() for column in runs)))
        for i in range(len(texts))
    ]


@pytest.mark.parametrize("length", [1, 2, 64])
def test_ntt_correlation_is_exact(length):
    blocks, windows = np.split(
        np.random.default_rng(0).integers(ntt.PRIME, size=(3 * length, 3)), [length]
    )
    expected = [
        (blocks.astype(object) * windows[shift : shift + length]).sum(axis=0)
        for shift in range(length)
    ]
    assert (
        ntt.correlate(blocks, windows).tolist()
        == (np.array(expected) % ntt.PRIME).tolist()
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(PERIODIC_TEXTS, max_size=4), min_size=1, max_size=3),
    st.integers(1, 9),
    st.integers(3, 5),
)
def test_nested_and_overlapping_runs(parts, min_words, min_repeats):
    texts = [list("".join(text)[:1500]) for text in parts]
    assert find_runs_per_text(texts, min_words, min_repeats) == [
        reference_runs(text, min_words, min_repeats) for text in texts
    ]


def test_min_run_length_boundary_across_periods_and_offsets():
    cases = [
        (start, 4 * period - shortfall, period)
        for period in range(2, 20)
        for start in range(36)
        for shortfall in (0, 1)
    ]
    texts = [
        [*map(str, range(-start, 0)), *(str(n % period) for n in range(size))]
        for start, size, period in cases
    ]
    assert find_runs_per_text(texts) == [
        [case] if case[1] == 4 * case[2] else [] for case in cases
    ]


def test_nearly_periodic_repeat_units():
    rng = random.Random(0)
    units = [
        rng.choice(["a", "ab", "aab"]) * rng.randrange(1, 40)
        + rng.choice(["b", "c", "ba"])
        for _ in range(400)
    ]
    texts = [
        list(
            (unit * 6)[rng.randrange(len(unit)) :][
                : 4 * len(unit) + rng.randrange(-1, 9)
            ]
        )
        for unit in units
    ]
    texts = [
        [*"a" * rng.randrange(60), *text, *"ab" * rng.randrange(30)] for text in texts
    ]
    assert find_runs_per_text(texts) == [reference_runs(text) for text in texts]


def test_modular_collisions_cause_no_false_positives_or_negatives(monkeypatch):
    monkeypatch.setattr(ntt, "PRIME", 257)
    rng = random.Random(1)
    units = [
        rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(1, 100))
        for _ in range(300)
    ]
    texts = [[*rng.choices("xyz", k=9), *unit * 5] for unit in units]
    assert find_runs_per_text(texts) == [reference_runs(text) for text in texts]


def test_nested_runs_in_very_long_text():
    inner_runs = [(60_001 * i, 60_000, 1) for i in range(4)]
    assert find_runs_per_text([("a" * 60_000 + "b") * 4]) == [
        [inner_runs[0], (0, 240_004, 60_001), *inner_runs[1:]]
    ]


def test_run_report_handles_repeats_ties_and_edge_case_rows(spark):
    texts = [
        f"{generate_text(n, 20)} {(generate_text(n, 1 + n, 'de') + ' ') * (3 + n % 4)}{generate_text(n, 5)}"
        for n in range(40)
    ]
    texts += [
        "x x x x x x a b a b a b a b a b a b",
        "a a a a a",
        "A a A a a a",
        ("é é é é é é\tb\n" * 4),
    ]
    docs = documents(spark, with_edge_case_rows(texts))
    result = sorted_records(queries.run_report(docs))
    words_by_id = {doc_id: split(text) for doc_id, text in texts_by_id(docs).items()}
    assert len(result) == docs.count()
    for row in result:
        if len(doc_words := words_by_id[row.pop("doc_id")]) < 10_000:
            assert row == reference_report(doc_words)
        else:
            assert list(row.values())[:5] == [1, 0, 900_000, 2, 450_000_000]


def test_collapse_runs_preserves_whitespace(spark):
    row = collect_by_id(
        periodic_runs.collapse_runs(
            documents(spark, ["Hi!\n\nbuy  now buy now buy now buy now buy\nBye"])
        )
    )[0]
    assert (row["text"], row["n_words"], row["n_dropped"]) == (
        "Hi!\n\nbuy  now Bye",
        11,
        7,
    )


def test_empty_input(spark):
    assert periodic_runs.collapse_runs(documents(spark, [])).collect() == []

"""Tests for the parity-sketch Jaccard join, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import values
from tests.llm.corpus import (
    documents,
    lowercase_words,
    generate_text,
    split,
    texts_by_id,
    with_edge_case_rows,
)
from wattyard.llm import jaccard, sketches


def build_shingle_sets(texts, width):
    shingles = {}
    for doc_id, words in (
        (doc_id, lowercase_words(text))
        for doc_id, text in texts.items()
        if doc_id is not None
    ):
        shingles[doc_id] = {
            tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
        } - {()}
    return shingles


def brute_force_similar_pairs(shingles, threshold_pct):
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in overlaps
        if overlap and 100 * overlap >= threshold_pct * union
    }


def brute_force_components(texts, width, threshold_pct):
    shingles = build_shingle_sets(texts, width)
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and components[a] != components[b]
            and 100 * overlap >= threshold_pct * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if component_id == high else component_id
                for doc_id, component_id in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"new{rng.random()}"] * rng.randint(
            0, 1
        )
    return words


def make_near_duplicate_groups():
    """Generate near-threshold groups at varied text lengths, an edit chain, shared boilerplate and a large cluster."""
    rng, texts = random.Random(5), []
    for size in (12, 20, 34, 66, 130, 258, 1030):
        base = split(generate_text(size, size))
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 2 + size // 30))
            for _ in range(12)
        ]
        texts += [
            base[: size - n_removed]
            for n_removed in (1, size // 10, size // 5, size // 4)
        ]
    chain_words = split(generate_text("chain", 200))
    texts += [chain_words := apply_random_edits(rng, chain_words, 3) for _ in range(25)]
    texts += [
        split(generate_text("boilerplate", 100))
        + split(generate_text(seed, 2 + seed % 20))
        for seed in range(120)
    ]
    texts += [
        apply_random_edits(rng, split(generate_text("crowd", 100)), 2)
        for _ in range(150)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts] + [
        "ONE",
        "é 🔋\x00",
        "a b",
        "A\n\nB",
        "b a",
    ]


@pytest.mark.parametrize(("width", "percent", "probes"), [(3, 90, 8), (5, 80, 1000)])
def test_connected_components_match_brute_force(
    spark, monkeypatch, width, percent, probes
):
    monkeypatch.setattr(jaccard, "TILE", 16)
    monkeypatch.setattr(jaccard, "PROBES", probes)
    docs = documents(spark, with_edge_case_rows(make_near_duplicate_groups()))
    actual = values(
        jaccard.near_duplicates(docs, width, percent / 100),
        "doc_id n_shingles component_id",
        by="doc_id",
    )
    assert actual == brute_force_components(texts_by_id(docs), width, percent)
    assert 30 < len({component_id for *_, component_id in actual}) < len(actual) - 100


def test_similarity_join_matches_brute_force_without_expanding_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE", 16)
    texts = make_near_duplicate_groups()
    docs = documents(spark, with_edge_case_rows(texts + texts[:40]))
    members, links = jaccard.similarity_join(docs, 3, 0.9)
    shingles = build_shingle_sets(texts_by_id(docs), 3)
    expected = brute_force_similar_pairs(shingles, 90)
    class_ids = {doc_id: doc_id for doc_id in shingles} | {
        b: a for (a, b), similarity in reversed(expected.items()) if similarity == 1
    }
    degrees = Counter(chain.from_iterable(expected))
    assert values(members, "doc_id n_shingles class_id n_links", by="doc_id") == [
        (doc_id, len(shingles[doc_id]), class_ids[doc_id], degrees[doc_id])
        for doc_id in sorted(shingles)
    ]
    class_links = {
        (*sorted((class_ids[a], class_ids[b])), similarity)
        for (a, b), similarity in expected.items()
        if similarity < 1
    }
    assert sorted(map(tuple, links.collect())) == sorted(class_links)
    assert 100 < len(class_links) < len(expected)


def test_similarity_equal_to_threshold_links_across_size_bands(spark):
    sizes = [("a", 70), ("a", 63), ("b", 70), ("b", 62)]
    texts = [" ".join(f"{group}{n}" for n in range(size)) for group, size in sizes]
    assert values(
        jaccard.near_duplicates(documents(spark, texts), 1, 0.9),
        "component_id",
        by="doc_id",
    ) == [0, 0, 2, 3]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1), unique=True, min_size=8, max_size=80),
    st.integers(0, 4),
    st.integers(1, 4),
)
def test_similar_sets_pass_sketch_and_blocking_key_filters(
    hashes, n_only_first, n_only_second
):
    first, second = (
        np.array(sorted(subset), np.uint64)
        for subset in (hashes[:-n_only_second], hashes[n_only_first:])
    )
    differing_bits = np.unpackbits(
        (
            sketches.build_folded_sketch(first, 2)
            ^ sketches.build_folded_sketch(second, 2)
        ).view(np.uint8)
    )
    assert differing_bits.sum() <= n_only_first + n_only_second
    if 5 * (len(hashes) - n_only_first - n_only_second) >= 4 * len(hashes):
        band = sketches.size_band(min(len(first), len(second)))
        keys, spare_key_counts = zip(
            *(
                sketches.block_keys(subset, band, Fraction(4, 5))
                for subset in (first, second)
            )
        )
        assert min(np.isin(*keys).sum(), np.isin(*keys[::-1]).sum()) > max(
            spare_key_counts
        )


def test_near_duplicates_empty_input(spark):
    assert jaccard.near_duplicates(documents(spark, [])).collect() == []


def test_similarity_join_empty_input(spark):
    assert [df.collect() for df in jaccard.similarity_join(documents(spark, []))] == [
        [],
        [],
    ]

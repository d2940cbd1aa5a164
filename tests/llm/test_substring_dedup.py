"""Test the FM-index and substring deduplication against brute-force searches on synthetic texts."""

import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    split,
    texts_by_id,
    with_edge_case_rows,
)
from wattyard.llm import queries, substring_dedup
from wattyard.llm.fm_index import FmIndex, WaveletTree
from wattyard.llm.text import lengths_to_offsets


def reference_removal_masks(texts, width):
    """Map each document ID to a mask of the words covered by an n-gram that also occurs under a lower ID."""
    seen_hashes, masks = set(), {}
    for doc_id in sorted(texts):
        words = split(texts[doc_id])
        ngram_hashes = [
            hash(tuple(words[start : start + width]))
            for start in range(len(words) - width + 1)
        ]
        masks[doc_id] = np.zeros(len(words), bool)
        for start in (
            start
            for start, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen_hashes
        ):
            masks[doc_id][start : start + width] = True
        seen_hashes.update(ngram_hashes)
    return masks


def assert_removal_matches_reference(docs_df, width, **options):
    texts = {
        doc_id: text
        for doc_id, text in texts_by_id(docs_df).items()
        if doc_id is not None
    }
    result = (
        substring_dedup.remove_repeated_passages(docs_df, width, **options)
        .toArrow()
        .to_pylist()
    )
    expected = reference_removal_masks(texts, width)
    assert sorted(row["doc_id"] for row in result) == list(expected)
    for row in result:
        words, mask = split(texts[row["doc_id"]]), expected[row["doc_id"]]
        assert (row["n_words"], row["n_removed"]) == (len(words), mask.sum())
        assert split(row["text"]) == [
            word for word, is_removed in zip(words, mask) if not is_removed
        ]
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        assert [
            span[field] for span in row["removed"] for field in ("start", "end")
        ] == boundaries
        assert all(span["source"] < row["doc_id"] for span in row["removed"])
    return sum(row["n_removed"] for row in result)


@settings(deadline=None)
@given(st.lists(st.integers(0, 70), min_size=1, max_size=80))
def test_wavelet_tree_range_minimum_and_count_match_brute_force(numbers):
    tree = WaveletTree(np.array(numbers))
    ranges = np.array(np.triu_indices(len(numbers) + 1, 1))
    assert tree.least(ranges).tolist() == [
        min(numbers[start:end]) for start, end in ranges.T
    ]
    starts, ends = tree.leaves(np.full(ranges.shape[1], numbers[0]), ranges)
    assert (ends - starts).tolist() == [
        numbers[start:end].count(numbers[0]) for start, end in ranges.T
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.text("abc", max_size=25), st.integers(0, 5)),
        min_size=1,
        max_size=8,
    )
)
def test_matching_statistics_return_longest_matches_in_earlier_sequences(docs):
    symbols = np.array(
        [ord(letter) - ord("a") for text, _ in docs for letter in text], np.int32
    )
    offsets = lengths_to_offsets([len(text) for text, _ in docs])
    doc_ids = np.array([doc_id for _, doc_id in docs])
    lengths, sources = FmIndex(symbols, offsets, doc_ids).matching_statistics(
        symbols, offsets[:-1], offsets[1:], doc_ids
    )
    expected = []
    for text, doc_id in docs:
        for start in range(len(text)):
            ends = range(start + 1, len(text) + 1)
            matches = [
                (start - end, other_id)
                for end in ends
                for other_text, other_id in docs
                if other_id < doc_id and text[start:end] in other_text
            ]
            expected.append(min(matches, default=(0, 0)))
    assert list(zip(-lengths, sources)) == expected


def test_dedup_handles_duplicate_documents_shared_passages_and_edge_cases(spark):
    passage = split(generate_text("passage", 120))
    repetitive_text = "round and round " * 200
    texts = [generate_text(seed, 200) for seed in range(30)]
    texts += [
        " ".join(
            [
                generate_text(n, 30 + n, "de"),
                *passage[n : n + 45 + n],
                generate_text(n, 9, "fr"),
            ]
        )
        for n in range(30)
    ]
    texts += [
        texts[3],
        texts[4].replace(" ", "\t\n "),
        texts[5].upper(),
        repetitive_text,
        f"so {repetitive_text}",
        "long text " * 25,
    ]
    texts += [
        f"{generate_text('own', 80)} {generate_text('own', 80)}",
        generate_text("twice"),
        generate_text("no id"),
        *[texts[6]] * 150,
    ]
    assert (
        assert_removal_matches_reference(
            documents(spark, with_edge_case_rows(texts)), 50
        )
        > 900_000
    )


@pytest.mark.parametrize(("width", "shard_words"), [(1, 10), (7, 60), (12, 100_000)])
def test_small_vocabulary_dedup_matches_reference_across_shard_sizes(
    spark, width, shard_words
):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("aab", k=rng.randrange(70))) for _ in range(60)]
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(rng.sample(range(-99, 99), 60), texts)
    ]
    assert (
        assert_removal_matches_reference(
            documents(spark, rows), width, shard_words=shard_words
        )
        > 0
    )


def test_boilerplate_in_every_document_does_not_cause_shard_skew(spark, monkeypatch):
    def search_spy(passages, width, shards, search=substring_dedup._search):
        max_anchor_counts.append(
            passages.groupBy("passage.anchor").count().agg({"count": "max"}).first()[0]
            or 0
        )
        return search(passages, width, shards)

    max_anchor_counts = []
    monkeypatch.setattr(substring_dedup, "_search", search_spy)
    texts = [
        f"{generate_text(n, 40)} {generate_text('line', 45 + n % 2 * 10)} {generate_text(n, 40, 'de')}"
        for n in range(300)
    ]
    assert (
        assert_removal_matches_reference(documents(spark, texts), 50, shard_words=4000)
        >= 149 * 55
    )
    assert len(max_anchor_counts) == 2 and max(max_anchor_counts) <= 4000 / 4 / 50


def test_dedup_preserves_remaining_whitespace_and_records_source_document(spark):
    result = collect_by_id(
        substring_dedup.remove_repeated_passages(
            documents(spark, ["x", "a b c", " é\n\na  b c\td\n"]), 3
        )
    )
    assert (result[2]["text"], result[2]["removed"]) == (
        " é\n\nd\n",
        [{"start": 1, "end": 4, "source": 1}],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        substring_dedup.remove_repeated_passages(documents(spark, [])).collect() == []
    )


def test_repeated_passages_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)

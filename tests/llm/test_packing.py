"""Tests for token chunking against the reference tokenizer, and for packing against its bounds and the exact optimum."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.building import sorted_records, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from wattyard.llm import packing, queries, tokens

FRAGMENTS = [
    *" \n\t\x0b\x1c\u00a0.,!$'-7aZßÉÿªµİΣ\u0301\u030c🔋",
    "J",
    "'s",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def ids(id_bytes):
    return np.frombuffer(id_bytes, "<u4").tolist()


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate(loads)
        if load + first <= capacity
    ]
    return min(
        optimal_bin_count(rest, capacity, option)
        for option in [*options, (*loads, first)]
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 100)
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(name))
    encode = tokens.build_text_encoder(tokenizer.to_str())

    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
    def assert_same_token_ids(text):
        assert (
            ids(*encode(pa.array([text])))
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_same_token_ids()


@settings(deadline=None)
@given(st.lists(st.integers(1, 21), min_size=1, max_size=7), st.sampled_from([21, 24]))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins = packing.best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        packing.lower_bound(np.array(lengths), capacity)
        <= optimal_bin_count(lengths, capacity)
        <= bins.max() + 1
    )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([34] * 30, 15), ([70] * 4 + [40] * 4, 6), ([51] * 9, 9)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert packing.lower_bound(np.array(lengths), 100) == bins > -(-sum(lengths) // 100)


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert packing.best_fit_decreasing(np.array([1, 12, 10, 9]), 20).tolist() == [
        1,
        0,
        1,
        1,
    ]


def test_packed_sequences_preserve_all_tokens(spark):
    path = tokens.resolve_tokenizer_path(queries.TOKENIZER)
    texts = [
        *(generate_text(seed, 3 * seed) for seed in range(40)),
        *EDGE_CASE_TEXTS[:-1],
        "a " * 63,
        "a " * 64,
        "b " * 20_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    docs = documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    tokenizer = Tokenizer.from_file(path)
    expected = []
    actual = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, token_ids[start : start + 64])
            for start in range(0, len(token_ids), 64)
        ]

    packed_df = packing.pack(
        tokens.tokenize_into_chunks(docs, path, 64), 64, pieces_per_partition=100
    )
    sequences = {
        sequence_id: ids(id_bytes)
        for sequence_id, id_bytes in values(
            packing.assemble_sequences(packed_df), "sequence_id ids", None
        )
    }
    for chunk in sorted_records(packed_df):
        chunk_tokens = sequences[chunk["sequence_id"]][chunk["offset"] :][
            : chunk["length"]
        ]
        actual.append((chunk["doc_id"], chunk["piece"], chunk["start"], chunk_tokens))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert max(map(len, sequences.values())) == 64


def test_splits_long_text_into_full_sequences_and_remainder(spark):
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(queries.TOKENIZER))
    encoded = tokenizer.encode(EDGE_CASE_TEXTS[-1], add_special_tokens=False)
    packed_df = packing.pack(
        queries.document_pieces(documents(spark, EDGE_CASE_TEXTS[-1:])),
        queries.SEQUENCE_TOKENS,
    )
    chunks = [ids(chunk) for chunk in values(packed_df, "ids", by="piece")]
    assert [token for chunk in chunks for token in chunk] == [*encoded.ids, 0]
    assert {len(chunk) for chunk in chunks[:-1]} == {queries.SEQUENCE_TOKENS}


def test_exchanges_reduce_sequence_count_and_partition_bounds_hold(spark):
    rng = random.Random(1)
    chunks = spark.createDataFrame(
        pa.table(
            {"length": [rng.randint(10, 90) for _ in range(600)], "row": [0] * 600}
        )
    )
    baseline, exchanged = (
        sorted_records(packing.pack(chunks, 100, pieces_per_partition=30, exchanges=n))
        for n in (0, 3)
    )
    assert len({row["sequence_id"] for row in exchanged}) < len(
        {row["sequence_id"] for row in baseline}
    )
    partitions = defaultdict(list)
    for row in exchanged:
        partitions[
            row["partition_id"],
            row["partition_sequences"],
            row["partition_lower_bound"],
        ].append(row)
    for (_, n_sequences, lower_bound), rows in partitions.items():
        assert (
            sum(row["length"] for row in rows) / 100
            <= lower_bound
            <= n_sequences
            == len({r["sequence_id"] for r in rows})
        )
    assert len(exchanged) == 600


def test_full_length_chunks_get_separate_sequences(spark):
    packed_df = packing.pack(
        spark.createDataFrame(pa.table({"length": [8, 3, 8, 5, 8]})), 8
    )
    actual = values(
        packed_df,
        "length offset partition_sequences partition_lower_bound sequence_id",
        by="length",
    )
    assert [row[:-1] for row in actual] == [
        (3, 0, 1, 1),
        (5, 3, 1, 1),
        *[(8, 0, 1, 1)] * 3,
    ]
    assert actual[0][-1] == actual[1][-1] and len({row[-1] for row in actual}) == 4


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack(spark.range(1, 10).toDF("length"), 8)


def test_empty_input(spark):
    assert queries.pack_documents(documents(spark, [])).collect() == []

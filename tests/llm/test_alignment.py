"""Test token alignment against a reference implementation that runs both tokenizers on full texts."""

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.building import sorted_records, values
from tests.llm.corpus import SYLLABLES, documents, generate_text, with_edge_case_rows
from wattyard.llm import alignment, queries, tokens

FILES = [tokens.resolve_tokenizer_path(name) for name in queries.ALIGNED_TOKENIZERS]
FRAGMENTS = [*" \n\t\r\x00\x1c\x85\u00a0\u180e\u2003▁\u3000\ufeff'sà語🔋1."]
FRAGMENTS += ["  ", "the", "<s>", "<|endoftext|>", "<0x41>"]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(FILES[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=FILES[1])


@cache
def aligner(by_word):
    token_aligner = alignment.Aligner(
        Path(FILES[0]).read_text("utf-8"), Path(FILES[1]).read_bytes()
    )
    assert token_aligner.by_word
    token_aligner.by_word = by_word
    return token_aligner


def reference_groups(text):
    """Align both token lists with a two-pointer merge, always advancing the one with the smaller byte offset."""
    tokenizer_a, tokenizer_b = libraries()
    encoding_a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_b = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(ids_b, tokenizer_b.id_to_piece(ids_b))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return []
    tokens_b = zip(ids_b, accumulate(map(len, pieces)))
    groups = []
    group = {"a": [], "b": []}
    end_b = 0
    for id_a, end_a in zip(encoding_a.ids, accumulate(map(len, encoding_a.tokens))):
        group["a"].append(id_a)
        while end_b < end_a:
            id_b, end_b = next(tokens_b)
            group["b"].append(id_b)
        if end_b == end_a:
            groups.append(group)
            group = {"a": [], "b": []}
    return groups


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group.values()) for group in groups
    )


def reference_report(docs):
    aligned = [
        (row["doc_id"], reference_groups(row["text"]))
        for row in sorted_records(docs.select("doc_id", "text"), "doc_id")
    ]
    link_counts = Counter(
        (group["a"][-1], group["b"][-1]) for _, groups in aligned for group in groups
    )
    max_counts = Counter()
    for (_, id_b), count in link_counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    for doc_id, groups in aligned:
        links = [(group["a"][-1], group["b"][-1]) for group in groups]
        yield {
            "doc_id": doc_id,
            "n_a": sum(len(group["a"]) for group in groups),
            "n_b": sum(len(group["b"]) for group in groups),
            "n_groups": len(groups),
            "n_links": len(links),
            "n_best": sum(link_counts[link] == max_counts[link[1]] for link in links),
            "count_sum": sum(link_counts[link] for link in links),
            "groups_sha256": (
                hashlib.sha256(serialize_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        }


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1),
    st.booleans(),
)
def test_per_word_and_full_text_alignment_match_reference(texts, by_word):
    groups = alignment.AlignmentGroups(aligner(by_word).align(pa.array(texts)))
    assert groups.texts().to_pylist() == [
        serialize_groups(reference_groups(text)) for text in texts
    ]


def test_word_cache_eviction_does_not_change_alignment(monkeypatch):
    monkeypatch.setattr(alignment, "CACHED_WORDS", 50)
    for seed in range(5):
        texts = pa.array([generate_text(seed, 100)])
        assert aligner(True).align(texts) == aligner(False).align(texts)
    assert len(aligner(True)._known) <= 150


def test_query_matches_reference_on_edge_cases(spark, tmp_path):
    texts = (
        [generate_text(seed, 50, lang) for seed in range(5) for lang in SYLLABLES]
        + FRAGMENTS
        + ["a ▁ b"]
    )
    docs = documents(spark, with_edge_case_rows(texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted_records(
        queries.token_alignments(spark, str(tmp_path)), by="doc_id"
    ) == list(reference_report(docs))


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = list(reference_report(queries.read_table(spark, sample_dir)))
    assert (
        sorted_records(queries.token_alignments(spark, sample_dir), by="doc_id")
        == expected
    )


def test_groups_unpack_into_lists(spark):
    texts = ["Unbelievable 1984 🔋", None, generate_text(0)]
    aligned_df = alignment.align_tokens(documents(spark, texts), *FILES).withColumn(
        "groups", alignment.group_lists()
    )
    assert values(aligned_df, "groups", by="doc_id") == [
        reference_groups(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("counted", "rated"),
    [(["14", "24"], [(1, 1), (1, 1)]), (["14", "14"], [(1, 2), (0, 0)])],
)
def test_tied_links_all_rank_best_and_unseen_links_score_zero(spark, counted, rated):
    link_counts = alignment.count_links(
        alignment.align_tokens(documents(spark, counted), *FILES)
    )
    aligned_df = alignment.align_tokens(documents(spark, ["14", "24"]), *FILES)
    assert (
        values(
            alignment.score_links(aligned_df, link_counts),
            "n_best count_sum",
            by="doc_id",
        )
        == rated
    )


def test_empty_input_returns_no_rows(spark):
    assert alignment.align_corpus(documents(spark, []), *FILES).collect() == []

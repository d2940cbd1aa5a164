"""Tests for exact deduplication, checked against direct text comparison."""

import hashlib
import re
from collections import Counter

import duckdb
import pytest

from tests.building import sorted_records, values
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from wattyard.llm import exact_dedup, queries

BASE = generate_text("base", 900)
VARIANTS = [
    BASE,
    BASE.replace(" ", "\t \n"),
    f" {BASE}",
    f"\n\n{BASE}",
    BASE.upper(),
    BASE + ".",
    BASE + BASE,
    "...",
]


def normalise_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_duplicates_by_normalised_text(spark):
    docs = documents(
        spark,
        with_edge_case_rows(
            [*VARIANTS, *["much copied"] * 300, {"doc_id": None, "text": BASE}]
        ),
    )
    rows = [
        (doc_id, normalise_whitespace(text))
        for doc_id, text in values(docs, "doc_id text", by=None)
    ]
    expected = []
    for text, size in Counter(text for _, text in rows).items():
        ids = sorted(
            (doc_id for doc_id, doc_text in rows if doc_text == text),
            key=lambda doc_id: (doc_id is None, doc_id),
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], size, rank == 0, digest) for rank, doc_id in enumerate(ids)
        ]
    assert Counter(
        tuple(row.values())
        for row in sorted_records(exact_dedup.exact_duplicates(docs))
    ) == Counter(expected)


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    texts = [BASE, f"Something new. {BASE}", "x" * 5000, ""]
    chunks = values(
        exact_dedup.chunk_texts(documents(spark, texts), chunk_bytes=256),
        "chunks",
        by="doc_id",
    )
    assert ["".join(doc_chunks) for doc_chunks in chunks] == [
        normalise_whitespace(text) for text in texts
    ]
    assert len(chunks[0]) > 8 and len(set(chunks[0]) - set(chunks[1])) <= 1


def test_chunk_identifiers_are_widened_on_collision(spark):
    docs = documents(spark, [str(i) for i in range(300)])
    recipes = values(
        exact_dedup.build_chunk_recipes(docs, identifier_bytes=(1, 8)),
        "recipe",
        by=None,
    )
    assert len({identifier for (identifier,) in recipes}) == 300
    with pytest.raises(RuntimeError, match="share an identifier"):
        exact_dedup.build_chunk_recipes(docs, identifier_bytes=(1,))


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


def test_empty_input(spark):
    assert exact_dedup.exact_duplicates(documents(spark, [])).collect() == []

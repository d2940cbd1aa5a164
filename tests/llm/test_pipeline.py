"""Tests for the corpus pipeline stages, in isolation and end to end."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.building import values
from tests.llm.corpus import SCHEMA, documents, generate_text, with_edge_case_rows
from wattyard.llm import queries, tokens

CLEAN = [
    {"text": generate_text(i, 150, lang), "lang": lang, "source": "abc"[i % 3]}
    for i, lang in enumerate(["en", "fr"] * 30)
]
EXACT_DUPLICATE = CLEAN[3] | {"text": CLEAN[3]["text"].replace(" ", "\n ")}
NEAR_DUPLICATE = CLEAN[4] | {"text": CLEAN[4]["text"] + " and a few more words"}
#: IDs 60 and 61 are the exact and near duplicates; 62 to 69 are the edge-case texts.
ROWS = with_edge_case_rows([*CLEAN, EXACT_DUPLICATE, NEAR_DUPLICATE])
STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [62, 63, 64, 68]),
        ("exact_dedup", [60, 63, None, -1]),
        ("jaccard_join", [60, 61, None, -1]),
    ],
)
def test_filter_stage_drops_only_expected_rows(spark, name, dropped):
    docs = documents(spark, ROWS)
    filtered = STAGES[name](spark, docs, "unused").toArrow()
    assert filtered.column_names == SCHEMA.names
    assert Counter(filtered["doc_id"].to_pylist()) + Counter(dropped) == Counter(
        values(docs, "doc_id", by=None)
    )


def test_mixing_stage_upsamples_and_drops_documents(spark):
    mixed = STAGES["source_mixing"](
        spark, documents(spark, [*CLEAN, None]), "unused"
    ).toArrow()
    assert mixed.column_names == SCHEMA.names
    assert Counter(mixed["source"].to_pylist()) == pytest.approx(
        {"a": 40, "b": 100 / 3, "c": 50 / 3}, abs=1
    )
    assert set(Counter(mixed["doc_id"].to_pylist()).values()) == {1, 2}


def test_mixing_stage_deduplicates_by_id_and_drops_null_ids_and_blank_texts(spark):
    rows = with_edge_case_rows(
        [{"doc_id": -1, "text": "a lesser text", "source": "a"}], source="a"
    )
    rows += [{"doc_id": 99, "text": "other words " * 600_000, "source": "b"}]
    mixed = values(
        STAGES["source_mixing"](spark, documents(spark, rows), "unused"),
        "doc_id text",
        by=None,
    )
    assert Counter(doc_id for doc_id, _ in mixed) == dict.fromkeys(
        [-1, 4, 5, 6, 7, 8], 2
    ) | {99: 1}
    assert dict(mixed)[-1] == generate_text("twice")


def test_packing_stage_preserves_all_tokens_of_edge_case_rows(spark):
    docs = documents(spark, with_edge_case_rows([]))
    expected = Counter()
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(queries.TOKENIZER))
    for doc_id, text in values(docs, "doc_id text", by=None):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.update(
            (doc_id, start, ids[start : start + 2048].tobytes())
            for start in range(0, len(ids), 2048)
        )
    packed_df = STAGES["best_fit_packing"](spark, docs, "unused")
    sequence_lengths = Counter()
    assert Counter(values(packed_df, "doc_id start ids", by=None)) == expected
    for sequence_id, offset, length in values(
        packed_df, "sequence_id offset length", by="offset"
    ):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_pipeline_packs_documents_that_pass_all_stages(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    chunks = values(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id offset length", by=None
    )
    assert {doc_id for doc_id, *_ in chunks} == (
        set(range(-1, 70)) - {60, 61, 62, 63, 64, 68} if rows else set()
    )
    assert all(offset + length <= 2048 for _, offset, length in chunks)

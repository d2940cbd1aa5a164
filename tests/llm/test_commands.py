"""Test the command-line interfaces of the corpus operators and the pipeline."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.building import sorted_records, values
from tests.llm.corpus import documents, generate_text
from wattyard.llm import __main__ as command
from wattyard.llm import queries, tokens


@pytest.fixture
def run_on(spark, tmp_path, output, monkeypatch):
    """Return a function that runs a CLI module on the given documents without reconfiguring the test session."""

    def run(module, rows, *args):
        monkeypatch.setattr(module, "build_session", lambda *_: spark)
        documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
        module.main([*args, "--data", str(tmp_path), "--output", output])
        return spark.read.parquet(output)

    return run


def test_help_lists_every_operator(capsys):
    with pytest.raises(SystemExit):
        command.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in command.QUERIES)


def test_operator_writes_output(run_on):
    assert values(
        run_on(command, ["a b", "c", "a\n b"], "exact_duplicates"),
        "keep_id",
        by="doc_id",
    ) == [0, 1, 0]


def test_pipeline_writes_token_sequences_for_retained_documents(run_on):
    texts = [generate_text(doc_id, 100) for doc_id in range(20)]
    rows = [
        {"text": text, "lang": "en"}
        for text in [*texts, texts[0], f"{texts[1]} more", "12 34"]
    ]
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(queries.TOKENIZER))
    doc_counts = Counter()
    for sequence in sorted_records(run_on(corpus_pipeline, rows)):
        token_ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(token_ids) <= queries.SEQUENCE_TOKENS
        for doc_id, doc_tokens in zip(
            sequence["doc_ids"], np.split(token_ids, sequence["offsets"][1:])
        ):
            assert doc_tokens.tolist() == [
                *tokenizer.encode(texts[doc_id], add_special_tokens=False).ids,
                0,
            ]
        doc_counts.update(sequence["doc_ids"])
    assert set(doc_counts) == set(range(20)) and doc_counts.total() == 30

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input data directory. Stages read only the
columns of the ``documents`` table, and all but the last return the same schema. Null text is treated as empty,
long texts are never truncated, and empty input produces empty output. Stages keyed on ``doc_id`` first drop rows
with a null id, then deduplicate by id, keeping the row with the maximum text value.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattyard.llm import exact_dedup, jaccard, language, mixing, packing, queries
from wattyard.llm.frames import broadcast_if_small, deduplicate_by_id
from wattyard.session import ScratchSpace, build_session, materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = materialize(excluded_docs.select("doc_id"), "dropped")
    return docs.join(broadcast_if_small(excluded_ids), "doc_id", "left_anti")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language score is below ``MIN_LANGUAGE_SCORE``.

    The model is trained on rows with a non-null ``lang``; if there are none, all rows are dropped. Unlabelled
    rows, duplicate rows and rows with a null id are all classified by their text alone.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return docs.filter(
        language.fit_languages(docs).predict()["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the one with the smallest id."""
    docs = deduplicate_by_id(docs.select(DOCUMENT_COLUMNS))
    return _exclude_documents(
        docs, exact_dedup.exact_duplicates(docs).filter("not kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per connected component (Jaccard similarity >= 0.8 on five-word shingles)."""
    docs = deduplicate_by_id(docs.select(DOCUMENT_COLUMNS))
    return _exclude_documents(
        docs, jaccard.near_duplicates(docs).filter("component_id != doc_id")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the mixing schedule. Null counts as a separate source."""
    docs = deduplicate_by_id(docs.select(DOCUMENT_COLUMNS))
    schedule = mixing.mix_schedule(
        docs, queries.MIX_WEIGHTS, queries.MIX_BUDGET_RATIO, queries.MIX_EPOCHS
    )
    return docs.join(
        broadcast_if_small(schedule.filter("chosen").select("doc_id")), "doc_id"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 2,048-token sequence.

    A document that was sampled twice is packed twice.
    """
    return packing.pack(queries.document_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared scratch directory for the next."""
    docs = queries.read_table(spark, sf_dir)
    scratch = ScratchSpace(spark)
    for name, stage in STAGES:
        docs = scratch.next_pass(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline on the documents in a directory and write the training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder, for one row per sequence"
    )
    args = parser.parse_args(arguments)
    packing.assemble_sequences(
        run(build_session("corpus pipeline"), args.data)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()

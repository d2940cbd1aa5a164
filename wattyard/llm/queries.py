"""Entry points that run each corpus operator with its production settings, given a session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``pages`` (page_id, url, html), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.llm import (
    alignment,
    exact_dedup,
    extraction,
    jaccard,
    language,
    language_model,
    mixing,
    packing,
    periodic_runs,
    quality,
    rules,
    substring_dedup,
    tokens,
    toxicity,
)
from wattyard.llm.frames import in_fold

#: Assigned round-robin to the sources, sorted by name.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET_RATIO = 1.5
MIX_EPOCHS = 2
SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

#: DuckDB query equivalent to :func:`exact_duplicates`.
EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""

#: DuckDB query equivalent to :func:`repeated_passages`.
REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT doc_id, word, place, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in a mix sized at 150% of the corpus, using each text at most twice."""
    schedule = mixing.mix_schedule(
        read_table(spark, data_dir), MIX_WEIGHTS, MIX_BUDGET_RATIO, MIX_EPOCHS
    )
    return mixing.summarize_mix(schedule)


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into chunks of up to 2,048 token ``ids``, each with an ``ids_crc32`` checksum."""
    chunks = tokens.tokenize_into_chunks(
        docs, tokens.resolve_tokenizer_path(TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences, returning each chunk's position and a checksum instead of its ids."""
    return packing.pack(
        document_pieces(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all document chunks into 2,048-token sequences, minimising their number on a best-effort basis."""
    return pack_documents(read_table(spark, data_dir))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text after whitespace normalisation."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard.near_duplicates(
        read_table(spark, data_dir), shingle_words=3, threshold=0.9
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on three quarters of the labels."""
    return quality.score_quality(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "labels"),
        in_fold(4, 2),
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability under a trigram model trained on six sevenths of the corpus."""
    return language_model.score_documents(read_table(spark, data_dir), in_fold(7, 2))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, training on two thirds of the documents."""
    return language.identify_languages(read_table(spark, data_dir), in_fold(3, 1))


def host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and whether the document and its source pass the quality rules."""
    return rules.apply_rules(read_table(spark, data_dir), host="source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, with supporting examples, using four fifths of the labels."""
    return toxicity.score_toxicity(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "labels"),
        in_fold(5, 0),
    )


def _normalized_text_sha256(text_col: str) -> Column:
    """Return the SHA-256 digest of a text column after collapsing and trimming whitespace."""
    return F.sha2(F.trim(F.regexp_replace(text_col, r"\s{2,}|[\x09-\x0D]", " ")), 256)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from earlier documents, and hash the rest."""
    cleaned = substring_dedup.remove_repeated_passages(read_table(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        _normalized_text_sha256("text").alias("kept_sha256"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Return each row's periodic run count, its highest-exponent run, and digests of the runs and collapsed text.

    A run's exponent is its length divided by its period. Ties are broken by earliest start, then shortest period.
    """
    has_higher_exponent = "run.length * best.period > best.length * run.period"
    max_exponent_run = F.expr(
        f"aggregate(runs, get(runs, 0), (best, run) -> if({has_higher_exponent}, run, best))"
    )
    formatted_runs = F.expr(
        r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    )
    return (
        periodic_runs.collapse_runs(docs)
        .withColumn("steepest", max_exponent_run)
        .select(
            "doc_id",
            F.expr("bigint(size(runs)) as n_runs"),
            "steepest.*",
            F.expr("1000 * steepest.length div steepest.period as exponent_milli"),
            F.sha2(F.array_join(formatted_runs, ""), 256).alias("runs_sha256"),
            _normalized_text_sha256("text").alias("collapsed_sha256"),
        )
    )


def loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with every run collapsed to one period."""
    return periodic_runs.collapse_runs(read_table(spark, data_dir))


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score how common its links are in the corpus."""

    @F.arrow_udf("string")
    def hash_groups(groups: pa.Array) -> pa.Array:
        texts = (
            text.as_buffer()
            for batch in alignment.AlignmentGroups.in_slices(groups)
            for text in batch.texts()
        )
        return pa.array(
            [hashlib.sha256(text).hexdigest() if len(text) else "" for text in texts],
            pa.string(),
        )

    tokenizer_paths = (
        tokens.resolve_tokenizer_path(name, tokenizer_dir)
        for name in ALIGNED_TOKENIZERS
    )
    aligned = alignment.align_corpus(read_table(spark, data_dir), *tokenizer_paths)
    return aligned.withColumn("groups_sha256", hash_groups("groups")).drop("groups")

"""Exact deduplication by content-defined chunking, using only Spark SQL functions.

Chunk boundaries depend on content, so a passage shared by many documents produces the same chunks in all of
them. Each task sends its distinct chunks through a single shuffle, which compares their bytes. Each document is
then represented by its *recipe*, the list of its chunk identifiers, which is about 1% of its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.llm.frames import SkewJoiner, doc_id, workspace
from wattyard.session import materialize

CHUNK_BYTES = 1024
#: Candidate identifier lengths in bytes. An identifier is a prefix of the chunk's SHA-256 digest.
IDENTIFIER_BYTES = (8, 12, 32)
#: Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"
#: A chunk may end after a sentence, or after 512 characters without a sentence boundary.
_SENTENCE = r"(?s)[^.。]{1,512}+.?|."


def chunk_texts(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return each row's ``doc_id``, normalised ``text`` and content-defined ``chunks``.

    A sentence's hash determines whether it ends a chunk, with probability proportional to its length, so chunks
    average ``chunk_bytes``. An empty text produces one empty chunk.
    """
    text = F.regexp_replace(
        F.coalesce(F.col("text").cast("string"), F.lit("")), _IRREGULAR_SPACE, " "
    )
    is_boundary = f"pmod(xxhash64(sentence), {chunk_bytes:d}) < octet_length(sentence)"
    boundaries = f"array_compact(transform(sentences, (sentence, i) -> if({is_boundary}, i + 1, null)))"
    start = "coalesce(get(ends, i - 1), 0)"
    return (
        docs.select(doc_id(), text.alias("text"))
        .withColumn("sentences", F.regexp_extract_all("text", F.lit(_SENTENCE), 0))
        .withColumn(
            "ends", F.expr(f"array_union({boundaries}, array(size(sentences)))")
        )
        .selectExpr(
            "doc_id",
            "text",
            f"transform(ends, (stop, i) -> concat_ws('', slice(sentences, {start} + 1, stop - {start}))) as chunks",
        )
    )


def _find_collision_free_length(digests: DataFrame, lengths: Sequence[int]) -> int:
    """Return the first digest prefix length with no collisions between distinct chunks."""
    for length in lengths:
        if (
            digests.groupBy(F.substring("digest", 1, length))
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            return length
    raise RuntimeError(f"different chunks share an identifier of {lengths[-1]} bytes")


def build_chunk_recipes(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    identifier_bytes: Sequence[int] = IDENTIFIER_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_sha256`` and ``recipe``. Recipes are equal iff the normalised texts are.

    The identifiers are first checked for hash collisions across all distinct chunks of ``docs``.
    """
    chunked = chunk_texts(docs, chunk_bytes)
    # explode_outer stops Spark from inferring a filter that would chunk every text a second time.
    chunks = chunked.select(F.explode_outer("chunks").alias("chunk")).distinct()
    with workspace(docs.sparkSession) as scratch:
        digests = scratch.table(
            chunks.selectExpr("unhex(sha2(chunk, 256)) as digest"), "chunks"
        )
        length = _find_collision_free_length(digests, identifier_bytes)
    return chunked.selectExpr(
        "doc_id",
        "sha2(text, 256) as text_sha256",
        f"transform(chunks, chunk -> unhex(left(sha2(chunk, 256), {2 * length}))) as recipe",
    )


def exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    identifier_bytes: Sequence[int] = IDENTIFIER_BYTES,
) -> DataFrame:
    """Flag exact duplicates, returning each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared in full after collapsing each whitespace run to a single space. Nothing is trimmed, and
    null equals the empty text. Exactly one row per group is kept: the one with the smallest id, or a single copy
    if that row is duplicated. Null ids sort last. Empty input gives empty output.
    """
    recipes = build_chunk_recipes(docs, chunk_bytes, identifier_bytes).withColumn(
        "row", F.monotonically_increasing_id()
    )
    recipes = materialize(recipes, "recipes")
    canonical_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    ).alias("first")
    duplicates = (
        recipes.groupBy("recipe")
        .agg(canonical_row, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    groups = materialize(duplicates, "copies")
    return (
        SkewJoiner(groups, "recipe", "copies")
        .join(recipes, groups, spread_by="row", how="left")
        .selectExpr(
            "doc_id",
            "coalesce(first.doc_id, doc_id) as keep_id",
            "coalesce(copies, 1L) as group_size",
            "coalesce(first.row = row, true) as kept",
            "text_sha256",
        )
    )

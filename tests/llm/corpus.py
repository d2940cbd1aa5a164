"""Synthetic test documents. All languages, toxic terms and low-quality text are artificial."""

from __future__ import annotations

import random
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er an ing ou wh ea st ly sh".split(),
    "de": "ch er an ung ei sch ie st keit ü".split(),
    "nl": "ch er an ing ij sch oe st heid aa".split(),
    "fr": "eau re on que ai é eux le ment ç".split(),
    "es": "ción re os que ue ñ ado la mente í".split(),
    "el": "κα το μη πο ρε ση λο νι".split(),
}
#: Null, empty, whitespace only, unusual separators, too few words, no letters, and text far longer than one slice.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a\u00a0b\u2003c\x1cd",
    "One",
    "É 🔋\x00",
    "12 34 !?",
    "long text " * 450_000,
]
#: Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = "row size key score held_out label host keep_id component_id length offset piece _salt _hash rank".split()


def generate_text(seed: object, num_words: int = 60, lang: str = "en") -> str:
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return split((text or "").encode().lower().decode())


def fold_of(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def documents(
    spark: SparkSession, rows: list[str | None | dict], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from texts or rows and add ``CONFLICTING_COLUMNS``. Ids default to the 0-based row index."""
    records = [
        {"doc_id": n, **(row if isinstance(row, dict) else {"text": row})}
        for n, row in enumerate(rows)
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        partitions
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def make_labels(
    spark: SparkSession, label_column: str, labels: list[tuple[int | None, int | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), label_column: pa.int32()})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in labels], schema)
    )
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "text", "fold", "weight"], F.lit("clash"))
    )


def with_edge_case_rows(rows: list, **columns: object) -> list:
    """Return ``rows`` followed by the edge-case texts, a row with a null id and two identical rows with id -1."""
    edge_cases = [{"text": text} for text in EDGE_CASE_TEXTS]
    edge_cases += [
        {"doc_id": None, "text": generate_text("no id")},
        *[{"doc_id": -1, "text": generate_text("twice")}] * 2,
    ]
    return [*rows, *(row | columns for row in edge_cases)]


def collect_by_id(df: DataFrame) -> dict[int | None, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def texts_by_id(docs: DataFrame) -> dict[int | None, str | None]:
    return {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(docs.select("doc_id", "text")).items()
    }

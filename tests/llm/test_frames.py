"""Tests for the shared DataFrame, text and calibration utilities."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import values
from tests.llm.corpus import documents, make_labels, split
from wattyard.llm import frames, text
from wattyard.llm.calibration import fit_isotonic


@given(
    st.lists(st.text(" \t\n\x0b\x1c\u00a0aé🔋", max_size=12), min_size=1),
    st.integers(1, 30),
)
def test_slice_batches_preserves_all_words(texts, max_bytes):
    actual, counts = [], []
    for batch in text.slice_batches([pa.record_batch({"text": texts})], max_bytes):
        words = text.Words(batch["text"])
        actual += text.to_list_array(
            words.vocabulary.take(words.codes), words.counts
        ).to_pylist()
        counts += text.word_counts(batch["text"]).tolist()
    assert actual == [split(doc_text) for doc_text in texts] and counts == [
        len(doc_words) for doc_words in actual
    ]


@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)))
def test_argsort_orders_hashes_differing_only_in_low_bits(hashes):
    assert [
        hashes[position]
        for position in text.argsort_hashes(np.array(hashes, np.uint64))
    ] == sorted(hashes)


def test_skew_join_spreads_hot_key_across_partitions_without_losing_rows(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id < 2000, null, id % 500) as key"
    )
    key_counts = skewed_df.groupBy("key").count()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = frames.SkewJoiner(key_counts, "key", "count").join(
            skewed_df, key_counts, spread_by="id"
        )
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        actual = values(
            joined_df.withColumn("task", F.spark_partition_id()), "count task", by="id"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [count for count, _ in actual] == [2000] * 2000 + [2] * 1000
    assert len({partition_id for _, partition_id in actual[:2000]}) >= 4


def test_running_total_accumulates_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with frames.workspace(spark) as scratch:
            totals = frames.running_total(
                scratch, spark.range(500), [F.desc("id")], "id", "total"
            )
            assert len(totals.inputFiles()) > 1
            assert values(totals, "total", by="id")[::-1] == list(
                accumulate(reversed(range(500)))
            )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("broadcast_rows", [0, frames.BROADCAST_ROWS])
def test_deduplicate_by_id_keeps_row_with_max_text(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        {"doc_id": n, "text": body}
        for n, body in [(1, "a"), (1, "b"), (1, None), (None, "c"), (2, None)]
    ]
    rows += [{"doc_id": 3, "text": None, "source": source} for source in "xzy"]
    docs = documents(spark, rows)
    deduplicated_df = frames.deduplicate_by_id(docs)
    assert values(deduplicated_df, "doc_id text source", by="doc_id") == [
        (1, "b", None),
        (2, None, None),
        (3, None, "z"),
    ]
    assert deduplicated_df.columns == docs.columns


def test_deduplicate_by_id_does_not_shuffle_unique_rows(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated_df = frames.deduplicate_by_id(
        session.range(900).selectExpr(
            "greatest(id, 300) as doc_id", "string(id) as text"
        )
    )
    deduplicated_df.explain()
    assert (
        "hashpartitioning" not in capsys.readouterr().out
        and deduplicated_df.count() == 600
    )


def test_binary_labels_drops_invalid_and_conflicting_labels(spark):
    labels = make_labels(
        spark,
        "toxic",
        [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, 7), (None, 1)],
    )
    assert values(
        frames.binary_labels(labels, "toxic"), "doc_id label", by="doc_id"
    ) == [(1, 1), (2, 0)]


def test_isotonic_calibration_pools_adjacent_violators(spark):
    scored_df = spark.sql(
        "values (0.2d, 0), (0.4d, 1), (0.5d, 0), (0.6d, 0), (0.8d, 1), (7d, 1) as scored(raw, label)"
    )
    assert fit_isotonic(scored_df)([-1, 0.2, 0.4, 0.6, 0.7, 0.8]) == pytest.approx(
        [0, 0, 1 / 3, 1 / 3, 2 / 3, 1]
    )

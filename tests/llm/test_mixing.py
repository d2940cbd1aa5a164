"""Tests for source mixing: hand-computed targets, schedule order and budget."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.building import sorted_records, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split
from wattyard.llm import mixing

#: Sources of 200, 2,000, 3,000 and 800 words. Sorted by code point (nulls last), B, a, é and null get weights 5, 2, 1, 5.
ROWS = [
    {"source": source, "text": "word " * (5 + i % 2 * 10)}
    for source, count in [("B", 20), ("a", 200), ("é", 300), (None, 80)]
    for i in range(count)
]


@pytest.fixture(scope="module")
def schedule(spark):
    return mixing.mix_schedule(
        documents(spark, ROWS), (5, 2, 1), budget_ratio=1.5, max_epochs=2
    )


def test_redistributes_unused_budget_from_exhausted_sources(schedule):
    summary = sorted_records(mixing.summarize_mix(schedule))
    sampled_words = Counter()
    for row in summary:
        sampled_words[row["source"]] += row["taken"]
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    targets = {"B": 400, None: 1600, "a": 4000, "é": 3000}
    assert len(summary) == len(ROWS) and {
        row["source"]: row["target"] for row in summary
    } == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=15)


def test_mix_is_contiguous_and_every_prefix_matches_target_proportions(schedule):
    mix = sorted_records(schedule.filter("chosen"), by="position")
    sampled_words = Counter()
    assert [row["position"] for row in mix] == [
        0,
        *accumulate(row["size"] for row in mix),
    ][:-1]
    assert [row["finish"] for row in mix] == sorted(row["finish"] for row in mix)
    for row in mix:
        sampled_words[row["source"]] += row["size"]
        assert sampled_words[row["source"]] == pytest.approx(
            sampled_words.total() * row["target"] / 9000, abs=30
        )
    doc_ids = [row["doc_id"] for row in mix if row["source"] == "é"]
    assert doc_ids != sorted(doc_ids)


def test_mix_matches_reference_weighted_fair_queue(spark, schedule):
    shuffled_ids = values(
        spark.range(len(ROWS)).withColumn("draw", F.xxhash64(F.lit(0), "id")),
        "id",
        by="draw",
    )
    targets = {"B": 400, "a": 4000, "é": 3000, None: 1600}
    sampled_words = Counter()
    mix = []
    queues = {
        source: [doc_id for doc_id in shuffled_ids if ROWS[doc_id]["source"] == source]
        * 2
        for source in targets
    }
    sizes = [len(split(row["text"])) for row in ROWS]
    while sampled_words.total() <= 9000:
        active_sources = (source for source in targets if queues[source])
        source = min(
            active_sources,
            key=lambda source: (sampled_words[source] + sizes[queues[source][0]])
            / targets[source],
        )
        mix.append(queues[source].pop(0))
        sampled_words[source] += sizes[mix[-1]]
    assert values(schedule.filter("chosen"), "doc_id", by="position") == mix[:-1]


def test_breaks_finish_time_ties_by_source_with_nulls_last(spark):
    docs = documents(
        spark,
        [{"source": source, "text": "two words"} for source in (None, "b", "a") * 2],
    )
    assert (
        values(mixing.mix_schedule(docs, (1,)), "source", by="position")
        == ["a", "b", None] * 2
    )


def test_mix_is_independent_of_partitioning(spark, schedule):
    repartitioned_schedule = mixing.mix_schedule(
        documents(spark, ROWS, partitions=5), (5, 2, 1), budget_ratio=1.5, max_epochs=2
    )
    assert values(repartitioned_schedule, "position", by="doc_id epoch") == values(
        schedule, "position", by="doc_id epoch"
    )


def test_named_weights_with_edge_case_rows(spark):
    rows = [{"source": "odd", "text": text} for text in EDGE_CASE_TEXTS] + [
        {"source": "unnamed", "text": "left out"}
    ]
    rows += [{"doc_id": doc_id, "text": "no source"} for doc_id in (50, 50, None)] + [
        {"doc_id": 60, "source": "blank"}
    ]
    schedule = mixing.mix_schedule(
        documents(spark, rows), {"odd": 1, None: 1, "blank": 9}, budget_ratio=2
    )
    sizes = [(len(split(text)),) * 2 for text in EDGE_CASE_TEXTS]
    expected = [*sizes, (2, 0), (2, 2), (2, 2), (0, 0), (2, 2)]
    assert values(mixing.summarize_mix(schedule), "size taken", by="doc_id") == expected


def test_empty_input(spark):
    assert (
        mixing.summarize_mix(mixing.mix_schedule(documents(spark, []), (1,))).collect()
        == []
    )

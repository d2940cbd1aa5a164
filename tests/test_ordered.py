"""Tests that ordered scans match a plain window however a key is split, and balance rows across tasks."""

import random
import re
from bisect import bisect_right
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import timestamp_at, sorted_records, values
from wattyard.operators import ordered
from wattyard.operators.ordered import (
    run_start,
    running_last,
    running_max,
    running_min,
    running_sum,
    scan,
)


def reference_scan(rows):
    results = []
    for key in {row["key"] for row in rows}:
        series = sorted(
            (row for row in rows if row["key"] == key),
            key=lambda row: (row["created_at"], row["seq"]),
        )
        seen, products, start_seq = [], [], None
        for prev_row, row, next_row in zip(
            [None, *series], series, [*series[1:], None]
        ):
            prev_max = max(seen, default=None)
            if row["value"] is not None:
                seen.append(row["value"])
                if prev_row and prev_row["value"] is not None:
                    products.append(row["value"] * prev_row["value"])
            if not prev_row or prev_row["value"] != row["value"]:
                start_seq = row["seq"]
            results.append(
                row
                | {
                    "previous": prev_row and {"value": prev_row["value"]},
                    "following": next_row and {"seq": next_row["seq"]},
                }
                | {
                    "total": sum(products) if products else None,
                    "last": seen[-1] if seen else None,
                    "start": start_seq,
                }
                | {"highest_before": prev_max, "lowest": min(seen, default=None)}
            )
    return sorted(results, key=lambda row: row["seq"])


@pytest.mark.parametrize("null_share", [0.2, 0.98])
@pytest.mark.parametrize("cut", [False, True])
def test_scan_matches_reference_implementation(spark, request, cut, null_share):
    if cut:
        request.getfixturevalue("small_pieces")
    rng = random.Random(7)
    rows = [
        {
            "key": rng.choice("aaaaaaaabbbbcd"),
            "created_at": timestamp_at(rng.randrange(-20, 20)),
            "seq": seq,
            "value": None if rng.random() < null_share else rng.randrange(-3, 9),
        }
        for seq in range(-300, 400)
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(5)
    assert (len(ordered.find_cuts(df, ["key"], ["created_at", "seq"])) > 15) == cut
    running = {
        "total": running_sum(F.expr("value * previous.value")),
        "last": running_last(F.col("value")),
        "start": run_start(F.expr("previous is not null and value <=> previous.value")),
        "highest_before": running_max(F.col("value")).before_row(),
        "lowest": running_min(F.col("value")),
    }
    result_df = scan(
        df, ["key"], previous=["value"], following=["seq"], running=running
    )
    assert sorted_records(result_df, by="seq") == reference_scan(rows)


@pytest.mark.parametrize("clock", ["id", "0"], ids=["over time", "at one instant"])
def test_skewed_key_is_split_evenly(spark, clock):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) as key",
        f"timestamp_micros({clock}) as created_at",
        "id as seq",
    )
    positions = [
        split_point.position
        for split_point in ordered.find_cuts(df, ["key"], ["created_at", "seq"])
    ]
    (hot_key_hash,) = {position[0] for position in positions}
    sizes = Counter(
        bisect_right(positions, (hot_key_hash, seq if clock == "id" else 0, seq))
        for seq in range(0, 300_000, 3)
    )
    assert max(sizes.values()) < 300_000 / 16

    ranked_df = scan(df, ["key"], running={"rank": running_sum(F.lit(1))})
    assert ranked_df.filter("key = -1 and rank = seq div 3 + 1").count() == 100_000


def make_single_key_df(spark, num_rows, seq_expr="id"):
    """Build a single-key DataFrame. The key is computed because the optimizer would constant-fold a literal."""
    return spark.range(num_rows).selectExpr("int(id < 0) as key", f"{seq_expr} as seq")


def test_split_point_count_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_PIECES", 10)
    assert (
        0
        < len(ordered.find_cuts(make_single_key_df(spark, 2_000_000), ["key"], ["seq"]))
        <= 10
    )


def test_scan_handles_maximum_number_of_split_points(spark, monkeypatch):
    df = make_single_key_df(spark, 3 * ordered.MAX_PIECES)
    (key_hash, _), key = ordered.find_cuts(df, ["key"], ["seq"])[0]
    split_points = [
        ordered.SplitPoint((key_hash, 3 * index), key)
        for index in range(ordered.MAX_PIECES)
    ]
    monkeypatch.setattr(ordered, "find_cuts", lambda *_: split_points)
    total = running_sum(F.expr("seq - previous.seq"))
    result_df = scan(df, ["key"], ["seq"], previous=["seq"], running={"total": total})
    assert (
        result_df.filter("coalesce(total, 0) = seq").count() == 3 * ordered.MAX_PIECES
    )


def test_split_points_from_unrelated_data_do_not_change_result(spark, small_pieces):
    df = make_single_key_df(spark, 40, "id * 1000")
    rank = running_sum(F.lit(1))
    ranked_df = scan(
        df,
        ["key"],
        ["seq"],
        running={"rank": rank},
        sized_by=make_single_key_df(spark, 5000),
    )
    assert values(ranked_df, "rank") == list(range(1, 41))


@pytest.mark.parametrize(
    ("seq", "collapse_first"),
    [("id div 2", False), ("if(id % 3 = 0, 7, id div 2)", True)],
)
def test_distinct_scan_adds_shuffle_only_for_large_duplicate_groups(
    spark, capsys, seq, collapse_first
):
    result_df = scan(
        make_single_key_df(spark, 60_000, seq),
        ["key"],
        ["seq"],
        running={"n": running_sum(F.lit(1))},
        distinct=True,
    )
    assert values(result_df, "n") == list(range(1, 30_001))
    result_df.explain()
    assert (
        bool(re.search(r"hashpartitioning\([^)]*seq", capsys.readouterr().out))
        == collapse_first
    )


def test_distinct_scan_drops_only_exact_duplicates_in_single_sort(spark, plan):
    measurements = [None, 1.0, 2.0, float("nan")]
    rows = [
        {"key": "a", "seq": seq, "value": value}
        for seq in range(3)
        for value in measurements
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows * 3))
    result_df = scan(
        df,
        ["key"],
        ["seq"],
        previous=["seq"],
        running={"n": running_sum(F.lit(1))},
        distinct=True,
    )
    physical_plan = plan(result_df)
    assert "Aggregate" not in physical_plan and physical_plan.count(") Sort") == 1
    assert values(result_df, "n", by="n") == list(range(1, 13))
    row_counts = Counter(
        (seq, str(value)) for seq, value in result_df.select("seq", "value").collect()
    )
    assert row_counts == Counter((row["seq"], str(row["value"])) for row in rows)


@pytest.mark.parametrize(
    "keys", [3000, 10], ids=["small keys", "keys larger than a task"]
)
def test_distinct_scan_scales_task_count_with_row_count(
    spark, small_pieces, monkeypatch, keys
):
    monkeypatch.setattr(ordered, "SAMPLES_PER_PIECE", 32)
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1000, raising=False)
    unique_df = spark.range(30_000).selectExpr(f"id % {keys} as key", "id as seq")
    result_df = scan(
        unique_df.union(unique_df),
        ["key"],
        ["seq"],
        running={"n": running_sum(F.lit(1))},
        distinct=True,
    )
    rows = values(result_df.withColumn("task", F.spark_partition_id()), "n task")
    assert [n for n, _ in rows] == [seq // keys + 1 for seq in range(30_000)]
    assert max(Counter(task for _, task in rows).values()) < 2000

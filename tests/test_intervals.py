"""Tests for sweep-line interval operators, including a brute-force comparison."""

import random
from itertools import combinations

import pyarrow as pa

from tests.building import timestamp_at, sorted_records, values
from wattyard.operators.intervals import find_overlapping_pairs, running_balance


def test_overlapping_pairs_match_brute_force(spark, small_pieces):
    rng = random.Random(3)
    intervals = []
    for name in range(400):
        start = rng.randrange(600)
        length = rng.choice([0, 0, 1, 2, 5, 500] if name % 20 == 0 else [0, 1, 2])
        intervals.append(
            {
                "name": name,
                "key": rng.choice("aaab"),
                "started_at": timestamp_at(start),
                "ended_at": timestamp_at(start + length),
            }
        )
    expected = [
        (a["name"], b["name"])
        for a, b in combinations(intervals, 2)
        if a["key"] == b["key"]
        and a["started_at"] <= b["ended_at"]
        and b["started_at"] <= a["ended_at"]
    ]
    pairs = sorted_records(
        find_overlapping_pairs(
            spark.createDataFrame(pa.Table.from_pylist(intervals)), ["key"], "name"
        )
    )
    assert (
        sorted(
            tuple(sorted([pair["earlier"]["name"], pair["later"]["name"]]))
            for pair in pairs
        )
        == expected
    )


def test_running_balance_has_no_rounding_error_after_removals(spark):
    steps = [
        (0.1, None),
        (1e300, None),
        (None, 1e300),
        (1e9 / 3, None),
        (0.2, 1e9 / 3),
        (None, 0.1),
        (None, 0.2),
    ]
    changes = [
        {"key": "a", "tick": tick, "seq": 0, "added": added, "removed": removed}
        for tick, (added, removed) in enumerate(steps)
    ]
    balance_df = running_balance(
        spark.createDataFrame(pa.Table.from_pylist(changes)), ["key"]
    )
    counts, totals = zip(*values(balance_df, "open_count open_total", by="tick"))
    assert counts == (1, 2, 1, 2, 2, 1, 0)
    assert totals[:3] + totals[4:] == (0.1, 1e300, 0.1, 0.3, 0.2, 0.0)

"""Test status durations and ready pack stock against hand-computed results."""

import pytest

from tests.building import (
    HEARTBEAT,
    date_at,
    history,
    make_message,
    make_reading,
    readings,
    values,
)
from wattyard.operators import availability


def test_status_expires_after_30_seconds_and_splits_at_midnight(spark):
    heartbeats = [
        (-10, "ON"),
        (20, "TIED"),
        (20, "ON"),
        (51, "ON"),
        (61, None),
        (71, ""),
    ]
    history_df = history(
        spark,
        [
            make_message(time, HEARTBEAT, {"system": status})
            for time, status in heartbeats
        ],
    )
    columns = "event_date system_status status_s longest_s time_share"
    assert values(
        availability.compute_status_durations(history_df),
        columns,
        by="event_date system_status",
    ) == [
        (date_at(-1), "ON", 10, 10, 1),
        (date_at(0), "", 30, 30, 0.3),
        (date_at(0), "OFFLINE", 10, 10, 0.1),
        (date_at(0), "ON", 60, 50, 0.6),
    ]


def test_ready_slots_are_counted_while_readings_remain_valid(spark):
    slot_1_rows = [make_reading(-100, "P", soc=90, seq=1)] * 2 + [
        make_reading(200, "Q", soc=89.9)
    ]
    slot_2_rows = [
        make_reading(100, "P", slot=2, soc=100),
        make_reading(300, "Unknown", slot=2, soc=95),
    ]
    zero_duration_rows = [
        make_reading(150, "R", slot=3, soc=99),
        make_reading(150, "R", slot=3, soc=255),
    ]
    post_gap_rows = [
        make_reading(5000, "Q", soc=float("nan")),
        make_reading(5000, "S", slot=None, soc=99),
    ]
    stock_df = availability.compute_ready_pack_stock(
        readings(spark, slot_1_rows + slot_2_rows + zero_duration_rows + post_gap_rows)
    )
    assert values(
        stock_df, "observed_s stockout_s mean_ready max_ready", by="event_date"
    ) == [
        (100, 0, 1, 1),
        (1500, 1200, pytest.approx(400 / 1500), 2),
    ]

"""Tests for charge sessions, faults and slot power against hand-calculated results."""

import pytest
from pyspark.sql import functions as F

from tests.building import (
    METER,
    SLOT_1,
    timestamp_at,
    date_at,
    history,
    make_message,
    make_reading,
    readings,
    values,
)
from wattyard.operators import charging, conversion, faults
from wattyard.operators.readings import parse_slot_readings

SLOT_2 = "SMN/DCU/1/SLOT/2"


def test_session_ends_on_long_gap_pack_change_or_low_current(spark):
    samples = [
        (0, "P", 12),
        (600, "P", 6),
        (1201, "P", 6),
        (1260, "Q", 6),
        (1320, "Q", 0.5),
        (1380, "Q", 6),
    ]
    rows = [
        make_reading(time, pack, bms_v=50, bms_i=amps, seq=time)
        for time, pack, amps in samples
    ]
    sessions_df = charging.charge_sessions(readings(spark, rows + rows[:1]))
    assert values(sessions_df, "start_seq readings charged_kwh", by="start_seq") == [
        (0, 2, pytest.approx(0.1)),
        (1201, 1, 0),
        (1260, 1, 0),
        (1380, 1, 0),
    ]


def test_capacity_uses_only_intervals_with_valid_soc_gain(spark):
    samples = [
        (0, "P", 10, 20),
        (360, "P", 20, 40),
        (720, "P", 255, 40),
        (900, "Q", 10, 20),
        (1260, "Q", 19, 20),
    ]
    df = readings(
        spark,
        [
            make_reading(time, pack, soc=soc, bms_i=amps)
            for time, pack, soc, amps in samples
        ],
    )
    assert values(
        charging.estimate_pack_capacity(df), "steps charged_ah capacity_ah", "bms_id"
    ) == [(1, 3, 30), (1, 2, None)]


def test_utilisation_is_split_at_midnight(spark):
    rows = [
        make_reading(-100, "P", bms_i=5),
        make_reading(50, "P", bms_i=0),
        make_reading(100, "Unknown", bms_i=5),
        make_reading(200, "P"),
    ]
    utilisation_df = charging.compute_slot_utilisation(
        readings(spark, [*rows, make_reading(801, "P")])
    )
    assert values(
        utilisation_df,
        "event_date charging_s idle_s vacant_s utilisation",
        by="event_date",
    ) == [
        (date_at(-1), 100, 0, 0, 1),
        (date_at(0), 50, 50, 100, 0.25),
    ]


def test_resampling_interpolates_short_gaps_only(spark):
    samples = [(30, 0), (30, 10), (150, 22), (900, 50), (1501, 60)]
    resampled_df = charging.resample_traces(
        readings(
            spark,
            [make_reading(t, "P", soc=soc, bms_v=50, bms_i=1) for t, soc in samples],
        )
    )
    assert values(resampled_df, "grid_at soc", by="grid_at") == [
        (timestamp_at(60), 13),
        (timestamp_at(120), 19),
        (timestamp_at(900), 50),
    ]


def test_serial_conflicts_include_zero_length_overlaps(spark):
    rows = [
        make_reading(10, "P", "B"),
        make_reading(0, "P"),
        make_reading(10, "P"),
        make_reading(11, "P", "C"),
    ]
    conflicts_df = charging.find_serial_conflicts(readings(spark, rows))
    (conflict,) = values(
        conflicts_df, "seq_a seq_b station_a overlap_start overlap_end", by=None
    )
    assert conflict == (1, 2, "B", timestamp_at(10), timestamp_at(10))


def test_fault_episode_spans_message_gaps_and_pack_changes(spark):
    statuses = [(0, "FAULT_OVERTEMP", None), (99999, "CHARGING_FAULT", "Q")]
    statuses += [(100000, "Fault", "Q"), (100001, "FAULT", "Q")]
    rows = [
        make_message(time, SLOT_1, {"status": status, "bms_id": pack})
        for time, status, pack in statuses
    ]
    assert values(
        faults.find_fault_episodes(history(spark, rows)),
        "bms_id cleared_at statuses",
        by="start_seq",
    ) == [
        (None, timestamp_at(100000), ["CHARGING_FAULT", "FAULT_OVERTEMP"]),
        ("Q", None, ["FAULT"]),
    ]


def test_fault_context_lookback_window_bounds_are_inclusive(spark):
    rows = [
        make_message(100, SLOT_1, {"status": "FAULT"}),
        make_message(39.999999, METER, {"v1": 1, "gen1_mask": 1}),
        make_message(40, METER, {"v2": 200, "v3": "x"}),
        make_message(100, METER, {"p_total": 7000}),
        make_message(100.000001, METER, {"p_total": 9000}),
        make_message(900, SLOT_2, {"status": "FAULT"}),
    ]
    context_df = faults.fault_power_context(history(spark, rows))
    assert values(context_df, "meter_messages min_voltage max_kw on_generator") == [
        (2, 200, 7, False),
        (0, None, None, False),
    ]


def test_slot_power_is_forward_filled_for_one_minute_or_until_next_message(spark):
    rows = [
        make_message(0, SLOT_1, {"bms_v": 50, "bms_i": 20}),
        make_message(0, METER, {"p_total": 5000}),
        make_message(0, SLOT_2, {"bms_v": 50, "bms_i": -10}),
        make_message(1, METER, {"p_total": 5000}),
        make_message(2, SLOT_2, {"bms_v": 50}),
        make_message(60, METER, {"p_total": 5000}),
        make_message(60.000001, METER, {"p_total": 5000}),
    ]
    balance_df = conversion.station_power_balance(history(spark, rows))
    assert values(balance_df, "slots slots_kw unaccounted_kw") == [
        (1, 1, 4),
        (2, 0.5, 4.5),
        (1, 1, 4),
        (0, 0, 5),
    ]


def test_efficiency_uses_reported_value_or_falls_back_to_recent_metered_load(spark):
    rows = [
        make_message(
            0,
            SLOT_1,
            {"bms_v": 50, "bms_i": 20, "instantaneous_slot_efficiency": 93},
            station="B",
        ),
        make_message(0, SLOT_1, {"bms_v": 50, "bms_i": 22}),
        make_message(1, METER, {"p_total": 2500}),
        make_message(2, SLOT_2, {"bms_v": 50, "bms_i": 18}),
        make_message(4, SLOT_1, {"bms_v": 50, "bms_i": 40}),
        make_message(5, SLOT_1, {"bms_v": 50, "bms_i": 0}),
        make_message(62, SLOT_2, {"bms_v": 50, "bms_i": 18}),
    ]
    assert values(
        conversion.compute_slot_efficiency(history(spark, rows)),
        "instantaneous_slot_efficiency basis",
    ) == [
        (93, "reported"),
        (None, None),  # Values reported by other slots are not used as a fallback.
        (80, "metered"),
        (None, None),  # Total slot output exceeds the metered load.
        (None, None),  # The load reading is stale.
    ]


def test_typical_efficiency_is_computed_per_output_power_level(spark):
    reports = [(20, 93), (22, None), (600, 80), (900, 70)]
    rows = [
        make_message(
            0,
            SLOT_1,
            {"bms_v": 50, "bms_i": amps, "instantaneous_slot_efficiency": pct},
        )
        for amps, pct in reports
    ]
    assert values(
        conversion.compute_slot_efficiency(history(spark, rows)), "typical_pct"
    ) == [93, 93, 80, 70]


def test_parse_slot_readings_accepts_custom_efficiency_formula(spark):
    df = history(
        spark,
        [
            make_message(
                0,
                SLOT_1,
                {"bms_v": 50, "bms_i": 18, "instantaneous_slot_efficiency": 1},
            )
        ],
    )
    assert values(
        parse_slot_readings(df, F.expr("bms_v * bms_i / 10")),
        "instantaneous_slot_efficiency",
    ) == [90]

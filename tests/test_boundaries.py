"""Test the load, meter, rack and pack reports on hand-computed cases at thresholds, ties and day boundaries."""

import math

import pytest
from pyspark.sql import functions as F

from tests.building import (
    DAY,
    HEARTBEAT,
    METER,
    SLOT_1,
    timestamp_at,
    date_at,
    history,
    make_message,
    messages,
    make_reading,
    readings,
    values,
)
from wattyard.jobs import incremental
from wattyard.operators import charging, energy, ingest, load, metering, packs, racks
from wattyard.sources.versioned import VersionedTable

SLOT_2 = "SMN/DCU/1/SLOT/2"


def make_meter_history(spark, *samples):
    return history(
        spark,
        [
            make_message(seconds, METER, payload, *station)
            for seconds, payload, *station in samples
        ],
    )


def test_reconciliation_compares_only_short_intervals_with_both_registers(spark):
    history_df = make_meter_history(
        spark,
        (-1, {"p_total": 36000, "energy": 100}),
        (1, {"p_total": 72000, "hw": 130}),
        (1, {"p_total": 72000, "energy": 125}),
        (2, {"p_total": 36000}),
        (3, {"p_total": 36000, "energy": 200}),
        (8, {"energy": 900}),
    )
    columns = "sw_kwh compared_intervals compared_sw_kwh compared_hw_kwh difference_kwh"
    assert values(
        energy.reconcile_daily_energy(history_df), columns, by="event_date"
    ) == [
        (0, 0, 0, 0, 0),
        pytest.approx((0.05, 2, 0.02, 0.025, -0.005)),
    ]


def test_energy_formulas_carry_across_midnight(spark):
    rows = [
        make_message(-7, METER, {"p_total": 36000}),
        make_message(-4, METER, {"p_total": 72000, "energy": 1500}),
        make_message(1, HEARTBEAT, {"uptime": 1800}),
        make_message(1, METER, {"p_total": 4000, "energy": "x"}),
        make_message(1, HEARTBEAT, {"uptime": 3600}),
    ]
    comparison_df = energy.compare_energy_formulas(history(spark, rows))
    assert values(
        comparison_df,
        "guarded_kwh unguarded_kwh uptime_kwh hardware_kwh",
        by="event_date",
    ) == [
        pytest.approx((0.03, 0.03, 0, 1.5)),
        pytest.approx((0.03, 0.13, 2, None)),
    ]


def test_sampling_gap_is_attributed_to_its_end_date(spark):
    history_df = make_meter_history(
        spark, *((seconds, {}) for seconds in (-2, 1, 1, 11, 6, 15.5))
    )
    columns = "messages tied_gaps integrated_gaps skipped_gaps integrated_s longest_gap_s late_messages"
    assert values(
        metering.compute_sampling_coverage(history_df), columns, by="event_date"
    ) == [
        (1, 0, 0, 0, 0, None, 0),
        (5, 1, 2, 2, 7.5, 5, 1),
    ]


def test_register_decreases_span_any_gap_and_ignore_missing_values(spark):
    samples = [
        (0, {"energy": 50}),
        (1, {}),
        (2, {"energy": 50}),
        (2, {"hw": 40}),
        (3, {"hw": 70}),
        (DAY, {"energy": 0}),
    ]
    assert values(
        metering.detect_register_decreases(make_meter_history(spark, *samples)),
        "seq previous_at fall_wh total_fall_wh",
    ) == [
        (4, timestamp_at(2), 10, 10),
        (6, timestamp_at(3), 70, 80),
    ]


def test_generator_run_continues_across_gap_of_exactly_30_seconds(spark):
    generator_on = {"gen2_mask": True}
    post_gap_s = 50.000001
    samples = [
        (-10, generator_on | {"p_total": 2000}),
        (20, generator_on),
        (post_gap_s, {"gen1_mask": 1}),
        (post_gap_s + 30, {"gen1_mask": "1"}),
    ]
    columns = "started_at ended_at messages mean_kw ended_by"
    assert values(
        load.generator_runs(make_meter_history(spark, *samples)),
        columns,
        by="start_seq",
    ) == [
        (timestamp_at(-10), timestamp_at(20), 2, 2, "silence"),
        (timestamp_at(post_gap_s), timestamp_at(post_gap_s), 1, None, "grid"),
    ]


def test_load_rollups_weight_samples_equally_at_every_grain(spark):
    samples = [
        (0, {"p_total": 4000}),
        (0, {"p_total": -2000}),
        (60, {"active_load": 7000}),
        (61, {}),
    ]
    samples += [(3600, {"p_total": 0})]
    columns = "grain period_start samples mean_kw first_kw last_kw"
    assert values(
        load.compute_load_rollups(make_meter_history(spark, *samples)),
        columns,
        by="grain period_start",
    ) == [
        ("day", timestamp_at(0), 4, 2.25, 4, 0),
        ("hour", timestamp_at(0), 3, 3, 4, 7),
        ("hour", timestamp_at(3600), 1, 0, 0, 0),
        ("minute", timestamp_at(0), 2, 1, 4, -2),
        ("minute", timestamp_at(60), 1, 7, 7, 7),
        ("minute", timestamp_at(3600), 1, 0, 0, 0),
    ]


def test_fleet_load_weights_stations_equally_regardless_of_message_rate(spark):
    history_df = make_meter_history(
        spark,
        (0, {"p_total": 1000, "gen1_mask": 1}),
        (0, {"p_total": 3000}),
        (59, {"gen1_mask": 1}),
        (59.999999, {"p_total": 5000, "gen1_mask": 1}, "B"),
        (60, {"p_total": -1000}, "B"),
    )
    columns = "stations total_kw max_station_kw generator_stations"
    assert values(
        load.compute_fleet_load_curve(history_df), columns, by="minute_start"
    ) == [(2, 7, 5, 1), (1, -1, -1, 0)]


def test_phase_imbalance_requires_all_six_readings_and_nonzero_current(spark):
    balanced = {"v1": 200, "v2": 200, "v3": 200, "i1": 5, "i2": 5, "i3": 5}
    invalid_payloads = [
        balanced | {"v1": None},
        balanced | {"v1": 1, "i1": -1},
        balanced | {"v1": 1, "i1": 0, "i2": 0, "i3": 0},
    ]
    history_df = make_meter_history(
        spark,
        *(
            (0, payload)
            for payload in [
                balanced,
                balanced | {"v1": 180, "v3": 220, "i1": 0, "i2": 10},
                *invalid_payloads,
            ]
        ),
    )
    columns = "samples mean_voltage_pct max_voltage_pct mean_current_pct max_current_pct min_voltage"
    assert values(load.compute_phase_imbalance(history_df), columns, by=None) == [
        pytest.approx((2, 5, 10, 50, 100, 180))
    ]


def test_key_profile_uses_last_duplicate_key_and_computes_share_over_all_objects(spark):
    payloads = [
        '{"p_total":1,"p_total":"1","n":{"x":1}}',
        '{"p_total":"x"}',
        '{"p_total":null}',
        "{}",
        "[1]",
        "{",
    ]
    messages_df = messages(
        spark,
        [
            make_message(i, METER, payload, "AB"[i % 2])
            for i, payload in enumerate(payloads)
        ],
    )
    columns = "payload_key json_type messages stations last_seen share"
    assert values(
        ingest.profile_payload_keys(messages_df), columns, by="payload_key json_type"
    ) == [
        ("n", "object", 1, 1, timestamp_at(0), 0.25),
        ("p_total", "null", 1, 1, timestamp_at(2), 0.25),
        ("p_total", "string", 2, 2, timestamp_at(1), 0.5),
    ]


def test_slot_states_by_status_and_current_disagree_on_discharging_and_faults(spark):
    samples = [
        ("DISCHARGING", -9),
        ("CHARGING_FAULT", 9),
        ("charging", 0.5),
        ("CHARGING", "0.51"),
        (None, "x"),
    ]
    history_df = history(
        spark,
        [
            make_message(0, "SMN/SLOTS", {"status": status, "bms_i": amps})
            for status, amps in samples
        ],
    )
    assert values(
        racks.classify_slot_states(history_df), "state_by_status state_by_current agree"
    ) == [
        ("charging", "standby", False),
        ("fault", "charging", False),
        ("standby", "standby", True),
        ("charging", "charging", True),
        ("standby", "standby", True),
    ]


def test_slot_is_stale_only_beyond_300_seconds_and_latest_arrival_breaks_ties(spark):
    rows = [
        make_message(0, SLOT_1, {"bms_id": "P"}),
        make_message(-0.5, SLOT_2, {"bms_id": "Unknown"}),
        make_message(300, "SMN/LOG", "1"),
        make_message(0, SLOT_1, {"bms_id": "P"}, "B"),
        make_message(0, SLOT_2, {"bms_id": "Unknown"}, "B"),
    ]
    assert values(
        racks.flag_stale_slots(history(spark, rows)),
        "age_s quiet moved_to_station",
        by="station_id slot_id",
    ) == [
        (300, False, "B"),
        (300.5, True, None),
        *[(0, False, None)] * 2,
    ]


def test_day_end_snapshots_forward_fill_days_without_messages(spark):
    rows = [
        make_message(DAY - 1e-6, SLOT_1, {"bms_id": "P", "soc": 40, "status": "FAULT"}),
        make_message(DAY, "SMN/DCU/1/SLOT/01", {"soc": "x"}),
        make_message(2 * DAY, "SMN/LOG", "1", "B"),
    ]
    snapshots_df = racks.build_day_end_snapshots(history(spark, rows))
    assert values(
        snapshots_df, "snapshot_date seq bms_id soc state", by="snapshot_date"
    ) == [
        (date_at(0), 1, "P", 40, "fault"),
        (date_at(1), 2, None, None, "standby"),
        (date_at(2), 2, None, None, "standby"),
    ]


def test_swap_detection_ignores_placeholder_pack_ids(spark):
    samples = [
        (0, "P", 10),
        (1, "Unknown", 0),
        (2, "P", 95),
        (3, None, 0),
        (DAY, "p", math.nan),
        (DAY, "P", 5),
    ]
    rows = [
        make_reading(time, pack, soc=soc, seq=seq)
        for seq, (time, pack, soc) in enumerate(samples)
    ]
    assert values(
        charging.detect_pack_swaps(readings(spark, rows + rows)),
        "out_bms_id out_at out_soc in_bms_id in_soc",
    ) == [
        ("P", timestamp_at(2), 95, "p", None),
        ("p", timestamp_at(DAY), None, "P", 5),
    ]


def test_lifetime_ledger_skips_missing_soh_but_keeps_null_slot_id(spark):
    rows = [
        make_reading(-1, "P", soh=math.inf, soc=255),
        make_reading(0, "P", soh=98, seq=2),
        make_reading(0, "P", soh=98, seq=2),
    ]
    rows += [
        make_reading(5, "P", soh=97),
        make_reading(5, "P", "B", slot=None),
        make_reading(9, "Unknown"),
    ]
    columns = "readings stations days_seen last_station_id last_slot_id first_soh latest_soh peak_soc"
    assert values(
        packs.build_lifetime_ledger(readings(spark, rows)), columns, by=None
    ) == [(4, 2, 2, "B", None, 98, 97, 255)]


def test_health_trend_uses_one_point_per_day(spark):
    samples = [
        (0, 50),
        (DAY - 1e-6, 100),
        (DAY, 96),
        (DAY + 1, math.nan),
        (2 * DAY, 98),
    ]
    rows = [make_reading(time, "P", soh=soh) for time, soh in samples] + [
        make_reading(time, "ONE-DAY", soh=90) for time in (0, 9)
    ]
    trend_df = packs.fit_health_trend(readings(spark, rows))
    assert values(trend_df, "days_seen last_day soh_per_day fitted_soh", by=None) == [
        (3, date_at(2), pytest.approx(-1), pytest.approx(97))
    ]


def test_hottest_packs_returns_top_ten_distinct_with_ties_broken_by_serial(spark):
    rows = [
        make_message(0, SLOT_1, {"bms_id": f"P{i:02}", "bms_temp": 40})
        for i in reversed(range(12))
    ]
    rows += [
        make_message(time, SLOT_1, {"bms_id": "P11", "bms_temp": 41}, station)
        for time, station in [(9, "A"), (8, "B")]
    ]
    rows += [make_message(0, SLOT_1, {"bms_id": "Unknown", "bms_temp": 99})]
    assert values(
        packs.hottest_packs(history(spark, rows)),
        "heat_rank bms_id station_id peak_at",
        by="heat_rank",
    ) == [
        (1, "P11", "B", timestamp_at(8)),
        *((i + 2, f"P{i:02}", "A", timestamp_at(0)) for i in range(9)),
    ]


def test_upsert_replaces_existing_row_unless_it_is_newer(spark, output):
    snapshot = VersionedTable(spark, output)
    topics = ["SMN/A", "SMN/B", METER]
    existing_df = history(spark, [make_message(5, topic, "{}") for topic in topics])
    snapshot.replace(existing_df.withColumn("origin", F.lit("history")), version=0)
    updates = [
        make_message(5, "SMN/A", "1"),
        make_message(4, "SMN/B", "2"),
        make_message(6, METER, "3"),
        make_message(0, "SMN/NEW", "4"),
    ]
    incremental.merge_latest(snapshot, messages(spark, updates))
    assert values(snapshot.read(), "payload origin", by="topic") == [
        ("1", "broker"),
        *[("{}", "history")] * 2,
        ("4", "broker"),
    ]

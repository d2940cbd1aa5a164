"""Tests for the live and daily views against hand-computed results."""

import pyarrow as pa
import pytest

from tests.building import (
    HEARTBEAT,
    METER,
    SLOT_1,
    history,
    layout_rows,
    make_message,
    make_reading,
    readings,
    sorted_records,
    values,
)
from wattyard.operators import history as day_views
from wattyard.operators import live, packs
from wattyard.plans.catalog import named_queries

KEY_ALIAS_PAYLOADS = [
    {"p_total": 1500, "energy": 2500, "sw_calculated_energy": 3},
    {"p_total": 0, "active_load": 900, "hw_energy": 3000, "hw": 1},
    {"p_total": None, "active_load": "900", "hw": 4000, "sw_energy": 5, "sw": 6},
    {"sw": 6},
]


def layout(spark, rack_count, slots_per_rack):
    return spark.createDataFrame(
        pa.Table.from_pylist(layout_rows(rack_count, slots_per_rack))
    )


def test_only_station_history_reads_legacy_key_aliases(spark):
    history_df = history(
        spark,
        [
            make_message(n, METER, payload)
            for n, payload in enumerate(KEY_ALIAS_PAYLOADS)
        ],
    )
    columns = "p_total_kw raw_energy_kwh sw_energy_kwh"
    assert values(day_views.station_history(history_df), columns) == [
        (1.5, 2.5, 3),
        (0, 3, 0),
        (0.9, 4, 5),
        (0, 0, 6),
    ]
    assert values(day_views.production_history(history_df), columns) == [
        (1.5, 2.5, 3),
        (0, None, None),
        *[(None,) * 3] * 2,
    ]


@pytest.mark.parametrize(("last", "deficits"), [({"sw": 6}, [6]), ({"sw": 5}, [])])
def test_sag_detection_uses_only_last_message_of_day(spark, last, deficits):
    history_df = history(
        spark,
        [make_message(0, METER, payload) for payload in [*KEY_ALIAS_PAYLOADS, last]],
    )
    assert (
        values(
            day_views.detect_meter_sag(day_views.get_day_end_energy(history_df)),
            "deficit_kwh",
            by=None,
        )
        == deficits
    )


def test_pack_report_preserves_null_last_soh_and_skips_placeholder_ids(spark):
    rows = [
        ("B-2", 40, 99, 90),
        ("B-1", 10, 97, None),
        ("B-2", 80, 98, float("nan")),
        ("B-2", 70, None, 94),
    ]
    rows += [(placeholder, 1, 1, 1) for placeholder in ("Unknown", "", None)]
    report_df = packs.build_pack_day_report(
        readings(
            spark,
            [
                make_reading(0, p, soc=soc, soh=soh, instantaneous_slot_efficiency=e)
                for p, soc, soh, e in rows
            ],
        )
    )
    assert values(
        report_df,
        "list_position bms_id peak_soc last_soh avg_efficiency",
        by="list_position",
    ) == [
        (1, "B-2", 80, None, 92),
        (2, "B-1", 10, 97, None),
    ]


def test_pack_is_traced_across_all_slots(spark):
    topic_pack_pairs = [
        (SLOT_1, "P"),
        ("SMN/DCU/x/SLOT/", "P"),
        ("SMN/SLOTS", "P"),
        (SLOT_1, "p"),
    ]
    history_df = history(
        spark,
        [make_message(0, topic, {"bms_id": pack}) for topic, pack in topic_pack_pairs],
    )
    assert values(day_views.get_battery_traces(history_df, "P"), "seq soc") == [
        (1, None),
        (2, None),
    ]
    readings_df = readings(
        spark,
        [make_reading(0, "P"), make_reading(0, "p"), make_reading(1, "P", slot=None)],
    )
    assert values(packs.pack_timelines(readings_df, "P"), "seq") == [1, 3]


def test_newer_message_fully_replaces_older_message(spark):
    history_df = history(
        spark,
        [
            make_message(9, METER, {"p_total": 2000, "v1": 230, "gen1_mask": True}),
            make_message(1, METER, {"p_total": 1, "energy": 5000, "v2": 231}),
            make_message(20, HEARTBEAT, {"uptime": 90061, "system": "ONLINE"}),
            make_message(0, METER, {"v1": 230}, station="B"),
            make_message(0, METER, {}, station="B"),
        ],
    )
    assert values(
        live.station_overview(history_df),
        "hw_energy_wh power_source system_status uptime_text",
        "station_id",
    ) == [
        (0, "GENERATOR ON", "ONLINE", "1d 1h 1m"),
        (0, "GRID UTILITY ACTIVE", "OFFLINE", "0d 0h 0m"),
    ]
    assert values(
        live.audit_station_energy(history_df), "sw_energy_kwh uptime_text", "station_id"
    ) == [
        (2 * (90061 / 3600), "1d 1h 1m 1s"),
        (0, "0d 0h 0m 0s"),
    ]
    assert values(
        live.build_phase_table(history_df), "station_id voltage current", "phase"
    ) == [("A", 230, 0), *[("A", 0, 0)] * 2]


def test_status_and_current_grids_match_and_classify_slots_differently(spark):
    pack_payload = {"bms_id": "BMS-PACK-00007", "status": "DISCHARGING", "bms_i": 0.5}
    payloads = {
        SLOT_1: pack_payload,
        "SMN/DCU/1/SLOT/03": {"bms_i": 0.75},
        "SMN/DCU/1/SLOT/4": pack_payload,
    }
    history_df = history(
        spark, [make_message(0, topic, payload) for topic, payload in payloads.items()]
    )
    layout_df = layout(spark, 1, 3)
    assert values(
        live.rack_grid_status(history_df, layout_df),
        "state pack_suffix soc",
        by="slot_id",
    ) == [
        ("charging", "00007", 0),
        *[("empty", None, None)] * 2,
    ]
    assert values(
        live.rack_grid_current(history_df, layout_df), "state pack_prefix", by="slot_id"
    ) == [
        ("standby", "BMS-PACK-000"),
        ("empty", None),
        ("charging", "---"),
    ]


@pytest.mark.parametrize("grid", [live.rack_grid_status, live.rack_grid_current])
def test_grid_has_one_row_per_station_and_layout_slot(spark, grid):
    station_topics = {
        "A": [SLOT_1],
        "B": ["SMN/DCU/2/SLOT/1"],
        "C": [SLOT_1, "SMN/DCU/1/SLOT/2", "SMN/LOG"],
    }
    history_df = history(
        spark,
        [
            make_message(0, topic, {"soc": 7}, station)
            for station in station_topics
            for topic in station_topics[station]
        ],
    )
    actual = values(
        grid(history_df, layout(spark, 1, 2)), "station_id slot_id soc", by=None
    )
    assert sorted(actual) == [
        ("A", 1, 7),
        ("A", 2, None),
        ("B", 1, None),
        ("B", 2, None),
        ("C", 1, 7),
        ("C", 2, 7),
    ]


def test_layout_exceeding_slot_limit_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(live, "MAX_LAYOUT_SLOTS", 2)
    with pytest.raises(Exception, match="more than 2 slots"):
        live.rack_grid_current(
            history(spark, [make_message(0, SLOT_1, {})]), layout(spark, 1, 3)
        ).collect()


def test_grid_is_complete_for_large_layout(spark):
    history_df = history(
        spark, [make_message(0, "SMN/LOG", "1", station) for station in "AB"]
    )
    slots = values(
        live.rack_grid_current(history_df, layout(spark, 50, 70)),
        "station_id dcu_id slot_id",
        by=None,
    )
    assert len(slots) == len(set(slots)) == 2 * 50 * 70


@pytest.mark.parametrize(
    ("name", "series"),
    [
        ("station_history", ["station_id"]),
        ("production_history", ["station_id"]),
        ("slot_history", ["station_id"]),
        ("battery_trace", ["station_id", "event_date", "bms_id"]),
        ("pack_timeline", ["station_id", "event_date", "bms_id"]),
    ],
)
def test_series_are_returned_in_time_order(spark, awkward_dir, name, series):
    records = sorted_records(named_queries()[name](spark, awkward_dir))
    sort_keys = [
        [row[column] for column in [*series, "created_at", "seq"]] for row in records
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)

"""Test validation, routing and ingest health against hand-computed results. The corrupt payloads are synthetic."""

from tests.building import (
    HEARTBEAT,
    METER,
    timestamp_at,
    history,
    make_message,
    messages,
    values,
)
from wattyard.operators import health, ingest

VALIDATION_CASES = [
    (METER, b"\xff{", "bad_utf8"),
    (METER, None, "bad_json"),
    (METER, "", "bad_json"),
    (METER, '{"p_total":NaN}', "bad_json"),
    ("SMN/ALARM", '{"a":1} x', "bad_json"),
    (METER, "[1]", "not_object"),
    (HEARTBEAT, "null", "not_object"),
    (METER, '{"p_total":null}', "bad_number"),
    (METER, '{"p_total":1,"p_total":"x"}', "bad_number"),
    (HEARTBEAT, '{"uptime":1e30}', "bad_number"),
    (METER, '{"p_total":"x","p_total":"2","energy":"x"}', None),
    (METER, "\n{}", None),
    ("SMN/ALARM", "[1]", None),
    ("SMN", '{"p_total":"x"}', None),
]


def test_each_subscribed_message_is_either_accepted_or_rejected(spark):
    unsubscribed_rows = [
        make_message(0, topic, "{") for topic in ("SMNX/EDU", "smn/EDU", "/SMN/EDU")
    ]
    messages_df = messages(
        spark,
        [make_message(0, topic, payload) for topic, payload, _ in VALIDATION_CASES]
        + unsubscribed_rows,
    )
    expected_reasons = {
        seq: reason for seq, (_, _, reason) in enumerate(VALIDATION_CASES, 1)
    }
    rejected_df = ingest.rejected_messages(messages_df)
    assert dict(values(rejected_df, "seq reason")) == {
        seq: reason for seq, reason in expected_reasons.items() if reason
    }
    assert values(ingest.valid_messages(messages_df), "seq") == [
        seq for seq, reason in expected_reasons.items() if not reason
    ]
    assert values(rejected_df, "payload")[:3] == [b"\xff{", None, b""]
    assert values(rejected_df.filter("not kept_if_lenient"), "seq") == [1, 2, 3, 4, 5]
    assert values(ingest.rejected_messages(messages_df, strict=False), "seq") == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_route_topics_parses_kind_and_slot_address(spark):
    expected_routes = {
        METER: ("edu", None, None),
        HEARTBEAT: ("heartbeat", None, None),
        "SMN/EDU/": ("other", None, None),
        "SMN/DCU/1/slot/3": ("other", None, None),
        "SMN/DCU/1/SLOT/03": ("slot", 1, 3),
        "SMN/DCU/99/SLOT/999999999/CELLS": ("slot", 99, 999999999),
        "SMN/SLOTS": ("slot", None, None),
        **{
            f"SMN/DCU/1/SLOT/{slot}": ("slot", None, None)
            for slot in ["", "+3", " 3", "3\n", "3.0", "٣", "1" * 10]
        },
    }
    routed_df = ingest.route_topics(
        history(spark, [make_message(0, topic, "{}") for topic in expected_routes])
    )
    assert values(routed_df, "kind dcu_id slot_id") == list(expected_routes.values())


def test_detect_stalls_merges_consecutive_empty_periods(spark):
    packets = [
        make_message(0, METER, "{}"),
        make_message(10, METER, "{"),
        make_message(95, METER, None),
        make_message(150, METER, "", "B"),
    ]
    periods_df = health.detect_stalls(messages(spark, packets))
    assert values(
        periods_df,
        "station_id period_start periods packets stalled",
        by="station_id period_start",
    ) == [
        ("A", timestamp_at(0), 1, 2, False),
        ("A", timestamp_at(30), 2, 0, True),
        ("A", timestamp_at(90), 1, 1, False),
        ("A", timestamp_at(120), 2, 0, True),
        ("B", timestamp_at(150), 1, 1, False),
    ]


def test_ingest_health_ignores_messages_after_as_of_time(spark):
    packets = [
        make_message(0, METER, {"p_total": 36000}),
        make_message(2, METER, {}),
        make_message(10, HEARTBEAT, {"uptime": 90061}),
        make_message(95, HEARTBEAT, {"uptime": "x"}),
        make_message(101, HEARTBEAT, {"uptime": 1}),
        make_message(101, METER, {}, station="LATER"),
    ]
    report_df = health.compute_ingest_health(
        messages(spark, packets), as_of=timestamp_at(100).replace(tzinfo=None)
    )
    assert values(
        report_df,
        "packets accepted last_packet_age_s software_energy_kwh runtime",
        by=None,
    ) == [(4, 3, 5.0, 0.02, "25 hr 01 min")]


def test_reboot_detection_skips_heartbeats_without_uptime(spark):
    payloads = [
        {"uptime": 100},
        {},
        {"uptime": 100.9},
        {"uptime": "x"},
        {"uptime": 5},
        {"uptime": 1, "system": "UP"},
    ]
    reboots_df = health.detect_station_reboots(
        history(
            spark,
            [make_message(n, HEARTBEAT, payload) for n, payload in enumerate(payloads)],
        )
    )
    assert values(
        reboots_df, "reboot_number previous_uptime_s uptime_s silence_s system_status"
    ) == [
        (1, 100, 5, 2.0, "OFFLINE"),
        (2, 5, 1, 1.0, "UP"),
    ]

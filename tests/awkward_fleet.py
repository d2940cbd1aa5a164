"""Synthetic fleet test data, with deliberately corrupted payloads and time gaps at every threshold boundary.

The data is skewed: one station has about half of the rows. Event bursts cross midnight, and many rows arrive
late, share a timestamp or are duplicated.
"""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

from tests.building import (
    DAY,
    HEARTBEAT,
    METER,
    SLOT_1,
    timestamp_at,
    date_at,
    layout_rows,
    make_message,
    make_reading,
    save,
)
from wattyard.sources import schemas

STATIONS = ["HUB", "HUB", "HUB", "B", "b", "Ö"]
SERIALS = [
    "P-1",
    "P-1",
    "P-1",
    "P-2",
    "p-1",
    "P-1 ",
    "Ü🔋-0123456789-X",
    "",
    "Unknown",
    None,
]
STATUSES = [
    "CHARGING",
    "DISCHARGING",
    "FAULT",
    "FAULT",
    "CHARGING_FAULT",
    "Fault",
    "",
    None,
    7,
    ["FAULT"],
]
INVALID_VALUES = [
    None,
    True,
    False,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1,5",
    "12d",
    "0x1p3",
    "true",
    "1e999",
    " +.5e1 ",
    [3],
    {},
]
SLOT_TOPICS = [SLOT_1] * 6 + [
    "SMN/DCU/1/SLOT/01",
    "SMN/DCU/1/SLOT/2",
    "SMN/DCU/9/SLOT/2/CELLS",
    "SMN/X/2/SLOTS/1",
]
OTHER_TOPICS = [
    "SMN",
    "SMN/LOG",
    "SMN/SLOTS",
    "SMN/DCU//SLOT/",
    "SMN/DCU/1/SLOT/1234567890",
    "SMN/edu",
    "SMNX/EDU",
]
EDGE_CASE_PAYLOADS = [
    "{}",
    " { } ",
    "[1]",
    "null",
    '"ok"',
    "",
    '{"a":1} x',
    '{"a":1},2',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":1,}',
]
GAPS = [0, 0, 1, 1, 2, 2, 3, 5, 5, 10, 30, 60]
LONG_GAPS = [0, 30, 60, 60, 120, 300, 600, 900]


def _random_timestamps(rng: random.Random, gaps: list[int], count: int) -> list[float]:
    """Generate event times in seconds, starting at or just before a midnight, a few with one microsecond of jitter."""
    current_time = rng.choice([-9, -8, -4, -3, 0, 0, 1]) * DAY - rng.choice(
        [0, 2, 60, 600]
    )
    timestamps = []
    for _ in range(count):
        timestamps.append(current_time + rng.choice([0] * 8 + [1e-6, -1e-6]))
        current_time += rng.choice(gaps)
    return timestamps


def _random_payload(rng: random.Random, topic: str) -> str:
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_PAYLOADS)
    if topic == METER:
        fields = {
            key: rng.choice([0, 229.5, 231, 12.25])
            for key in ("v1", "v2", "v3", "i1", "i2", "i3")
        }
        fields[rng.choice(["p_total"] * 4 + ["active_load"])] = rng.randrange(
            -5000, 90000
        )
        fields[rng.choice(["energy"] * 4 + ["hw_energy", "hw"])] = (
            rng.randrange(8) * 1000
        )
        fields[rng.choice(["sw_calculated_energy"] * 4 + ["sw_energy", "sw"])] = (
            rng.choice([0, 4, 5, 8, 10, 12.5])
        )
        fields |= {
            "energy_difference": 0,
            rng.choice(["gen1_mask", "gen2_mask"]): rng.choice([0, 1, 1, 1.0, 3]),
        }
    elif topic == HEARTBEAT:
        fields = {
            "uptime": rng.choice([0, 59.9, 3600, 90061, -61.5]),
            "system": rng.choice(["ONLINE", "", 5]),
        }
    else:
        fields = {
            "bms_id": rng.choice(SERIALS),
            "status": rng.choice(STATUSES),
            "soc": rng.randrange(101),
        }
        fields |= {"soh": 90, "bms_v": 50.1, "bms_i": rng.choice([-2, 0.5, 0.51, 20])}
        fields["bms_temp"] = rng.randrange(30, 34)
    members = []
    for key, value in fields.items():
        random_draw = rng.random()
        if random_draw < 0.03:
            members.append((key, rng.choice(INVALID_VALUES)))
        if random_draw < 0.96:
            members.append(
                (
                    key,
                    (
                        rng.choice(INVALID_VALUES)
                        if random_draw > 0.9
                        else str(value) if random_draw > 0.85 else value
                    ),
                )
            )
    return (
        "{"
        + ",".join(
            f'"{key}":{json.dumps(value, ensure_ascii=False)}' for key, value in members
        )
        + "}"
    )


def _assign_seq_and_shuffle(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign ``seq`` by simulated arrival time and return the rows in random order."""
    rows.sort(
        key=lambda row: row["created_at"].timestamp()
        + rng.choice([0] * 20 + [3, 12, 600, 700, 2 * DAY])
    )
    sequenced_rows = [{**row, "seq": 3 * seq - 50} for seq, row in enumerate(rows)]
    return rng.sample(sequenced_rows, len(sequenced_rows))


def _random_messages(rng: random.Random) -> list[dict]:
    rows = [
        make_message(5, "SMN/LOG", "1", "LOGS-ONLY"),
        make_message(7, HEARTBEAT, "{}", "NO-METER"),
    ]
    for _ in range(90):
        station = rng.choice(STATIONS)
        topics = rng.choice([[METER], [METER, HEARTBEAT], SLOT_TOPICS, [SLOT_1]])
        for seconds in _random_timestamps(
            rng, rng.choice([GAPS, GAPS, GAPS, LONG_GAPS]), 16
        ):
            topic = rng.choice(OTHER_TOPICS if rng.random() < 0.05 else topics)
            payload = _random_payload(rng, topic)
            rows.append(make_message(seconds, topic, payload, station))
            while rng.random() < 0.15:
                seconds += rng.choice([0, 2, 2.000001, 10, 10.000001, -10])
                rows.append(make_message(seconds, topic, payload, station))
    return _assign_seq_and_shuffle(rng, rows)


def _random_readings(rng: random.Random) -> list[dict]:
    def sample_measurement(*finite_values: float) -> float | None:
        return rng.choice(
            [None, math.nan, math.inf] if rng.random() < 0.08 else finite_values
        )

    rows = [make_reading(0, None, "NO-PACKS")]
    for _ in range(70):
        station = rng.choice(STATIONS)
        slot = rng.choice([1, 1, 1, 1, 2, None])
        pack = rng.choice(SERIALS)
        for seconds in _random_timestamps(rng, LONG_GAPS, 10):
            values = {
                "soc": sample_measurement(0, 20, 55.5, 100, 255),
                "soh": sample_measurement(80, 85, 99),
                "bms_v": sample_measurement(48, 53),
            }
            values |= {
                "bms_i": sample_measurement(0.5, 10, 20, 30),
                "instantaneous_slot_efficiency": sample_measurement(91, 94),
            }
            rows.append(make_reading(seconds, pack, station, slot, **values))
    rows = _assign_seq_and_shuffle(rng, rows)
    return rows + rng.choices(rows, k=40)


def write(output_dir: Path, seed: int = 1) -> str:
    """Write the five input tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    broker_messages = _random_messages(rng)
    for row in rng.sample(broker_messages, 40):
        row["payload"] = rng.choice(
            [None, b"", b'\xff{"p_total":1}', b'"\xed\xa0\x80"']
        )
    requests = [
        {
            "station_id": station,
            "target_date": date_at(day_offset),
            "bms_id": rng.choice(SERIALS),
            "requested_at": timestamp_at(0),
        }
        for station in STATIONS
        for day_offset in range(-9, 2)
    ]
    save(output_dir / "broker_messages.parquet", broker_messages, schemas.MESSAGES)
    save(
        output_dir / "telemetry_history.parquet", _random_messages(rng), schemas.HISTORY
    )
    save(
        output_dir / "slot_readings.parquet",
        _random_readings(rng),
        schemas.SLOT_READINGS,
    )
    save(output_dir / "trace_requests.parquet", requests, schemas.TRACE_REQUESTS)
    save(output_dir / "rack_layout.parquet", layout_rows(2, 3), schemas.RACK_LAYOUT)
    return str(output_dir)

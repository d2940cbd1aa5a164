"""Helpers for building small test tables and collecting results as plain Python values."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattyard.sources import schemas

METER = "SMN/EDU"
HEARTBEAT = "SMN/HEARTBEAT"
SLOT_1 = "SMN/DCU/1/SLOT/1"
START = dt.datetime(2024, 2, 29, tzinfo=dt.timezone.utc)
DAY = 86400


def timestamp_at(seconds: float) -> dt.datetime:
    """Return the timestamp ``seconds`` after ``START``, a fixed UTC midnight."""
    return START + dt.timedelta(seconds=seconds)


def date_at(day_offset: int) -> dt.date:
    return timestamp_at(day_offset * DAY).date()


def make_message(
    seconds: float, topic: str, payload: object, station: str = "A", **columns: object
) -> dict:
    """Build a message row. Dict payloads are serialized as JSON; strings, bytes and ``None`` are left unchanged."""
    raw_payload = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "station_id": station,
        "created_at": timestamp_at(seconds),
        "topic": topic,
        "payload": raw_payload,
        **columns,
    }


def make_reading(
    seconds: float,
    pack: str | None,
    station: str = "A",
    slot: int | None = 1,
    **columns: object,
) -> dict:
    return {
        "station_id": station,
        "created_at": timestamp_at(seconds),
        "dcu_id": 1,
        "slot_id": slot,
        "bms_id": pack,
        **columns,
    }


def arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table, defaulting ``seq`` to each row's 1-based position."""
    return pa.Table.from_pylist(
        [{"seq": seq, **row} for seq, row in enumerate(rows, 1)],
        to_arrow_schema(schema),
    )


def save(path: Path, rows: list[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)
    return str(path)


def messages(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schemas.MESSAGES))


def history(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schemas.HISTORY))


def readings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schemas.SLOT_READINGS))


def layout_rows(num_racks: int, slots_per_rack: int) -> list[dict]:
    return [
        {"topic": f"SMN/DCU/{rack}/SLOT/{slot}", "dcu_id": rack, "slot_id": slot}
        for rack in range(1, num_racks + 1)
        for slot in range(1, slots_per_rack + 1)
    ]


def sorted_records(df: DataFrame, by: str | None = None) -> list[dict]:
    """Collect the rows as dicts with UTC timestamps, sorted by the space-separated columns in ``by``."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in by.split()]) if by else table
    ).to_pylist()


def values(df: DataFrame, columns: str, by: str | None = "seq") -> list:
    """Collect the space-separated ``columns`` of each row, as scalars for one column or tuples for several."""
    column_names = columns.split()
    rows = [
        tuple(record[name] for name in column_names)
        for record in sorted_records(df, by)
    ]
    return rows if len(column_names) > 1 else [value for (value,) in rows]

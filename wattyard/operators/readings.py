"""The typed slot readings table used by the pack and charging analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from wattyard.functions import clock, payload, slots
from wattyard.functions.slots import MEASUREMENTS
from wattyard.operators.ingest import extract_slot_fields


def parse_slot_readings(
    history: DataFrame, efficiency: Column | None = None
) -> DataFrame:
    """Parse each message with a slot address into a typed row. No defaults or range checks are applied.

    Efficiency is taken as reported by the slot. Sites with a custom formula can pass it as
    ``efficiency``, an expression over the other columns.
    """
    field_exprs = {
        "bms_id": payload.text("bms_id"),
        **{key: payload.number(key) for key in MEASUREMENTS},
    }
    readings = extract_slot_fields(history, **field_exprs).select(
        "seq",
        "station_id",
        "created_at",
        clock.event_date(),
        "dcu_id",
        "slot_id",
        *field_exprs,
    )
    return (
        readings
        if efficiency is None
        else readings.withColumn(slots.EFFICIENCY, efficiency.cast("double"))
    )


def nullify_non_finite(readings: DataFrame) -> DataFrame:
    """Replace NaN and infinite measurements with null."""
    return readings.withColumns(
        {name: slots.finite_or_null(name) for name in MEASUREMENTS}
    )


def deduplicate_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Select ``seq``, ``created_at`` and the given columns, and drop duplicates caused by repeated exports.

    Duplicates are first dropped map-side, so even a very large group of them does not skew the shuffle.
    """
    return readings.select("seq", "created_at", *columns).distinct()

"""Daily views of stored messages: meter time series, end-of-day readings and battery pack traces.

Each operator processes every day in its input. To query a single day, read only that day of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions import clock, meter, payload, topics
from wattyard.operators.latest import last_value

STATION_DAY = ("station_id", "event_date")
PACK_DAY = ("station_id", "event_date", "bms_id")
#: An end-of-day register reading more than this far below the software total is flagged as meter sag.
SAG_KWH = 5.0


def energy_readings() -> dict[str, Column]:
    """Return a meter payload's hardware and software energy in kWh from any key alias, defaulting to 0."""
    return {
        "raw_energy_kwh": F.coalesce(meter.register_wh(), F.lit(0.0)) / 1000,
        "sw_energy_kwh": F.coalesce(meter.stored_software_kwh(), F.lit(0.0)),
    }


def _meter_series(history: DataFrame, **values: Column) -> DataFrame:
    messages = payload.parse(history.filter(topics.is_meter()))
    columns = (value.alias(name) for name, value in values.items())
    return messages.select(
        "seq", "station_id", "created_at", clock.event_date(), *columns
    )


def station_history(history: DataFrame) -> DataFrame:
    """Return load and energy for each meter message, accepting legacy key names and defaulting nulls to 0."""
    return _meter_series(
        history, p_total_kw=F.coalesce(meter.load_kw(), F.lit(0.0)), **energy_readings()
    )


def production_history(history: DataFrame) -> DataFrame:
    """Return load and energy for each meter message using only current key names, so gaps remain visible."""
    return _meter_series(
        history,
        p_total_kw=payload.number("p_total") / 1000,
        raw_energy_wh=payload.number("energy"),
        raw_energy_kwh=payload.number("energy") / 1000,
        sw_energy_kwh=payload.number("sw_calculated_energy"),
    )


def get_day_end_energy(history: DataFrame) -> DataFrame:
    """Return the energy readings from the last meter message per station and day.

    These are cumulative register values, not daily consumption. Only the last messages are parsed.
    """
    last_messages = (
        history.filter(topics.is_meter())
        .groupBy("station_id", clock.event_date())
        .agg(
            F.count("*").alias("meter_messages"),
            F.max("created_at").alias("last_meter_at"),
            last_value("payload").alias("payload"),
        )
    )
    readings = energy_readings()
    return payload.extract(
        last_messages,
        final_hw_energy_kwh=readings["raw_energy_kwh"],
        final_sw_energy_kwh=readings["sw_energy_kwh"],
    ).drop("payload", payload.BODY)


def detect_meter_sag(day_end: DataFrame, threshold_kwh: float = SAG_KWH) -> DataFrame:
    """Return :func:`get_day_end_energy` rows whose register is more than ``threshold_kwh`` below the software total."""
    return day_end.filter(
        F.col("final_sw_energy_kwh") > F.col("final_hw_energy_kwh") + threshold_kwh
    ).selectExpr(
        *STATION_DAY,
        "last_meter_at",
        "final_sw_energy_kwh",
        "final_hw_energy_kwh",
        "final_sw_energy_kwh - final_hw_energy_kwh as deficit_kwh",
    )


def _pack_messages(history: DataFrame, **values: Column) -> DataFrame:
    messages = payload.extract(
        history.filter(topics.is_rack_slot()), bms_id=payload.text("bms_id")
    )
    columns = (value.alias(name) for name, value in values.items())
    return messages.filter("bms_id is not null").select(
        "seq", "station_id", clock.event_date(), "bms_id", "created_at", *columns
    )


def get_battery_traces(history: DataFrame, bms_id: str | None = None) -> DataFrame:
    """Return state of charge, voltage and current for each pack across all slots, optionally filtered by ``bms_id``."""
    traces = _pack_messages(
        history,
        soc=payload.number("soc"),
        voltage=payload.number("bms_v"),
        current=payload.number("bms_i"),
    )
    return traces if bms_id is None else traces.filter(F.col("bms_id") == bms_id)


def distinct_packs(history: DataFrame) -> DataFrame:
    """Return the distinct pack serial numbers per station and day, including placeholders."""
    return _pack_messages(history).select(*PACK_DAY).distinct()


def build_station_day_report(history: DataFrame, packs: DataFrame) -> DataFrame:
    """Report end-of-day readings and the pack count for each station and day with at least one message.

    ``packs`` is the result of :func:`distinct_packs` for the same history.
    """
    station_days = history.select("station_id", clock.event_date()).distinct()
    pack_counts = packs.groupBy(*STATION_DAY).agg(F.count("*").alias("packs_logged"))
    return (
        station_days.join(get_day_end_energy(history), list(STATION_DAY), "left")
        .join(pack_counts, list(STATION_DAY), "left")
        .fillna(0, ["meter_messages", "packs_logged"])
    )


def build_inventory(history: DataFrame) -> DataFrame:
    """Summarize stored data per station and day: message count, topic count, payload bytes and time range."""
    return history.groupBy("station_id", clock.event_date()).agg(
        F.count("*").alias("messages"),
        F.count_distinct("topic").alias("topics"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )

"""Live dashboard views built from each station's latest messages.

Messages never expire, and a newer message fully replaces an older one. Every operator reduces its input to
the latest messages before parsing them, so it works on both a full history and streaming state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions import clock, meter, payload, slots, topics
from wattyard.functions.clock import TIME_ORDER
from wattyard.functions.slots import SLOT
from wattyard.operators.latest import latest_per_key, time_order_key
from wattyard.sources.schemas import MESSAGE_COLUMNS

#: The layout is broadcast to every task, so larger layouts are rejected. A real station has a few dozen slots.
MAX_LAYOUT_SLOTS = 100_000


def latest_per_topic(history: DataFrame) -> DataFrame:
    """Return the latest message for each station and topic."""
    return latest_per_key(history.select(*MESSAGE_COLUMNS), ["station_id", "topic"])


def _latest_meter_and_heartbeat(history: DataFrame) -> DataFrame:
    """Return one row per station with its latest meter ``payload`` and latest ``heartbeat`` payload."""

    def latest_payload(topic_filter: Column) -> Column:
        return F.max_by("payload", F.when(topic_filter, time_order_key()))

    messages = history.filter(topics.is_meter() | topics.is_heartbeat())
    station_payloads = messages.groupBy("station_id").agg(
        latest_payload(topics.is_meter()).alias("payload"),
        latest_payload(topics.is_heartbeat()).alias("heartbeat"),
    )
    return (
        history.select("station_id")
        .distinct()
        .join(station_payloads, "station_id", "left")
    )


def _extract_station_fields(
    station_payloads: DataFrame, **meter_fields: Column
) -> DataFrame:
    """Extract fields from each station's meter ``payload`` and ``heartbeat``, treating a missing payload as empty."""
    extracted = payload.extract(station_payloads, **meter_fields).selectExpr(
        "station_id", *meter_fields, "heartbeat as payload"
    )
    return payload.extract(
        extracted, uptime=meter.uptime_s(), system_status=meter.system_status()
    )


def station_overview(history: DataFrame) -> DataFrame:
    """Return each station's latest load, energy readings, power source, status and uptime."""
    metrics = _extract_station_fields(
        _latest_meter_and_heartbeat(history),
        watts=meter.watts(),
        hw_energy_wh=meter.meter_wh(),
        sw_energy_kwh=payload.number("sw_calculated_energy", default=0.0),
        power_source=meter.power_source(),
    )
    return metrics.select(
        "station_id",
        F.expr("watts / 1000 as p_total_kw"),
        "hw_energy_wh",
        F.expr("hw_energy_wh / 1000 as hw_energy_kwh"),
        "sw_energy_kwh",
        "power_source",
        "system_status",
        clock.format_uptime("uptime").alias("uptime_text"),
    )


def build_audit_rows(station_payloads: DataFrame) -> DataFrame:
    """Build energy audit rows from each station's latest meter ``payload`` and ``heartbeat``."""
    return _extract_station_fields(
        station_payloads, watts=meter.watts(), meter_wh=meter.meter_wh()
    ).select(
        "station_id",
        F.expr("watts / 1000 as p_total_kw"),
        F.expr("meter_wh / 1000 as hw_energy_kwh"),
        meter.uptime_kwh(F.col("watts"), F.col("uptime")).alias("sw_energy_kwh"),
        clock.format_uptime("uptime", with_seconds=True).alias("uptime_text"),
        "system_status",
    )


def audit_station_energy(history: DataFrame) -> DataFrame:
    """Compare each station's energy register with its latest power multiplied by its uptime."""
    return build_audit_rows(_latest_meter_and_heartbeat(history))


def phase_rows() -> Column:
    """Explode a parsed meter message into three rows of ``phase``, ``voltage`` and ``current``."""
    phases = [
        F.struct(
            F.lit(f"L{phase}").alias("phase"),
            payload.number(f"v{phase}", default=0.0).alias("voltage"),
            payload.number(f"i{phase}", default=0.0).alias("current"),
        )
        for phase in (1, 2, 3)
    ]
    return F.inline(F.array(*phases))


def build_phase_table(history: DataFrame) -> DataFrame:
    """Return voltage and current per phase from each station's latest meter message, unless its payload is empty."""
    latest_messages = payload.parse(latest_per_topic(history.filter(topics.is_meter())))
    return latest_messages.filter(payload.has_any_key()).select(
        "station_id", phase_rows()
    )


def _build_slot_grid(
    history: DataFrame,
    layout: DataFrame,
    message_key: Column,
    slot_key: Column,
    **fields: Column,
) -> DataFrame:
    """Build one row per station and layout slot, with ``fields`` from the latest message matching the slot's key.

    A single scan and aggregation finds both the stations and their latest messages. Messages outside the layout get
    a null key and payload, so each task shuffles one row per station and displayed slot, plus one per station.
    """
    layout_slots = layout.limit(MAX_LAYOUT_SLOTS + 1).select(
        slot_key.alias("key"), F.struct(*SLOT[1:]).alias("slot")
    )
    size_error = F.raise_error(
        F.lit(f"the layout has more than {MAX_LAYOUT_SLOTS} slots")
    )
    layout_entries = F.when(
        F.count("*") <= MAX_LAYOUT_SLOTS, F.collect_list(F.struct("key", "slot"))
    ).otherwise(size_error)
    message_entry = F.array(F.struct("key", F.lit(None).alias("slot")))
    entries = F.when(
        F.col("is_first"),
        F.concat(message_entry, layout_slots.agg(layout_entries).scalar()),
    ).otherwise(message_entry)

    keyed_messages = (
        history.select(
            "station_id", *TIME_ORDER, "payload", message_key.alias("sent_to")
        )
        .join(
            F.broadcast(layout_slots.select("key").distinct()),
            F.col("sent_to") == F.col("key"),
            "left",
        )
        .selectExpr(
            "station_id", "key", *TIME_ORDER, "nvl2(key, payload, null) as payload"
        )
    )
    cells = (
        latest_per_key(keyed_messages, ["station_id", "key"])
        .withColumn(
            "is_first",
            F.expr("row_number() over (partition by station_id order by key) = 1"),
        )
        .select("station_id", "payload", F.inline(entries))
        .groupBy("station_id", "key")
        .agg(
            F.expr("max(nvl2(slot, null, payload)) as payload"),
            F.expr("bool_or(slot is null and key is not null) as heard"),
            F.collect_list("slot").alias("slots"),
        )
        .select("station_id", "payload", "heard", F.inline("slots"))
    )
    return fill_cells(cells, **fields)


def fill_cells(cells: DataFrame, **fields: Column) -> DataFrame:
    """Extract ``fields`` from each slot's ``payload``.

    Slots with no message (``heard`` is false) get null fields and the state ``empty``.
    """
    extracted = payload.extract(
        cells, **{name: F.when(F.col("heard"), value) for name, value in fields.items()}
    )
    return extracted.select(*SLOT, *fields).fillna("empty", ["state"])


def _numeric_fields(*keys: str) -> dict[str, Column]:
    return {key: payload.number(key, default=0.0) for key in keys}


def rack_grid_status(
    history: DataFrame, layout: DataFrame, racks: Sequence[int] = (1,)
) -> DataFrame:
    """Return the slots of the given racks for each station, classified by status text.

    Topics must match the layout exactly: ``SLOT/03`` does not match slot 3 here.
    """
    return _build_slot_grid(
        history,
        layout.filter(F.col("dcu_id").isin(*racks)),
        message_key=F.col("topic"),
        slot_key=F.col("topic"),
        state=slots.state_by_status(payload.text("status")),
        pack_suffix=F.substring_index(payload.text("bms_id", default=""), "-", -1),
        **_numeric_fields("soc", "bms_v", "bms_i"),
    )


def cell_fields_by_current() -> dict[str, Column]:
    """Return the fields of a parsed slot message used by the grid that classifies slots by measured current."""
    return {
        "state": slots.state_by_current(payload.number("bms_i")),
        "pack_prefix": F.substring(payload.text("bms_id", default="---"), 1, 12),
        **_numeric_fields("soc", "bms_v", "bms_i", "bms_temp"),
    }


def rack_grid_current(history: DataFrame, layout: DataFrame) -> DataFrame:
    """Return all layout slots for each station, matched by numeric address and classified by measured current."""
    return _build_slot_grid(
        history,
        layout,
        message_key=F.when(
            topics.has_slot_address(), F.concat_ws("_", *topics.address().values())
        ),
        slot_key=F.concat_ws("_", *SLOT[1:]),
        **cell_fields_by_current(),
    )

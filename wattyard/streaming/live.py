"""Streaming services that maintain the latest state of every station, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattyard.functions import payload, topics
from wattyard.functions.slots import SLOT
from wattyard.operators import health, ingest, live
from wattyard.operators.latest import latest_per_key
from wattyard.sources.changes import TOMBSTONE_COLUMN, ChangeTable
from wattyard.sources.schemas import MESSAGE_COLUMNS
from wattyard.streaming.service import Output, start_stateful_upsert

REFRESH_INTERVAL = "2 seconds"
_STATE_KEY = ("station_id", "state_key")
#: The station-level panel of the live page. Each slot also has its own panel.
_STATION_PANEL = "station"


def _filter_live_messages(messages: DataFrame) -> DataFrame:
    """Return valid live page messages, adding a ``state_key``: ``edu``, ``heartbeat``, or a slot such as ``1_3``."""
    state_key = F.when(
        topics.has_slot_address(), F.concat_ws("_", *topics.address().values())
    ).otherwise(topics.message_type())
    live_messages = messages.filter(
        topics.is_meter() | topics.is_heartbeat() | topics.has_slot_address()
    )
    return ingest.valid_messages(live_messages, strict=False).select(
        state_key.alias("state_key"), *MESSAGE_COLUMNS
    )


def start_latest_state(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each station's latest meter, heartbeat and slot messages into ``latest_state``."""
    return start_stateful_upsert(
        latest_per_key(_filter_live_messages(messages), _STATE_KEY),
        output,
        every,
        latest_state=Output(_STATE_KEY),
    )


def start_ingest_counters(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``counters``: each station's accepted and rejected counts and last packet time."""
    per_packet_counts = ingest.validate_messages(messages).select(
        "station_id", *health.packet_counts()
    )
    counters = per_packet_counts.groupBy("station_id").agg(*health.sum_packet_counts())
    return start_stateful_upsert(
        counters, output, every, counters=Output(["station_id"])
    )


def _aggregate_panel_state(messages: DataFrame) -> DataFrame:
    """Aggregate self-contained state for each live page ``panel``, so that no view has to look up another key.

    A slot panel holds its latest ``message``. A station panel holds its latest meter ``message`` and ``heartbeat``,
    plus an ``is_new`` flag that is true if the station has appeared in only one batch.
    """
    is_slot = topics.is_slot()
    is_heartbeat = topics.is_heartbeat()
    panels = F.when(is_slot, F.array(F.lit(_STATION_PANEL), "state_key")).otherwise(
        F.array(F.lit(_STATION_PANEL))
    )
    message_struct = F.struct("created_at", "seq", "state_key", "topic", "payload")
    return (
        _filter_live_messages(messages)
        .withColumn("panel", F.explode(panels))
        .select(
            "station_id",
            "panel",
            F.when(
                topics.is_meter() | (F.col("panel") != _STATION_PANEL), message_struct
            ).alias("message"),
            F.when(is_heartbeat, message_struct).alias("heartbeat"),
            # In a streaming query this is the batch timestamp, which does not change when the batch is replayed.
            F.current_timestamp().alias("read_at"),
        )
        .groupBy("station_id", "panel")
        .agg(
            F.max("message").alias("message"),
            F.max("heartbeat").alias("heartbeat"),
            F.expr("min(read_at) = max(read_at) as is_new"),
        )
    )


def _build_layout_panel_array(layout: DataFrame) -> Column:
    """Return the panel names of the layout's slots as a constant array column."""
    slot_rows = (
        layout.select(F.concat_ws("_", *SLOT[1:]))
        .distinct()
        .take(live.MAX_LAYOUT_SLOTS + 1)
    )
    if len(slot_rows) > live.MAX_LAYOUT_SLOTS:
        raise ValueError(f"the layout has more than {live.MAX_LAYOUT_SLOTS} slots")
    return F.array_remove(
        F.split(F.lit(" ".join(name for (name,) in slot_rows)), " "), ""
    )


def start_live_views(
    messages: DataFrame,
    layout: DataFrame,
    output: str,
    every: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Start a query that maintains ``latest_state`` and the live page tables ``audit``, ``grid`` and ``phases``.

    A message updates only its own slot and a few station-level rows. A station's empty slots are written once, using
    the layout in effect when the station is first seen.
    """
    is_station_panel = F.col("panel") == _STATION_PANEL
    layout_panels = _build_layout_panel_array(layout)
    cell_fields = live.cell_fields_by_current()
    phase_rows = live.phase_rows()
    tombstone = (~payload.has_any_key()).alias(TOMBSTONE_COLUMN)
    panel_slot = F.when(
        F.array_contains(layout_panels, F.col("panel")), F.array("panel")
    )
    changed_slots = F.explode(
        F.when(is_station_panel & F.col("is_new"), layout_panels).otherwise(panel_slot)
    ).alias("slot")

    def build_latest_state(panels: DataFrame) -> DataFrame:
        latest_messages = panels.selectExpr(
            "station_id", "inline(array_compact(array(message, heartbeat)))"
        )
        return latest_messages.select(
            *_STATE_KEY, "seq", "created_at", "topic", "payload"
        )

    def select_station_payloads(panels: DataFrame) -> DataFrame:
        return panels.filter(is_station_panel).selectExpr(
            "station_id", "message.payload", "heartbeat.payload as heartbeat"
        )

    def build_phases(panels: DataFrame) -> DataFrame:
        return payload.parse(select_station_payloads(panels)).select(
            "station_id", phase_rows, tombstone
        )

    def build_grid(panels: DataFrame) -> DataFrame:
        cells = (
            panels.select("*", changed_slots)
            .groupBy("station_id", "slot")
            .agg(
                F.expr("max(if(slot = panel, message.payload, null)) as payload"),
                F.expr("bool_or(slot = panel) as heard"),
            )
        )
        address_exprs = (
            f"bigint(split_part(slot, '_', {part})) as {name}"
            for part, name in enumerate(SLOT[1:], 1)
        )
        return live.fill_cells(cells.selectExpr("*", *address_exprs), **cell_fields)

    return start_stateful_upsert(
        _aggregate_panel_state(messages),
        output,
        every,
        latest_state=Output(_STATE_KEY, build_latest_state),
        audit=Output(
            ["station_id"],
            lambda panels: live.build_audit_rows(select_station_payloads(panels)),
        ),
        grid=Output(SLOT, build_grid),
        phases=Output(["station_id", "phase"], build_phases),
    )


def read_live_summary(spark: SparkSession, output: str) -> DataFrame:
    """Return each station's audit row, slot counts and phase row count from the :func:`start_live_views` tables."""
    audit, grid, phases = (
        ChangeTable(spark, f"{output}/{name}").read()
        for name in ("audit", "grid", "phases")
    )
    slot_counts = grid.groupBy("station_id").agg(
        *(
            F.count_if(F.col("state") == state).alias(f"{state}_slots")
            for state in ("charging", "standby", "empty")
        )
    )
    phase_counts = phases.groupBy("station_id").agg(F.count("*").alias("phase_rows"))
    return (
        audit.join(slot_counts, "station_id", "left")
        .join(phase_counts, "station_id", "left")
        .fillna(0, ["charging_slots", "standby_slots", "empty_slots", "phase_rows"])
    )

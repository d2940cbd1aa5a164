"""Rack slot state derived from the stored messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattyard.functions import clock, payload, slots, topics
from wattyard.functions.slots import SLOT
from wattyard.operators.ingest import add_slot_address, extract_slot_fields
from wattyard.operators.joins import salted_join
from wattyard.operators.latest import latest_per_key
from wattyard.session import materialize

#: A slot is stale when its latest message lags its station's latest message by more than this many seconds.
STALE_AFTER_S = 300


def classify_slot_states(
    history: DataFrame, threshold_amps: float = slots.CHARGING_AMPS
) -> DataFrame:
    """Classify each slot message by its status text and by its current, and flag whether the two agree."""
    states = payload.extract(
        history.filter(topics.is_slot()),
        state_by_status=slots.state_by_status(payload.text("status")),
        state_by_current=slots.state_by_current(
            payload.number("bms_i"), threshold_amps
        ),
    )
    states_agree = F.expr("state_by_status = state_by_current as agree")
    return states.select(
        "seq",
        "station_id",
        "topic",
        "state_by_status",
        "state_by_current",
        states_agree,
    )


def flag_stale_slots(
    history: DataFrame, stale_after_s: float = STALE_AFTER_S
) -> DataFrame:
    """Return each slot's latest message, flagged if it is stale or its pack has since been reported elsewhere."""
    messages = extract_slot_fields(history, bms_id=payload.text("bms_id"))
    slot_packs = materialize(latest_per_key(messages, [*SLOT, "bms_id"]), "sightings")
    pack_locations = latest_per_key(
        slot_packs.filter(slots.is_valid_pack()), ["bms_id"]
    ).selectExpr("bms_id", "seq as pack_seq", "station_id as pack_station")
    stations = history.groupBy("station_id").agg(F.max("created_at").alias("heard_at"))
    slot_latest = salted_join(
        latest_per_key(slot_packs, SLOT),
        stations,
        ["station_id"],
        "inner",
        spread_by=["seq"],
    )
    age_s = clock.seconds_between("created_at", "heard_at")
    # The slot's latest message reports this pack, so any later message for the pack must come from another slot.
    has_moved = F.expr("(pack_seq != seq) is true")
    return salted_join(
        slot_latest, pack_locations, ["bms_id"], "left", spread_by=["seq"]
    ).select(
        *SLOT,
        F.col("created_at").alias("last_at"),
        "bms_id",
        age_s.alias("age_s"),
        (age_s > stale_after_s).alias("quiet"),
        has_moved.alias("pack_moved"),
        F.when(has_moved, F.col("pack_station")).alias("moved_to_station"),
    )


def build_day_end_snapshots(history: DataFrame) -> DataFrame:
    """Build forward-filled end-of-day snapshots of each slot, from its first message to the history's last day.

    Messages are reduced to one per slot and day before they are parsed or sorted.
    """
    messages = add_slot_address(history).select(
        *SLOT, clock.event_date(), "seq", "created_at", "payload"
    )
    daily_latest = payload.extract(
        latest_per_key(messages, [*SLOT, "event_date"]),
        bms_id=payload.text("bms_id"),
        soc=payload.number("soc"),
        state=slots.state_by_status(payload.text("status")),
    )
    max_date = history.agg(F.max(clock.utc_date())).scalar()
    next_report_date = F.lead("event_date").over(
        Window.partitionBy(*SLOT).orderBy("event_date")
    )
    return (
        daily_latest.withColumn(
            "shown_until", F.coalesce(F.date_sub(next_report_date, 1), max_date)
        )
        .withColumn(
            "age_days",
            F.expr("explode(sequence(0, datediff(shown_until, event_date)))"),
        )
        .withColumn("snapshot_date", F.date_add("event_date", "age_days"))
        .selectExpr(
            *SLOT,
            "snapshot_date",
            "seq",
            "created_at as reported_at",
            "bms_id",
            "soc",
            "state",
        )
    )

"""Slot fault episodes in the stored messages, and the power supply conditions that preceded them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions import clock, meter, payload, slots, topics
from wattyard.functions.slots import SLOT
from wattyard.operators.ingest import (
    extract_meter_fields,
    add_slot_address,
    extract_slot_fields,
)
from wattyard.operators.intervals import to_tick
from wattyard.operators.joins import salted_join
from wattyard.operators.ordered import (
    run_start,
    running_count,
    running_max,
    running_min,
    scan,
)
from wattyard.session import materialize

CONTEXT_S = 60


def find_fault_episodes(history: DataFrame) -> DataFrame:
    """Group each slot's consecutive fault messages into episodes. Only a non-fault message ends an episode."""
    messages = extract_slot_fields(
        history, bms_id=payload.text("bms_id"), status=payload.text("status")
    )
    is_faulty = slots.is_faulty(F.col("status"))
    # Healthy messages only mark where episodes end, so null out their strings to reduce shuffle size.
    fault_details = {
        name: F.when(is_faulty, F.col(name)) for name in ("bms_id", "status")
    }
    scanned = scan(
        messages.withColumns({"faulty": is_faulty, **fault_details}),
        SLOT,
        previous=["faulty"],
        following=["created_at", "faulty"],
        running={"start_seq": run_start(F.col("previous.faulty"))},
        sized_by=add_slot_address(history),
    )
    return (
        scanned.filter("faulty")
        .groupBy("start_seq", *SLOT)
        .agg(
            F.expr("max(bms_id) filter (where seq = start_seq) as bms_id"),
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("last_fault_at"),
            F.expr(
                "max(following.created_at) filter (where not following.faulty) as cleared_at"
            ),
            F.count("*").alias("messages"),
            F.sort_array(F.collect_set("status")).alias("statuses"),
        )
    )


def find_fault_onsets(history: DataFrame) -> DataFrame:
    """Return the first message of each fault episode."""
    messages = extract_slot_fields(
        history, faulty=slots.is_faulty(payload.text("status"))
    )
    scanned = scan(
        messages, SLOT, previous=["faulty"], sized_by=add_slot_address(history)
    )
    return scanned.filter("faulty and previous.faulty is not true").select(
        "seq", *SLOT, "created_at"
    )


def _assign_context_buckets(
    df: DataFrame, lookback_us: int, is_onset: Column
) -> DataFrame:
    """Replicate each row into a forward and a backward scan that together cover every onset's lookback window.

    Time is split into buckets of ``lookback_us``, so a window spans the start of the onset's bucket and the end of
    the previous one. The former is scanned forwards. The latter is scanned backwards, with meter messages shifted
    one bucket later to group them with their onsets. In both scans an onset sorts directly after its window's rows.
    """
    tiebreaker = is_onset.cast("int")
    shifted_at = F.timestamp_micros(
        F.unix_micros("created_at") + F.when(is_onset, 0).otherwise(lookback_us)
    )
    scan_keys = [
        F.struct(
            F.lit(direction).alias("direction"),
            clock.period_index(time_col, lookback_us).alias("period"),
            (direction * to_tick(time_col) + tiebreaker).alias("tick"),
        )
        for direction, time_col in [(1, "created_at"), (-1, "moved_at")]
    ]
    return df.withColumn("moved_at", shifted_at).select(
        *df.columns, F.inline(F.array(*scan_keys))
    )


def _filter_meter_messages_near_onsets(
    onsets: DataFrame, history: DataFrame, lookback_us: int
) -> DataFrame:
    """Keep meter messages in an onset's time bucket or the previous one. Faults are rare, so most skip parsing."""
    bucket = clock.period_index("created_at", lookback_us)
    context_buckets = onsets.select(
        "station_id", F.explode(F.array(bucket - 1, bucket)).alias("period")
    ).distinct()
    messages = history.filter(topics.is_meter()).withColumn("period", bucket)
    return salted_join(
        messages,
        context_buckets,
        ["station_id", "period"],
        "left_semi",
        spread_by=["seq"],
    )


def fault_power_context(history: DataFrame, lookback_s: int = CONTEXT_S) -> DataFrame:
    """Summarise the power supply in the window before each fault, to distinguish supply problems from pack problems.

    Onsets are never joined pairwise to meter messages, so even a burst of faults with a high meter message
    rate costs no more than sorting both inputs.
    """
    lookback_us = lookback_s * clock.SECOND
    onsets = materialize(find_fault_onsets(history), "fault-onsets")
    supply_samples = extract_meter_fields(
        _filter_meter_messages_near_onsets(onsets, history, lookback_us),
        voltage=F.least(*(payload.number(key) for key in ("v1", "v2", "v3"))),
        load_kw=meter.load_kw(),
        generator=meter.on_generator(),
    )
    is_onset = F.col("slot_id").isNotNull()
    scanned = scan(
        _assign_context_buckets(
            onsets.unionByName(supply_samples, allowMissingColumns=True),
            lookback_us,
            is_onset,
        ),
        ["station_id", "period", "direction"],
        ("tick", "seq"),
        running={
            "meter_messages": running_count(~is_onset),
            "min_voltage": running_min(F.col("voltage")),
            "max_kw": running_max(F.col("load_kw")),
            "on_generator": running_max(F.col("generator")),
        },
        sized_by=_assign_context_buckets(history, lookback_us, topics.is_slot()),
    )
    return (
        scanned.filter(is_onset)
        .groupBy("seq", *SLOT, "created_at")
        .agg(
            F.sum("meter_messages").alias("meter_messages"),
            F.min("min_voltage").alias("min_voltage"),
            F.max("max_kw").alias("max_kw"),
            F.expr("coalesce(max(on_generator), false) as on_generator"),
        )
    )

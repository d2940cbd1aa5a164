"""Data quality checks for the meter feed: register decreases, counter resets and sampling gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.functions import clock, meter, payload, topics
from wattyard.functions.clock import ARRIVAL_ORDER
from wattyard.operators import energy
from wattyard.operators.ingest import extract_meter_fields, valid_messages
from wattyard.operators.ordered import (
    running_count,
    running_min,
    running_sum,
    scan,
    micros_since_previous,
)


def detect_register_decreases(history: DataFrame) -> DataFrame:
    """Return meter messages whose cumulative register decreased, with a running total of the decreases."""
    registers = extract_meter_fields(history, register_wh=meter.register_wh()).filter(
        "register_wh is not null"
    )
    decrease_wh = F.expr(
        "if(register_wh < previous.register_wh, previous.register_wh - register_wh, null)"
    )
    scanned = scan(
        registers,
        ["station_id"],
        previous=["created_at", "register_wh"],
        running={"total_fall_wh": running_sum(decrease_wh)},
        sized_by=history.filter(topics.is_meter()),
    )
    return scanned.filter(decrease_wh.isNotNull()).select(
        "seq",
        "station_id",
        "created_at",
        F.col("previous.created_at").alias("previous_at"),
        F.col("previous.register_wh").alias("previous_wh"),
        "register_wh",
        decrease_wh.alias("fall_wh"),
        "total_fall_wh",
    )


def stitch_stored_energy(history: DataFrame) -> DataFrame:
    """Combine the main logger's stored totals across restarts into one continuous series per station.

    A drop to less than half of a positive previous total indicates a logger restart; smaller drops are caused
    by negative power. Only the main logger writes ``energy_difference``, which identifies its rows.
    """
    stored_totals = extract_meter_fields(
        history,
        stored_kwh=payload.number("sw_calculated_energy"),
        from_logger=payload.has_key("energy_difference"),
    ).filter("from_logger and stored_kwh is not null")
    is_restart = F.expr(
        "previous.stored_kwh > 0 and stored_kwh < previous.stored_kwh / 2"
    )
    running_aggs = {
        "restarts": running_count(is_restart),
        "lost_kwh": running_sum(
            F.when(is_restart, F.col("previous.stored_kwh")).otherwise(0.0)
        ),
    }
    scanned = scan(
        stored_totals,
        ["station_id"],
        previous=["stored_kwh"],
        running=running_aggs,
        sized_by=history.filter(topics.is_meter()),
    )
    return scanned.selectExpr(
        "seq",
        "station_id",
        "created_at",
        "stored_kwh",
        "restarts",
        "stored_kwh + lost_kwh as continuous_kwh",
    )


def compute_sampling_coverage(messages: DataFrame) -> DataFrame:
    """Count the sampling gaps the energy total integrates or skips, and late messages, per station and day.

    A message is late if one with a later timestamp arrived before it. Scanning in reverse chronological
    order detects this with a running minimum of ``seq``, reusing the sort that computes the gaps.
    """
    meter_messages = messages.filter(topics.is_meter())
    reverse_sort_keys = {
        "back_in_time": F.expr("-unix_micros(created_at)"),
        "back_in_arrival": F.expr("~seq"),
    }
    scanned = scan(
        valid_messages(meter_messages).withColumns(reverse_sort_keys),
        ["station_id"],
        list(reverse_sort_keys),
        following=["created_at"],
        running={"first_arrival": running_min(F.col("seq"))},
        sized_by=meter_messages.withColumns(reverse_sort_keys),
    )
    gap_micros = clock.micros_between("following.created_at", "created_at")
    max_gap_micros = energy.MAX_GAP_S * clock.SECOND
    is_integrated = (gap_micros > 0) & (gap_micros < max_gap_micros)
    return scanned.groupBy("station_id", clock.event_date()).agg(
        F.count("*").alias("messages"),
        F.count_if(gap_micros == 0).alias("tied_gaps"),
        F.count_if(is_integrated).alias("integrated_gaps"),
        F.count_if(gap_micros >= max_gap_micros).alias("skipped_gaps"),
        (F.sum(F.when(is_integrated, gap_micros).otherwise(0)) / clock.SECOND).alias(
            "integrated_s"
        ),
        (F.max(gap_micros) / clock.SECOND).alias("longest_gap_s"),
        F.expr("count_if(first_arrival < seq) as late_messages"),
    )


def compute_outage_energy(messages: DataFrame) -> DataFrame:
    """Return each meter feed outage with the energy that the gap limit excludes from the total.

    ``metered_kwh`` is the register increase over the outage; it is null if either endpoint has no register
    reading or the register decreased. ``held_kwh`` is the estimate from integrating with no gap limit.
    """
    delta_wh = F.expr("register_wh - previous.register_wh")
    return (
        energy.build_power_intervals(messages, register_wh=meter.register_wh())
        .filter(micros_since_previous() >= energy.MAX_GAP_S * clock.SECOND)
        .select(
            "seq",
            "station_id",
            F.col("previous.created_at").alias("started_at"),
            F.col("created_at").alias("ended_at"),
            (micros_since_previous() / clock.SECOND).alias("outage_s"),
            F.when(delta_wh >= 0, delta_wh / 1000).alias("metered_kwh"),
            (energy.interval_energy(max_gap_s=None) / energy.MICROJOULES_PER_KWH).alias(
                "held_kwh"
            ),
        )
    )


def compute_logger_drift(messages: DataFrame) -> DataFrame:
    """Compute the drift between live logger and backfill energy per station and day, to find days to rebuild.

    The logger integrates in arrival order and a backfill in event-time order, so any difference is caused by
    late messages.
    """
    logged_intervals = (
        energy.build_power_intervals(messages, ARRIVAL_ORDER)
        .withColumn("logged", energy.interval_energy())
        .drop("previous")
    )
    return (
        scan(
            logged_intervals,
            ["station_id"],
            previous=["created_at", "watts"],
            sized_by=messages.filter(topics.is_meter()),
        )
        .groupBy("station_id", clock.event_date())
        .agg(
            energy.sum_kwh(F.col("logged")).alias("logged_kwh"),
            energy.sum_kwh(energy.interval_energy()).alias("rebuilt_kwh"),
        )
        .withColumn("drift_kwh", F.expr("logged_kwh - rebuilt_kwh"))
    )

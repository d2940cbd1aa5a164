"""Daily station availability: time spent in each status and stock of charged packs.

Each report is valid until the next one, up to a timeout. Time beyond the timeout is not counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattyard.functions import clock, meter, payload, slots, topics
from wattyard.functions.clock import TIME_ORDER
from wattyard.functions.slots import READY_SOC, SLOT
from wattyard.operators.charging import MAX_READING_GAP
from wattyard.operators.health import WATCHDOG_S
from wattyard.operators.history import STATION_DAY
from wattyard.operators.latest import latest_per_key
from wattyard.operators.ordered import (
    run_start,
    running_sum,
    scan,
    micros_since_previous,
    micros_until_following,
)


def _split_holds_by_day(scanned: DataFrame, timeout_us: int) -> DataFrame:
    """Add each scanned row's validity interval, ``start_us`` to ``end_us``, splitting it at midnight."""
    start = F.unix_micros("created_at")
    end = start + F.least(micros_until_following(), F.lit(timeout_us))
    midnight = F.unix_micros(clock.period_start("created_at", clock.DAY)) + clock.DAY
    intervals = [
        F.struct(
            (clock.utc_date() + day_offset).alias("event_date"),
            start_us.alias("start_us"),
            end_us.alias("end_us"),
        )
        for day_offset, start_us, end_us in [
            (0, start, F.least(end, midnight)),
            (1, midnight, end),
        ]
    ]
    return scanned.select("*", F.inline(F.array(*intervals))).filter(
        "start_us < end_us"
    )


def compute_status_durations(
    history: DataFrame, timeout_s: int = WATCHDOG_S
) -> DataFrame:
    """Compute the total and longest continuous duration, in seconds, of each heartbeat status per station and day.

    A missing status defaults to ``OFFLINE``. Heartbeats with the same timestamp are deduplicated, keeping the last.
    """
    timeout_us = timeout_s * clock.SECOND
    heartbeats = history.filter(topics.is_heartbeat())
    reports = payload.extract(
        heartbeats,
        system_status=F.coalesce(meter.system_status(), F.lit(meter.OFFLINE)),
    )
    deduped = latest_per_key(
        reports.select("station_id", *TIME_ORDER, "system_status"),
        ["station_id", "created_at"],
    )
    is_same_run = F.expr("system_status = previous.system_status") & (
        micros_since_previous() <= timeout_us
    )
    scanned = scan(
        deduped,
        ["station_id"],
        previous=["created_at", "system_status"],
        following=["created_at"],
        running={"stretch": run_start(is_same_run)},
        sized_by=heartbeats,
    )
    return (
        _split_holds_by_day(scanned, timeout_us)
        .groupBy(*STATION_DAY, "system_status", "stretch")
        .agg(F.expr("sum(end_us - start_us) as micros"))
        .groupBy(*STATION_DAY, "system_status")
        .agg(
            (F.sum("micros") / clock.SECOND).alias("status_s"),
            (F.max("micros") / clock.SECOND).alias("longest_s"),
        )
        .withColumn(
            "time_share",
            F.col("status_s")
            / F.sum("status_s").over(Window.partitionBy(*STATION_DAY)),
        )
    )


def compute_ready_pack_stock(
    readings: DataFrame, ready_soc: float = READY_SOC
) -> DataFrame:
    """Compute observed seconds, stockout seconds, and mean and maximum ready slots per station and day.

    A slot is ready while it holds a valid pack charged to at least ``ready_soc``. Each reading increments the
    station's counts at the start of its validity interval and decrements them at the end, so a single running sum
    over these deltas gives the stock level at any time.
    """
    is_ready = slots.is_valid_pack() & F.col("soc").between(ready_soc, 100).eqNullSafe(
        True
    )
    states = readings.filter(slots.has_address()).select(
        *SLOT, *TIME_ORDER, is_ready.cast("int").alias("ready")
    )
    deltas = (
        _split_holds_by_day(
            scan(states, SLOT, following=["created_at"], distinct=True), MAX_READING_GAP
        )
        .selectExpr(
            *STATION_DAY,
            "stack(2, start_us, 1, ready, end_us, -1, -ready) as (at_us, observed, ready)",
        )
        .groupBy(*STATION_DAY, "at_us")
        .agg(F.sum("observed").alias("observed"), F.sum("ready").alias("ready"))
        .filter("observed != 0 or ready != 0")
    )
    stock_levels = scan(
        deltas,
        STATION_DAY,
        ("at_us",),
        following=["at_us"],
        running={
            "observed_slots": running_sum(F.col("observed")),
            "ready_slots": running_sum(F.col("ready")),
        },
        sized_by=states.select(
            "station_id", clock.event_date(), F.unix_micros("created_at").alias("at_us")
        ),
    )
    return (
        stock_levels.filter("observed_slots > 0")
        .withColumn("micros", F.expr("following.at_us - at_us"))
        .groupBy(*STATION_DAY)
        .agg(
            F.expr(f"sum(micros) / {clock.SECOND} as observed_s"),
            F.expr(
                f"sum(if(ready_slots = 0, micros, 0)) / {clock.SECOND} as stockout_s"
            ),
            F.expr("sum(double(ready_slots) * micros) / sum(micros) as mean_ready"),
            F.max("ready_slots").alias("max_ready"),
        )
    )

"""Feed health metrics for each station: packet counts, stalls and reboots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattyard.functions import clock, meter, payload, topics
from wattyard.operators import energy, ingest
from wattyard.operators.latest import time_order_key
from wattyard.operators.ordered import running_count, scan
from wattyard.session import Store, materialize

#: A station that sends no packets for this many seconds is considered stalled.
WATCHDOG_S = 30


def packet_counts() -> list[Column]:
    """Return the packet count columns for a single validated message."""
    return [
        F.expr("1L as packets"),
        F.expr("bigint(reason is null) as accepted"),
        F.expr("bigint(reason is not null) as rejected"),
        F.col("created_at").alias("last_packet_at"),
    ]


def sum_packet_counts() -> list[Column]:
    """Return aggregate expressions that merge :func:`packet_counts` rows or previously aggregated counts."""
    sums = [F.sum(name).alias(name) for name in ("packets", "accepted", "rejected")]
    return [*sums, F.max("last_packet_at").alias("last_packet_at")]


def compute_ingest_health(
    messages: DataFrame, as_of: dt.datetime | None = None, store: Store = materialize
) -> DataFrame:
    """Compute each station's packet counts, last packet age, software energy and runtime at ``as_of``.

    ``as_of`` defaults to the latest message timestamp; a naive datetime is treated as UTC.
    Payloads are parsed once into a narrow table, which is materialized with ``store``.
    """
    if as_of is None:
        as_of_col = messages.agg(F.max("created_at")).scalar()
    else:
        as_of_col = F.lit(
            as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
        )
        messages = messages.filter(F.col("created_at") <= as_of_col)

    packets = store(
        ingest.validate_and_extract_fields(messages, **energy.logger_fields()).drop(
            "payload", "received"
        ),
        "packets",
    )
    last_uptime = F.max_by(
        "uptime_s", F.when(F.col("uptime_s").isNotNull(), time_order_key())
    )
    counts = packets.select("*", *packet_counts()).groupBy("station_id")
    counts = counts.agg(
        *sum_packet_counts(), F.coalesce(last_uptime, F.lit(0)).alias("uptime")
    )
    intervals = scan(
        energy.filter_accepted_samples(packets),
        ["station_id"],
        previous=["created_at", "watts"],
    )
    energy_totals = intervals.groupBy("station_id").agg(
        energy.sum_kwh(energy.interval_energy()).alias("kwh")
    )
    return (
        counts.join(energy_totals, "station_id", "left")
        .withColumn("as_of", as_of_col)
        .select(
            "station_id",
            "packets",
            "accepted",
            meter.fast_round(clock.seconds_between("last_packet_at", "as_of"), 1).alias(
                "last_packet_age_s"
            ),
            F.expr("coalesce(kwh, 0) as software_energy_kwh"),
            clock.format_runtime("uptime").alias("runtime"),
        )
    )


def detect_stalls(messages: DataFrame, period_s: int = WATCHDOG_S) -> DataFrame:
    """Count packets per station and period, collapsing consecutive empty periods into one ``stalled`` row.

    A station is monitored from its first packet until the latest packet in the fleet. Stalls are derived
    from the gaps between active periods, so a long outage produces a single row. The window function
    processes at most one row per period, regardless of a station's message volume.
    """
    period_micros = period_s * clock.SECOND
    packets = messages.filter(topics.is_subscribed()).withColumn(
        "period", clock.period_index("created_at", period_micros)
    )
    end_period = packets.agg(F.max("period") + 1).scalar()
    next_active_period = F.lead("period").over(
        Window.partitionBy("station_id").orderBy("period")
    )
    return (
        packets.groupBy("station_id", "period")
        .agg(F.count("*").alias("received"))
        .withColumn("resumed", F.coalesce(next_active_period, end_period))
        .selectExpr(
            "station_id",
            "stack(2, period, period + 1, received, period + 1, resumed, 0L) as (opens, closes, packets)",
        )
        .filter("opens < closes")
        .selectExpr(
            "station_id",
            f"timestamp_micros(opens * {period_micros}) as period_start",
            f"timestamp_micros(closes * {period_micros}) as period_end",
            "closes - opens as periods",
            "packets",
            "packets = 0 as stalled",
        )
    )


def detect_station_reboots(history: DataFrame) -> DataFrame:
    """Return heartbeats whose uptime is below the station's previous valid uptime, numbered per station."""
    heartbeats = payload.extract(
        history.filter(topics.is_heartbeat()),
        uptime_s=payload.whole_number("uptime"),
        system_status=meter.system_status(),
    ).filter("uptime_s is not null")
    is_reboot = F.expr("uptime_s < previous.uptime_s")
    scanned = scan(
        heartbeats,
        ["station_id"],
        previous=["created_at", "uptime_s"],
        running={"reboot_number": running_count(is_reboot)},
        sized_by=history.filter(topics.is_heartbeat()),
    )
    return scanned.filter(is_reboot).select(
        "seq",
        "station_id",
        "created_at",
        "reboot_number",
        F.col("previous.uptime_s").alias("previous_uptime_s"),
        "uptime_s",
        clock.seconds_between("previous.created_at", "created_at").alias("silence_s"),
        "system_status",
    )

"""Compute energy from the meter's power readings to cross-check its hardware register.

Three formulas have been used for ``sw_calculated_energy`` over time:

* *guarded*: each power reading is held until the next one, excluding gaps of five seconds or more;
* *unguarded*: each power reading is held until the next one, regardless of the gap;
* *uptime*: the instantaneous power multiplied by the time since the station booted.

Operators that take ``messages`` validate them first, so they work on both raw and stored messages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattyard.functions import clock, meter, payload, topics
from wattyard.functions.clock import TIME_ORDER
from wattyard.operators.ingest import validate_and_extract_fields, valid_messages
from wattyard.operators.latest import last_value
from wattyard.operators.ordered import (
    RunningAggregate,
    running_last,
    running_sum,
    scan,
    micros_since_previous,
)
from wattyard.sources.schemas import MESSAGE_COLUMNS

#: A gap of at least this length between meter messages is treated as an outage with unknown consumption.
MAX_GAP_S = 5
#: The payload keys that the logger adds to meter messages.
LOGGER_KEYS = ("sw_calculated_energy", "energy_difference")
#: Energy is summed in microjoules (watts times microseconds). These are whole numbers for most readings, so
#: the result does not depend on summation order, and therefore not on partitioning or batch boundaries.
MICROJOULES_PER_KWH = 3.6e12


def interval_energy(max_gap_s: float | None = MAX_GAP_S) -> Column:
    """Return a scanned row's energy in microjoules: the previous message's power times the gap. Never null."""
    gap = micros_since_previous()
    is_valid_gap = (
        gap > 0 if max_gap_s is None else (gap > 0) & (gap < max_gap_s * clock.SECOND)
    )
    return F.when(is_valid_gap, F.col("previous.watts") * gap).otherwise(0.0)


def sum_kwh(microjoules: Column) -> Column:
    """Sum ``microjoules`` and convert to kWh, returning 0 if there are no values."""
    return F.coalesce(F.sum(microjoules), F.lit(0.0)) / MICROJOULES_PER_KWH


def cumulative_daily_sum(value_col: str) -> Column:
    """Return each station's running total of ``value_col``. Expects one row per station and day."""
    return F.sum(value_col).over(Window.partitionBy("station_id").orderBy("event_date"))


def build_power_intervals(
    messages: DataFrame,
    order_by: Sequence[str] = TIME_ORDER,
    running: Mapping[str, RunningAggregate] | None = None,
    **fields: Column,
) -> DataFrame:
    """Scan each station's accepted meter messages, adding current and previous ``watts`` and payload ``fields``."""
    meter_messages = messages.filter(topics.is_meter())
    samples = payload.extract(
        valid_messages(meter_messages), watts=meter.watts(), **fields
    ).drop(payload.BODY)
    lag_cols = ["created_at", "watts", *fields]
    return scan(
        samples,
        ["station_id"],
        order_by,
        previous=lag_cols,
        running=running,
        sized_by=meter_messages,
    )


def with_logger_values(totals: DataFrame) -> DataFrame:
    """Add the two rounded values that the logger stores, derived from the running total in ``microjoules``.

    A positive ``energy_difference`` means that the hardware register reads low.
    """
    kwh = F.col("microjoules") / MICROJOULES_PER_KWH
    values = (meter.fast_round(kwh), meter.fast_round(kwh - F.col("meter_wh") / 1000))
    return totals.withColumns(dict(zip(LOGGER_KEYS, values)))


def logger_fields() -> dict[str, Column]:
    """Return the logger's inputs: ``watts`` and ``meter_wh`` from meter messages, and ``uptime_s`` from heartbeats."""
    return {
        "watts": F.when(topics.is_meter(), meter.watts()),
        "meter_wh": F.when(topics.is_meter(), meter.meter_wh()),
        "uptime_s": F.when(
            topics.is_heartbeat() & F.col("reason").isNull(), meter.uptime_s()
        ),
    }


def filter_accepted_samples(validated: DataFrame) -> DataFrame:
    """Return the accepted meter messages from rows validated with :func:`logger_fields`."""
    return validated.filter(topics.is_meter() & F.col("reason").isNull()).drop(
        "received", "reason", "uptime_s"
    )


def add_running_energy(
    samples: DataFrame, max_gap_s: float | None, sized_by: DataFrame | None = None
) -> DataFrame:
    """Add the logger's two values, accumulated in time order, to the output of :func:`filter_accepted_samples`."""
    running = {"microjoules": running_sum(interval_energy(max_gap_s))}
    totals = scan(
        samples,
        ["station_id"],
        previous=["created_at", "watts"],
        running=running,
        sized_by=sized_by,
    )
    return with_logger_values(totals)


def software_energy(
    messages: DataFrame, max_gap_s: float | None = MAX_GAP_S
) -> DataFrame:
    """Return each accepted meter message with its station's cumulative energy and the difference from the register.

    The total accumulates in time order from the station's first message and is not reset at midnight.
    ``max_gap_s=None`` selects the unguarded formula.
    """
    meter_messages = messages.filter(topics.is_meter())
    samples = filter_accepted_samples(
        validate_and_extract_fields(meter_messages, **logger_fields())
    )
    return add_running_energy(samples, max_gap_s, sized_by=meter_messages).select(
        *MESSAGE_COLUMNS, "watts", *LOGGER_KEYS
    )


def enrich_payload(
    meter_rows: DataFrame, valid_messages: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the ``keys`` columns of ``meter_rows`` into their payloads and union the non-meter ``valid_messages``.

    Matching payload keys are overwritten and all others preserved. The payload is unchanged if the first of
    ``keys`` is null. Other topics are unioned only at this point so they bypass the shuffle needed for the totals.
    """
    enriched = payload.upsert_keys(
        meter_rows.select(*MESSAGE_COLUMNS, *keys), keys, F.col(keys[0]).isNotNull()
    )
    non_meter_rows = valid_messages.filter(~topics.is_meter()).select(*MESSAGE_COLUMNS)
    return enriched.unionByName(non_meter_rows, allowMissingColumns=True)


def read_enriched_values(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extract the payload ``keys`` written during ingest. They are null for messages that were not enriched.

    Such messages may contain a key of the same name sent by the station, which must be ignored.
    """
    meter_payloads = history.withColumn(
        "payload", F.when(topics.is_meter(), F.col("payload"))
    )
    is_enriched = meter.watts().isNotNull()
    values = {key: F.when(is_enriched, payload.number(key)) for key in keys}
    return payload.extract(meter_payloads, **values).drop("payload", payload.BODY)


def uptime_fields() -> dict[str, Column]:
    """Return expressions for a meter message's ``watts`` and a heartbeat's ``reported_uptime``, null if invalid."""
    return {
        "watts": F.when(topics.is_meter() & payload.is_object(), meter.watts()),
        "reported_uptime": F.when(
            topics.is_heartbeat() & payload.is_object(), meter.uptime_s()
        ),
    }


def with_uptime_energy(readings: DataFrame) -> DataFrame:
    """Apply the uptime formula to rows with ``watts`` and a forward-filled ``uptime_s``, which defaults to 0."""
    uptime = F.coalesce("uptime_s", F.lit(0))
    estimate = meter.fast_round(meter.uptime_kwh(F.col("watts"), uptime))
    return readings.withColumns({"uptime_s": uptime, "sw_calculated_energy": estimate})


def uptime_energy(messages: DataFrame) -> DataFrame:
    """Compute power times uptime for each parseable meter message, using the last valid heartbeat before it."""
    input_messages = messages.filter(topics.is_meter() | topics.is_heartbeat())
    readings = payload.extract(
        valid_messages(input_messages, strict=False), **uptime_fields()
    )
    running = {"uptime_s": running_last(F.col("reported_uptime"))}
    filled = scan(
        readings, ["station_id"], running=running, sized_by=input_messages
    ).filter(topics.is_meter())
    return with_uptime_energy(filled).select(
        "seq", "station_id", "created_at", "uptime_s", "sw_calculated_energy"
    )


def uptime_carry_forward(history: DataFrame) -> DataFrame:
    """Forward-fill each station's ``uptime_s`` across messages of all topics, using 0 before the first report.

    A heartbeat without the key resets the value to 0. One with an invalid uptime leaves it unchanged.
    """
    heartbeat_payloads = history.withColumn(
        "payload", F.when(topics.is_heartbeat(), F.col("payload"))
    )
    reports = payload.extract(
        heartbeat_payloads, reported=F.when(payload.is_object(), meter.uptime_s())
    )
    filled = scan(
        reports,
        ["station_id"],
        running={"uptime_s": running_last(F.col("reported"))},
        sized_by=history,
    )
    return filled.selectExpr(
        "seq", "station_id", "created_at", "topic", "coalesce(uptime_s, 0) as uptime_s"
    )


def reconcile_daily_energy(messages: DataFrame) -> DataFrame:
    """Compare software energy with the hardware register's delta over the same intervals, per station and day.

    Outages are excluded from both sides, so the difference reflects meter error rather than missing data.
    """
    delta_wh = F.when(
        micros_since_previous() < MAX_GAP_S * clock.SECOND,
        F.expr("register_wh - previous.register_wh"),
    )
    return (
        build_power_intervals(messages, register_wh=meter.register_wh())
        .withColumns({"held": interval_energy(), "advance_wh": delta_wh})
        .groupBy("station_id", clock.event_date())
        .agg(
            sum_kwh(F.col("held")).alias("sw_kwh"),
            F.count("advance_wh").alias("compared_intervals"),
            sum_kwh(F.expr("nvl2(advance_wh, held, null)")).alias("compared_sw_kwh"),
            F.expr("coalesce(sum(advance_wh), 0) / 1000 as compared_hw_kwh"),
        )
        .withColumn("difference_kwh", F.expr("compared_sw_kwh - compared_hw_kwh"))
    )


def compute_energy_by_power_source(messages: DataFrame) -> DataFrame:
    """Aggregate metered time and energy by station, day and the power source at the start of each interval."""
    source = F.when(F.col("previous.on_generator"), meter.ON_GENERATOR).otherwise(
        meter.ON_GRID
    )
    station_day_window = Window.partitionBy("station_id", "event_date")
    return (
        build_power_intervals(messages, on_generator=meter.on_generator())
        .filter(
            (micros_since_previous() > 0)
            & (micros_since_previous() < MAX_GAP_S * clock.SECOND)
        )
        .groupBy("station_id", clock.event_date(), source.alias("power_source"))
        .agg(
            (F.sum(micros_since_previous()) / clock.SECOND).alias("metered_s"),
            sum_kwh(interval_energy()).alias("energy_kwh"),
        )
        .withColumn(
            "time_share",
            F.col("metered_s") / F.sum("metered_s").over(station_day_window),
        )
    )


def compare_energy_formulas(messages: DataFrame) -> DataFrame:
    """Compare all three formulas with the hardware register, as of the last meter message per station and day."""
    input_messages = messages.filter(topics.is_meter() | topics.is_heartbeat())
    readings = payload.extract(
        valid_messages(input_messages),
        metered=topics.is_meter(),
        watts=meter.watts(),
        meter_wh=meter.meter_wh(),
        reported_uptime=F.when(topics.is_heartbeat(), meter.uptime_s()),
    )
    previous_sample = running_last(
        F.when(F.col("metered"), F.struct("created_at", "watts"))
    ).before_row()
    running = {
        "previous": previous_sample,
        "uptime_s": running_last(F.col("reported_uptime")),
    }
    return (
        scan(readings, ["station_id"], running=running, sized_by=input_messages)
        .filter("metered")
        .groupBy("station_id", clock.event_date())
        .agg(
            sum_kwh(interval_energy()).alias("guarded_kwh"),
            sum_kwh(interval_energy(None)).alias("unguarded_kwh"),
            last_value(
                meter.uptime_kwh(F.col("watts"), F.expr("coalesce(uptime_s, 0)"))
            ).alias("uptime_kwh"),
            last_value(F.col("meter_wh") / 1000).alias("hardware_kwh"),
        )
        .withColumns(
            {
                name: cumulative_daily_sum(name)
                for name in ("guarded_kwh", "unguarded_kwh")
            }
        )
    )

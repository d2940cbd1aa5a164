"""Charging sessions, pack swaps, pack stays and utilisation derived from slot readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions import clock, slots
from wattyard.functions.clock import TIME_ORDER
from wattyard.functions.slots import SLOT
from wattyard.operators.intervals import find_overlapping_pairs
from wattyard.operators.latest import first_value, last_value
from wattyard.operators.ordered import (
    run_start,
    scan,
    micros_since_previous,
    micros_until_following,
)
from wattyard.operators.readings import nullify_non_finite

#: A slot's state is treated as unknown during gaps between readings longer than this.
MAX_READING_GAP = 600 * clock.SECOND
#: Below this gain in state of charge (SoC), rounding error in the readings would dominate a capacity estimate.
MIN_GAIN_PCT = 10


def _slot_series(readings: DataFrame, *measurements: str) -> DataFrame:
    return nullify_non_finite(readings.filter(slots.has_address())).select(
        *SLOT, *TIME_ORDER, "bms_id", *measurements
    )


def sessionize_readings(readings: DataFrame) -> DataFrame:
    """Return the readings taken while charging, each tagged with its session's ``start_seq``.

    A session is a contiguous run of a slot's readings in which the same valid pack draws more than a
    trickle current. ``previous`` is the preceding reading in the same session.
    """
    series = _slot_series(readings, "soc", "bms_v", "bms_i").withColumn(
        "charged_pack",
        F.when(
            slots.is_valid_pack() & slots.is_charging(F.col("bms_i")), F.col("bms_id")
        ),
    )
    is_same_session = F.expr("charged_pack = previous.charged_pack") & (
        micros_since_previous() <= MAX_READING_GAP
    )
    scanned = scan(
        series.drop("bms_id"),
        SLOT,
        previous=["created_at", "charged_pack", "soc", "bms_v", "bms_i"],
        running={"start_seq": run_start(is_same_session)},
        distinct=True,
    )
    return (
        scanned.filter("charged_pack is not null")
        .withColumn("previous", F.when(is_same_session, F.col("previous")))
        .withColumnRenamed("charged_pack", "bms_id")
    )


def charge_sessions(readings: DataFrame) -> DataFrame:
    """Return one row per charging session, with its start and end SoC and the energy delivered."""
    step_kwh = F.expr("previous.bms_v * previous.bms_i / 1000") * (
        micros_since_previous() / clock.HOUR
    )
    return (
        sessionize_readings(readings)
        .groupBy("start_seq", *SLOT, "bms_id")
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("readings"),
            first_value("soc").alias("start_soc"),
            last_value("soc").alias("end_soc"),
            F.coalesce(F.sum(step_kwh), F.lit(0.0)).alias("charged_kwh"),
        )
    )


def charge_deltas() -> tuple[Column, Column]:
    """Return the ampere-hours delivered and the SoC gained since the previous row of :func:`sessionize_readings`."""
    amp_hours = F.expr("(previous.bms_i + bms_i) / 2") * (
        micros_since_previous() / clock.HOUR
    )
    return amp_hours, slots.valid_percentage("soc") - slots.valid_percentage(
        "previous.soc"
    )


def estimate_pack_capacity(readings: DataFrame) -> DataFrame:
    """Estimate each pack's capacity by coulomb counting, to cross-check its self-reported state of health.

    ``capacity_ah`` is null until the observed SoC gain is large enough for a reliable estimate.
    """
    amp_hours, soc_gain = charge_deltas()
    has_min_gain = F.round("gained_pct", 6) >= MIN_GAIN_PCT
    return (
        sessionize_readings(readings)
        .filter(soc_gain.isNotNull())
        .groupBy("bms_id")
        .agg(
            F.count("*").alias("steps"),
            F.sum(amp_hours).alias("charged_ah"),
            F.sum(soc_gain).alias("gained_pct"),
        )
        .withColumn(
            "capacity_ah", F.when(has_min_gain, F.expr("charged_ah / gained_pct * 100"))
        )
    )


def detect_pack_swaps(readings: DataFrame) -> DataFrame:
    """Return one row per pack change in a slot. Readings without a valid serial are ignored."""
    series = _slot_series(readings.filter(slots.is_valid_pack()), "soc")
    return (
        scan(series, SLOT, previous=["bms_id", "created_at", "soc"], distinct=True)
        .filter("bms_id != previous.bms_id")
        .selectExpr(
            "seq",
            *SLOT,
            "previous.bms_id as out_bms_id",
            "previous.created_at as out_at",
            "previous.soc as out_soc",
            "bms_id as in_bms_id",
            "created_at as in_at",
            "soc as in_soc",
        )
    )


def compute_slot_utilisation(readings: DataFrame) -> DataFrame:
    """Compute the seconds per day that each slot spent charging, holding an idle pack or vacant.

    A reading's state lasts until the slot's next reading. Gaps longer than ``MAX_READING_GAP`` are excluded.
    """
    state = F.when(~slots.is_valid_pack(), "vacant").when(
        slots.is_charging(F.col("bms_i")), "charging"
    )
    states = (
        _slot_series(readings, "bms_i")
        .withColumn("state", state.otherwise("idle"))
        .drop("bms_id", "bms_i")
    )
    intervals = (
        scan(states, SLOT, following=["created_at"], distinct=True)
        .filter(micros_until_following() <= MAX_READING_GAP)
        .withColumn(
            "split_at",
            F.greatest(
                "created_at", clock.period_start("following.created_at", clock.DAY)
            ),
        )
    )
    daily_segments = [
        F.struct(
            clock.utc_date(start).alias("event_date"),
            clock.micros_between(start, end).alias("micros"),
        )
        for start, end in [
            ("created_at", "split_at"),
            ("split_at", "following.created_at"),
        ]
    ]
    duration_aggs = [
        F.expr(f"sum(if(state = '{name}', micros, 0)) / {clock.SECOND} as {name}_s")
        for name in ("charging", "idle", "vacant")
    ]
    return (
        intervals.select(*SLOT, "state", F.inline(F.array(*daily_segments)))
        .filter("micros > 0")
        .groupBy(*SLOT, "event_date")
        .agg(*duration_aggs)
        .withColumn(
            "utilisation", F.expr("charging_s / (charging_s + idle_s + vacant_s)")
        )
    )


def build_pack_stays(readings: DataFrame) -> DataFrame:
    """Return one row per continuous stay of a valid pack in a slot, keyed by its first reading (``start_seq``)."""
    is_same_stay = F.expr("bms_id = previous.bms_id") & (
        micros_since_previous() <= MAX_READING_GAP
    )
    running = {"start_seq": run_start(is_same_stay)}
    scanned = scan(
        _slot_series(readings),
        SLOT,
        previous=["created_at", "bms_id"],
        running=running,
        distinct=True,
    )
    return (
        scanned.filter(slots.is_valid_pack())
        .groupBy("start_seq", *SLOT, "bms_id")
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
        )
    )


def find_serial_conflicts(readings: DataFrame) -> DataFrame:
    """Find pairs of overlapping stays in which different slots report the same pack serial."""
    is_different_slot = " or ".join(f"earlier.{name} != later.{name}" for name in SLOT)
    return (
        find_overlapping_pairs(build_pack_stays(readings), ["bms_id"], name="start_seq")
        .filter(is_different_slot)
        # The stay structs are ordered by their first field, start_seq.
        .selectExpr(
            "bms_id", "least(earlier, later) as a", "greatest(earlier, later) as b"
        )
        .selectExpr(
            "a.start_seq as seq_a",
            "b.start_seq as seq_b",
            "bms_id",
            *(
                f"{side}.{name} as {name.removesuffix('_id')}_{side}"
                for side in "ab"
                for name in SLOT
            ),
            "greatest(a.started_at, b.started_at) as overlap_start",
            "least(a.ended_at, b.ended_at) as overlap_end",
        )
    )


def resample_traces(readings: DataFrame) -> DataFrame:
    """Resample SoC, voltage and current per station and pack to a one-minute grid by linear interpolation.

    Long gaps are not filled. Readings with the same timestamp are deduplicated, keeping the last to arrive.
    """
    value_cols = ["soc", "bms_v", "bms_i"]
    valid_readings = nullify_non_finite(readings.filter(slots.is_valid_pack())).dropna(
        subset=value_cols
    )
    points = valid_readings.groupBy("station_id", "bms_id", "created_at").agg(
        *(F.max_by(name, "seq").alias(name) for name in value_cols)
    )
    scanned = scan(
        points,
        ["station_id", "bms_id"],
        ["created_at"],
        following=["created_at", *value_cols],
        sized_by=valid_readings,
    )

    # Each point covers the grid up to the next point, or only its own timestamp if none follows within the maximum gap.
    segments = scanned.withColumns(
        {
            "first_offset": F.expr(f"pmod(-unix_micros(created_at), {clock.MINUTE})"),
            "length": F.when(
                micros_until_following() <= MAX_READING_GAP, micros_until_following()
            ).otherwise(1),
        }
    )
    return (
        segments.filter("first_offset < length")
        .withColumn(
            "elapsed",
            F.expr(f"explode(sequence(first_offset, length - 1, {clock.MINUTE}))"),
        )
        .selectExpr(
            "station_id",
            "bms_id",
            "timestamp_micros(unix_micros(created_at) + elapsed) as grid_at",
            *(
                f"if(elapsed = 0, {name}, {name} + (following.{name} - {name}) * (elapsed / length)) as {name}"
                for name in value_cols
            ),
        )
    )

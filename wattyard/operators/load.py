"""Electrical load and power source metrics over time, computed from stored meter messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions import clock, meter, payload, topics
from wattyard.operators.ingest import extract_meter_fields
from wattyard.operators.intervals import running_balance, to_tick
from wattyard.operators.latest import first_value, last_value
from wattyard.operators.ordered import (
    run_start,
    scan,
    micros_since_previous,
    micros_until_following,
)

GRAINS = {"minute": clock.MINUTE, "hour": clock.HOUR, "day": clock.DAY}
DEMAND_WINDOW_S = 15 * 60
#: A generator run ends when the gap between meter messages exceeds this many seconds.
RUN_GAP_S = 30


def extract_load_samples(messages: DataFrame, **fields: Column) -> DataFrame:
    """Extract ``load_kw`` and any additional payload ``fields`` from meter messages that report a load."""
    return extract_meter_fields(messages, load_kw=meter.load_kw(), **fields).filter(
        "load_kw is not null"
    )


def power_source(history: DataFrame) -> DataFrame:
    """Classify the power source of each meter message as generator or grid."""
    return extract_meter_fields(history, power_source=meter.power_source())


def compute_load_rollups(history: DataFrame) -> DataFrame:
    """Roll up each station's load by minute, hour and day, with min and max so long-range charts preserve spikes.

    The samples are read once: every grain is derived from the per-minute aggregates.
    """
    minute_stats = (
        extract_load_samples(history)
        .groupBy(
            "station_id",
            clock.period_start("created_at", clock.MINUTE).alias("minute_start"),
        )
        .agg(
            F.count("*").alias("samples"),
            F.min("load_kw").alias("min_kw"),
            F.max("load_kw").alias("max_kw"),
            F.sum("load_kw").alias("sum_kw"),
            first_value("load_kw").alias("first_kw"),
            last_value("load_kw").alias("last_kw"),
        )
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            clock.period_start("minute_start", period_micros).alias("period_start"),
        )
        for grain, period_micros in GRAINS.items()
    ]
    return (
        minute_stats.select("*", F.inline(F.array(*periods)))
        .groupBy("station_id", "grain", "period_start")
        .agg(
            F.sum("samples").alias("samples"),
            F.min("min_kw").alias("min_kw"),
            F.max("max_kw").alias("max_kw"),
            (F.sum("sum_kw") / F.sum("samples")).alias("mean_kw"),
            F.min_by("first_kw", "minute_start").alias("first_kw"),
            F.max_by("last_kw", "minute_start").alias("last_kw"),
        )
    )


def peak_demand(history: DataFrame, window_s: int = DEMAND_WINDOW_S) -> DataFrame:
    """Compute the peak moving average load per station and day, used to size transformers and generators.

    Each sample is added to the running balance at its timestamp and removed just before ``window_s`` elapses.
    The average is evaluated after all samples with the same timestamp have been added.
    """
    window_events = F.inline(
        F.array(
            F.struct(to_tick("created_at").alias("tick"), F.lit(True).alias("enters")),
            F.struct(
                (to_tick("created_at", window_s * clock.SECOND) - 1).alias("tick"),
                F.lit(False).alias("enters"),
            ),
        )
    )
    changes = (
        extract_load_samples(history)
        .select("*", window_events)
        .withColumns(
            {
                "added": F.expr("if(enters, load_kw, null)"),
                "removed": F.expr("if(enters, null, load_kw)"),
            }
        )
    )
    moving_averages = (
        running_balance(
            changes,
            ["station_id"],
            sized_by=history.filter(topics.is_meter()).select("*", window_events),
        )
        .filter("added is not null")
        .groupBy("station_id", "tick")
        .agg(
            F.count("*").alias("samples"),
            F.max("added").alias("load_kw"),
            F.expr("max_by(open_total / open_count, seq) as demand_kw"),
        )
        .withColumn("created_at", F.expr("timestamp_micros(tick div 2)"))
    )
    # Round so that demands differing only by floating-point error tie, and the earliest is chosen as the peak.
    rounded_demand = meter.fast_round(F.col("demand_kw"), 9)
    return moving_averages.groupBy("station_id", clock.event_date()).agg(
        F.sum("samples").alias("samples"),
        F.max("load_kw").alias("peak_load_kw"),
        F.max("demand_kw").alias("peak_demand_kw"),
        F.max_by("created_at", F.struct(rounded_demand, -F.col("tick"))).alias(
            "peak_at"
        ),
    )


def compute_fleet_load_curve(history: DataFrame) -> DataFrame:
    """Compute fleet load per minute. Each station contributes its mean load, regardless of its reporting rate."""
    return (
        extract_load_samples(history, on_generator=meter.on_generator())
        .groupBy(
            clock.period_start("created_at", clock.MINUTE).alias("minute_start"),
            "station_id",
        )
        .agg(
            F.avg("load_kw").alias("mean_kw"),
            last_value("on_generator").alias("on_generator"),
        )
        .groupBy("minute_start")
        .agg(
            F.count("*").alias("stations"),
            F.sum("mean_kw").alias("total_kw"),
            F.max("mean_kw").alias("max_station_kw"),
            F.count_if("on_generator").alias("generator_stations"),
        )
    )


def _imbalance_pct(phases: list[str]) -> Column:
    """Return the maximum absolute deviation of three phase values from their mean, as a percentage of the mean."""
    mean = f"(({' + '.join(phases)}) / 3)"
    return F.expr(
        f"try_divide(greatest({', '.join(f'abs({phase} - {mean})' for phase in phases)}), {mean}) * 100"
    )


def compute_phase_imbalance(history: DataFrame) -> DataFrame:
    """Compute voltage and current imbalance per station and day, from messages with all six phase readings."""
    voltage_cols = ["v1", "v2", "v3"]
    current_cols = ["i1", "i2", "i3"]
    has_all_readings = " and ".join(
        f"{key} >= 0" for key in voltage_cols + current_cols
    )
    return (
        extract_meter_fields(
            history, **{key: payload.number(key) for key in voltage_cols + current_cols}
        )
        .filter(f"{has_all_readings} and v1 + v2 + v3 > 0 and i1 + i2 + i3 > 0")
        .withColumns(
            {
                "voltage_pct": _imbalance_pct(voltage_cols),
                "current_pct": _imbalance_pct(current_cols),
            }
        )
        .groupBy("station_id", clock.event_date())
        .agg(
            F.count("*").alias("samples"),
            F.avg("voltage_pct").alias("mean_voltage_pct"),
            F.max("voltage_pct").alias("max_voltage_pct"),
            F.avg("current_pct").alias("mean_current_pct"),
            F.max("current_pct").alias("max_current_pct"),
            F.min(F.least(*voltage_cols)).alias("min_voltage"),
        )
    )


def generator_runs(history: DataFrame, max_gap_s: int = RUN_GAP_S) -> DataFrame:
    """Sessionize meter messages into generator runs, with load statistics and the end reason (grid or data gap)."""
    max_gap_micros = max_gap_s * clock.SECOND
    samples = extract_meter_fields(
        history, load_kw=meter.load_kw(), on_generator=meter.on_generator()
    )
    continues_run = F.col("previous.on_generator") & (
        micros_since_previous() <= max_gap_micros
    )
    scanned = scan(
        samples,
        ["station_id"],
        previous=["created_at", "on_generator"],
        following=["created_at"],
        running={"start_seq": run_start(continues_run)},
        sized_by=history.filter(topics.is_meter()),
    )
    # Gaps within a run never exceed the limit, so this can only be false for the run's last message.
    has_next_within_gap = F.coalesce(
        micros_until_following() <= max_gap_micros, F.lit(False)
    )
    return (
        scanned.filter("on_generator")
        .groupBy("start_seq", "station_id")
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("messages"),
            F.avg("load_kw").alias("mean_kw"),
            F.max("load_kw").alias("peak_kw"),
            F.when(F.bool_and(has_next_within_gap), "grid")
            .otherwise("silence")
            .alias("ended_by"),
        )
    )


def estimate_load_percentiles(history: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the median, 95th and 99th percentile load per station and for the whole fleet.

    Each task reduces its samples to quantile sketches with a relative rank error of at most ``1 / accuracy``.
    """
    return (
        extract_load_samples(history)
        .rollup("station_id")
        .agg(
            F.grouping("station_id").cast("boolean").alias("whole_fleet"),
            F.count("*").alias("samples"),
            F.percentile_approx("load_kw", [0.5, 0.95, 0.99], accuracy).alias("kw"),
        )
        .filter("samples > 0")
        .selectExpr(
            "if(whole_fleet, 'fleet', 'station') as scope",
            "if(whole_fleet, '', station_id) as station_id",
            "samples",
            "kw[0] as p50_kw",
            "kw[1] as p95_kw",
            "kw[2] as p99_kw",
        )
    )

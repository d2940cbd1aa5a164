"""Battery pack statistics derived from slot readings. Placeholder serial numbers are always excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattyard.functions import clock, payload, slots
from wattyard.functions.slots import EFFICIENCY, MEASUREMENTS, SLOT
from wattyard.operators.history import PACK_DAY, STATION_DAY
from wattyard.operators.ingest import extract_slot_fields
from wattyard.operators.latest import first_value, last_value, time_order_key
from wattyard.operators.ordered import running_count, scan
from wattyard.operators.readings import nullify_non_finite, deduplicate_readings


def pack_timelines(readings: DataFrame, bms_id: str | None = None) -> DataFrame:
    """Return the cleaned readings of valid packs with their event date, optionally filtered to one ``bms_id``."""
    filtered = (
        readings if bms_id is None else readings.filter(F.col("bms_id") == bms_id)
    )
    return nullify_non_finite(filtered.filter(slots.is_valid_pack())).select(
        "seq",
        "station_id",
        clock.event_date(),
        "bms_id",
        "created_at",
        "dcu_id",
        "slot_id",
        *MEASUREMENTS,
    )


def build_pack_day_report(readings: DataFrame) -> DataFrame:
    """List packs per station and day, numbered by first appearance, with peak SoC, last SoH and mean efficiency.

    ``last_soh`` comes from the last reading, even if it is null. The mean is not time-weighted.
    """
    timelines = pack_timelines(readings)
    daily_stats = timelines.groupBy(*PACK_DAY).agg(
        F.min("created_at").alias("first_seen"),
        first_value("seq").alias("first_seq"),
        F.count("*").alias("readings"),
        F.max("soc").alias("peak_soc"),
        last_value("soh").alias("last_soh"),
        F.avg(EFFICIENCY).alias("avg_efficiency"),
    )
    ranked = scan(
        daily_stats,
        STATION_DAY,
        ("first_seen", "first_seq"),
        running={"list_position": running_count(F.lit(True))},
        sized_by=timelines.withColumnsRenamed(
            {"created_at": "first_seen", "seq": "first_seq"}
        ),
    )
    return ranked.select(
        *PACK_DAY,
        "list_position",
        "first_seen",
        "readings",
        "peak_soc",
        "last_soh",
        "avg_efficiency",
    )


def build_lifetime_ledger(readings: DataFrame) -> DataFrame:
    """Build one fleet-wide record per pack with its usage counts, last known location and state of health."""
    soh_order_key = F.when(F.col("soh").isNotNull(), time_order_key())
    return (
        deduplicate_readings(
            pack_timelines(readings), "bms_id", "event_date", *SLOT, "soc", "soh"
        )
        .groupBy("bms_id", "station_id", "event_date")
        .agg(
            F.count("*").alias("readings"),
            F.min("created_at").alias("first_seen"),
            F.max(F.struct("created_at", "seq", *SLOT)).alias("last"),
            F.min_by(F.struct("created_at", "seq", "soh"), soh_order_key).alias(
                "first_health"
            ),
            F.max_by(F.struct("created_at", "seq", "soh"), soh_order_key).alias(
                "last_health"
            ),
            F.max("soc").alias("peak_soc"),
        )
        .groupBy("bms_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.count_distinct("station_id").alias("stations"),
            F.count_distinct("event_date").alias("days_seen"),
            F.min("first_seen").alias("first_seen"),
            F.max("last")["created_at"].alias("last_seen"),
            *(F.max("last")[name].alias(f"last_{name}") for name in SLOT),
            F.min("first_health")["soh"].alias("first_soh"),
            F.max("last_health")["soh"].alias("latest_soh"),
            F.max("peak_soc").alias("peak_soc"),
        )
    )


def fit_health_trend(readings: DataFrame) -> DataFrame:
    """Fit a least-squares line to each pack's last SoH reading per day, for replacement planning."""
    return (
        pack_timelines(readings)
        .filter("soh is not null")
        .groupBy("bms_id", "event_date")
        .agg(last_value("soh").alias("soh"))
        .withColumn("day", F.unix_date("event_date"))
        .groupBy("bms_id")
        .agg(
            F.count("*").alias("days_seen"),
            F.max("event_date").alias("last_day"),
            F.regr_slope("soh", "day").alias("soh_per_day"),
            F.expr(
                "avg(soh) + regr_slope(soh, day) * (max(day) - avg(day)) as fitted_soh"
            ),
        )
        .filter("days_seen >= 2")
    )


def hottest_packs(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` packs by peak temperature, with the station and time each first reached its peak.

    Each task keeps only its local ``top_n`` rows per day before the ranking shuffle.
    """
    temperatures = extract_slot_fields(
        history, bms_id=payload.text("bms_id"), temp=payload.number("bms_temp")
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("peak_temp"), "bms_id"
    )
    return (
        temperatures.filter(slots.is_valid_pack() & F.col("temp").isNotNull())
        .groupBy(clock.event_date(), "bms_id")
        .agg(
            F.max("temp").alias("peak_temp"),
            F.expr("min(struct(-temp, created_at, seq, station_id)) as peak"),
        )
        .withColumn("heat_rank", F.row_number().over(rank_window))
        .filter(F.col("heat_rank") <= top_n)
        .selectExpr(
            "event_date",
            "heat_rank",
            "bms_id",
            "peak_temp",
            "peak.station_id",
            "peak.created_at as peak_at",
        )
    )

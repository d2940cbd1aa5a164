"""Approximate distinct pack counts from HyperLogLog sketches, which can be merged without rescanning the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.functions import clock, slots

#: 2 ** 15 registers: at most 32 KiB per sketch, with a standard error of about 0.6%.
_LG_REGISTERS = 15


def build_daily_pack_sketches(readings: DataFrame) -> DataFrame:
    """Build one fleet-wide ``sketch`` of valid pack IDs per day."""
    return (
        readings.filter(slots.is_valid_pack())
        .groupBy(clock.event_date())
        .agg(F.hll_sketch_agg("bms_id", _LG_REGISTERS).alias("sketch"))
    )


def estimate_active_packs(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and trailing 7-day distinct pack counts for each day that has a sketch."""
    return (
        sketches.withColumn("age", F.expr("explode(sequence(0, 6))"))
        .groupBy(F.date_add("event_date", "age").alias("event_date"))
        .agg(
            F.expr(
                "max(hll_sketch_estimate(sketch)) filter (where age = 0) as packs_day"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) as packs_7d"),
        )
        .filter("packs_day is not null")
    )

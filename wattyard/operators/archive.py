"""Archive page queries by station, date and battery pack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.functions import clock, slots, topics
from wattyard.operators.history import PACK_DAY, STATION_DAY
from wattyard.operators.joins import salted_join

_COUNT_COLUMNS = ["meter_messages", "readings", "packs"]


def summarise_station_days(
    history: DataFrame, readings: DataFrame, pack_report: DataFrame
) -> DataFrame:
    """Return the counts and the ``first_pack`` in ``pack_report`` for each station and day that has records."""
    meter_messages = history.filter(topics.is_meter()).withColumn(
        "meter_messages", F.lit(1)
    )
    packs = pack_report.selectExpr(
        *STATION_DAY, "1 as packs", "if(list_position = 1, bms_id, null) as first_pack"
    )
    return (
        meter_messages.select("station_id", clock.event_date(), "meter_messages")
        .unionByName(
            readings.select(
                "station_id", clock.event_date(), F.lit(1).alias("readings")
            ),
            True,
        )
        .unionByName(packs, True)
        .groupBy(*STATION_DAY)
        .agg(
            *(F.count(name).alias(name) for name in _COUNT_COLUMNS),
            F.max("first_pack").alias("first_pack"),
        )
    )


def look_up_pages(
    requests: DataFrame, daily_summary: DataFrame, pack_report: DataFrame
) -> DataFrame:
    """Return one row per distinct request, with the displayed pack's metrics or an ``outcome`` explaining their absence.

    A request without a valid pack has an empty ``requested_pack`` and defaults to the day's first pack.
    """
    requested_pack = (
        F.when(slots.is_valid_pack(), F.col("bms_id"))
        .otherwise("")
        .alias("requested_pack")
    )
    distinct_requests = requests.select(
        "station_id", F.col("target_date").alias("event_date"), requested_pack
    ).distinct()
    with_counts = salted_join(
        distinct_requests,
        daily_summary,
        STATION_DAY,
        "left",
        spread_by=["requested_pack"],
    ).fillna(0, _COUNT_COLUMNS)
    metrics = pack_report.selectExpr(
        *PACK_DAY, "readings as timeline_rows", "peak_soc", "avg_efficiency", "last_soh"
    )
    return (
        with_counts.withColumn(
            "bms_id", F.expr("coalesce(nullif(requested_pack, ''), first_pack)")
        )
        .join(metrics, list(PACK_DAY), "left")
        .selectExpr(
            "station_id",
            "event_date as target_date",
            "requested_pack",
            *_COUNT_COLUMNS,
            """case when meter_messages + readings = 0 then 'no_records' when readings = 0 then 'no_readings'
                when packs = 0 then 'no_packs' when timeline_rows is null then 'pack_not_found'
                else 'shown' end as outcome""",
            "nvl2(timeline_rows, bms_id, null) as shown_pack",
            *metrics.columns[len(PACK_DAY) :],
        )
    )

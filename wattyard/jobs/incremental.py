"""Jobs that update tables incrementally from batches of new messages, without rereading the history.

Merges are idempotent and batches may arrive in any order. To recover from an interruption, reapply that batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.functions import clock, meter
from wattyard.functions.clock import TIME_ORDER
from wattyard.operators import energy, ingest, live
from wattyard.operators.history import STATION_DAY
from wattyard.operators.joins import salted_join
from wattyard.operators.latest import latest_per_key
from wattyard.operators.ordered import scan
from wattyard.session import cached
from wattyard.sources import replay, sinks, tables
from wattyard.sources.schemas import MESSAGE_COLUMNS
from wattyard.sources.versioned import VersionedTable


def merge_latest(snapshot: VersionedTable, messages_df: DataFrame) -> None:
    """Upsert valid messages into a snapshot. On a key match, the existing row is kept only if it is newer."""
    updates_df = ingest.valid_messages(messages_df).selectExpr(
        *MESSAGE_COLUMNS, "'broker' as origin", "true as arrived"
    )
    candidates_df = (
        snapshot.read().withColumn("arrived", F.lit(False)).unionByName(updates_df)
    )
    merged_df = latest_per_key(
        candidates_df, ["station_id", "topic"], (*TIME_ORDER, "arrived")
    ).drop("arrived")
    snapshot.replace(merged_df, snapshot.version() + 1)


def refresh_latest_state(
    spark: SparkSession, source: str, history: str, output: str, batches: int = 1
) -> DataFrame:
    """Merge new messages into ``latest_state``, the latest message per station and topic.

    The stored ``history`` is read only on the first run, to bootstrap the snapshot.
    """
    snapshot = VersionedTable(spark, f"{output}/latest_state")
    if snapshot.version() < 0:
        latest_df = live.latest_per_topic(tables.read_history(spark, history))
        snapshot.replace(latest_df.withColumn("origin", F.lit("history")), version=0)
    for batch_df in replay.split_into_arrival_batches(
        tables.read_messages(spark, source), batches
    ):
        merge_latest(snapshot, batch_df)
    return snapshot.read()


def _explode_affected_days(samples_df: DataFrame) -> DataFrame:
    """Emit each sample for its own ``event_date``, and for the next if its power may carry forward past midnight."""
    valid_until = F.col("created_at") + F.lit(dt.timedelta(seconds=energy.MAX_GAP_S))
    days = F.array_distinct(
        F.array(clock.utc_date("created_at"), clock.utc_date("reach"))
    )
    return (
        samples_df.withColumn("reach", valid_until)
        .withColumn("event_date", F.explode(days))
        .drop("reach")
    )


def _aggregate_daily_totals(samples_df: DataFrame, sized_by: DataFrame) -> DataFrame:
    """Aggregate message count and energy per station and day, using all samples that affect that day."""
    return (
        scan(
            samples_df, STATION_DAY, previous=["created_at", "watts"], sized_by=sized_by
        )
        .filter(clock.utc_date() == F.col("event_date"))
        .groupBy(*STATION_DAY)
        .agg(
            F.count("*").alias("meter_messages"),
            energy.sum_kwh(energy.interval_energy()).alias("day_kwh"),
        )
    )


def merge_daily_energy(
    messages_df: DataFrame, samples_path: str, daily_table: VersionedTable
) -> None:
    """Store a batch's power samples and recompute only the affected station days from the stored samples.

    A late-arriving sample splits an interval that was already counted, so totals cannot simply be incremented.
    """
    with cached(
        ingest.extract_meter_fields(
            ingest.valid_messages(messages_df), watts=meter.watts()
        )
    ) as batch_df:
        sinks.append_missing(batch_df, samples_path)
        affected_df = _explode_affected_days(batch_df).select(*STATION_DAY).distinct()
        affected_days = tables.collect_event_dates(affected_df)
        days_to_read = [
            day - dt.timedelta(lookback) for day in affected_days for lookback in (0, 1)
        ]
        samples_df = _explode_affected_days(
            tables.read_days(
                batch_df.sparkSession, samples_path, days_to_read, batch_df.schema
            )
        )
        updated_df = _aggregate_daily_totals(
            salted_join(
                samples_df, affected_df, STATION_DAY, "left_semi", spread_by=["seq"]
            ),
            sized_by=samples_df,
        )
        unchanged_df = (
            daily_table.read(like=updated_df)
            .join(affected_df, list(STATION_DAY), "left_anti")
            .select(*updated_df.columns)
        )
        merged_df = unchanged_df.unionByName(updated_df).withColumn(
            "total_kwh", energy.cumulative_daily_sum("day_kwh")
        )
        # Cumulative totals change from the earliest affected day onward; earlier partitions are not rewritten.
        first_day = min(affected_days, default=dt.date.max)
        date_col = F.col("event_date")
        stale_partitions = [
            part for part in daily_table.parts() if part >= first_day.isoformat()
        ]
        daily_table.replace_parts(
            merged_df.filter(date_col >= first_day),
            date_col,
            stale_partitions,
            daily_table.version() + 1,
        )


def refresh_daily_energy(
    spark: SparkSession, source: str, output: str, batches: int = 1
) -> DataFrame:
    """Merge new messages into ``daily_energy``, correcting past days affected by late-arriving messages."""
    daily_table = VersionedTable(spark, f"{output}/daily_energy")
    for batch_df in replay.split_into_arrival_batches(
        tables.read_messages(spark, source), batches
    ):
        merge_daily_energy(batch_df, f"{output}/power_samples", daily_table)
    return daily_table.read()

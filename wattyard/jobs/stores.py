"""Jobs that build and query alternative storage layouts of the history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.operators import energy, live
from wattyard.sources import schemas, sinks, tables
from wattyard.stores import catalog
from wattyard.stores.stations import StationHistory
from wattyard.stores.typed import TypedHistory


def build_typed_history(
    spark: SparkSession, source: str, output: str, day: dt.date | None = None
) -> DataFrame:
    """Convert the JSON history, or one day of it, into typed ``messages`` with their ``pack_index``.

    Raw payloads are retained alongside the typed columns. Only the converted date partitions are overwritten.
    """
    store = TypedHistory(spark, output)
    store.convert(tables.read_history(spark, source, day), day)
    return store.read()


def pack_lives(
    spark: SparkSession,
    store: str,
    output: str,
    packs: Sequence[str] = (),
    requests: str | None = None,
) -> DataFrame:
    """Overwrite ``pack_lives`` with the full typed history of the packs selected by serial or by a requests table.

    The output is globally sorted by pack and time when the files are read in filename order.
    """
    if bool(packs) == (requests is not None):
        raise ValueError("give either some serials or a table of requests")
    serials_df = spark.range(1).select(F.explode(F.lit(list(packs))).alias("bms_id"))
    pack_history_df = TypedHistory(spark, store).pack_lives(
        serials_df if packs else tables.read_trace_requests(spark, requests)
    )
    return sinks.overwrite_table(pack_history_df, f"{output}/pack_lives")


def run_sql(
    spark: SparkSession,
    statement: str,
    store: str,
    readings: str,
    output: str | None = None,
    database: str = catalog.DATABASE,
) -> DataFrame:
    """Register a typed history and the slot readings in the catalog, and run a SQL statement in their database.

    It can query ``telemetry_history`` and ``slot_readings``, and the views and table functions ``latest_per_topic``,
    ``station_history``, ``production_history``, ``distinct_packs``, ``battery_trace`` and ``slot_history``. The
    result overwrites the ``answer`` table. If no output directory is given, a preview is printed instead.
    """
    catalog.register_catalog_objects(spark, store, readings, database)
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        result_df = spark.sql(statement)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
    if output is not None:
        return sinks.overwrite_table(result_df, f"{output}/answer")
    result_df.show(truncate=40)
    return result_df


def store_by_station(
    spark: SparkSession, source: str, output: str, buckets: int | None = None
) -> DataFrame:
    """Append new history messages to ``stations``, which is bucketed by station, and to ``hubs``.

    Then overwrite ``latest_per_topic`` with each topic's latest message, read from that store without a shuffle.
    """
    store = StationHistory(spark, output)
    store.append(tables.read_checked(spark, source, schemas.HISTORY), buckets)
    return sinks.overwrite_table(
        store.per_station(live.latest_per_topic), f"{output}/latest_per_topic"
    )


def rebucket(spark: SparkSession, store: str, buckets: int) -> DataFrame:
    """Rewrite a station-bucketed history with the given number of buckets, and switch to it atomically.

    Small files are compacted and hub stations are reselected. The old files are retained for active readers.
    """
    history = StationHistory(spark, store)
    history.rebucket(buckets)
    return history.read()


def running_values(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Overwrite ``software_energy`` and ``uptimes`` with running values computed from a station-bucketed history.

    Energy is recomputed by integrating over all stored meter messages, so unlike the totals in the payloads it does
    not reset when the logger restarts. Only rows from hub stations are shuffled.
    """
    history = StationHistory(spark, store)
    sinks.overwrite_table(
        history.per_station(energy.uptime_carry_forward), f"{output}/uptimes"
    )
    totals_df = history.per_station(energy.software_energy)
    output_df = totals_df.selectExpr(
        "seq",
        "station_id",
        "created_at",
        "watts / 1000 as p_total_kw",
        *energy.LOGGER_KEYS,
    )
    return sinks.overwrite_table(output_df, f"{output}/software_energy")

"""Jobs that build the reporting tables for the live and history pages.

Jobs that accept a ``day`` read and overwrite only that date; without it they process the entire input.
"""

from __future__ import annotations

import datetime as dt
import itertools
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.functions.clock import TIME_ORDER
from wattyard.operators import archive, history, live, packs, sketches, sorting
from wattyard.operators.requests import TraceRequests
from wattyard.session import ScratchSpace, run_concurrent_writes
from wattyard.sources import schemas, sinks, tables
from wattyard.sources.versioned import VersionedTable

#: Refresh interval of a polled table in seconds, and the number of intervals a superseded version is retained.
POLL_S, POLLED_VERSIONS = 4.0, 15
_DAY_PACK_TIME_ORDER = ("event_date", "station_id", "bms_id", *TIME_ORDER)


def _publish(
    spark: SparkSession,
    build_df: Callable[[], DataFrame],
    path: str,
    refreshes: int,
    every_s: float,
) -> DataFrame:
    """Atomically replace a polled table ``refreshes`` times, or indefinitely if 0. Readers never see partial writes.

    However long a run lasts, it retains only the versions that a reader may still be using.
    """
    table = VersionedTable(spark, path, grace_s=POLLED_VERSIONS * every_s)
    next_refresh = time.monotonic()
    for _ in range(refreshes) if refreshes else itertools.count():
        time.sleep(max(0.0, next_refresh - time.monotonic()))
        next_refresh = time.monotonic() + every_s
        table.replace(build_df(), table.version() + 1)
    return table.read()


def station_overview(
    spark: SparkSession,
    source: str,
    output: str,
    refreshes: int = 1,
    every_s: float = POLL_S,
) -> DataFrame:
    """Refresh ``overview`` with each station's latest load, energy, supply, status and uptime."""

    def build_overview() -> DataFrame:
        return live.station_overview(tables.read_history(spark, source))

    return _publish(spark, build_overview, f"{output}/overview", refreshes, every_s)


def rack_grid(
    spark: SparkSession,
    source: str,
    layout: str,
    output: str,
    refreshes: int = 1,
    every_s: float = POLL_S,
) -> DataFrame:
    """Refresh ``rack_grid`` with the latest state of every slot in each station's first rack."""

    def build_grid() -> DataFrame:
        return live.rack_grid_status(
            tables.read_history(spark, source), tables.read_rack_layout(spark, layout)
        )

    return _publish(spark, build_grid, f"{output}/rack_grid", refreshes, every_s)


def station_report(
    spark: SparkSession, source: str, output: str, day: dt.date | None = None
) -> DataFrame:
    """Write the daily ``station_report`` and its detail tables ``load_series``, ``pack_list`` and ``pack_traces``."""
    messages_df = tables.read_history(spark, source, day)

    def write_load_series() -> DataFrame:
        series_df = sorting.in_order(
            history.station_history(messages_df),
            "event_date",
            *sinks.STATION_TIME_ORDER,
        )
        return sinks.overwrite_sorted_partitions(
            series_df, f"{output}/load_series", day
        )

    def write_packs_and_report() -> DataFrame:
        traces_df = sorting.in_order(
            history.get_battery_traces(messages_df), *_DAY_PACK_TIME_ORDER
        )
        stored_traces_df = sinks.overwrite_sorted_partitions(
            traces_df, f"{output}/pack_traces", day
        )
        # Derive the pack list from the stored traces to avoid parsing the slot messages again.
        pack_list_df = (
            tables.filter_by_day(stored_traces_df, day)
            .select(*history.PACK_DAY)
            .distinct()
        )
        sinks.replace_days(
            pack_list_df, f"{output}/pack_list", day, ["station_id", "bms_id"]
        )
        report_df = history.build_station_day_report(messages_df, pack_list_df)
        return sinks.replace_days(
            report_df, f"{output}/station_report", day, ["station_id"]
        )

    _, stored_report_df = run_concurrent_writes(
        spark, write_load_series, write_packs_and_report
    )
    return stored_report_df


def pack_report(
    spark: SparkSession, source: str, output: str, day: dt.date | None = None
) -> DataFrame:
    """Write the daily ``pack_report`` from the slot readings, and ``pack_timelines`` for each pack in the report."""
    readings_df = tables.read_slot_readings(spark, source, day)
    timelines_df = sorting.sort_with_duplicates(
        packs.pack_timelines(readings_df), *_DAY_PACK_TIME_ORDER
    )
    report_df = packs.build_pack_day_report(readings_df)
    _, stored_report_df = run_concurrent_writes(
        spark,
        lambda: sinks.overwrite_sorted_partitions(
            timelines_df, f"{output}/pack_timelines", day
        ),
        lambda: sinks.replace_days(
            report_df, f"{output}/pack_report", day, ["station_id", "list_position"]
        ),
    )
    return stored_report_df


def archive_pages(
    spark: SparkSession,
    source: str,
    readings: str,
    output: str,
    requests: str | None = None,
    day: dt.date | None = None,
    station: str | None = None,
    pack: str | None = None,
) -> DataFrame:
    """Write the archive ``pages`` for a table of requests, or for a day with an optional station and pack.

    Also writes ``energy_series`` and ``pack_list`` for each requested station day, and ``pack_timelines`` for
    the displayed packs. All four tables are fully overwritten. Only the requested days are read.
    """
    if (requests is None) == (day is None) or (
        requests is not None and (station or pack)
    ):
        raise ValueError(
            "give either a table of requests, or a day with an optional station and pack"
        )
    requests_df = (
        None if requests is None else tables.read_trace_requests(spark, requests)
    )
    pack_col = F.lit(pack).cast("string").alias("bms_id")
    if station is not None:
        requests_df = spark.sql(
            "select ? as station_id, date(?) as target_date", [station, day.isoformat()]
        )
        requests_df = requests_df.select("*", pack_col)
    with ScratchSpace(spark) as scratch:
        trace_requests = (
            None if requests_df is None else TraceRequests(requests_df, scratch.table)
        )
        days = [day] if trace_requests is None else trace_requests.days
        messages_df = tables.read_days(spark, source, days, schemas.HISTORY)
        readings_df = tables.read_days(spark, readings, days, schemas.SLOT_READINGS)
        if trace_requests is not None:
            messages_df, readings_df = map(
                trace_requests.at_stations, (messages_df, readings_df)
            )

        def write_energy_series() -> DataFrame:
            series_df = sorting.in_order(
                history.production_history(messages_df), *sinks.STATION_TIME_ORDER
            )
            return sinks.overwrite_table(series_df, f"{output}/energy_series")

        def write_packs_and_pages() -> DataFrame:
            report_df = sorting.in_order(
                packs.build_pack_day_report(readings_df),
                *history.STATION_DAY,
                "list_position",
            )
            pack_list_df = sinks.overwrite_table(report_df, f"{output}/pack_list")
            summary_df = scratch.table(
                archive.summarise_station_days(messages_df, readings_df, pack_list_df),
                "day-records",
            )
            all_stations_df = summary_df.select(
                "station_id", F.col("event_date").alias("target_date"), pack_col
            )
            page_requests_df = all_stations_df if requests_df is None else requests_df
            pages_df = sinks.overwrite_table(
                archive.look_up_pages(page_requests_df, summary_df, pack_list_df),
                f"{output}/pages",
            )
            pack_requests = TraceRequests(
                pages_df.withColumnRenamed("shown_pack", "bms_id"), scratch.table
            )
            timelines_df = sorting.sort_with_duplicates(
                pack_requests.of_packs(packs.pack_timelines(readings_df)),
                *_DAY_PACK_TIME_ORDER,
            )
            sinks.overwrite_table(timelines_df, f"{output}/pack_timelines")
            return pages_df

        return run_concurrent_writes(spark, write_energy_series, write_packs_and_pages)[
            1
        ]


def sag_audit(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Overwrite ``sag_alerts`` with the station days whose final meter reading is well below the software total."""
    alerts_df = history.detect_meter_sag(
        history.get_day_end_energy(tables.read_history(spark, source))
    )
    return sinks.overwrite_table(alerts_df, f"{output}/sag_alerts")


def active_packs(
    spark: SparkSession, source: str, output: str, day: dt.date | None = None
) -> DataFrame:
    """Write one sketch per day to ``pack_sketches``, and estimate daily and weekly ``active_packs`` from them alone."""
    sketches_df = sketches.build_daily_pack_sketches(
        tables.read_slot_readings(spark, source, day)
    )
    stored_sketches_df = sinks.replace_days(
        sketches_df, f"{output}/pack_sketches", day, sort_by=[]
    )
    return sinks.overwrite_table(
        sketches.estimate_active_packs(stored_sketches_df), f"{output}/active_packs"
    )

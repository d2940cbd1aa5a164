"""Streaming services that maintain time-based aggregates, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattyard.functions import clock
from wattyard.functions.slots import EFFICIENCY
from wattyard.operators import ingest, load, packs
from wattyard.operators.history import PACK_DAY
from wattyard.session import cached
from wattyard.sources.changes import TOMBSTONE_COLUMN, ChangeTable
from wattyard.streaming.service import start_foreach_batch, start_incremental_merge

#: Maximum gap between a station's consecutive packets within one session.
LINK_SESSION_GAP = 30 * clock.SECOND
_WINDOW_KEYS = ("station_id", "event_date", "window_start", "window_end")
_SESSION_COLUMNS = ("station_id", "started_at", "ended_at")


def _merge_windows(windows: DataFrame) -> DataFrame:
    return windows.groupBy(*_WINDOW_KEYS).agg(
        F.sum("samples").alias("samples"),
        F.sum("sum_kw").alias("sum_kw"),
        (F.sum("sum_kw") / F.sum("samples")).alias("mean_kw"),
        F.min("min_kw").alias("min_kw"),
        F.max("max_kw").alias("max_kw"),
    )


def start_load_windows(
    messages: DataFrame,
    output: str,
    every: str | None = None,
    length: str = "5 minutes",
    slide: str = "1 minute",
) -> StreamingQuery:
    """Start a query that maintains ``load_windows``: sliding-window load statistics for each station."""
    samples = load.extract_load_samples(ingest.valid_messages(messages))
    partials = (
        samples.withColumn("window", F.window("created_at", length, slide))
        .withColumn("event_date", clock.utc_date("window.start"))
        .selectExpr(
            "station_id",
            "event_date",
            "window.start as window_start",
            "window.end as window_end",
            "1L as samples",
            *(
                f"load_kw as {name}"
                for name in ("sum_kw", "mean_kw", "min_kw", "max_kw")
            ),
        )
    )
    return start_incremental_merge(
        partials, output, every, "load_windows", _WINDOW_KEYS, _merge_windows
    )


def _merge_pack_days(pack_days: DataFrame) -> DataFrame:
    latest_reading = F.max(F.struct("last_at", "last_seq", "last_soh"))
    return pack_days.groupBy(*PACK_DAY).agg(
        F.sum("readings").alias("readings"),
        F.max("peak_soc").alias("peak_soc"),
        F.sum("efficiency_sum").alias("efficiency_sum"),
        F.sum("efficiency_count").alias("efficiency_count"),
        F.try_divide(F.sum("efficiency_sum"), F.sum("efficiency_count")).alias(
            "avg_efficiency"
        ),
        *(
            latest_reading[name].alias(name)
            for name in ("last_at", "last_seq", "last_soh")
        ),
    )


def start_pack_daily_stats(
    readings: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``pack_days``: peak SOC, latest SOH and mean efficiency by pack, station and day."""
    partials = packs.pack_timelines(readings).selectExpr(
        *PACK_DAY,
        "1L as readings",
        "soc as peak_soc",
        f"{EFFICIENCY} as efficiency_sum",
        f"bigint({EFFICIENCY} is not null) as efficiency_count",
        f"{EFFICIENCY} as avg_efficiency",
        "created_at as last_at",
        "seq as last_seq",
        "soh as last_soh",
    )
    return start_incremental_merge(
        partials, output, every, "pack_days", PACK_DAY, _merge_pack_days
    )


def link_sessions(spells: DataFrame) -> DataFrame:
    """Merge a station's activity intervals (or single packets) at most ``LINK_SESSION_GAP`` apart into sessions.

    Intervals that start in the same gap-sized time bucket always share a session, so they are pre-aggregated.
    The window therefore processes at most one row per bucket, regardless of the station's traffic.
    """
    session_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("packets").alias("packets"),
        F.sum("unreadable").alias("unreadable"),
    ]
    station_window = Window.partitionBy("station_id").orderBy("started_at")
    is_new_session = clock.micros_between("reached", "started_at") > LINK_SESSION_GAP
    return (
        spells.groupBy(
            "station_id",
            clock.period_index("started_at", LINK_SESSION_GAP).alias("period"),
        )
        .agg(*session_aggs)
        .withColumn(
            "reached",
            F.max("ended_at").over(
                station_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("session", F.count_if(is_new_session).over(station_window))
        .groupBy("station_id", "session")
        .agg(*session_aggs)
        .drop("session")
    )


def start_link_sessions(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``link_sessions``: each station's connectivity sessions, including open ones.

    A late packet may extend a session or merge two. Each batch considers only sessions within the session gap of
    each station's packet time range, and writes only those that it changes or replaces.
    """
    table = ChangeTable(
        messages.sparkSession, f"{output}/link_sessions", _SESSION_COLUMNS
    )

    def process_batch(spells: DataFrame, batch_id: int) -> None:
        time_bounds = spells.groupBy("station_id").agg(
            F.timestamp_micros(
                F.unix_micros(F.min("started_at")) - LINK_SESSION_GAP
            ).alias("earliest"),
            F.timestamp_micros(
                F.unix_micros(F.max("ended_at")) + LINK_SESSION_GAP
            ).alias("latest"),
        )
        stored = table.held_for(
            spells.select("station_id"), before=batch_id, like=spells
        )
        # Filter on a single batch-wide lower bound so that files of older sessions can be skipped.
        recent = stored.filter(
            F.col("ended_at") >= time_bounds.agg(F.min("earliest")).scalar()
        )
        candidates = recent.join(time_bounds, "station_id").filter(
            "ended_at >= earliest and started_at <= latest"
        )
        with cached(candidates.select(*spells.columns)) as existing:
            merged = link_sessions(existing.unionByName(spells))
            changed = merged.join(existing, merged.columns, "left_anti").withColumn(
                TOMBSTONE_COLUMN, F.lit(False)
            )
            tombstones = existing.join(
                merged, list(_SESSION_COLUMNS), "left_anti"
            ).withColumn(TOMBSTONE_COLUMN, F.lit(True))
            table.upsert(changed.unionByName(tombstones), batch_id)

    packets = ingest.validate_messages(messages, strict=False).selectExpr(
        "station_id",
        "created_at as started_at",
        "created_at as ended_at",
        "1L as packets",
        "bigint(reason is not null) as unreadable",
    )
    return start_foreach_batch(
        packets, output, every, process_batch, condense=link_sessions
    )

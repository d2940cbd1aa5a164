"""The logging service with an audit ledger that records the outcome of every message read.

Stored row counts are never inferred from validation. Each write counts the rows that pass through it, and the ledger
counts the rows in the files that the batch wrote. Stored rows carry their ``batch`` ID, so that a replayed batch can
count what its first attempt wrote, and so that the ledger can be reconciled against the tables.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from wattyard.functions import clock, topics
from wattyard.operators.health import WATCHDOG_S
from wattyard.operators.history import STATION_DAY
from wattyard.operators.ordered import running_max, scan
from wattyard.session import cached, run_concurrent_writes
from wattyard.sources import sinks, tables
from wattyard.sources.changes import ChangeTable
from wattyard.sources.files import Folder
from wattyard.sources.versioned import VersionedTable
from wattyard.streaming import ingest
from wattyard.streaming.monitor import MonitoredQuery, waiting_bytes
from wattyard.streaming.service import (
    STATE_THEN_BATCH_ORDER,
    merge_into,
    union_state_with_batch,
    start_foreach_batch,
)

_log = logging.getLogger(__name__)

#: The logger's destination tables, keyed by the ledger column that counts their rows.
DESTINATIONS = {
    "quarantined": "quarantine",
    "written": "history",
    "out_of_order": "out_of_order",
}
_COUNT_COLUMNS = ("rows_read", "unsubscribed", *DESTINATIONS, "late_rows")
_STORED_ROW_SCHEMA = "station_id string, created_at timestamp, batch bigint"


def _list_destination_files(
    spark: SparkSession, output: str, days: Collection[dt.date] | None
) -> dict[str, set[str]]:
    """List each destination's data files for the given days, or for all days if ``days`` is None."""

    def list_files(path: str) -> set[str]:
        if not Folder(spark, path).data_files():
            return set()
        schema = StructType.fromDDL(_STORED_ROW_SCHEMA)
        df = (
            tables.read_table(spark, path, schema)
            if days is None
            else tables.read_days(spark, path, days, schema)
        )
        return set(df.inputFiles())

    return {
        column: list_files(f"{output}/{table}")
        for column, table in DESTINATIONS.items()
    }


def _read_destination_rows(
    spark: SparkSession, files: dict[str, set[str]]
) -> DataFrame:
    """Read the station, day and ``batch`` of each row in ``files``, with a 0/1 indicator column per destination."""

    def read_destination(destination: str) -> DataFrame:
        indicators = (
            F.lit(int(column == destination)).cast("long").alias(column)
            for column in DESTINATIONS
        )
        stored_rows = tables.read_files(
            spark, files[destination], StructType.fromDDL(_STORED_ROW_SCHEMA)
        )
        return stored_rows.select(
            "station_id", clock.event_date(), "batch", *indicators
        )

    return reduce(DataFrame.union, map(read_destination, DESTINATIONS))


def _build_arrival_entries(messages: DataFrame, latest_times: DataFrame) -> DataFrame:
    """Build one ledger entry per message read, with its lag behind the station's latest event time so far."""
    envelopes = messages.select(
        "station_id", "seq", "created_at", topics.is_subscribed().alias("subscribed")
    )
    running_aggs = {"newest_at": running_max(F.col("created_at"))}
    lag = clock.seconds_between("created_at", "newest_at")
    return (
        scan(
            union_state_with_batch(latest_times.withColumn("seq", F.lit(0)), envelopes),
            ["station_id"],
            STATE_THEN_BATCH_ORDER,
            running=running_aggs,
        )
        .filter("fresh")
        .select(
            "station_id",
            clock.event_date(),
            F.expr("1L as rows_read"),
            F.expr("bigint(not subscribed) as unsubscribed"),
            (lag > 0).cast("long").alias("late_rows"),
            lag.alias("max_lag_s"),
            F.col("created_at").alias("newest_at"),
        )
    )


def _aggregate_entries(
    entries: DataFrame, keys: Sequence[str] = STATION_DAY
) -> DataFrame:
    counts = (F.expr(f"coalesce(sum({name}), 0) as {name}") for name in _COUNT_COLUMNS)
    return entries.groupBy(*keys).agg(
        *counts, *(F.max(name).alias(name) for name in ("max_lag_s", "newest_at"))
    )


def _newest(times: DataFrame) -> DataFrame:
    return times.groupBy("station_id").agg(F.max("created_at").alias("created_at"))


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Read each station day's ``rows_read``, row counts per destination, late row count and maximum lag."""
    return ChangeTable(spark, f"{output}/ledger").read()


def read_batches(spark: SparkSession, output: str) -> DataFrame:
    """Read one row per ``batch``, with its ledger counts, duration (``seconds``) and backlog left (``waiting_bytes``).

    ``written_now`` is the row count of the history write, which for a ``repeated`` batch covers only the missing rows.
    ``waiting_bytes`` comes from Spark's progress report, and is null if the service was killed before that report.
    """
    batches, backlog = (
        ChangeTable(spark, f"{output}/{name}") for name in ("batches", "backlog")
    )
    backlog_df = (
        backlog.read()
        if backlog.version() >= 0
        else tables.empty(spark, "batch long, waiting_bytes long")
    )
    return batches.read().join(backlog_df, "batch", "left")


def find_discrepancies(
    spark: SparkSession, output: str, since_batch: int | None = None
) -> DataFrame:
    """Return the ledger and batch entries whose counts are inconsistent or do not match the stored rows.

    ``entry`` identifies a station day or a batch. The other columns hold the recorded count minus the expected count.
    With ``since_batch``, only batches from that ID onward are checked, and only the days that they touched are read.
    """
    ledger = read_ledger(spark, output)
    batches = ChangeTable(spark, f"{output}/batches").read()
    days = None
    in_audit_range = F.col("batch") >= (since_batch or 0)
    if since_batch is not None:
        days = tables.collect_event_dates(
            batches.filter(in_audit_range).select(F.explode("days").alias("event_date"))
        )
        ledger = ledger.filter(F.col("event_date").isin(days))
    station_day_key = "concat_ws(' ', station_id, event_date)"
    batch_key = "concat('batch ', batch)"
    recorded_counts = [
        f"rows_read - unsubscribed - {' - '.join(DESTINATIONS)} as rows_read",
        *DESTINATIONS,
    ]
    stored_rows = _read_destination_rows(
        spark, _list_destination_files(spark, output, days)
    )
    entry_keys = F.explode(
        F.array_compact(
            F.array(F.expr(station_day_key), F.when(in_audit_range, F.expr(batch_key)))
        )
    )
    return (
        ledger.selectExpr(f"{station_day_key} as entry", *recorded_counts)
        .union(batches.filter(in_audit_range).selectExpr(batch_key, *recorded_counts))
        .union(
            stored_rows.select(
                entry_keys, F.lit(0), *(-F.col(name) for name in DESTINATIONS)
            )
        )
        .groupBy("entry")
        .agg(*(F.sum(name).alias(name) for name in ("rows_read", *DESTINATIONS)))
        .filter(" or ".join(f"{name} != 0" for name in ("rows_read", *DESTINATIONS)))
    )


class _LedgerWriter:
    """Processes the batches of one logger run and maintains its audit tables."""

    def __init__(
        self, spark: SparkSession, output: str, on_batch: Callable[[int], None] | None
    ):
        self._spark = spark
        self._output = output
        self._on_batch = on_batch
        self._logger = ingest.logger(spark, output)
        self._ledger = ChangeTable(spark, f"{output}/ledger", STATION_DAY)
        self._newest = ChangeTable(spark, f"{output}/newest", ["station_id"])
        self._batches = ChangeTable(spark, f"{output}/batches", ["batch"])
        self._backlog = ChangeTable(spark, f"{output}/backlog", ["batch"])
        self._silence = VersionedTable(spark, f"{output}/silence")
        self._audit_due = self._logger.is_repeat(0)

    def _log_messages(
        self, batch: DataFrame, batch_id: int, days: list[dt.date]
    ) -> tuple[int, DataFrame]:
        """Write a batch. Return the number of history rows this attempt wrote, and all rows stored under ``batch_id``."""
        batch_id_col = F.lit(batch_id).cast("long")
        files_before = (
            {}
            if self._logger.is_repeat(batch_id)
            else _list_destination_files(self._spark, self._output, days)
        )
        with cached(
            ingest.prepare_logger_input(batch).withColumn("batch", batch_id_col)
        ) as validated_messages:
            write_counts = self._logger.process(
                validated_messages,
                batch_id,
                lambda df, path: sinks.append_counted(
                    df.withColumn("batch", batch_id_col), path
                ),
            )
        files_after = _list_destination_files(self._spark, self._output, days)
        new_files = {
            destination: files - files_before.get(destination, set())
            for destination, files in files_after.items()
        }
        return write_counts["history"], _read_destination_rows(
            self._spark, new_files
        ).filter(F.col("batch") == batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        days = tables.collect_event_dates(batch.select(clock.event_date()))
        latest_times = self._newest.held_for(
            batch.select("station_id"),
            batch_id,
            batch.select("station_id", "created_at"),
        )
        (written_now, stored_rows), arrivals = run_concurrent_writes(
            self._spark,
            lambda: self._log_messages(batch, batch_id, days),
            lambda: _build_arrival_entries(batch, latest_times),
        )
        with cached(
            _aggregate_entries(
                arrivals.unionByName(stored_rows, allowMissingColumns=True)
            )
        ) as entries:
            times = entries.selectExpr("station_id", "newest_at as created_at")
            batch_totals = _aggregate_entries(entries, keys=[]).select(
                F.lit(batch_id).cast("long").alias("batch"),
                *_COUNT_COLUMNS,
                "max_lag_s",
                F.lit(written_now).cast("long").alias("written_now"),
                F.lit(self._logger.is_repeat(batch_id)).alias("repeated"),
                F.lit(days).cast("array<date>").alias("days"),
                F.lit(time.monotonic() - start_time).alias("seconds"),
            )
            run_concurrent_writes(
                self._spark,
                lambda: merge_into(self._ledger, entries, _aggregate_entries, batch_id),
                lambda: merge_into(self._newest, times, _newest, batch_id),
                lambda: self._batches.upsert(batch_totals, batch_id),
            )
        if self._audit_due:
            self._audit(batch_id)
        if self._on_batch:
            self._on_batch(batch_id)

    def _audit(self, batch_id: int) -> None:
        discrepancies = find_discrepancies(
            self._spark, self._output, since_batch=batch_id - 1
        )
        if not discrepancies.isEmpty():
            discrepancies.withColumn("found_after", F.lit(batch_id)).write.mode(
                "append"
            ).parquet(f"{self._output}/discrepancies")
            _log.error(
                "the stored rows contradict the books; see %s/discrepancies",
                self._output,
            )
        self._audit_due = False

    def note_backlog(self, progress: StreamingQueryProgress) -> None:
        if "addBatch" in progress.durationMs:
            backlog_bytes = waiting_bytes(
                self._spark, progress.sources[0], f"{self._output}/checkpoint"
            )
            backlog_df = self._spark.sql(
                "select bigint(?) as batch, bigint(?) as waiting_bytes",
                [progress.batchId, backlog_bytes],
            )
            self._backlog.upsert(backlog_df, progress.batchId)

    def refresh_silence(self) -> None:
        status = ChangeTable(self._spark, f"{self._output}/status")
        if status.version() >= 0:
            last_seen = status.read().select(
                "station_id",
                "last_packet_at",
                F.current_timestamp().alias("checked_at"),
            )
            silence = last_seen.withColumn(
                "silent_s", clock.seconds_between("last_packet_at", "checked_at")
            )
            self._silence.replace(silence, self._silence.version() + 1)


def start_accounted_logger(
    messages: DataFrame,
    output: str,
    every: str | None = None,
    silence_every_s: float = WATCHDOG_S,
    on_batch: Callable[[int], None] | None = None,
) -> MonitoredQuery:
    """Start the logger, maintaining a ``ledger`` of message outcomes per station day and a ``batches`` metrics table.

    A message's lag is how far it trails the latest event time seen for its station on arrival. After a restart,
    which may replay a batch, both tables are reconciled against the stored rows of the affected days. Mismatches
    are logged as an error and appended to the ``discrepancies`` table.

    ``silence`` holds the wall-clock seconds since each station's last packet. It is refreshed every
    ``silence_every_s`` seconds, even while the stream is idle. ``on_batch`` is called with the batch ID once the batch
    is fully written. If the callback fails, the service stops and replays the batch on its next start.
    """
    ledger_writer = _LedgerWriter(messages.sparkSession, output, on_batch)
    return MonitoredQuery(
        messages.sparkSession,
        lambda: start_foreach_batch(messages, output, every, ledger_writer.process),
        ledger_writer.note_backlog,
        ledger_writer.refresh_silence,
        silence_every_s,
    )

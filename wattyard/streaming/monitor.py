"""Background monitoring of streaming queries: input backlog, and periodic tasks that must run even when idle."""

from __future__ import annotations

import json
import logging
import queue
import re
import threading
import time
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    SourceProgress,
    StreamingQueryProgress,
)

from wattyard.sources import log_files
from wattyard.sources.files import Folder

_log = logging.getLogger(__name__)


def waiting_bytes(
    spark: SparkSession, source: SourceProgress, checkpoint_path: str
) -> int | None:
    """Return the number of unread bytes in a log or file source, or ``None`` for other source types."""
    file_source_match = re.fullmatch(r"FileStreamSource\[(.*)\]", source.description)
    if not file_source_match:
        return (
            log_files.get_backlog_bytes(json.loads(source.endOffset))
            if '"sizes"' in source.endOffset
            else None
        )
    # The file source processes the oldest files first and records each batch's files in the checkpoint.
    source_log = Folder(spark, f"{checkpoint_path}/sources/0")
    log_offset = str(json.loads(source.endOffset)["logOffset"])
    (log_name,) = (
        name for name in source_log.data_files() if name.partition(".")[0] == log_offset
    )
    last_processed = (
        spark.read.schema("timestamp long")
        .json(f"{source_log.path}/{log_name}")
        .agg(F.max("timestamp"))
    )
    source_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(file_source_match[1])
    )
    return (
        source_files.filter(
            F.unix_millis("modificationTime") > last_processed.first()[0]
        )
        .agg(F.sum("length"))
        .first()[0]
        or 0
    )


class MonitoredQuery(StreamingQueryListener):
    """A streaming query, launched by calling ``start``, with a background monitoring thread.

    The thread calls ``on_progress`` with each batch's progress report. It calls ``on_tick`` every ``tick_interval_s``
    wall-clock seconds, even without input, and once more on termination. Exceptions from either callback are logged
    and do not stop the query; :meth:`awaitTermination` re-raises the last one after the query terminates.
    """

    def __init__(
        self,
        spark: SparkSession,
        start: Callable[[], StreamingQuery],
        on_progress: Callable[[StreamingQueryProgress], None],
        on_tick: Callable[[], None],
        tick_interval_s: float,
    ):
        self._streams = spark.streams
        self._on_progress = on_progress
        self._on_tick = on_tick
        self._tick_s = tick_interval_s
        self._events: queue.SimpleQueue = queue.SimpleQueue()
        self._failure: Exception | None = None
        self._streams.addListener(self)
        try:
            self.query = start()
        except Exception:
            self._streams.removeListener(self)
            raise
        self._thread = threading.Thread(
            target=self._watch, name=f"monitor of {self.query.name}", daemon=True
        )
        self._thread.start()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Do nothing, as there is no progress to report before the first batch."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        # Only enqueue: processing here would block the listener bus for all queries.
        self._events.put(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._events.put(event)

    def _attempt(self, callback: Callable, *args: object) -> None:
        try:
            callback(*args)
        except Exception as exc:
            _log.exception("the monitor of %s failed", self.query.name)
            self._failure = exc

    def _watch(self) -> None:
        run_id = self.query.runId
        next_tick = time.monotonic() + self._tick_s
        while True:
            was_active = self.query.isActive
            try:
                # The termination event arrives shortly after the query stops, unless Spark's event queue overflows.
                event = self._events.get(
                    timeout=max(0.0, next_tick - time.monotonic()) if was_active else 10
                )
            except queue.Empty:
                if not was_active:
                    break
                self._attempt(self._on_tick)
                next_tick = time.monotonic() + self._tick_s
                continue
            if str(event.runId) == run_id:
                if isinstance(event, QueryTerminatedEvent):
                    break
                self._attempt(self._on_progress, event)
        self._streams.removeListener(self)
        self._attempt(self._on_tick)

    def awaitTermination(self) -> None:
        """Block until the query has terminated and all its progress events have been handled."""
        try:
            self.query.awaitTermination()
        finally:
            if not self.query.isActive:
                self._thread.join()
        if self._failure:
            raise self._failure

    def stop(self) -> None:
        self.query.stop()
        self._thread.join()

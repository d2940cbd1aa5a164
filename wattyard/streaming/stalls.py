"""Processing-time alerts for stations that have stopped sending packets.

An inactive station produces no rows, so aggregates and watermarks cannot detect it. This service sets a
processing-time timeout per station instead, which fires even when the whole feed has stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from wattyard.functions import clock, topics
from wattyard.operators.health import WATCHDOG_S
from wattyard.streaming.service import create_stream_writer

CHECK_INTERVAL = "5 seconds"
_TRAFFIC_SCHEMA = (
    "station_id string, packets bigint, last_packet_us bigint, heard_ms bigint"
)
_STATE_SCHEMA = (
    "packets bigint, last_packet_us bigint, heard_ms bigint, warnings bigint"
)
_EVENT_SCHEMA = f"station_id string, alert string, raised_ms bigint, {_STATE_SCHEMA}"
_ALERT_LOG_SCHEMA = (
    "station_id string, alert string, warnings bigint, packets bigint, last_packet_at timestamp, "
    "silent_s double, raised_at timestamp, event_date date"
)


def stall_alerts(messages: DataFrame, silence_s: float = WATCHDOG_S) -> DataFrame:
    """Emit a ``stalled`` row every ``silence_s`` seconds that a station is inactive, and ``resumed`` when it recovers.

    ``warnings`` counts the stalled rows in an outage. Inactivity is measured from the last packet's processing time.
    """
    timeout_ms = max(1, int(silence_s * 1000))
    columns = StructType.fromDDL(_EVENT_SCHEMA).names

    # Both functions are nested so that they are pickled by value when sent to the executors.
    def pre_aggregate(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            yield chunk.groupby("station_id", as_index=False).agg(
                {"packets": "sum", "last_packet_us": "max", "heard_ms": "max"}
            )

    def detect_stalls(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        packet_count, last_packet_us, last_seen_ms, warning_count = (
            state.get if state.exists else (0, -(2**63), 0, 0)
        )
        now_ms = state.getCurrentProcessingTimeMs()
        if state.hasTimedOut:
            warning_count += 1
            state.update((packet_count, last_packet_us, last_seen_ms, warning_count))
            state.setTimeoutDuration(timeout_ms)
        else:
            for chunk in chunks:
                packet_count += int(chunk["packets"].sum())
                last_packet_us = max(last_packet_us, int(chunk["last_packet_us"].max()))
                last_seen_ms = max(last_seen_ms, int(chunk["heard_ms"].max()))
            state.update((packet_count, last_packet_us, last_seen_ms, 0))
            state.setTimeoutDuration(
                max(1, min(last_seen_ms, now_ms) + timeout_ms - now_ms)
            )
        if warning_count:
            alert = "stalled" if state.hasTimedOut else "resumed"
            yield pd.DataFrame(
                [
                    (
                        *key,
                        alert,
                        now_ms,
                        packet_count,
                        last_packet_us,
                        last_seen_ms,
                        warning_count,
                    )
                ],
                columns=columns,
            )

    packets = messages.where(topics.is_subscribed()).select(
        "station_id",
        F.expr("1L as packets"),
        F.unix_micros("created_at").alias("last_packet_us"),
        F.unix_millis(F.current_timestamp()).alias("heard_ms"),
    )
    return (
        # Pre-aggregate before the shuffle so the state function gets a few rows per busy station, not every packet.
        packets.mapInPandas(pre_aggregate, _TRAFFIC_SCHEMA)
        .groupBy("station_id")
        .applyInPandasWithState(
            detect_stalls,
            _EVENT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
        .selectExpr(
            "station_id",
            "alert",
            "warnings",
            "packets",
            "timestamp_micros(last_packet_us) as last_packet_at",
            "(raised_ms - heard_ms) / 1000 as silent_s",
            "timestamp_millis(raised_ms) as raised_at",
        )
    )


def start_stall_alerts(
    messages: DataFrame,
    output: str,
    every: str = CHECK_INTERVAL,
    silence_s: float = WATCHDOG_S,
) -> StreamingQuery:
    """Start a query that appends alerts for inactive stations to ``stall_alerts``. It runs until it is stopped."""
    if every is None:
        raise ValueError("stall alerts follow the wall clock and need an interval")
    alerts = stall_alerts(messages, silence_s).withColumn(
        "event_date", clock.utc_date("raised_at")
    )
    return (
        create_stream_writer(alerts, output, every)
        .partitionBy("event_date")
        .start(f"{output}/stall_alerts", format="parquet")
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the stall alerts written so far."""
    return spark.read.schema(_ALERT_LOG_SCHEMA).parquet(f"{output}/stall_alerts")


def observe(query: StreamingQuery, seconds: float) -> None:
    """Wait until the query completes a batch that started at least ``seconds`` after its first batch, then stop it."""
    first_batch_at = None
    try:
        while not query.awaitTermination(0.2):
            if query.lastProgress is not None:
                first_batch_at = first_batch_at or pd.Timestamp(
                    query.recentProgress[0].timestamp
                )
                if (
                    pd.Timestamp(query.lastProgress.timestamp) - first_batch_at
                ).total_seconds() >= seconds:
                    return
    finally:
        query.stop()

"""Services that raise and clear alerts. Each station's messages must be delivered in ``seq`` order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattyard.functions import clock, payload, slots
from wattyard.functions.slots import SLOT
from wattyard.operators import history, ingest
from wattyard.operators.history import STATION_DAY
from wattyard.operators.latest import latest_per_key
from wattyard.operators.ordered import running_max, scan
from wattyard.sources.changes import TOMBSTONE_COLUMN
from wattyard.streaming.service import (
    STATE_THEN_BATCH_ORDER,
    StatefulBatchProcessor,
    Output,
    BatchResult,
    union_state_with_batch,
)

_SAG_STATE_SCHEMA = (
    "station_id string, event_date date, seq bigint, created_at timestamp, deficit_kwh double, "
    "alarmed boolean, opened_at timestamp, times_opened bigint"
)


def _drop_late_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows older than an earlier arrival for the same key, and add the previous row's alarm as ``was_alarmed``.

    Event time never decreases across on-time rows, so the previous row is the latest of all earlier arrivals.
    """
    previous_latest = running_max(
        F.struct("created_at", *STATE_THEN_BATCH_ORDER, "alarmed")
    ).before_row()
    return (
        scan(df, keys, STATE_THEN_BATCH_ORDER, running={"newest": previous_latest})
        .filter("newest is null or created_at >= newest.created_at")
        .withColumn("was_alarmed", F.expr("newest.alarmed is true"))
        .drop("newest")
    )


def start_fault_alerts(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append to ``alerts`` once when a slot enters a fault state and once when it leaves it.

    A message that arrives after a newer one for the same slot is stale and has no effect.
    """

    def process_batch(batch: DataFrame, state: DataFrame) -> BatchResult:
        on_time_rows = _drop_late_rows(union_state_with_batch(state, batch), SLOT)
        alerts = on_time_rows.filter("fresh and alarmed != was_alarmed").selectExpr(
            "seq",
            *SLOT,
            "created_at",
            "if(alarmed, 'raised', 'cleared') as alert",
            "bms_id",
            "status",
        )
        new_state = latest_per_key(
            on_time_rows.select("fresh", *state.columns), SLOT, STATE_THEN_BATCH_ORDER
        ).drop("fresh")
        return BatchResult(
            shared=on_time_rows, carried=new_state, appended={"alerts": alerts}
        )

    slot_reports = ingest.extract_slot_fields(
        ingest.valid_messages(messages, strict=False),
        bms_id=payload.text("bms_id"),
        status=payload.text("status"),
    ).withColumn("alarmed", slots.is_faulty(F.col("status")))
    state_schema = "station_id string, dcu_id bigint, slot_id bigint, seq bigint, created_at timestamp, alarmed boolean"
    return StatefulBatchProcessor(
        messages.sparkSession, output, state_schema, process_batch, SLOT
    ).start(slot_reports, every)


def start_sag_alerts(
    stored: DataFrame,
    output: str,
    every: str | None = None,
    kwh: float = history.SAG_KWH,
) -> StreamingQuery:
    """Stream the history and maintain ``open_alerts``: the station days whose current register deficit exceeds ``kwh``.

    A newer reading without a deficit clears the alert. The ``state`` table retains every station day, so that
    reopened alerts are counted.
    """

    def process_batch(batch: DataFrame, state: DataFrame) -> BatchResult:
        opens_alert = F.expr("fresh and alarmed and not was_alarmed")
        latest_reading = F.max(
            F.struct(*STATE_THEN_BATCH_ORDER, "created_at", "deficit_kwh", "alarmed")
        )
        station_days = (
            _drop_late_rows(union_state_with_batch(state, batch), STATION_DAY)
            .groupBy(*STATION_DAY)
            .agg(
                *(
                    latest_reading[name].alias(name)
                    for name in ("seq", "created_at", "deficit_kwh", "alarmed")
                ),
                F.max(
                    F.when(opens_alert, F.col("created_at")).otherwise(
                        F.col("opened_at")
                    )
                ).alias("opened_at"),
                F.sum(F.coalesce("times_opened", opens_alert.cast("bigint"))).alias(
                    "times_opened"
                ),
            )
        )
        return BatchResult(shared=station_days, carried=station_days)

    def build_alert_changes(station_days: DataFrame) -> DataFrame:
        alert_columns = (
            "opened_at",
            "times_opened",
            "created_at as last_meter_at",
            "deficit_kwh",
        )
        return station_days.selectExpr(
            *STATION_DAY, *alert_columns, f"not alarmed as {TOMBSTONE_COLUMN}"
        )

    readings = history.energy_readings()
    deficits = ingest.extract_meter_fields(
        stored, deficit_kwh=readings["sw_energy_kwh"] - readings["raw_energy_kwh"]
    )
    flagged_deficits = deficits.select(
        "*", clock.event_date(), (F.col("deficit_kwh") > kwh).alias("alarmed")
    )
    alerts_target = Output(STATION_DAY, build_alert_changes)
    return StatefulBatchProcessor(
        stored.sparkSession,
        output,
        _SAG_STATE_SCHEMA,
        process_batch,
        STATION_DAY,
        open_alerts=alerts_target,
    ).start(flagged_deficits, every)

"""Services that ingest the message stream. Each station's messages must be delivered in ``seq`` order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattyard.functions import clock, meter, topics
from wattyard.operators import duplicates, energy, health, ingest
from wattyard.operators.joins import salted_join
from wattyard.operators.latest import latest_per_key
from wattyard.operators.ordered import running_last, running_max, running_sum, scan
from wattyard.sources import landing
from wattyard.sources.changes import TOMBSTONE_COLUMN, ChangeTable
from wattyard.sources.schemas import MESSAGE_COLUMNS
from wattyard.stores.typed import TypedHistory
from wattyard.streaming.service import (
    STATE_THEN_BATCH_ORDER,
    StatefulBatchProcessor,
    Output,
    BatchResult,
    union_state_with_batch,
    start_foreach_batch,
    create_stream_writer,
)

#: Broker redeliveries occur within this many seconds.
REDELIVERY_WINDOW_S = 10
#: A message that lags its station's latest by more than this is overdue: the state needed to deduplicate it has expired.
OVERDUE_THRESHOLD_S = 600

#: State columns for a station's last meter message and its cumulative energy at that point.
_POWER_SAMPLE_COLUMNS = ("created_at", "watts", "microjoules")
_LOGGER_STATE_SCHEMA = (
    "station_id string, seq bigint, created_at timestamp, watts double, microjoules double, uptime_s bigint, "
    "packets bigint, accepted bigint, rejected bigint, last_packet_at timestamp"
)


def start_landed_messages(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append the subscribed messages from the lines of landed files or tailed logs to ``messages``.

    Each batch is committed atomically, so services that depend on arrival order can stream from the table.
    """
    path = f"{output}/messages"
    return create_stream_writer(
        landing.filter_subscribed_records(lines), f"{path}_progress", every
    ).start(path, format="parquet")


def start_malformed_lines_sink(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append malformed landed lines to ``unfit_lines``. Run this alongside a service that reads landed files."""
    path = f"{output}/unfit_lines"
    return create_stream_writer(
        landing.filter_malformed_lines(lines), f"{path}_progress", every
    ).start(path, format="parquet")


def start_typed_history(
    history: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Stream the history into the typed ``messages`` table and its ``pack_index``. Rows may arrive in any order."""
    store = TypedHistory(history.sparkSession, output)
    return start_foreach_batch(
        history, output, every, lambda batch, _: store.append(batch)
    )


def _build_logger_outputs(
    batch: DataFrame, enriched_rows: DataFrame, payload_keys: Sequence[str]
) -> dict[str, DataFrame]:
    meter_rows = enriched_rows.filter(F.col("fresh") & topics.is_meter())
    history = energy.enrich_payload(
        meter_rows, batch.filter("reason is null"), payload_keys
    )
    return {
        "history": history.select(*MESSAGE_COLUMNS),
        "quarantine": ingest.select_rejected(batch),
    }


def _update_logger_state(
    state: DataFrame, batch: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return each station's logger state after a batch: packet counts, last uptime and last power sample."""
    counts = batch.select("station_id", "seq", "uptime_s", *health.packet_counts())
    samples = totals.select(
        "station_id", "seq", F.struct(*_POWER_SAMPLE_COLUMNS).alias("sample")
    )

    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("seq"))).alias(name)

    return (
        counts.unionByName(state.select(*counts.columns))
        .unionByName(samples, allowMissingColumns=True)
        .groupBy("station_id")
        .agg(
            F.max("seq").alias("seq"),
            *health.sum_packet_counts(),
            last_non_null("uptime_s"),
            last_non_null("sample"),
        )
        .select("*", "sample.*")
        .drop("sample")
    )


def _build_status_rows(state: DataFrame) -> DataFrame:
    return state.select(
        "station_id",
        "packets",
        F.col("accepted").alias("stored"),
        "last_packet_at",
        (F.coalesce("microjoules", F.lit(0.0)) / energy.MICROJOULES_PER_KWH).alias(
            "software_energy_kwh"
        ),
        clock.format_runtime("coalesce(uptime_s, 0)").alias("runtime"),
    )


def read_logger_status(spark: SparkSession, output: str) -> DataFrame:
    """Read a logger's ``status``, with the seconds between each station's last packet and the fleet's latest.

    These ages change for all stations with every batch, so they are computed on read rather than stored.
    """
    status = ChangeTable(spark, f"{output}/status").read()
    age = meter.fast_round(
        clock.seconds_between("last_packet_at", "fleet_heard_at"), 1
    ).alias("last_packet_age_s")
    with_fleet_latest = status.withColumn(
        "fleet_heard_at", status.agg(F.max("last_packet_at")).scalar()
    )
    return with_fleet_latest.select(
        *(age if name == "last_packet_at" else name for name in status.columns)
    )


def prepare_logger_input(messages: DataFrame) -> DataFrame:
    """Validate the messages and extract the fields that :func:`logger` expects."""
    return ingest.validate_and_extract_fields(messages, **energy.logger_fields())


def logger(
    spark: SparkSession,
    output: str,
    max_gap_s: float = energy.MAX_GAP_S,
    feed: bool = False,
) -> StatefulBatchProcessor:
    """Create the micro-batch processor used by :func:`start_logger`."""

    def process_batch(batch: DataFrame, state: DataFrame) -> BatchResult:
        cumulative_energy = running_sum(
            F.when(F.col("fresh"), energy.interval_energy(max_gap_s)).otherwise(
                F.col("microjoules")
            )
        )
        totals = scan(
            union_state_with_batch(
                state.select("station_id", "seq", *_POWER_SAMPLE_COLUMNS),
                energy.filter_accepted_samples(batch),
            ),
            ["station_id"],
            STATE_THEN_BATCH_ORDER,
            previous=["created_at", "watts"],
            running={"microjoules": cumulative_energy},
        )
        output_tables = _build_logger_outputs(
            batch, energy.with_logger_values(totals), energy.LOGGER_KEYS
        )
        if feed:
            output_tables["feed"] = output_tables["history"]
        return BatchResult(
            shared=totals,
            carried=_update_logger_state(state, batch, totals),
            appended=output_tables,
            in_order=["feed"],
        )

    return StatefulBatchProcessor(
        spark,
        output,
        _LOGGER_STATE_SCHEMA,
        process_batch,
        status=Output(["station_id"], _build_status_rows),
    )


def start_logger(
    messages: DataFrame,
    output: str,
    every: str | None = None,
    max_gap_s: float = energy.MAX_GAP_S,
    feed: bool = False,
) -> StreamingQuery:
    """Append accepted messages to ``history``, with each station's running energy, and the rest to ``quarantine``.

    Power is integrated in arrival order, so a late message adds no energy but becomes the start of the next
    interval. Totals survive restarts. A backfill reprocesses late messages in event-time order.

    After each batch, ``status`` reflects each station's logger state: packets received and stored, the
    time of its last packet, its energy total and its runtime. Only the stations in the batch are upserted.

    The history is partitioned by day, so its files do not appear in arrival order. With ``feed``, the same rows are
    also written in arrival order to the ``feed`` table. Services that depend on that order should stream from it.
    """
    return logger(messages.sparkSession, output, max_gap_s, feed).start(
        prepare_logger_input(messages), every
    )


def start_uptime_logger(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append parseable messages to ``history``, enriching meter messages with power times the last uptime.

    Unparseable messages go to ``quarantine``. A meter message without a valid power reading is stored unchanged.
    """

    def process_batch(batch: DataFrame, state: DataFrame) -> BatchResult:
        readings = batch.filter("reason is null").filter(
            topics.is_meter() | topics.is_heartbeat()
        )
        uptimes = scan(
            union_state_with_batch(state, readings.drop("received", "reason")),
            ["station_id"],
            STATE_THEN_BATCH_ORDER,
            running={
                "uptime_s": running_last(F.coalesce("reported_uptime", "uptime_s"))
            },
        )
        new_state = latest_per_key(
            uptimes.select("fresh", *state.columns),
            ["station_id"],
            STATE_THEN_BATCH_ORDER,
        ).drop("fresh")
        output_tables = _build_logger_outputs(
            batch, energy.with_uptime_energy(uptimes), ["sw_calculated_energy"]
        )
        return BatchResult(shared=uptimes, carried=new_state, appended=output_tables)

    state_schema = "station_id string, seq bigint, uptime_s bigint"
    validated_messages = ingest.validate_and_extract_fields(
        messages, strict=False, **energy.uptime_fields()
    )
    return StatefulBatchProcessor(
        messages.sparkSession, output, state_schema, process_batch
    ).start(validated_messages, every)


def start_redelivery_filter(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append the subscribed messages to ``messages``, deduplicating broker redeliveries.

    State holds digests rather than payloads, and only while a message that is not overdue could still match them.
    Overdue messages always pass through and are flagged. The table is appended in arrival order, so a logger can
    stream from it.
    """

    def process_batch(batch: DataFrame, state: DataFrame) -> BatchResult:
        scanned_rows = scan(
            union_state_with_batch(state, batch.select(*state.columns)),
            ["station_id"],
            STATE_THEN_BATCH_ORDER,
            running={"newest_at": running_max(F.col("created_at"))},
        )
        lag_micros = clock.micros_between("created_at", "newest_at")
        overdue = scanned_rows.filter(
            lag_micros > OVERDUE_THRESHOLD_S * clock.SECOND
        ).selectExpr("seq", "true as overdue")
        redeliveries = duplicates.find_redeliveries(
            scanned_rows, REDELIVERY_WINDOW_S
        ).selectExpr("seq", "true as repeats")
        deduplicated = (
            batch.join(overdue, "seq", "left")
            .join(redeliveries, "seq", "left")
            .filter("overdue or repeats is null")
            .selectExpr(*MESSAGE_COLUMNS, "overdue is true as overdue")
        )
        latest_times = scanned_rows.groupBy("station_id").agg(
            F.max("created_at").alias("newest_at")
        )
        state_changes = (
            salted_join(
                scanned_rows.drop("newest_at"),
                latest_times,
                ["station_id"],
                "inner",
                spread_by=["seq"],
            )
            .withColumn(
                TOMBSTONE_COLUMN,
                lag_micros > (OVERDUE_THRESHOLD_S + REDELIVERY_WINDOW_S) * clock.SECOND,
            )
            .filter(F.col("fresh") != F.col(TOMBSTONE_COLUMN))
            .select(*state.columns, TOMBSTONE_COLUMN)
        )
        return BatchResult(
            shared=scanned_rows,
            carried=state_changes,
            appended={"messages": deduplicated},
            in_order=["messages"],
        )

    subscribed = messages.filter(topics.is_subscribed()).withColumn(
        "digest", duplicates.fingerprint(F.col("payload"))
    )
    state_schema = "station_id string, seq bigint, created_at timestamp, digest binary"
    return StatefulBatchProcessor(
        messages.sparkSession, output, state_schema, process_batch, within=["seq"]
    ).start(subscribed, every)

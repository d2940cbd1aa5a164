"""Query plans that replay archived tables through the streaming services, with a restart partway through."""

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattyard.functions import clock
from wattyard.operators import energy
from wattyard.operators.health import WATCHDOG_S
from wattyard.operators.history import PACK_DAY
from wattyard.session import scratch_folder
from wattyard.sources import schemas, tables
from wattyard.sources.changes import ChangeTable
from wattyard.sources.dataset import Dataset
from wattyard.sources.replay import replay
from wattyard.streaming import alerts, ingest, ledger, live, stalls, summaries
from wattyard.streaming.monitor import MonitoredQuery

_INJECTED_FAILURE_MESSAGE = "stopped on purpose, so that a written batch is repeated"


def _replay_stream(
    df: DataFrame, start: Callable[[DataFrame, str], StreamingQuery]
) -> str:
    """Replay ``df`` through a streaming service and return its output path."""
    output = scratch_folder(df.sparkSession, "service")
    replay(df, lambda stream_df: start(stream_df, output))
    return output


def _replay_and_read_table(
    df: DataFrame, start: Callable[[DataFrame, str], StreamingQuery], name: str
) -> DataFrame:
    return ChangeTable(df.sparkSession, f"{_replay_stream(df, start)}/{name}").read()


def _read_enriched_history(
    spark: SparkSession, output: str, keys: Sequence[str]
) -> DataFrame:
    history_df = tables.read_history(spark, f"{output}/history")
    enriched_df = energy.read_enriched_values(history_df, keys)
    return enriched_df.select(
        "seq", "station_id", "created_at", clock.event_date(), "topic", *keys
    )


def ingest_logger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history written by the logging service, with the energy values from its meter payloads."""
    output = _replay_stream(Dataset(spark, data_dir).messages(), ingest.start_logger)
    return _read_enriched_history(spark, output, energy.LOGGER_KEYS)


def stream_logger_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logging service's state per station: packet counts, inactivity, energy and runtime."""
    return ingest.read_logger_status(
        spark, _replay_stream(Dataset(spark, data_dir).messages(), ingest.start_logger)
    )


def stream_write_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logging service's read, written and rejected counts and message lateness per station and day.

    To exercise recovery, a failure is injected after the first batch is written, so the restart must reprocess it.
    """

    def inject_failure(batch_id: int) -> None:
        raise InterruptedError(_INJECTED_FAILURE_MESSAGE)

    def start_query(stream_df: DataFrame, output: str) -> MonitoredQuery:
        if ChangeTable(spark, f"{output}/batches").version() < 0:
            try:
                ledger.start_accounted_logger(
                    stream_df, output, on_batch=inject_failure
                ).awaitTermination()
            except StreamingQueryException as exc:
                if _INJECTED_FAILURE_MESSAGE not in str(exc):
                    raise
        return ledger.start_accounted_logger(stream_df, output)

    output = _replay_stream(Dataset(spark, data_dir).messages(), start_query)
    return ledger.read_ledger(spark, output).drop("out_of_order", "newest_at")


def ingest_uptime_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history written by the lenient ingest service, with energy estimated as power times uptime."""
    output = _replay_stream(
        Dataset(spark, data_dir).messages(), ingest.start_uptime_logger
    )
    return _read_enriched_history(spark, output, ["sw_calculated_energy"])


def stream_redelivery_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages on subscribed topics, deduplicated to remove redeliveries."""
    output = _replay_stream(
        Dataset(spark, data_dir).messages(), ingest.start_redelivery_filter
    )
    return tables.read_table(spark, f"{output}/messages", schemas.FILTERED_MESSAGES)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest meter message, heartbeat and message per slot."""
    return _replay_and_read_table(
        Dataset(spark, data_dir).messages(), live.start_latest_state, "latest_state"
    )


def stream_ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's running packet counts."""
    return _replay_and_read_table(
        Dataset(spark, data_dir).messages(), live.start_ingest_counters, "counters"
    )


def stream_live_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's energy audit, slot counts and phase rows from the live page's three tables."""
    dataset = Dataset(spark, data_dir)
    output = _replay_stream(
        dataset.messages(),
        lambda stream_df, path: live.start_live_views(
            stream_df, dataset.layout(), path, every=None
        ),
    )
    return live.read_live_summary(spark, output)


def stream_link_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's sessions of continuous connectivity."""
    return _replay_and_read_table(
        Dataset(spark, data_dir).messages(),
        summaries.start_link_sessions,
        "link_sessions",
    )


def stream_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's load over five-minute windows that slide every minute."""
    windows_df = _replay_and_read_table(
        Dataset(spark, data_dir).messages(),
        summaries.start_load_windows,
        "load_windows",
    )
    return windows_df.drop("event_date", "sum_kw")


def stream_pack_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pack's peak charge, mean efficiency and latest health per station and day."""
    daily_stats_df = _replay_and_read_table(
        Dataset(spark, data_dir).readings(),
        summaries.start_pack_daily_stats,
        "pack_days",
    )
    return daily_stats_df.select(
        *PACK_DAY, "readings", "peak_soc", "avg_efficiency", "last_at", "last_soh"
    )


def stream_fault_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each slot transition into or out of a fault state."""
    output = _replay_stream(
        Dataset(spark, data_dir).messages(), alerts.start_fault_alerts
    )
    return tables.read_table(spark, f"{output}/alerts", schemas.FAULT_ALERTS)


def stream_meter_sag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meter-sag alerts that are still open after replaying the full history."""
    return _replay_and_read_table(
        Dataset(spark, data_dir).history(), alerts.start_sag_alerts, "open_alerts"
    )


def stream_stall_alerts(
    spark: SparkSession,
    data_dir: str,
    observe_s: float = WATCHDOG_S + 2,
    silence_s: float = WATCHDOG_S,
) -> DataFrame:
    """Return the timestamped stall and recovery alerts logged during the observation period.

    The query never terminates on its own, so it is stopped ``observe_s`` wall-clock seconds after it starts reading.
    The default is just long enough for a static table to trigger the inactivity timeout once.
    """
    stream_df = Dataset(spark, data_dir).message_stream()
    output = scratch_folder(spark, "service")
    stalls.observe(
        stalls.start_stall_alerts(stream_df, output, "1 second", silence_s), observe_s
    )
    return stalls.read_alerts(spark, output).drop("event_date")

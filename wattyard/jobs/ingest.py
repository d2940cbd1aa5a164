"""Jobs that ingest raw messages and monitor ingestion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wattyard.functions import clock
from wattyard.operators import energy, health, ingest
from wattyard.session import ScratchSpace, run_concurrent_writes
from wattyard.sources import landing, schemas, sinks, tables
from wattyard.sources.schemas import MESSAGE_COLUMNS
from wattyard.streaming import ledger
from wattyard.streaming.ingest import start_landed_messages, start_malformed_lines_sink


def load_landed(
    spark: SparkSession, source: str, output: str, incremental: bool = False
) -> DataFrame:
    """Load JSON lines from a landing directory into ``messages``, routing malformed lines to ``unfit_lines``.

    An ``incremental`` run reads the directory as a stream, so it loads only files that earlier runs have not.
    """
    if incremental:
        lines_df = landing.follow_lines(spark, source)
        for query in [
            start_landed_messages(lines_df, output),
            start_malformed_lines_sink(lines_df, output),
        ]:
            query.awaitTermination()
    else:
        lines_df = landing.read_lines(spark, source)
        run_concurrent_writes(
            spark,
            lambda: sinks.overwrite_table(
                landing.filter_subscribed_records(lines_df), f"{output}/messages"
            ),
            lambda: sinks.overwrite_table(
                landing.filter_malformed_lines(lines_df), f"{output}/unfit_lines"
            ),
        )
    return tables.read_messages(spark, f"{output}/messages")


def backfill(
    spark: SparkSession, source: str, output: str, unguarded: bool = False
) -> DataFrame:
    """Rebuild ``history`` from raw messages, adding the running energy total to every meter payload.

    Rejected messages go to ``quarantine``. Every date in the input is overwritten in both tables, so a rerun
    leaves no duplicate or stale rows. The source is read and parsed once.
    ``unguarded`` reproduces the legacy logger, which carried the last power reading forward across any outage
    and did not store the difference from the meter.
    """
    max_gap_s, keys = (
        (None, ["sw_calculated_energy"])
        if unguarded
        else (energy.MAX_GAP_S, energy.LOGGER_KEYS)
    )
    with ScratchSpace(spark) as scratch:
        messages_df = tables.read_messages(spark, source)
        validated_df = scratch.table(
            ingest.validate_and_extract_fields(messages_df, **energy.logger_fields()),
            "screened",
        )

        def write_history() -> None:
            totals_df = energy.add_running_energy(
                energy.filter_accepted_samples(validated_df), max_gap_s
            )
            enriched_df = energy.enrich_payload(
                totals_df, validated_df.filter("reason is null"), keys
            )
            sinks.replace_days(
                enriched_df.select(*MESSAGE_COLUMNS), f"{output}/history"
            )

        def collect_targets_by_day() -> list[Row]:
            target_table = F.expr("nvl2(reason, 'quarantine', 'history')")
            return (
                validated_df.groupBy(clock.event_date())
                .agg(F.collect_set(target_table))
                .collect()
            )

        rejected_df = ingest.select_rejected(validated_df)
        targets_by_day, *_ = run_concurrent_writes(
            spark,
            collect_targets_by_day,
            write_history,
            lambda: sinks.replace_days(rejected_df, f"{output}/quarantine"),
        )
    for table, schema in [
        ("history", schemas.HISTORY),
        ("quarantine", rejected_df.schema),
    ]:
        sinks.truncate_partitions(
            spark,
            f"{output}/{table}",
            [day for day, targets in targets_by_day if table not in targets],
            schema,
        )
    return tables.read_history(spark, f"{output}/history").select(
        "*", clock.event_date()
    )


def health_report(
    spark: SparkSession, source: str, output: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Write each station's ingest status to ``ingest_health``, as of the given time or the latest message."""
    with ScratchSpace(spark) as scratch:
        report_df = health.compute_ingest_health(
            tables.read_messages(spark, source), as_of, scratch.table
        )
        return sinks.overwrite_table(report_df, f"{output}/ingest_health")


def watchdog(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each station's packet counts to ``periods`` and its stalled periods to ``warnings``."""
    packets_df = tables.read_messages(spark, source)
    periods_df = sinks.overwrite_table(
        health.detect_stalls(packets_df), f"{output}/periods"
    )
    sinks.overwrite_table(
        periods_df.filter("stalled").drop("packets", "stalled"), f"{output}/warnings"
    )
    return periods_df


def audit_ledger(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Reconcile a stopped logger's ledger with its stored rows, and overwrite ``ledger_audit`` with discrepancies."""
    return sinks.overwrite_table(
        ledger.find_discrepancies(spark, source), f"{output}/ledger_audit"
    )

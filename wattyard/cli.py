"""Command-line interface with a subcommand per batch job and streaming service, plus one for named queries."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattyard.jobs import (
    compaction,
    history,
    incremental,
    ingest,
    reports,
    stores,
    training,
)
from wattyard.plans.catalog import named_queries
from wattyard.session import build_session
from wattyard.sources import landing, schemas, tables
from wattyard.streaming import alerts, ledger, live, stalls, summaries
from wattyard.streaming import ingest as ingest_services
from wattyard.streaming.service import get_checkpoint_path

#: Batch jobs by subcommand name. CLI options are derived from each job's signature.
JOBS = {
    "load-landed": ingest.load_landed,
    "backfill": ingest.backfill,
    "health-report": ingest.health_report,
    "watchdog": ingest.watchdog,
    "audit-ledger": ingest.audit_ledger,
    "import-history": history.import_history,
    "import-database": history.import_database,
    "remove-double-writes": history.remove_double_writes,
    "build-slot-table": history.build_slot_table,
    "build-typed-history": stores.build_typed_history,
    "store-by-station": stores.store_by_station,
    "rebucket": stores.rebucket,
    "running-values": stores.running_values,
    "pack-lives": stores.pack_lives,
    "sql": stores.run_sql,
    "compact": compaction.compact,
    "refresh-latest-state": incremental.refresh_latest_state,
    "refresh-daily-energy": incremental.refresh_daily_energy,
    "station-overview": reports.station_overview,
    "rack-grid": reports.rack_grid,
    "station-report": reports.station_report,
    "pack-report": reports.pack_report,
    "archive-pages": reports.archive_pages,
    "sag-audit": reports.sag_audit,
    "active-packs": reports.active_packs,
    "estimate-charge": training.estimate_charge,
    "estimate-charge-time": training.estimate_charge_time,
    "rate-chargers": training.rate_chargers,
    "predict-faults": training.predict_faults,
    "forecast-load": training.forecast_load,
    "group-packs": training.group_packs,
    "rank-charge-curves": training.rank_charge_curves,
    "learn-charge-reviews": training.learn_charge_reviews,
}

#: Start function and input schema for each service. A schema of None means the input is raw text lines.
SERVICES = {
    "load-logs": (ingest_services.start_landed_messages, None),
    "logger": (ingest_services.start_logger, schemas.MESSAGES),
    "accounted-logger": (ledger.start_accounted_logger, schemas.MESSAGES),
    "typed-history": (ingest_services.start_typed_history, schemas.HISTORY),
    "uptime-logger": (ingest_services.start_uptime_logger, schemas.MESSAGES),
    "redelivery-filter": (ingest_services.start_redelivery_filter, schemas.MESSAGES),
    "latest-state": (live.start_latest_state, schemas.MESSAGES),
    "ingest-counters": (live.start_ingest_counters, schemas.MESSAGES),
    "live-views": (live.start_live_views, schemas.MESSAGES),
    "link-sessions": (summaries.start_link_sessions, schemas.MESSAGES),
    "load-windows": (summaries.start_load_windows, schemas.MESSAGES),
    "pack-daily-stats": (summaries.start_pack_daily_stats, schemas.SLOT_READINGS),
    "fault-alerts": (alerts.start_fault_alerts, schemas.MESSAGES),
    "sag-alerts": (alerts.start_sag_alerts, schemas.HISTORY),
    "stall-alerts": (stalls.start_stall_alerts, schemas.MESSAGES),
}


def _load_json(path: str) -> dict:
    return json.loads(Path(path).read_text())


_OPTIONS = {
    "source": {"help": "the table or folder to read"},
    "output": {"help": "the folder under which tables are written"},
    "path": {"help": "the history table, stored by day"},
    "history": {"help": "the stored history to take the first snapshot from"},
    "layout": {"help": "the rack layout table"},
    "readings": {"help": "the table of slot readings"},
    "requests": {"help": "the table of trace requests"},
    "reviews": {"help": "the table of charge reviews"},
    "store": {
        "help": "the folder of a typed history, or of a history by station for the jobs on that"
    },
    "statement": {"help": "the SQL to run"},
    "database": {"help": "the database to publish the SQL names in"},
    "packs": {"nargs": "+", "help": "the serials of the packs to find"},
    "buckets": {
        "type": int,
        "help": "the number of buckets; without it, a history gets more as it grows",
    },
    "refreshes": {
        "type": int,
        "help": "how often to refresh the table; 0 goes on until stopped",
    },
    "every_s": {"type": float, "help": "the seconds between refreshes"},
    "day": {"type": dt.date.fromisoformat, "help": "work on this UTC day only"},
    "station": {"help": "the one station to show"},
    "pack": {"help": "the serial of the one pack to show"},
    "cutoff": {
        "type": dt.date.fromisoformat,
        "help": "the first UTC day that is not trained on",
    },
    "as_of": {
        "type": dt.datetime.fromisoformat,
        "help": "the time to report for, UTC unless it names a zone",
    },
    "batches": {"type": int, "help": "take the input in this many ranges of seq"},
    "recent_days": {"type": int, "help": "how many of the newest days stay whole"},
    "incremental": {
        "action": "store_true",
        "help": "add only the files that earlier runs have not read",
    },
    "unguarded": {"action": "store_true", "help": "hold the last power across outages"},
    "url": {"help": "the JDBC address of the database"},
    "table": {"help": "a table name, or a parenthesised query with an alias"},
    "connections": {"type": int, "help": "how many ranges to read in parallel"},
    "properties": {
        "type": _load_json,
        "help": "a JSON file of connection properties, such as user and password",
    },
}
#: Named query parameters exposed as CLI options.
_QUERY_OPTIONS = ("day", "station", "pack", "cutoff")


def _run_service(
    start: Callable,
    schema: StructType | None,
    spark: SparkSession,
    source: str,
    once: bool = False,
    landed: bool = False,
    logs: bool = False,
    max_bytes: int | None = None,
    **options: object,
) -> None:
    if "layout" in options:
        options["layout"] = tables.read_rack_layout(spark, options["layout"])
    if once:
        options["every"] = None
    if not (landed or logs):
        start(
            tables.read_parquet_stream(spark, source, schema, max_bytes), **options
        ).awaitTermination()
        return

    def start_query(lines: DataFrame) -> StreamingQuery:
        return start(
            lines if schema is None else landing.filter_subscribed_records(lines),
            **options,
        )

    lines = (
        landing.read_log_lines(spark, source)
        if logs
        else landing.follow_lines(spark, source, max_bytes)
    )
    quarantine_query = ingest_services.start_malformed_lines_sink(
        lines, options["output"], options["every"]
    )
    bounded_source = (
        logs
        and max_bytes
        and landing.BoundedLogSource(
            spark, source, get_checkpoint_path(options["output"]), max_bytes
        )
    )
    if bounded_source and once:
        bounded_source.work_off(start_query)
    else:
        start_query(
            bounded_source.lines if bounded_source else lines
        ).awaitTermination()
    quarantine_query.awaitTermination()


def _supported_options(query: Callable) -> list[str]:
    return [
        option
        for option in _QUERY_OPTIONS
        if option in inspect.signature(query).parameters
    ]


def _format_query_summary(name: str, query: Callable) -> str:
    options = "".join(f" [--{option}]" for option in _supported_options(query))
    return f"{name:29} {inspect.getdoc(query).splitlines()[0]}{options}"


def _run_query(
    spark: SparkSession, name: str, data: str, output: str | None, **choices: object
) -> None:
    """Run a named query on a directory of tables."""
    query = named_queries()[name]
    query_kwargs = {
        option: value for option, value in choices.items() if value is not None
    }
    if unsupported := query_kwargs.keys() - _supported_options(query):
        raise SystemExit(f"{name} does not take --{min(unsupported)}")
    result_df = query(spark, data, **query_kwargs)
    if output is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(output)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to a handler taking the SparkSession and parsed options."""
    parser = argparse.ArgumentParser(
        prog="wattyard", description="Analytics for battery-charging stations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, doc_source: Callable, handler: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(run=handler)
        return command

    for name, job in JOBS.items():
        command = add_command(name, job, job)
        for option in list(inspect.signature(job).parameters.values())[1:]:
            option_kwargs = (
                {"required": True}
                if option.default is option.empty
                else {"default": option.default}
            )
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                **option_kwargs,
                **_OPTIONS[option.name],
            )

    for name, (start, schema) in SERVICES.items():
        command = add_command(name, start, partial(_run_service, start, schema))
        parameters = inspect.signature(start).parameters
        for option in ["source", "output", *parameters.keys() & {"layout"}]:
            command.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        trigger_interval = parameters["every"].default or "1 minute"
        command.add_argument(
            "--every",
            default=trigger_interval,
            help=f"the interval between batches (default: {trigger_interval})",
        )
        if start is not stalls.start_stall_alerts:
            command.add_argument(
                "--once",
                action="store_true",
                help="work off what has arrived, then end",
            )
        if "feed" in parameters:
            command.add_argument(
                "--feed",
                action="store_true",
                help="also write the history in arrival order",
            )
        if silence_param := parameters.get("silence_every_s"):
            command.add_argument(
                "--silence-every-s",
                default=silence_param.default,
                **_OPTIONS["every_s"],
            )
        if schema is None:
            command.set_defaults(logs=True)
        else:
            command.add_argument(
                "--max-bytes", type=int, help="the most input to take in one batch"
            )
        if schema is schemas.MESSAGES:
            source_group = command.add_mutually_exclusive_group()
            source_group.add_argument(
                "--landed",
                action="store_true",
                help="the source holds finished files of JSON lines",
            )
            source_group.add_argument(
                "--logs",
                action="store_true",
                help="the source holds growing logs of JSON lines",
            )

    command = add_command("query", _run_query, _run_query)
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        _format_query_summary(name, query) for name, query in named_queries().items()
    )
    command.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of the queries below"
    )
    command.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    command.add_argument(
        "--output",
        help="a new Parquet folder for the result; without it, some rows are shown",
    )
    for option in _QUERY_OPTIONS:
        command.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.pop("run")(build_session(), **options)

"""Query plans for telemetry history maintenance and daily views."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from wattyard.functions import clock
from wattyard.functions.clock import TIME_ORDER
from wattyard.jobs import compaction, reports, stores
from wattyard.jobs import history as history_jobs
from wattyard.operators import history, sorting
from wattyard.operators.requests import TraceRequests
from wattyard.session import scratch_folder, run_concurrent_writes
from wattyard.sources import schemas, sinks, tables
from wattyard.sources.dataset import Dataset
from wattyard.stores import catalog
from wattyard.stores.typed import TypedHistory

#: Default date for single-day queries.
DEFAULT_DAY = dt.date(2024, 2, 29)


def _write_partitioned_by_day(df: DataFrame) -> str:
    path = scratch_folder(df.sparkSession, "by-day")
    sinks.append_days(df, path)
    return path


def history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the history in overlapping batches and return an inventory per station and day."""
    output_path = scratch_folder(spark, "import")
    return history.build_inventory(
        history_jobs.import_history(
            spark, Dataset(spark, data_dir).history_path, output_path
        )
    )


def history_day_scan(
    spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY
) -> DataFrame:
    """Read one UTC day from a date-partitioned copy of the history."""
    partitioned_path = _write_partitioned_by_day(Dataset(spark, data_dir).history())
    return tables.read_history(spark, partitioned_path, day).select(
        "*", clock.event_date()
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the older partitions of a copy of the history and return the compacted table."""
    return compaction.compact(
        spark, _write_partitioned_by_day(Dataset(spark, data_dir).history())
    )


def double_write_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages that a second writer also stored and return the removed rows."""
    output_path = scratch_folder(spark, "cleanup")
    return history_jobs.remove_double_writes(
        spark, Dataset(spark, data_dir).history_path, output_path
    ).drop("payload")


def station_history(
    spark: SparkSession, data_dir: str, day: dt.date | None = None
) -> DataFrame:
    """Return each station's load and energy series in time order, accepting legacy payload keys."""
    return sorting.in_order(
        history.station_history(Dataset(spark, data_dir).history(day)),
        *sinks.STATION_TIME_ORDER,
    )


def production_history(
    spark: SparkSession, data_dir: str, day: dt.date | None = None
) -> DataFrame:
    """Return each station's load and energy series in time order, leaving missing values null."""
    return sorting.in_order(
        history.production_history(Dataset(spark, data_dir).history(day)),
        *sinks.STATION_TIME_ORDER,
    )


def distinct_packs(
    spark: SparkSession, data_dir: str, day: dt.date | None = None
) -> DataFrame:
    """Return the distinct pack serials logged per station and day."""
    return history.distinct_packs(Dataset(spark, data_dir).history(day))


def battery_trace(
    spark: SparkSession,
    data_dir: str,
    day: dt.date | None = None,
    pack: str | None = None,
) -> DataFrame:
    """Return time-ordered charge, voltage and current traces for the requested packs, or for ``pack`` if given."""
    dataset = Dataset(spark, data_dir)
    if pack is None:
        requests = TraceRequests(dataset.pack_requests(day))
        history_df = tables.read_days(
            spark, dataset.history_path, requests.days, schemas.HISTORY
        )
        traces_df = requests.of_packs(
            history.get_battery_traces(requests.at_stations(history_df))
        )
    else:
        traces_df = history.get_battery_traces(dataset.history(day), pack)
    return sorting.in_order(traces_df, *history.PACK_DAY, *TIME_ORDER)


def archive_page_lookup(
    spark: SparkSession,
    data_dir: str,
    day: dt.date | None = None,
    station: str | None = None,
    pack: str | None = None,
) -> DataFrame:
    """Return archive page counts and pack metrics for each request or a given day, or the reason there are none."""
    dataset = Dataset(spark, data_dir)
    output_path = scratch_folder(spark, "archive")
    paths = run_concurrent_writes(
        spark,
        lambda: _write_partitioned_by_day(dataset.history()),
        lambda: _write_partitioned_by_day(dataset.readings()),
    )
    return reports.archive_pages(
        spark,
        *paths,
        output_path,
        None if day else dataset.requests_path,
        day,
        station,
        pack,
    )


def daily_station_report(
    spark: SparkSession, data_dir: str, day: dt.date | None = None
) -> DataFrame:
    """Return the final energy readings and pack count per station and day."""
    output_path = scratch_folder(spark, "station-report")
    return reports.station_report(
        spark, Dataset(spark, data_dir).history_path, output_path, day
    )


def meter_sag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days whose final meter register reading is more than 5 kWh below the stored software energy."""
    return reports.sag_audit(
        spark, Dataset(spark, data_dir).history_path, scratch_folder(spark, "sag-audit")
    )


def typed_history_build(
    spark: SparkSession, data_dir: str, day: dt.date | None = None
) -> DataFrame:
    """Build the typed history and read it back, with payload keys parsed into typed columns."""
    output_path = scratch_folder(spark, "typed")
    return stores.build_typed_history(
        spark, Dataset(spark, data_dir).history_path, output_path, day
    ).drop("payload")


def pack_life_trace(
    spark: SparkSession, data_dir: str, pack: str | None = None
) -> DataFrame:
    """Use the pack index to trace the requested packs, or ``pack`` if given, across all stations and days."""
    dataset = Dataset(spark, data_dir)
    store = TypedHistory(spark, scratch_folder(spark, "typed"))
    store.convert(dataset.history())
    return store.pack_lives(
        dataset.pack_requests()
        if pack is None
        else spark.sql("select ? as bms_id", [pack])
    )


def sql_page_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six SQL page queries for every requested station and day."""
    dataset = Dataset(spark, data_dir)
    typed_path = scratch_folder(spark, "typed")
    database = f"wattyard_{uuid.uuid4().hex}"
    _, readings_path = run_concurrent_writes(
        spark,
        lambda: TypedHistory(spark, typed_path).convert(dataset.history()),
        lambda: _write_partitioned_by_day(dataset.readings()),
    )
    catalog.register_catalog_objects(spark, typed_path, readings_path, database)
    return catalog.run_request_queries(
        tables.read_trace_requests(spark, dataset.requests_path), database
    )

"""Query plans for battery packs: daily activity, health and transfers."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattyard.functions.clock import TIME_ORDER
from wattyard.functions.slots import READY_SOC
from wattyard.jobs import reports
from wattyard.operators import (
    availability,
    charging,
    history,
    movements,
    packs,
    sorting,
)
from wattyard.operators.requests import TraceRequests
from wattyard.session import scratch_folder
from wattyard.sources import schemas, tables
from wattyard.sources.dataset import Dataset


def daily_pack_report(
    spark: SparkSession, data_dir: str, day: dt.date | None = None
) -> DataFrame:
    """List packs per station and day in first-seen order, with peak charge, latest health and mean efficiency."""
    return reports.pack_report(
        spark,
        Dataset(spark, data_dir).readings_path,
        scratch_folder(spark, "pack-report"),
        day,
    )


def pack_timeline(
    spark: SparkSession,
    data_dir: str,
    day: dt.date | None = None,
    pack: str | None = None,
) -> DataFrame:
    """Return chronologically sorted timelines for the requested packs, or for ``pack`` if given."""
    dataset = Dataset(spark, data_dir)
    if pack is None:
        requests = TraceRequests(dataset.pack_requests(day))
        readings_df = tables.read_days(
            spark, dataset.readings_path, requests.days, schemas.SLOT_READINGS
        )
        timelines_df = requests.of_packs(packs.pack_timelines(readings_df))
    else:
        timelines_df = packs.pack_timelines(dataset.readings(day), pack)
    return sorting.sort_with_duplicates(timelines_df, *history.PACK_DAY, *TIME_ORDER)


def ready_pack_stock(
    spark: SparkSession, data_dir: str, ready_soc: float = READY_SOC
) -> DataFrame:
    """Compute the stock of charged packs and the stockout duration per station and day."""
    return availability.compute_ready_pack_stock(
        Dataset(spark, data_dir).readings(), ready_soc
    )


def pack_trace_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample pack traces to one-minute intervals."""
    return charging.resample_traces(Dataset(spark, data_dir).readings())


def pack_lifetime_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one lifetime summary record per pack across the fleet."""
    return packs.build_lifetime_ledger(Dataset(spark, data_dir).readings())


def pack_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the degradation rate of each pack's reported state of health."""
    return packs.fit_health_trend(Dataset(spark, data_dir).readings())


def pack_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pack's capacity in ampere-hours from the charge delivered to it."""
    return charging.estimate_pack_capacity(Dataset(spark, data_dir).readings())


def hottest_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's top ten packs by temperature for each day."""
    return packs.hottest_packs(Dataset(spark, data_dir).history())


def serial_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pack serials reported by two slots at the same time."""
    return charging.find_serial_conflicts(Dataset(spark, data_dir).readings())


def pack_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise pack transfers between stations, including transit times."""
    return movements.summarise_pack_transfers(Dataset(spark, data_dir).readings())


def pack_sharing_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the networks of stations that share packs."""
    return movements.find_sharing_networks(Dataset(spark, data_dir).readings())


def pack_flow_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the steady-state distribution of packs across stations from the observed transfers."""
    return movements.compute_flow_steady_state(Dataset(spark, data_dir).readings())


def approx_active_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's approximate distinct pack count per day and per trailing week."""
    return reports.active_packs(
        spark,
        Dataset(spark, data_dir).readings_path,
        scratch_folder(spark, "active-packs"),
    )

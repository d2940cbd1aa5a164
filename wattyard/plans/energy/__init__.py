"""Queries that compute software energy and audit the hardware meter against it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.functions import payload
from wattyard.jobs import incremental, stores
from wattyard.jobs import ingest as ingest_jobs
from wattyard.operators import energy, ingest, metering
from wattyard.session import scratch_folder
from wattyard.sources.dataset import Dataset
from wattyard.stores.stations import StationHistory


def _run_backfill(
    spark: SparkSession, data_dir: str, unguarded: bool, keys: Sequence[str]
) -> DataFrame:
    output_dir = scratch_folder(spark, "backfill")
    history = ingest_jobs.backfill(
        spark, Dataset(spark, data_dir).messages_path, output_dir, unguarded
    )
    return ingest.extract_meter_fields(
        history, **{key: payload.number(key) for key in keys}
    )


def software_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter message's power, cumulative energy and difference from the meter, without writing output."""
    totals = energy.software_energy(Dataset(spark, data_dir).messages())
    return totals.selectExpr(
        "seq",
        "station_id",
        "created_at",
        "watts / 1000 as p_total_kw",
        *energy.LOGGER_KEYS
    )


def software_energy_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and return each meter message's stored cumulative energy and difference from the meter."""
    return _run_backfill(spark, data_dir, unguarded=False, keys=energy.LOGGER_KEYS)


def unguarded_energy_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill that holds power constant across outages and return each meter message's cumulative energy."""
    return _run_backfill(spark, data_dir, unguarded=True, keys=["sw_calculated_energy"])


def enrich_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid messages with energy values added to meter payloads, and list each payload's keys."""
    messages = Dataset(spark, data_dir).messages()
    totals = energy.software_energy(messages)
    enriched = energy.enrich_payload(
        totals, ingest.valid_messages(messages), energy.LOGGER_KEYS
    )
    keys = F.sort_array(
        F.array_distinct(F.coalesce(F.json_object_keys("payload"), F.array()))
    )
    return enriched.select(
        "seq",
        "station_id",
        "topic",
        "payload",
        keys.alias("payload_keys"),
        *energy.LOGGER_KEYS
    )


def uptime_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable meter message with the last heartbeat's uptime, and power multiplied by that uptime."""
    return energy.uptime_energy(Dataset(spark, data_dir).messages())


def uptime_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each station's last reported uptime onto every stored message."""
    return energy.uptime_carry_forward(Dataset(spark, data_dir).history())


def bucketed_software_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative energy over all stored meter messages, using a copy of the history bucketed by station."""
    store_dir = scratch_folder(spark, "by-station")
    StationHistory(spark, store_dir).append(Dataset(spark, data_dir).history())
    return stores.running_values(
        spark, store_dir, scratch_folder(spark, "running-values")
    )


def daily_energy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each station's daily energy with the meter's increase over the same period."""
    return energy.reconcile_daily_energy(Dataset(spark, data_dir).messages())


def daily_energy_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the messages incrementally in three batches and return the table of daily and cumulative energy."""
    output_dir = scratch_folder(spark, "daily-energy")
    return incremental.refresh_daily_energy(
        spark, Dataset(spark, data_dir).messages_path, output_dir, batches=3
    )


def energy_formula_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three software formulas with each station's hardware register at the end of each day."""
    return energy.compare_energy_formulas(Dataset(spark, data_dir).messages())


def energy_by_power_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each station's daily energy and metered time by power source (generator or grid)."""
    return energy.compute_energy_by_power_source(Dataset(spark, data_dir).messages())


def meter_sampling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the energy total's time coverage and the number of late meter messages per station and day."""
    return metering.compute_sampling_coverage(Dataset(spark, data_dir).messages())


def meter_outage_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter feed outage with the energy that the software total omits during it."""
    return metering.compute_outage_energy(Dataset(spark, data_dir).messages())


def logger_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily energy drift between the live logger and a backfill caused by late-arriving messages."""
    return metering.compute_logger_drift(Dataset(spark, data_dir).messages())


def meter_register_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect every decrease in a cumulative meter register."""
    return metering.detect_register_decreases(Dataset(spark, data_dir).history())


def stored_energy_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch the logger's stored totals into a continuous series across logger restarts."""
    return metering.stitch_stored_energy(Dataset(spark, data_dir).history())

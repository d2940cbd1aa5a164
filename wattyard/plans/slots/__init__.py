"""Query plans for rack slots: readings, states, faults and utilisation."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattyard.functions.clock import TIME_ORDER
from wattyard.jobs import history as history_jobs
from wattyard.operators import charging, conversion, faults, racks, readings, sorting
from wattyard.plans.history import DEFAULT_DAY
from wattyard.session import scratch_folder
from wattyard.sources.dataset import Dataset


def slot_analytics_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed slot table from the stored slot messages."""
    return history_jobs.build_slot_table(
        spark, Dataset(spark, data_dir).history_path, scratch_folder(spark, "slots")
    )


def slot_history(
    spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY
) -> DataFrame:
    """Return one UTC day of slot readings, sorted by station and time."""
    readings_df = readings.nullify_non_finite(Dataset(spark, data_dir).readings(day))
    return sorting.sort_with_duplicates(readings_df, "station_id", *TIME_ORDER)


def slot_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each slot message by status text and by electrical current."""
    return racks.classify_slot_states(Dataset(spark, data_dir).history())


def slot_efficiency_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported conversion efficiency for each charging slot message, falling back to an estimate."""
    return conversion.compute_slot_efficiency(Dataset(spark, data_dir).history())


def station_power_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load sample with the power the slots were delivering to packs."""
    return conversion.station_power_balance(Dataset(spark, data_dir).history())


def stale_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's latest message, flagged if the slot stopped reporting or its pack moved elsewhere."""
    return racks.flag_stale_slots(Dataset(spark, data_dir).history())


def rack_day_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build end-of-day snapshots of every slot's state."""
    return racks.build_day_end_snapshots(Dataset(spark, data_dir).history())


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each slot's consecutive fault messages into episodes, with the observed recovery time."""
    return faults.find_fault_episodes(Dataset(spark, data_dir).history())


def fault_power_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the power supply conditions in the minute before each slot fault."""
    return faults.fault_power_context(Dataset(spark, data_dir).history())


def charge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charging session with the charge gained and the energy delivered."""
    return charging.charge_sessions(Dataset(spark, data_dir).readings())


def slot_pack_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pack swaps in each slot."""
    return charging.detect_pack_swaps(Dataset(spark, data_dir).readings())


def slot_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute charging, idle and vacant time per slot and day."""
    return charging.compute_slot_utilisation(Dataset(spark, data_dir).readings())

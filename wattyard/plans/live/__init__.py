"""Query plans for each station's current state, derived from its latest stored messages."""

from pyspark.sql import DataFrame, SparkSession

from wattyard.jobs import incremental, reports, stores
from wattyard.operators import live
from wattyard.session import scratch_folder
from wattyard.sources.dataset import Dataset


def latest_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full message for each station and topic."""
    return live.latest_per_topic(Dataset(spark, data_dir).history())


def bucketed_latest_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message per topic from a copy of the history bucketed by station."""
    return stores.store_by_station(
        spark,
        Dataset(spark, data_dir).history_path,
        scratch_folder(spark, "by-station"),
    )


def latest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's latest-state snapshot after upserting the received messages in three batches."""
    dataset = Dataset(spark, data_dir)
    output_path = scratch_folder(spark, "latest-state")
    return incremental.refresh_latest_state(
        spark, dataset.messages_path, dataset.history_path, output_path, batches=3
    )


def live_station_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's load, energy, power source, status and uptime."""
    return reports.station_overview(
        spark, Dataset(spark, data_dir).history_path, scratch_folder(spark, "overview")
    )


def station_energy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's meter register with its latest power reading multiplied by its uptime."""
    return live.audit_station_energy(Dataset(spark, data_dir).history())


def phase_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest voltage and current per phase."""
    return live.build_phase_table(Dataset(spark, data_dir).history())


def rack_grid_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the slots in each station's first rack by status text."""
    dataset = Dataset(spark, data_dir)
    return reports.rack_grid(
        spark,
        dataset.history_path,
        dataset.layout_path,
        scratch_folder(spark, "rack-grid"),
    )


def rack_grid_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the slots in every rack of each station by electrical current."""
    dataset = Dataset(spark, data_dir)
    return live.rack_grid_current(dataset.history(), dataset.layout())

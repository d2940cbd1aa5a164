"""Query plans for message ingestion: sources, validation, routing and feed health."""

from pyspark.sql import DataFrame, SparkSession

from wattyard.functions import clock
from wattyard.jobs import ingest as ingest_jobs
from wattyard.operators import availability, health, ingest
from wattyard.session import scratch_folder
from wattyard.sources import landing
from wattyard.sources.dataset import Dataset
from wattyard.sources.schemas import MESSAGE_COLUMNS


def message_file_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages to a landing folder as JSON and read back those on subscribed topics."""
    base_path = scratch_folder(spark, "landing")
    num_files = max(2, spark.sparkContext.defaultParallelism)
    landing.land_messages(
        Dataset(spark, data_dir).messages(), f"{base_path}/landed", num_files
    )
    return ingest_jobs.load_landed(spark, f"{base_path}/landed", base_path)


def valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that pass strict validation, with their payloads as strings."""
    return ingest.valid_messages(Dataset(spark, data_dir).messages()).select(
        *MESSAGE_COLUMNS, clock.event_date()
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that fail strict validation, with the reason and whether lenient ingest accepts them."""
    return ingest.rejected_messages(Dataset(spark, data_dir).messages())


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored message by kind and extract its rack and slot IDs, if present."""
    routed_df = ingest.route_topics(Dataset(spark, data_dir).history())
    return routed_df.select("seq", "station_id", "topic", "kind", "dcu_id", "slot_id")


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys and JSON types observed across the fleet."""
    return ingest.profile_payload_keys(Dataset(spark, data_dir).messages())


def ingest_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's packet counts, inactivity, software energy and runtime as of the latest message."""
    return ingest_jobs.health_report(
        spark, Dataset(spark, data_dir).messages_path, scratch_folder(spark, "health")
    )


def stall_watchdog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's packets per 30-second window and detect stalls."""
    return ingest_jobs.watchdog(
        spark, Dataset(spark, data_dir).messages_path, scratch_folder(spark, "watchdog")
    )


def station_reboots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heartbeats that indicate a station reboot."""
    return health.detect_station_reboots(Dataset(spark, data_dir).history())


def station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and longest continuous duration of each system status per station and day."""
    return availability.compute_status_durations(Dataset(spark, data_dir).history())

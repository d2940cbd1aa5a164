"""Query plans for electrical load and power supply."""

from pyspark.sql import DataFrame, SparkSession

from wattyard.operators import load
from wattyard.sources.dataset import Dataset


def power_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the power source of each meter message as generator or grid."""
    return load.power_source(Dataset(spark, data_dir).history())


def generator_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each continuous period on generator power."""
    return load.generator_runs(Dataset(spark, data_dir).history())


def load_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's load by minute, hour and day."""
    return load.compute_load_rollups(Dataset(spark, data_dir).history())


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak 15-minute mean load per station and day."""
    return load.peak_demand(Dataset(spark, data_dir).history())


def fleet_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total load across all stations per minute."""
    return load.compute_fleet_load_curve(Dataset(spark, data_dir).history())


def phase_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-phase load imbalance per station and day."""
    return load.compute_phase_imbalance(Dataset(spark, data_dir).history())


def approx_load_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate load percentiles per station and for the whole fleet."""
    return load.estimate_load_percentiles(Dataset(spark, data_dir).history())

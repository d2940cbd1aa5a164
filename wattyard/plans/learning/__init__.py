"""Query plans for ML models, using a time-based train/test split."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattyard.functions.slots import SLOT
from wattyard.jobs import training
from wattyard.session import scratch_folder
from wattyard.sources.dataset import Dataset

#: Default first day of the holdout set.
DEFAULT_CUTOFF = dt.date(2024, 2, 26)
#: Default first holdout day for the later export of operator-reviewed charging sessions.
REVIEW_CUTOFF = dt.date(2024, 3, 25)


def soc_estimator(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate state of charge from voltage and current, and return it with each pack's reported value."""
    source_path = Dataset(spark, data_dir).readings_path
    output_path = scratch_folder(spark, "charge-model")
    predictions_df = training.estimate_charge(spark, source_path, output_path, cutoff)
    return predictions_df.select(
        "seq", "station_id", "bms_id", "created_at", "reported_soc", "estimated_soc"
    )


def charge_time_estimator(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the estimated and actual minutes until each charging pack is ready."""
    source_path = Dataset(spark, data_dir).readings_path
    output_path = scratch_folder(spark, "charge-time-model")
    predictions_df = training.estimate_charge_time(
        spark, source_path, output_path, cutoff
    )
    return predictions_df.select(
        "seq",
        *SLOT,
        "bms_id",
        "created_at",
        "soc",
        "actual_minutes",
        "estimated_minutes"
    )


def slot_efficiency_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate each slot charger's efficiency shortfall against the fleet baseline."""
    source_path = Dataset(spark, data_dir).readings_path
    output_path = scratch_folder(spark, "efficiency-model")
    return training.rate_chargers(spark, source_path, output_path, cutoff)


def fault_risk_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the risk that each healthy slot message is followed by a fault."""
    source_path = Dataset(spark, data_dir).history_path
    output_path = scratch_folder(spark, "fault-model")
    predictions_df = training.predict_faults(spark, source_path, output_path, cutoff)
    return predictions_df.select("seq", *SLOT, "created_at", "next_is_fault", "risk")


def load_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the forecast and actual hourly load for each station."""
    source_path = Dataset(spark, data_dir).history_path
    output_path = scratch_folder(spark, "load-model")
    return training.forecast_load(spark, source_path, output_path, cutoff).drop(
        "baseline_kw"
    )


def pack_condition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster packs by condition and return each pack's cluster assignment."""
    return training.group_packs(
        spark,
        Dataset(spark, data_dir).history_path,
        scratch_folder(spark, "pack-groups"),
    )


def charge_curve_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all charging sessions by deviation from the fleet's typical charge curve."""
    output_path = scratch_folder(spark, "charge-curves")
    return training.rank_charge_curves(
        spark, Dataset(spark, data_dir).readings_path, output_path
    )


def charge_review_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = REVIEW_CUTOFF
) -> DataFrame:
    """Return each charging session's reviews and the probability that an operator would label it abnormal."""
    dataset = Dataset(spark, data_dir)
    output_path = scratch_folder(spark, "review-model")
    predictions_df = training.learn_charge_reviews(
        spark,
        dataset.charge_traces_path,
        dataset.charge_reviews_path,
        output_path,
        cutoff,
    )
    return predictions_df.select(
        "start_seq",
        "station_id",
        "bms_id",
        "started_at",
        "reviews",
        "verdict",
        "held_out",
        "chance",
    )

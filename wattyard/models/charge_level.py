"""Estimate state of charge from voltage and current, to impute or cross-check the values that packs report."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.functions import slots
from wattyard.models import fitting
from wattyard.operators.readings import nullify_non_finite, deduplicate_readings

_MIDPOINT_SOC = 50.0


def build_examples(readings: DataFrame) -> DataFrame:
    """Return deduplicated readings with valid inputs. ``reported_soc`` is null unless it is a valid percentage."""
    valid_readings = nullify_non_finite(readings.filter(slots.is_valid_pack())).dropna(
        subset=["bms_v", "bms_i"]
    )
    labelled = valid_readings.withColumn("reported_soc", slots.valid_percentage("soc"))
    return deduplicate_readings(
        labelled, "station_id", "bms_id", "bms_v", "bms_i", "reported_soc"
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit a cubic surface to capture the nonlinearity of a cell's voltage curve near empty and full."""
    return fitting.fit_polynomial_surface(
        train_df.dropna(),
        "reported_soc",
        "estimated_soc",
        degree=3,
        prior=_MIDPOINT_SOC,
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``estimated_soc``, clipped to [0, 100]."""
    predictions = fitting.predict(model, df, "estimated_soc")
    return predictions.withColumn(
        "estimated_soc", F.expr("least(greatest(estimated_soc, 0), 100)")
    )


def evaluate(train_df: DataFrame, scored: DataFrame) -> DataFrame:
    """Return one row with the RMSE on labelled rows for the model and a linear baseline fitted to the same data."""
    baseline_model = fitting.fit_polynomial_surface(
        train_df.dropna(), "reported_soc", "baseline", degree=1, prior=_MIDPOINT_SOC
    )
    return fitting.predict(baseline_model, scored, "baseline").agg(
        F.count("reported_soc").alias("readings"),
        fitting.rmse("estimated_soc", "reported_soc").alias("rmse"),
        fitting.rmse("baseline", "reported_soc").alias("baseline_rmse"),
    )

"""Predict efficiency from voltage and current to identify underperforming slot chargers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.functions import slots
from wattyard.functions.slots import EFFICIENCY, SLOT
from wattyard.models import fitting
from wattyard.operators.readings import nullify_non_finite, deduplicate_readings

_LOSSLESS_EFFICIENCY_PCT = 100.0


def examples(readings: DataFrame) -> DataFrame:
    """Return deduplicated charging readings that have a slot address, voltage, current and efficiency."""
    valid_readings = nullify_non_finite(readings.filter(slots.has_address())).dropna(
        subset=["bms_v", "bms_i", EFFICIENCY]
    )
    return deduplicate_readings(
        valid_readings.filter(slots.is_charging(F.col("bms_i"))),
        *SLOT,
        "bms_v",
        "bms_i",
        EFFICIENCY,
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit one fleet-wide cubic surface. Slot is not a feature, so the fit cannot mask an underperforming slot."""
    return fitting.fit_polynomial_surface(
        train_df, EFFICIENCY, "expected", degree=3, prior=_LOSSLESS_EFFICIENCY_PCT
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the ``expected`` efficiency."""
    return fitting.predict(model, df, "expected")


def compute_shortfalls(scored: DataFrame) -> DataFrame:
    """Compute each slot's mean shortfall (expected minus reported efficiency) in percentage points."""
    return scored.groupBy(*SLOT).agg(
        F.count("*").alias("readings"),
        F.avg(EFFICIENCY).alias("reported_pct"),
        F.avg("expected").alias("expected_pct"),
        (F.avg("expected") - F.avg(EFFICIENCY)).alias("shortfall_pct"),
        fitting.rmse("expected", EFFICIENCY).alias("rmse"),
    )


def quality(train_df: DataFrame, scored: DataFrame) -> DataFrame:
    """Return one row with the RMSE on scored rows for the model and a linear baseline fitted to the same data."""
    baseline_model = fitting.fit_polynomial_surface(
        train_df, EFFICIENCY, "baseline", degree=1, prior=_LOSSLESS_EFFICIENCY_PCT
    )
    return fitting.predict(baseline_model, scored, "baseline").agg(
        F.count("*").alias("readings"),
        fitting.rmse("expected", EFFICIENCY).alias("rmse"),
        fitting.rmse("baseline", EFFICIENCY).alias("baseline_rmse"),
    )

"""Estimate the minutes remaining until a charging pack is ready."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.functions import clock, slots
from wattyard.functions.clock import TIME_ORDER
from wattyard.functions.slots import READY_SOC, SLOT
from wattyard.models import fitting
from wattyard.operators.charging import sessionize_readings
from wattyard.operators.joins import salted_join
from wattyard.operators.ordered import running_count, running_min, scan
from wattyard.session import Store, materialize

#: SOC gain, in percentage points, at which the session's own charge rate and the fleet's are weighted equally.
_EVEN_GAIN = 2


def examples(readings: DataFrame, store: Store = materialize) -> DataFrame:
    """Return readings of charging packs that are not ready, with the session's SOC ``gained`` and minutes ``elapsed``.

    ``ready_at`` and ``actual_minutes`` refer to the session's next ready reading, and are null if there is none.
    """
    soc_readings = sessionize_readings(readings).filter(
        slots.valid_percentage("soc").isNotNull()
    )
    soc_readings = store(
        soc_readings.select(
            "start_seq", "seq", *SLOT, "bms_id", "created_at", "soc", "bms_i"
        ),
        "charge-levels",
    )
    is_ready = F.col("soc") >= READY_SOC
    # Each ready reading ends a segment (leg) of the session and is the target for the other readings in that segment.
    running_aggs = {
        "first": running_min(F.struct(*TIME_ORDER, "soc")),
        "times_ready": running_count(is_ready),
    }
    segments = scan(soc_readings, ["start_seq"], running=running_aggs).withColumn(
        "leg", F.col("times_ready") - is_ready.cast("int")
    )
    targets = segments.filter(is_ready).selectExpr(
        "start_seq", "leg", "created_at as ready_at"
    )
    return salted_join(
        segments.filter(~is_ready),
        targets,
        ["start_seq", "leg"],
        "left",
        spread_by=["seq"],
    ).select(
        *soc_readings.columns[1:],
        F.expr("greatest(soc - first.soc, 0) as gained"),
        (clock.micros_between("first.created_at", "created_at") / clock.MINUTE).alias(
            "elapsed"
        ),
        "ready_at",
        (clock.micros_between("created_at", "ready_at") / clock.MINUTE).alias(
            "actual_minutes"
        ),
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit time as remaining SOC times minutes per percent, based on current at first and on session progress later."""
    if train_df.isEmpty():
        return fitting.constant_model("estimated_minutes", 0.0)
    remaining_soc = f"({READY_SOC}D - soc)"
    prior_term = f"{remaining_soc} * {_EVEN_GAIN} / (gained + {_EVEN_GAIN})"
    features = [
        remaining_soc,
        f"{remaining_soc} * elapsed / (gained + {_EVEN_GAIN})",
        prior_term,
        f"{prior_term} / bms_i",
    ]
    return fitting.fit_least_squares(
        train_df, features, "actual_minutes", "estimated_minutes"
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``estimated_minutes``, clipped to a minimum of 0."""
    predictions = fitting.predict(model, df, "estimated_minutes")
    return predictions.withColumn(
        "estimated_minutes", F.expr("greatest(estimated_minutes, 0)")
    )


def quality(train_df: DataFrame, scored: DataFrame) -> DataFrame:
    """Return one row with the MAE of the model and a linear SOC/current baseline, over rows that became ready."""
    baseline_model = fitting.fit_polynomial_surface(
        train_df,
        "actual_minutes",
        "baseline",
        degree=1,
        prior=0.0,
        inputs=("soc", "bms_i"),
    )
    return fitting.predict(baseline_model, scored, "baseline").agg(
        F.count("actual_minutes").alias("readings"),
        F.expr("avg(abs(estimated_minutes - actual_minutes)) as mae"),
        F.expr("avg(abs(baseline - actual_minutes)) as baseline_mae"),
    )

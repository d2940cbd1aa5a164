"""Jobs that train a model, save it, and score with the reloaded model.

Jobs that take a ``cutoff`` train on data before that date and score data on or after it. They write the
``model``, the ``scores``, and a ``quality`` table that compares the model's error with a simple baseline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wattyard.models import (
    charge_curves,
    charge_level,
    charge_review,
    charge_time,
    condition,
    efficiency,
    fault_risk,
    forecast,
)
from wattyard.models.fitting import is_before
from wattyard.operators.charging import sessionize_readings
from wattyard.session import ScratchSpace, run_concurrent_writes
from wattyard.sources import sinks, tables


def _save_and_reload(
    model: PipelineModel, output: str, name: str = "model"
) -> PipelineModel:
    model.write().overwrite().save(f"{output}/{name}")
    return PipelineModel.load(f"{output}/{name}")


def estimate_charge(
    spark: SparkSession, source: str, output: str, cutoff: dt.date
) -> DataFrame:
    """Train a state-of-charge model on voltage and current, and score slot readings from the cutoff onward."""
    with ScratchSpace(spark) as scratch:
        examples = scratch.table(
            charge_level.build_examples(tables.read_slot_readings(spark, source)),
            "examples",
        )
        train_df = examples.filter(is_before(cutoff))
        test_df = examples.filter(~is_before(cutoff))
        model = _save_and_reload(charge_level.train(train_df), output)
        scores = sinks.overwrite_table(
            charge_level.score(model, test_df), f"{output}/scores"
        )
        sinks.overwrite_table(
            charge_level.evaluate(train_df, scores), f"{output}/quality"
        )
        return scores


def estimate_charge_time(
    spark: SparkSession, source: str, output: str, cutoff: dt.date
) -> DataFrame:
    """Train a time-to-ready model for charging packs, and score their readings from the cutoff onward.

    The training set only includes examples whose pack was ready before the cutoff.
    """
    with ScratchSpace(spark) as scratch:
        readings = tables.read_slot_readings(spark, source)
        examples = scratch.table(
            charge_time.examples(readings, scratch.table), "examples"
        )
        train_df = examples.filter(is_before(cutoff, "ready_at"))
        test_df = examples.filter(~is_before(cutoff))
        model = _save_and_reload(charge_time.train(train_df), output)
        scores = sinks.overwrite_table(
            charge_time.score(model, test_df), f"{output}/scores"
        )
        sinks.overwrite_table(
            charge_time.quality(train_df, scores), f"{output}/quality"
        )
        return scores


def rate_chargers(
    spark: SparkSession, source: str, output: str, cutoff: dt.date
) -> DataFrame:
    """Train an expected-efficiency model, and write each slot's ``shortfalls`` against it from the cutoff onward."""
    with ScratchSpace(spark) as scratch:
        examples = scratch.table(
            efficiency.examples(tables.read_slot_readings(spark, source)), "examples"
        )
        train_df = examples.filter(is_before(cutoff))
        test_df = examples.filter(~is_before(cutoff))
        model = _save_and_reload(efficiency.train(train_df), output)
        scores = sinks.overwrite_table(
            efficiency.score(model, test_df), f"{output}/scores"
        )
        sinks.overwrite_table(efficiency.quality(train_df, scores), f"{output}/quality")
        return sinks.overwrite_table(
            efficiency.compute_shortfalls(scores), f"{output}/shortfalls"
        )


def predict_faults(
    spark: SparkSession, source: str, output: str, cutoff: dt.date
) -> DataFrame:
    """Train a fault-risk model, and score every healthy slot message from the cutoff onward.

    The training set only includes examples whose outcome was also known before the cutoff.
    """
    with ScratchSpace(spark) as scratch:
        examples = scratch.table(
            fault_risk.examples(tables.read_history(spark, source)), "examples"
        )
        model = _save_and_reload(
            fault_risk.train(examples.filter(is_before(cutoff, "next_at"))), output
        )
        scores = sinks.overwrite_table(
            fault_risk.score(model, examples.filter(~is_before(cutoff))),
            f"{output}/scores",
        )
        sinks.overwrite_table(fault_risk.quality(scores), f"{output}/quality")
        return scores


def forecast_load(
    spark: SparkSession, source: str, output: str, cutoff: dt.date
) -> DataFrame:
    """Model each station's hourly load, score the held-out hours, and write the full ``week_ahead`` forecast."""
    with ScratchSpace(spark) as scratch:
        hourly_load = scratch.table(
            forecast.aggregate_hourly_load(tables.read_history(spark, source)),
            "station-hours",
        )
        forecast.LoadModel.train(
            hourly_load.filter(is_before(cutoff, "hour_start"))
        ).save(f"{output}/model")
        model = forecast.LoadModel.load(spark, f"{output}/model")
        sinks.overwrite_table(model.outlook(cutoff), f"{output}/week_ahead")
        scores = sinks.overwrite_table(
            model.forecast(hourly_load.filter(~is_before(cutoff, "hour_start"))),
            f"{output}/scores",
        )
        sinks.overwrite_table(forecast.quality(scores), f"{output}/quality")
        return scores


def group_packs(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Assign ``packs`` to four condition clusters, and write a summary of the ``clusters``."""
    with ScratchSpace(spark) as scratch:
        profiles = scratch.table(
            condition.build_pack_profiles(tables.read_history(spark, source)),
            "pack-profiles",
        )
        packs = sinks.overwrite_table(
            condition.assign_clusters(profiles), f"{output}/packs"
        )
        sinks.overwrite_table(condition.summarise_clusters(packs), f"{output}/clusters")
        return packs


def rank_charge_curves(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Compute the baseline charge curve (``usual_curve``), and rank all charging ``sessions`` by deviation from it."""
    with ScratchSpace(spark) as scratch:
        session_readings = sessionize_readings(tables.read_slot_readings(spark, source))
        points = scratch.table(
            charge_curves.extract_curve_points(session_readings), "curve-points"
        )
        baseline = sinks.overwrite_table(
            charge_curves.compute_baseline_curve(points), f"{output}/usual_curve"
        )
        ranked = charge_curves.rank_sessions(
            charge_curves.score_sessions(points, baseline), scratch.table
        )
        return sinks.overwrite_table(ranked, f"{output}/sessions")


def learn_charge_reviews(
    spark: SparkSession, source: str, reviews: str, output: str, cutoff: dt.date
) -> DataFrame:
    """Train on operator reviews of pre-cutoff sessions, and predict each session's probability of an abnormal label.

    The ``voltage_model`` is saved alongside the ``model``. Reviews that match no session go to ``unmatched_reviews``.
    """
    with ScratchSpace(spark) as scratch:
        session_readings = scratch.table(
            sessionize_readings(tables.read_slot_readings(spark, source)),
            "session-readings",
        )
        readings_with_rate = scratch.table(
            charge_review.add_expected_charge_rate(session_readings), "paced-readings"
        )
        reviews_df = tables.read_charge_reviews(spark, reviews)

        def write_scores() -> DataFrame:
            voltage_model = _save_and_reload(
                charge_review.train_baseline_voltage(
                    readings_with_rate.filter(is_before(cutoff))
                ),
                output,
                "voltage_model",
            )
            sessions = scratch.table(
                charge_review.build_session_features(
                    readings_with_rate, voltage_model, reviews_df
                ),
                "sessions",
            )
            sessions = sessions.withColumn("held_out", ~is_before(cutoff, "started_at"))
            model = _save_and_reload(
                charge_review.train(sessions.filter("not held_out")), output
            )
            return sinks.overwrite_table(
                charge_review.score(model, sessions), f"{output}/scores"
            )

        def write_unmatched_and_anomalies() -> DataFrame:
            sinks.overwrite_table(
                charge_review.find_unmatched_reviews(reviews_df, readings_with_rate),
                f"{output}/unmatched_reviews",
            )
            points = charge_curves.extract_curve_points(session_readings)
            return scratch.table(
                charge_curves.score_sessions(
                    points, charge_curves.compute_baseline_curve(points)
                ),
                "anomalies",
            )

        scores, anomalies = run_concurrent_writes(
            spark, write_scores, write_unmatched_and_anomalies
        )
        sinks.overwrite_table(
            charge_review.quality(scores, anomalies), f"{output}/quality"
        )
        return scores

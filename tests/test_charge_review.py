"""Test the operator review model: hand-computed labels and predicted probabilities on held-out sessions."""

import os
import random
import re

import pytest

from tests.building import DAY, timestamp_at, date_at, make_reading, save, values
from wattyard.jobs import training
from wattyard.models import charge_review, fitting
from wattyard.operators.charging import sessionize_readings
from wattyard.plans import learning
from wattyard.session import default_settings, materialize
from wattyard.sources import schemas
from wattyard.sources.dataset import Dataset


def test_model_auc_exceeds_anomaly_score_baseline_on_held_out_reviews(spark, output):
    dataset = Dataset(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1")
    paths = dataset.charge_traces_path, dataset.charge_reviews_path
    scores = (
        training.learn_charge_reviews(spark, *paths, output, learning.REVIEW_CUTOFF)
        .toArrow()
        .to_pandas()
    )
    labeled = scores[scores.verdict.notna()].astype({"verdict": bool})
    held_out = labeled[labeled.held_out]
    base_rate = labeled[~labeled.held_out].verdict.mean()
    abnormal_probs, normal_probs = (
        held_out.chance[held_out.verdict == label].to_numpy() for label in (True, False)
    )
    auc = (
        (abnormal_probs[:, None] > normal_probs)
        + (abnormal_probs[:, None] == normal_probs) / 2
    ).mean()
    brier_score, baseline_brier_score = (
        ((prediction - held_out.verdict) ** 2).mean()
        for prediction in (held_out.chance, base_rate)
    )
    metrics = spark.read.parquet(f"{output}/quality").first()
    assert (
        auc >= 0.93
        and brier_score <= baseline_brier_score / 2
        and scores.chance.between(0, 1).all()
    )
    assert (metrics.auc, metrics.squared_error) == pytest.approx(
        (auc, brier_score)
    ) and auc > metrics.anomaly_score_auc
    assert metrics.constant_squared_error == pytest.approx(baseline_brier_score)
    unmatched_count = spark.read.parquet(f"{output}/unmatched_reviews").count()
    assert (
        unmatched_count > 0
        and scores.reviews.sum() + unmatched_count
        == spark.read.parquet(paths[1]).count()
    )


def test_labels_use_majority_vote_and_held_out_reviews_do_not_affect_predictions(
    spark, tmp_path, output
):
    def train_and_score(votes):
        columns = ("review_id", "trace_seq", "abnormal", "reviewed_at")
        reviews = [
            dict(zip(columns, (review_id, *vote, timestamp_at(0))))
            for review_id, vote in enumerate(votes)
        ]
        reviews_path = save(
            tmp_path / f"reviews{len(reviews)}.parquet", reviews, schemas.CHARGE_REVIEWS
        )
        scores_df = training.learn_charge_reviews(
            spark, traces_path, reviews_path, output, date_at(1)
        )
        return values(scores_df, "reviews verdict held_out chance", by="start_seq")

    def generate_session_readings(session_id):
        """Yield five readings. Every fourth session has noisy voltage, and the last ten start on the second day."""
        for step in range(5):
            volts = 48 + step + rng.gauss(0, 0.02 if session_id % 4 else 2)
            fields = {
                "soc": 20 + 10 * step,
                "bms_v": volts,
                "bms_i": 30,
                "seq": 10 * session_id + step,
            }
            yield make_reading(
                DAY * (session_id >= 50) + 60 * step,
                f"P{session_id}",
                slot=session_id,
                **fields,
            )

    rng = random.Random(0)
    rows = [
        row for session_id in range(60) for row in generate_session_readings(session_id)
    ]
    traces_path = save(
        tmp_path / "traces.parquet", rows + rows[:9], schemas.SLOT_READINGS
    )
    votes = [
        (0, True),
        (4, True),
        (4, False),
        (11, True),
        (12, False),
        (20, None),
        (9999, True),
    ]
    votes += [(10 * session_id, session_id % 4 == 0) for session_id in range(4, 50)]
    initial_scores = train_and_score(votes)
    assert [row[:2] for row in initial_scores[:4]] == [
        (3, True),
        (2, None),
        (1, None),
        (0, None),
    ]
    assert [(row[2], row[3] > 0.5) for row in initial_scores[50:]] == [
        (True, session_id % 4 == 0) for session_id in range(50, 60)
    ]
    assert values(
        spark.read.parquet(f"{output}/unmatched_reviews"), "trace_seq", by=None
    ) == [9999]
    retrained_scores = train_and_score(
        votes + [(10 * session_id, session_id % 4 > 0) for session_id in range(50, 60)]
    )
    assert [row[3] for row in retrained_scores] == [row[3] for row in initial_scores]


def test_non_broadcast_review_join_does_not_shuffle_measurement_columns(
    spark, tmp_path, plan
):
    rows = [
        make_reading(
            60 * seq, f"P{seq // 3}", slot=seq // 3, soc=20, bms_v=50, bms_i=30, seq=seq
        )
        for seq in range(6)
    ]
    traces_df = spark.read.parquet(
        save(tmp_path / "traces.parquet", rows, schemas.SLOT_READINGS)
    )
    expected_rate_df = materialize(
        charge_review.add_expected_charge_rate(sessionize_readings(traces_df)),
        "paced-readings",
    )
    reviews_df = spark.range(3).selectExpr("id as trace_seq", "id > 0 as abnormal")
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sessions_df = charge_review.build_session_features(
            expected_rate_df, fitting.constant_model("usual_v", 50.0), reviews_df
        )
        seq_shuffle_inputs = re.findall(
            r"\) Exchange\n(Input.*)\nArguments: hashpartitioning\(seq#",
            plan(sessions_df),
        )
        session_rows = values(
            sessions_df, "start_seq readings reviews verdict", by="start_seq"
        )
    assert session_rows == [(0, 3, 3, True), (3, 3, 0, None)]
    assert seq_shuffle_inputs and not any(
        "bms_i#" in columns for columns in seq_shuffle_inputs
    )

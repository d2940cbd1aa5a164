"""Predict the probability that an operator would label a charging session abnormal, based on past reviews.

In a healthy session, voltage depends on state of charge (SOC) and charge rate, current stays constant and then
tapers, and SOC rises in proportion to the ampere-hours delivered. The features measure deviations from these
patterns. They are normalized by the session's own capacity and current, so packs of any size are comparable. A random
forest learns which deviations operators flag; requiring several reviews per leaf makes it robust to label noise.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions import slots
from wattyard.models import fitting
from wattyard.operators.charging import charge_deltas
from wattyard.operators.joins import salted_join

#: Session features, as SQL aggregates over readings. ``excess_v`` is the measured voltage minus the baseline.
FEATURES = {
    "readings": "count(*)",
    "voltage_offset": "abs(avg(excess_v))",
    "voltage_scatter": "stddev_pop(excess_v)",
    "voltage_error": "sqrt(avg(excess_v * excess_v))",
    "voltage_drift": "abs(try_divide(covar_pop(excess_v, soc), stddev_pop(soc)))",
    "current_rises": "avg(greatest(current_step, 0)) / avg(bms_i)",
    "current_scatter": "stddev_pop(bms_i) filter (where soc < 75) / avg(bms_i)",
    "charge_scatter": "try_divide(avg(abs(gained - expected_gain)), avg(abs(gained)))",
    "charge_falls": "avg(greatest(-gained, 0))",
}
_TREES, _DEPTH, _REVIEWS_PER_LEAF = 60, 6, 3


def add_expected_charge_rate(session_readings: DataFrame) -> DataFrame:
    """Return sessionized readings with ``pace``, the charge rate (percent per hour) expected from their current.

    The rate uses the whole session's SOC gain per ampere-hour, which is robust to isolated SOC jumps.
    """
    amp_hours, soc_delta = charge_deltas()
    deltas = session_readings.withColumns({"amp_hours": amp_hours, "gained": soc_delta})
    soc_per_amp_hour = F.expr(
        "try_divide(sum(gained), sum(nvl2(gained, amp_hours, null))) as uptake"
    )
    return salted_join(
        deltas,
        deltas.groupBy("start_seq").agg(soc_per_amp_hour),
        ["start_seq"],
        "inner",
        spread_by=["seq"],
    ).select(
        *(
            "start_seq",
            "seq",
            "station_id",
            "bms_id",
            "created_at",
            "bms_v",
            "bms_i",
            "gained",
        ),
        slots.valid_percentage("soc").alias("soc"),
        F.expr("uptake * bms_i as pace"),
        F.expr("uptake * amp_hours as expected_gain"),
        F.expr("bms_i - previous.bms_i as current_step"),
    )


def train_baseline_voltage(readings: DataFrame) -> PipelineModel:
    """Fit the baseline voltage ``usual_v`` on SOC and charge rate. Needs no reviews, as most sessions are healthy."""
    valid_readings = readings.filter(
        "soc is not null and bms_v is not null and abs(pace) < double('inf')"
    )
    return fitting.fit_polynomial_surface(
        valid_readings, "bms_v", "usual_v", degree=3, prior=0.0, inputs=("soc", "pace")
    )


def find_unmatched_reviews(reviews: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the reviews whose ``trace_seq`` does not match a reading in any session."""
    reading_keys = readings.selectExpr("seq as trace_seq")
    matched_keys = (
        reviews.select("trace_seq")
        .distinct()
        .join(reading_keys, "trace_seq", "left_semi")
    )
    return salted_join(
        reviews, matched_keys, ["trace_seq"], "left_anti", spread_by=["review_id"]
    ).select(*reviews.columns)


def build_session_features(
    readings: DataFrame, voltage_model: PipelineModel, reviews: DataFrame
) -> DataFrame:
    """Return each session with its :data:`FEATURES`, number of ``reviews`` and majority-vote ``verdict``.

    The verdict is null if no review has a label or the vote is tied. Features that cannot be computed default to 0.
    """
    has_valid_inputs = F.expr("soc is not null and abs(pace) < double('inf')")
    inputs = readings.withColumns(
        {
            "known": has_valid_inputs,
            **{name: F.when(has_valid_inputs, F.col(name)) for name in ("soc", "pace")},
        }
    )
    residuals = fitting.predict(
        voltage_model, inputs.fillna(0, ["soc", "pace"]), "usual_v"
    ).withColumns(
        {
            "excess_v": F.expr("if(known, bms_v - usual_v, null)"),
            "soc": F.expr("if(known, soc, null)"),
        }
    )
    review_votes = reviews.groupBy(F.col("trace_seq").alias("seq")).agg(
        F.count("*").alias("reviews"),
        F.expr("count_if(abnormal) - count_if(not abnormal) as lead"),
    )
    session_key = F.struct("start_seq", "station_id", "bms_id").alias("session")
    # Joining on seq shuffles each session across all partitions, so keep measurements and their wide aggregates out of it.
    verdicts = (
        readings.select("seq", session_key)
        .join(review_votes, "seq")
        .groupBy("session")
        .agg(
            F.sum("reviews").alias("reviews"),
            F.expr("nullif(sum(lead), 0) > 0 as verdict"),
        )
    )
    sessions = (
        residuals.groupBy(session_key)
        .agg(
            F.min("created_at").alias("started_at"),
            *(
                F.expr(f"double({agg_sql}) as {name}")
                for name, agg_sql in FEATURES.items()
            ),
        )
        .join(verdicts, "session", "left")
        .selectExpr(
            "session.*",
            "started_at",
            "coalesce(reviews, 0) as reviews",
            "verdict",
            *FEATURES,
        )
    )
    # Summation order varies with the query plan. Round so floating-point error does not move a session across a tree split.
    return sessions.withColumns(
        {
            name: F.round(F.coalesce(slots.finite_or_null(name), F.lit(0.0)), 6)
            for name in FEATURES
        }
    )


def train(sessions: DataFrame) -> PipelineModel:
    """Fit a random forest on labelled sessions. Falls back to the smoothed positive rate if either class is missing."""
    labelled = sessions.filter("verdict is not null").select(
        "start_seq", *FEATURES, F.expr("double(verdict) as label")
    )
    num_rows, num_abnormal = labelled.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if num_abnormal in (0, num_rows):
        return fitting.constant_model("chance", (num_abnormal + 1) / (num_rows + 2))
    forest = RandomForestClassifier(
        numTrees=_TREES, maxDepth=_DEPTH, minInstancesPerNode=_REVIEWS_PER_LEAF, seed=0
    )
    # Bootstrap sampling depends on row position, so the order must be determined by the training rows alone.
    sorted_df = labelled.repartition(
        num_rows // 100_000 + 1, "start_seq"
    ).sortWithinPartitions("start_seq")
    return Pipeline(
        stages=[*fitting.build_feature_stages(list(FEATURES)), forest.setMaxBins(128)]
    ).fit(sorted_df)


def score(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """Add ``chance``, the predicted probability (0 to 1) of an abnormal verdict."""
    scored = model.transform(sessions)
    if "chance" not in scored.columns:
        scored = scored.withColumn("chance", vector_to_array(F.col("probability"))[1])
    return scored.select(*sessions.columns, "chance")


def quality(scored: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Return one row of held-out metrics: ROC AUC for the model and for ``anomalies``, and the model's Brier score.

    The Brier score (mean squared error) is also reported for a baseline that always predicts the training positive
    rate. The AUCs are null unless both classes are present.
    """
    labelled = scored.filter("verdict is not null").withColumn(
        "label", F.col("verdict").cast("double")
    )
    held_out = labelled.filter("held_out").join(
        anomalies.select("start_seq", "anomaly_score"), "start_seq"
    )
    held_out = held_out.withColumn(
        "constant", labelled.filter("not held_out").agg(F.avg("label")).scalar()
    )

    def compute_auc(score_col: str) -> Column:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol=score_col, numBins=0
        ).evaluate(held_out)
        return F.when(F.min("label") < F.max("label"), auc)

    return held_out.agg(
        F.count("*").alias("verdicts"),
        F.count_if("verdict").alias("abnormal"),
        compute_auc("chance").alias("auc"),
        compute_auc("anomaly_score").alias("anomaly_score_auc"),
        F.expr("avg(pow(chance - label, 2)) as squared_error"),
        F.expr("avg(pow(constant - label, 2)) as constant_squared_error"),
    )

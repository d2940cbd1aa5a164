"""Predict the probability that a healthy slot's next message reports a fault."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions import clock, payload, slots
from wattyard.functions.slots import SLOT
from wattyard.models import fitting
from wattyard.operators.ingest import add_slot_address, extract_slot_fields
from wattyard.operators.ordered import scan, micros_until_following

#: Prediction horizon in seconds. After a longer gap, the next message is not a meaningful label.
HORIZON_S = 120
_INPUT_COLUMNS = ("bms_temp", "bms_i", "soh")


def examples(history: DataFrame) -> DataFrame:
    """Return healthy slot messages with a successor within the horizon, adding ``next_at`` and label ``next_is_fault``."""
    messages = extract_slot_fields(
        history,
        faulty=slots.is_faulty(payload.text("status")),
        **{key: payload.number(key) for key in _INPUT_COLUMNS},
    )
    return (
        scan(
            messages,
            SLOT,
            following=["created_at", "faulty"],
            sized_by=add_slot_address(history),
        )
        .filter(
            ~F.col("faulty") & (micros_until_following() <= HORIZON_S * clock.SECOND)
        )
        .selectExpr(
            "seq",
            *SLOT,
            "created_at",
            *_INPUT_COLUMNS,
            "following.created_at as next_at",
            "following.faulty as next_is_fault",
        )
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on temperature, current and health.

    Faults are rare, so the model is kept small. Missing inputs are imputed with the median, and inputs are
    clipped to the training range. Falls back to a constant risk if either class is missing.
    """
    num_rows, num_faults, *input_quantiles = train_df.agg(
        F.count("*"),
        F.count_if("next_is_fault"),
        *(
            fitting.approx_quantiles(name, [0.005, 0.5, 0.995])
            for name in _INPUT_COLUMNS
        ),
    ).first()
    features = [
        fitting.min_max_scale_sql(
            f"coalesce({name}, {quantiles[1]}D)", quantiles[0], quantiles[2]
        )
        for name, quantiles in zip(_INPUT_COLUMNS, input_quantiles)
        if quantiles
    ]
    if num_faults in (0, num_rows) or not features:
        return fitting.constant_model("risk", (num_faults + 1) / (num_rows + 2))
    stages = [
        *fitting.build_feature_stages(features),
        LogisticRegression(regParam=1e-4, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.col("next_is_fault").cast("double"))
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted fault probability (0 to 1)."""
    scored = model.transform(df)
    if "risk" not in scored.columns:
        scored = scored.withColumn("risk", vector_to_array(F.col("probability"))[1])
    return scored.select(*df.columns, "risk")


def quality(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC of the model and of a temperature-only baseline.

    The AUCs are null unless both classes are present.
    """
    eval_df = scored.selectExpr(
        "double(next_is_fault) as label",
        "risk",
        "coalesce(bms_temp, double('-inf')) as heat",
    )
    has_both_classes = F.expr("bool_or(next_is_fault) and not bool_and(next_is_fault)")

    def compute_auc(score_col: str) -> Column:
        return F.when(
            has_both_classes,
            BinaryClassificationEvaluator(
                rawPredictionCol=score_col, numBins=0
            ).evaluate(eval_df),
        )

    return scored.agg(
        F.count("*").alias("examples"),
        F.count_if("next_is_fault").alias("faults"),
        compute_auc("risk").alias("auc"),
        compute_auc("heat").alias("temperature_auc"),
    )

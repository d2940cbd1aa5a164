"""Shared model utilities: time-based train/test split, polynomial regression and evaluation metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions import clock

_DEFAULT_INPUT_COLUMNS = ("bms_v", "bms_i")
#: Accuracy for ``percentile_approx``. The relative rank error is 1 / accuracy.
_SKETCH_ACCURACY = 10_000


def is_before(cutoff: dt.date, timestamp_col: str = "created_at") -> Column:
    """Return whether the row is in the training period, which ends at 00:00 UTC on ``cutoff`` (exclusive)."""
    return F.col(timestamp_col) < clock.midnight(cutoff)


def approx_quantiles(column: str, probabilities: list[float]) -> Column:
    """Compute approximate quantiles with a bounded-size sketch that works for any unit and value range."""
    return F.percentile_approx(column, probabilities, _SKETCH_ACCURACY)


def constant_model(prediction_col: str, value: float) -> PipelineModel:
    """Build a model that predicts a constant, as a fallback when training data is insufficient."""
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {value}D AS {prediction_col} FROM __THIS__"
            )
        ]
    )


def build_feature_stages(features: list[str]) -> list:
    """Build pipeline stages that evaluate SQL expressions and assemble them into the ``features`` vector column."""
    names = [f"feature_{index}" for index in range(len(features))]
    columns = ", ".join(
        f"{feature} AS {name}" for feature, name in zip(features, names)
    )
    return [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=names, outputCol="features"),
    ]


def min_max_scale_sql(expr: str, low: float, high: float) -> str:
    """Return SQL that clips ``expr`` to [``low``, ``high``] and scales that range to [-1, 1]."""
    midpoint = low / 2 + high / 2
    half_width = (high / 2 - low / 2) or 1.0
    return (
        f"((least(greatest({expr}, {low}D), {high}D) - ({midpoint}D)) / {half_width}D)"
    )


def fit_least_squares(
    train_df: DataFrame, features: list[str], label_col: str, prediction_col: str
) -> PipelineModel:
    """Fit a linear regression, with an intercept, of ``label_col`` on the SQL expressions in ``features``."""
    regression = LinearRegression(
        labelCol=label_col, predictionCol=prediction_col, solver="normal", regParam=1e-8
    )
    return Pipeline(stages=[*build_feature_stages(features), regression]).fit(train_df)


def fit_polynomial_surface(
    train_df: DataFrame,
    label_col: str,
    prediction_col: str,
    degree: int,
    prior: float,
    inputs: tuple[str, str] = _DEFAULT_INPUT_COLUMNS,
) -> PipelineModel:
    """Fit ``label_col`` by least squares as a polynomial in two inputs, by default pack voltage and current.

    Degree 1 is a linear fit on the unclipped inputs. Higher-order terms use inputs clipped to the training
    range, so the model extrapolates linearly instead of diverging. If the training set is empty, the model
    predicts ``prior``.
    """
    agg_exprs = [
        F.struct(approx_quantiles(name, [0.001, 0.999]), F.max(F.abs(name)))
        for name in inputs
    ]
    ranges, max_abs_values = zip(*train_df.agg(*agg_exprs).first())
    if ranges[0] is None:
        return constant_model(prediction_col, prior)
    scaled_x, scaled_y = (
        min_max_scale_sql(name, *bounds) for name, bounds in zip(inputs, ranges)
    )
    # Max-abs scaling does not change the fit, and prevents overflow when corrupt readings are squared.
    linear_terms = [
        f"{name} / {max_abs or 1.0}D" for name, max_abs in zip(inputs, max_abs_values)
    ]
    higher_order_terms = [
        " * ".join([scaled_x] * power + [scaled_y] * (term_degree - power))
        for term_degree in range(2, degree + 1)
        for power in range(term_degree + 1)
    ]
    return fit_least_squares(
        train_df, linear_terms + higher_order_terms, label_col, prediction_col
    )


def predict(model: PipelineModel, df: DataFrame, prediction_col: str) -> DataFrame:
    """Add the model's ``prediction_col`` to ``df``, dropping intermediate columns."""
    return model.transform(df).select(*df.columns, prediction_col)


def rmse(prediction_col: str, label_col: str) -> Column:
    """Compute the root mean squared error over rows with a non-null label."""
    return F.sqrt(F.avg((F.col(prediction_col) - F.col(label_col)) ** 2))

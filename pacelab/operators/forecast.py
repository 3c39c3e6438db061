"""Finish times forecast at the half-marathon mark by a stored model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from pacelab.course import CHECKPOINTS, RUNNER
from pacelab.operators.enrich import WEATHER_COLUMNS

CATEGORIES = ["race", "gender", "age_cat"]
KNOWN_AT_HALF = [f"{k}_{m}" for k in CHECKPOINTS[: CHECKPOINTS.index("k_half") + 1] for m in ("time", "pace", "speed")]


def fit_forecast(past: DataFrame) -> PipelineModel:
    """A model of ``k_finish_time``; it encodes categories that it has not seen as such."""
    indexed, encoded = [f"{c}_index" for c in CATEGORIES], [f"{c}_code" for c in CATEGORIES]
    steps = [
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=[*KNOWN_AT_HALF, *WEATHER_COLUMNS, *encoded], outputCol="features"),
        LinearRegression(labelCol="k_finish_time", predictionCol="predicted", regParam=1.0),
    ]
    return Pipeline(stages=steps).fit(past)


def even_pace(runners: DataFrame) -> DataFrame:
    """The forecast where there is nothing to learn from: the second half takes as long as the first."""
    return runners.selectExpr(*RUNNER, "double(k_finish_time) AS actual", "2D * k_half_time AS predicted")


def forecast(model: PipelineModel, runners: DataFrame) -> DataFrame:
    """Actual and predicted finish time in seconds per runner."""
    return model.transform(runners).selectExpr(*RUNNER, "double(k_finish_time) AS actual", "predicted")

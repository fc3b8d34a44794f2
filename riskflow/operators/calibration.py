"""From model scores to probabilities: a map that never decreases, fitted on scored and labelled rows."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import config as cfg

# Decimal places of a probability. Rounding keeps neighbouring scores in order where interpolation errs in the last bit.
_PLACES = 12


def fit_calibration(scored: DataFrame, score: str, label: str = cfg.LABEL) -> IsotonicRegressionModel | None:
    """Isotonic regression of the label on the score; None without a labelled row.

    Equal scores are first reduced to their mean label and number. The fitted
    map keeps the mean: mapped scores average to the rate of positive labels.
    """
    levels = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(score).alias("score")).agg(
        F.avg(F.col(label).cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("n"))
    if levels.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="n", predictionCol="_rate").fit(levels)


def calibrated(scores: DataFrame, model: IsotonicRegressionModel | None, score: str, out: str) -> DataFrame:
    """Adds ``out``, the probability that the map gives a score; without a map, the score itself."""
    if model is None:
        return scores.withColumn(out, F.col(score))
    mapped = model.setFeaturesCol(score).setPredictionCol("_rate").transform(scores)
    return mapped.withColumn(out, F.bround(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("_rate"))), _PLACES)).drop("_rate")


def save_calibration(model: IsotonicRegressionModel, bundle_path: str) -> None:
    """Stores the map with the model bundle whose scores it maps."""
    model.write().overwrite().save(os.path.join(bundle_path, "calibration"))


def load_calibration(spark: SparkSession, bundle_path: str) -> IsotonicRegressionModel | None:
    """The bundle's map, or None if it has none."""
    path = os.path.join(bundle_path, "calibration")
    try:
        spark.read.text(os.path.join(path, "metadata")).limit(1).collect()
    except AnalysisException:
        return None
    return IsotonicRegressionModel.load(path)

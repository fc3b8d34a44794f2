"""Writers and readers for job outputs: score files, report tables and the summary.

Scores and report tables are headed CSV folders, the summary is JSON; all are
written with ``mode("overwrite")``. Readers take explicit schemas and return an
empty, typed DataFrame when an output does not exist yet.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import config as cfg

SCORES_SCHEMA = "TransactionID bigint, isFraud double"
SCREEN_SCHEMA = "threshold double, precision double, recall double, f1 double"
IMPORTANCE_SCHEMA = "feature string, gain_importance double"
FEATURE_LIST_SCHEMA = "feature string"
SUMMARY_SCHEMA = (
    "rows_train bigint, rows_test bigint, features_before_imputation bigint, train_fraud_rate double, "
    "validation_fraud_rate double, scale_pos_weight double, validation_pr_auc double, validation_roc_auc double, "
    "best_threshold_by_f1 struct<threshold:double,precision:double,recall:double,f1:double>, "
    "confusion_matrix_at_best_threshold array<array<bigint>>, "
    "top_25_features array<struct<feature:string,gain_importance:double>>"
)

OUTPUTS = {
    "scores": ("csv", SCORES_SCHEMA),
    "threshold_screen": ("csv", SCREEN_SCHEMA),
    "feature_importance": ("csv", IMPORTANCE_SCHEMA),
    "engineered_features": ("csv", FEATURE_LIST_SCHEMA),
    "model_summary": ("json", SUMMARY_SCHEMA),
}


def write_scores(scores: DataFrame, path: str, probability: str = "fraud_probability",
                 score_name: str = cfg.LABEL) -> None:
    """Write (TransactionID, probability) as headed CSV, replacing what is there.

    The probability column is named ``score_name`` in the file (``isFraud`` by default).
    """
    scores.select(cfg.KEY, F.col(probability).alias(score_name)).write.mode("overwrite").option(
        "header", True).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def write_json(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").json(path)


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read one job output by name; an absent output gives an empty DataFrame of its schema."""
    fmt, schema = OUTPUTS[name]
    path = os.path.join(out_dir, name)
    try:
        if fmt == "csv":
            return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
        return spark.read.schema(schema).json(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def load_outputs(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """All job outputs of a training run, by name."""
    return {name: read_output(spark, out_dir, name) for name in OUTPUTS}

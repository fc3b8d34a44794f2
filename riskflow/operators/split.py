"""Chronological train/validation split and the class weight of the training fold.

The split is by row count in (time, key) order: the earliest floor(n * (1 -
share)) rows train and the rest validate, so one timestamp can fall on both
sides. The boundary row is found by a distributed k-th-row selection, after
which each fold is a plain filter on (time, key) that Parquet scans can use.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.operators.ordering import kth_row


def training_rows(n: int, valid_share: float = cfg.VALIDATION_SHARE) -> int:
    """floor(n * (1 - valid_share)), computed exactly."""
    return int(n * (1 - Fraction(str(valid_share))))


def split_boundary(df: DataFrame, valid_share: float = cfg.VALIDATION_SHARE,
                   time: str = cfg.TIME, key: str = cfg.KEY) -> tuple | None:
    """The (time, key) of the last training row, or None when the training fold is empty."""
    n = df.count()
    cut = training_rows(n, valid_share)
    if cut < 1:
        return None
    return kth_row(df, [time, key], cut, n)


def in_training_fold(boundary: tuple | None, time: str = cfg.TIME, key: str = cfg.KEY) -> Column:
    """Predicate: the row is at or before the boundary in (time, key) order."""
    if boundary is None:
        return F.lit(False)
    t, k = boundary
    return (F.col(time) < F.lit(t)) | ((F.col(time) == F.lit(t)) & (F.col(key) <= F.lit(k)))


def chronological_split(df: DataFrame, valid_share: float = cfg.VALIDATION_SHARE) -> DataFrame:
    """Add ``fold``: 'train' for the earliest rows, 'validation' for the rest."""
    boundary = split_boundary(df, valid_share)
    return df.withColumn("fold", F.when(in_training_fold(boundary), "train").otherwise("validation"))


def split_folds(df: DataFrame, valid_share: float = cfg.VALIDATION_SHARE) -> tuple[DataFrame, DataFrame]:
    """(training fold, validation fold) as two filters of ``df``."""
    cond = in_training_fold(split_boundary(df, valid_share))
    return df.where(cond), df.where(~cond)


def class_weight(training: DataFrame, label: str = cfg.LABEL) -> DataFrame:
    """Negatives, positives and scale_pos_weight = negatives / max(positives, 1)."""
    return training.agg(
        F.count(F.when(F.col(label) == 0, 1)).cast("bigint").alias("negatives"),
        F.count(F.when(F.col(label) == 1, 1)).cast("bigint").alias("positives"),
    ).select(
        "negatives", "positives",
        (F.col("negatives") / F.greatest(F.col("positives"), F.lit(1))).cast("double").alias("scale_pos_weight"),
    )

"""The model bundle: everything scoring needs, saved as one directory.

Layout: ``model/`` (Parquet, a row per tree), ``medians/`` and ``frequencies/``
(Parquet lookups), ``session_aggregate/`` (Parquet, the session features known
at training time) and ``meta.json`` (feature order, imputation medians,
threshold, class weight). Scoring loads the bundle once per job.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskflow import config as cfg
from riskflow.operators.boosting import BoostedTrees


@dataclass
class Bundle:
    model: BoostedTrees
    medians: DataFrame
    frequencies: DataFrame
    session_aggregate: DataFrame | None
    features: list[str]
    impute_medians: dict[str, float]
    threshold: float | None
    scale_pos_weight: float
    extra: dict = field(default_factory=dict)

    @property
    def decision_threshold(self) -> float:
        return self.threshold if self.threshold is not None else cfg.FALLBACK_THRESHOLD


def save_bundle(bundle: Bundle, path: str) -> None:
    bundle.model.save(bundle.medians.sparkSession, os.path.join(path, "model"))
    bundle.medians.write.mode("overwrite").parquet(os.path.join(path, "medians"))
    bundle.frequencies.write.mode("overwrite").parquet(os.path.join(path, "frequencies"))
    if bundle.session_aggregate is not None:
        bundle.session_aggregate.write.mode("overwrite").parquet(os.path.join(path, "session_aggregate"))
    meta = {
        "features": bundle.features,
        "impute_medians": bundle.impute_medians,
        "threshold": bundle.threshold,
        "scale_pos_weight": bundle.scale_pos_weight,
        "has_session_aggregate": bundle.session_aggregate is not None,
        **bundle.extra,
        "saved_id": uuid.uuid4().hex,
    }
    spark = bundle.medians.sparkSession
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "meta"))


# Models already loaded in this process, by (bundle path, metadata text).
_LOADED_MODELS: dict[tuple[str, str], BoostedTrees] = {}


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load a saved bundle; raises FileNotFoundError when it is absent.

    The model is loaded once per process and bundle version (its metadata), so
    repeated scoring jobs do not reread the trees.
    """
    try:
        meta_rows = spark.read.text(os.path.join(path, "meta")).collect()
    except AnalysisException:
        meta_rows = []
    if not meta_rows:
        raise FileNotFoundError(f"no model bundle at {path}")
    meta_text = meta_rows[0][0]
    meta = json.loads(meta_text)
    model_key = (path, meta_text)
    if model_key not in _LOADED_MODELS:
        _LOADED_MODELS[model_key] = BoostedTrees.load(spark, os.path.join(path, "model"))
    features = meta.pop("features")
    impute = meta.pop("impute_medians")
    threshold = meta.pop("threshold")
    weight = meta.pop("scale_pos_weight")
    has_sessions = meta.pop("has_session_aggregate", False)
    meta.pop("saved_id", None)
    return Bundle(
        model=_LOADED_MODELS[model_key],
        medians=spark.read.parquet(os.path.join(path, "medians")),
        frequencies=spark.read.parquet(os.path.join(path, "frequencies")),
        session_aggregate=spark.read.parquet(os.path.join(path, "session_aggregate")) if has_sessions else None,
        features=features,
        impute_medians=impute,
        threshold=threshold,
        scale_pos_weight=weight,
        extra=meta,
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` can be read as a text dataset (a saved folder or file)."""
    try:
        spark.read.text(path).limit(1).collect()
        return True
    except AnalysisException:
        return False

"""The training job: fit lookups, split by time, impute, train, evaluate, score and persist.

One entry point, :func:`train`, runs the whole job and writes into an output
folder:

* ``bundle/``: model, lookups, session aggregate and metadata for scoring;
* ``scores/``: one fraud probability per unlabelled transaction (CSV);
* ``validation_scores/``: label and probability per validation row (Parquet);
* ``threshold_screen/``, ``feature_importance/``, ``engineered_features/`` (CSV);
* ``model_summary/`` (JSON, one row).

Lookups are fitted on all labelled rows, imputation medians and the class
weight on the training fold only. The threshold is chosen on the validation
fold and reported on the same fold, so its F1 is optimistic.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.operators import evaluation as ev
from riskflow.operators.identity import aggregate_sessions
from riskflow.operators.model import (
    apply_impute,
    feature_importance,
    fit_impute_medians,
    predict_probability,
    train_classifier,
)
from riskflow.operators.split import in_training_fold, split_boundary
from riskflow.plans.features import References, build_features, fit_references
from riskflow.session import work_path
from riskflow.sources.bundle import Bundle, load_bundle, path_exists, save_bundle
from riskflow.sources.sinks import read_output, write_csv, write_json, write_scores
from riskflow.sources.tables import Tables

DONE_MARKER = "_job_complete"


@dataclass
class TrainingRun:
    out_dir: str
    bundle: Bundle

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)


def _persisted(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under the job folder and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def importance_frame(spark: SparkSession, pairs: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame(pairs, "feature string, gain_importance double")


def model_summary(labelled: DataFrame, unlabelled: DataFrame, validation: DataFrame,
                  scale_pos_weight: float, validation_scores: DataFrame, importance: DataFrame,
                  n_features: int = len(cfg.MODEL_FEATURES)) -> DataFrame:
    """One-row summary: sizes, fraud rates, class weight, holdout metrics, best threshold, top features."""
    sizes = labelled.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_train"),
        F.avg(F.col(cfg.LABEL).cast("double")).alias("train_fraud_rate"),
    ).crossJoin(unlabelled.agg(F.count(F.lit(1)).cast("bigint").alias("rows_test"))).crossJoin(
        validation.agg(F.avg(F.col(cfg.LABEL).cast("double")).alias("validation_fraud_rate")))
    ap = ev.average_precision(validation_scores, "fraud_probability")
    auc = ev.roc_auc(validation_scores, "fraud_probability")
    best = ev.best_threshold(ev.threshold_screen(validation_scores, "fraud_probability", detail=True)).select(
        F.struct("threshold", "precision", "recall", "f1").alias("best_threshold_by_f1"),
        F.array(
            F.array((F.col("N") - F.col("fp")).cast("bigint"), F.col("fp").cast("bigint")),
            F.array((F.col("P") - F.col("tp")).cast("bigint"), F.col("tp").cast("bigint")),
        ).alias("confusion_matrix_at_best_threshold"),
    )
    top = importance.orderBy(F.col("gain_importance").desc(), F.col("feature").asc()).limit(25).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("gain_importance")).alias("k"), F.col("feature"),
                                             F.col("gain_importance")))).alias("_top"))
    top = top.select(F.transform("_top", lambda s: F.struct(s["feature"].alias("feature"),
                                                            s["gain_importance"].alias("gain_importance")))
                     .alias("top_25_features"))
    return sizes.crossJoin(ap).crossJoin(auc).crossJoin(best).crossJoin(top).select(
        "rows_train", "rows_test",
        F.lit(n_features).cast("bigint").alias("features_before_imputation"),
        "train_fraud_rate", "validation_fraud_rate",
        F.lit(float(scale_pos_weight)).alias("scale_pos_weight"),
        F.col("average_precision").alias("validation_pr_auc"),
        F.col("roc_auc").alias("validation_roc_auc"),
        "best_threshold_by_f1", "confusion_matrix_at_best_threshold", "top_25_features",
    )


def train(spark: SparkSession, labelled: DataFrame, unlabelled: DataFrame, sessions: DataFrame, out_dir: str,
          params: dict | None = None, valid_share: float = cfg.VALIDATION_SHARE,
          fit_lookups_on_training_fold: bool = False, features: list[str] | None = None) -> TrainingRun:
    """Run the whole training job into ``out_dir`` and return the saved bundle.

    ``labelled`` and ``unlabelled`` must be conformed transactions and
    ``sessions`` conformed sessions. With ``fit_lookups_on_training_fold`` the
    amount medians and category shares are fitted on the training fold only,
    so validation rows do not shape their own features. ``features`` picks a
    subset of the model inputs (for instance without the raw time); the bundle
    records it and scoring follows it.
    """
    features = list(features or cfg.MODEL_FEATURES)
    boundary = split_boundary(labelled, valid_share)
    is_train = in_training_fold(boundary)
    training_raw = labelled.where(is_train)
    validation_raw = labelled.where(~is_train)

    refs = fit_references(training_raw if fit_lookups_on_training_fold else labelled)
    refs = References(_persisted(refs.medians, os.path.join(out_dir, "work", "medians")),
                      _persisted(refs.frequencies, os.path.join(out_dir, "work", "frequencies")))
    session_agg = _persisted(aggregate_sessions(sessions), os.path.join(out_dir, "work", "session_aggregate"))

    train_features = build_features(training_raw, session_agg, refs, keep=(cfg.LABEL,))
    train_features = _persisted(train_features, os.path.join(out_dir, "work", "train_features"))
    impute = fit_impute_medians(train_features, features)
    weights = train_features.agg(
        F.count(F.when(F.col(cfg.LABEL) == 0, 1)).alias("neg"),
        F.count(F.when(F.col(cfg.LABEL) == 1, 1)).alias("pos")).first()
    scale_pos_weight = weights["neg"] / max(weights["pos"], 1)

    model = train_classifier(apply_impute(train_features, impute), features, scale_pos_weight, params)

    valid_features = apply_impute(build_features(validation_raw, session_agg, refs, keep=(cfg.LABEL,)), impute)
    validation_scores = _persisted(
        predict_probability(model, valid_features).select(cfg.KEY, cfg.LABEL, "fraud_probability"),
        os.path.join(out_dir, "validation_scores"))

    screen = ev.threshold_screen(validation_scores, "fraud_probability")
    write_csv(screen.orderBy("threshold"), os.path.join(out_dir, "threshold_screen"))
    best = ev.best_threshold(read_output(spark, out_dir, "threshold_screen")).first()
    threshold = float(best["threshold"]) if best is not None else None

    pairs = feature_importance(model)
    importance = importance_frame(spark, pairs)
    write_csv(importance.orderBy(F.col("gain_importance").desc(), F.col("feature").asc()),
              os.path.join(out_dir, "feature_importance"))
    engineered = [f for f in cfg.ENGINEERED_FEATURE_LIST if f in features]
    write_csv(spark.createDataFrame([(f,) for f in engineered], "feature string"),
              os.path.join(out_dir, "engineered_features"))

    test_features = apply_impute(build_features(unlabelled, session_agg, refs), impute)
    write_scores(predict_probability(model, test_features), os.path.join(out_dir, "scores"))

    summary = model_summary(labelled, unlabelled, validation_raw, scale_pos_weight, validation_scores,
                            read_output(spark, out_dir, "feature_importance"), len(features))
    write_json(summary, os.path.join(out_dir, "model_summary"))

    bundle = Bundle(model=model, medians=refs.medians, frequencies=refs.frequencies,
                    session_aggregate=session_agg, features=features, impute_medians=impute,
                    threshold=threshold, scale_pos_weight=scale_pos_weight,
                    extra={"split_boundary": list(boundary) if boundary else None})
    save_bundle(bundle, os.path.join(out_dir, "bundle"))
    return TrainingRun(out_dir, load_bundle(spark, os.path.join(out_dir, "bundle")))


def train_from_folder(spark: SparkSession, folder: str, out_dir: str, params: dict | None = None) -> TrainingRun:
    """Training entry point over a folder of workload tables."""
    t = Tables(spark, folder)
    return train(spark, t.labelled(), t.unlabelled(), t.sessions(), out_dir, params)


# A lasting, shared folder for trained models.
MODEL_DIR_CONF = "riskflow.model.dir"


def _fingerprint(spark: SparkSession, folder: str, params: dict | None) -> str:
    t = Tables(spark, folder)
    paths = [f for name in ("txn_train", "txn_test", "identity_sessions") for f in t.raw(name).inputFiles()]
    # Sizes and times tell replaced files from the ones a model was trained on; the content is not read.
    files = sorted((r["path"], r["length"], str(r["modificationTime"])) for r in spark.read.format("binaryFile").load(
        paths).select("path", "length", "modificationTime").collect())
    # The name of the model's format keeps runs apart that were saved in another one.
    text = json.dumps({"files": files, "params": params or {}, "gbt": cfg.GBT_PARAMS, "model": "histogram trees"}, sort_keys=True)
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def trained_run(spark: SparkSession, folder: str, params: dict | None = None) -> TrainingRun:
    """The training run for ``folder``, trained once and reused while its files stay the same.

    Runs lie in the folder that ``riskflow.model.dir`` names, where later
    sessions find them, or else in this session's work folder.

    Jobs that need the model (scoring, importances, summary) share one run per
    input folder and parameter set; a run only counts once its completion
    marker has been written, so an interrupted run is simply redone.
    """
    root = spark.conf.get(MODEL_DIR_CONF, None) or work_path(spark, "fraud-model")
    out_dir = os.path.join(root, _fingerprint(spark, folder, params))
    marker = os.path.join(out_dir, DONE_MARKER)
    if path_exists(spark, marker):
        return TrainingRun(out_dir, load_bundle(spark, os.path.join(out_dir, "bundle")))
    run = train_from_folder(spark, folder, out_dir, params)
    spark.createDataFrame([("done",)], "status string").coalesce(1).write.mode("overwrite").text(marker)
    return run

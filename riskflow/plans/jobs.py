"""Named model, scoring and streaming jobs over a folder of workload tables.

Like :mod:`riskflow.plans.queries`, each function takes (spark, folder) and
returns a DataFrame. Jobs that need the model share one training run per input
folder (:func:`riskflow.plans.training.trained_run`); jobs that write outputs
write under the session's shared work folder and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.operators import evaluation as ev
from riskflow.operators import monitoring as mon
from riskflow.operators.calibration import calibrated, fit_calibration, save_calibration
from riskflow.operators.consolidation import consolidate_arrivals
from riskflow.operators.identity import aggregate_sessions
from riskflow.operators.model import apply_impute, fit_impute_medians
from riskflow.operators.split import chronological_split as _chronological_split
from riskflow.operators.split import class_weight as _class_weight
from riskflow.operators.split import split_folds
from riskflow.plans.scoring import score_table, score_transactions
from riskflow.plans.training import trained_run
from riskflow.plans.trials import history_trial, walk_forward
from riskflow.session import fresh_work_path, materialize
from riskflow.sources.csv_files import first_line_per_key, parse_transaction_csv
from riskflow.sources.payloads import PAYLOAD_KEY, parse_score_payloads
from riskflow.sources.sinks import read_output, write_csv
from riskflow.sources.tables import Tables
from riskflow.streaming import identity as stream_identity
from riskflow.streaming import payloads as stream_payloads

# ---------------------------------------------------------------- split and imputation


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Fold of each labelled transaction: the earliest 80% train, the rest validate."""
    return _chronological_split(Tables(spark, folder).labelled().select(cfg.KEY, cfg.TIME)).select(cfg.KEY, "fold")


def class_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Negatives, positives and the positive-class weight of the training fold."""
    training, _ = split_folds(Tables(spark, folder).labelled())
    return _class_weight(training)


def median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Validation-fold raw model inputs with missing values filled by training-fold medians."""
    training, validation = split_folds(Tables(spark, folder).labelled())
    columns = cfg.PASSTHROUGH_FEATURES
    medians = fit_impute_medians(training, columns)
    return apply_impute(validation.select(cfg.KEY, *columns), medians)


def univariate_screen(spark: SparkSession, folder: str) -> DataFrame:
    """How well each numeric column alone separates fraud, in its better direction."""
    return ev.univariate_screen(Tables(spark, folder).labelled())


def top_univariate_features(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen best single-column fraud separators with missingness and class medians."""
    return ev.top_univariate_features(Tables(spark, folder).labelled())


# ---------------------------------------------------------------- training outputs


def train_fraud_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train (or reuse) the fraud model and return its scores of the unlabelled period."""
    run = trained_run(spark, folder)
    return read_output(spark, run.out_dir, "scores")


def validation_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Label and model probability of each validation-fold transaction."""
    run = trained_run(spark, folder)
    return spark.read.parquet(run.path("validation_scores")).select(
        cfg.KEY, F.col(cfg.LABEL).cast("int").alias(cfg.LABEL), "fraud_probability")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised gain importance of each of the 79 model features."""
    return read_output(spark, trained_run(spark, folder).out_dir, "feature_importance")


def top_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 most important features, ranked."""
    imp = feature_importance(spark, folder)
    return rank_importance(imp, 25)


def rank_importance(importance: DataFrame, k: int) -> DataFrame:
    """The k most important features with their rank (ties by feature name)."""
    top = importance.orderBy(F.col("gain_importance").desc(), F.col("feature").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("gain_importance").desc(), F.col("feature").asc()))
    return top.select(rank.cast("int").alias("importance_rank"), "feature", "gain_importance")


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row training summary written by the training job."""
    return read_output(spark, trained_run(spark, folder).out_dir, "model_summary")


# ---------------------------------------------------------------- scoring


def batch_score_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Score the unlabelled table with the saved bundle and current sessions; write and return the scores."""
    run = trained_run(spark, folder)
    t = Tables(spark, folder)
    return score_table(spark, t.path("txn_test"), fresh_work_path(spark, "batch-scores"), run.path("bundle"),
                       sessions_path=t.path("identity_sessions"))


def calibrated_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of fraud for the unlabelled period, mapped from the model's scores and written as headed CSV.

    The map is fitted on the validation fold and saved with the model bundle.
    """
    run = trained_run(spark, folder)
    calibration = fit_calibration(spark.read.parquet(run.path("validation_scores")), "fraud_probability")
    if calibration is not None:
        save_calibration(calibration, run.path("bundle"))
    scores = read_output(spark, run.out_dir, "scores").withColumnRenamed(cfg.LABEL, "raw_score")
    submission = calibrated(scores, calibration, "raw_score", "isFraud_prob").select(cfg.KEY, "raw_score", "isFraud_prob")
    write_csv(submission.select(cfg.KEY, "isFraud_prob"), fresh_work_path(spark, "submission"))
    return submission


def weekly_score_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """The saved model's scores of the later period, week by week, against those of the validation fold."""
    run = trained_run(spark, folder)
    t = Tables(spark, folder)
    txns = t.unlabelled()
    scored = materialize(score_transactions(run.bundle, txns, t.sessions()).join(txns.select(cfg.KEY, cfg.TIME), cfg.KEY))
    return mon.weekly_scores(scored.withColumnRenamed("fraud_probability", "score"),
                             spark.read.parquet(run.path("validation_scores")).select(F.col("fraud_probability").alias("score")),
                             run.bundle.decision_threshold)


def consolidate_live_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per newly arrived transaction, from CSV drops and scoring requests; written and read back."""
    t = Tables(spark, folder)
    lines, _ = parse_transaction_csv(t.csv_lines())
    records, _, _ = parse_score_payloads(t.payloads().dropDuplicates([PAYLOAD_KEY]))
    path = fresh_work_path(spark, "live-transactions")
    consolidate_arrivals(lines, records).write.parquet(path)
    return spark.read.parquet(path)


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Whether regular retraining beats a model that is never refreshed."""
    t = Tables(spark, folder)
    return walk_forward(t.labelled(), t.sessions())


def history_feature_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the fraud record of accounts, domains, channels and devices makes the model better."""
    t = Tables(spark, folder)
    return history_trial(t.labelled(), t.unlabelled(), t.sessions())


def score_csv_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Parse dropped CSV lines, quarantine bad ones, and score each accepted transaction once."""
    run = trained_run(spark, folder)
    t = Tables(spark, folder)
    out = fresh_work_path(spark, "csv-drop")
    accepted, quarantine = parse_transaction_csv(t.csv_lines())
    write_csv(quarantine, os.path.join(out, "quarantine"))
    txns = first_line_per_key(accepted).drop("file_name", "line_no")
    scored = score_transactions(run.bundle, txns, t.sessions())
    scored.write.mode("overwrite").parquet(os.path.join(out, "scores"))
    return spark.read.parquet(os.path.join(out, "scores"))


def csv_line_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each line of the dropped CSV files: its TransactionID, or why it was quarantined."""
    accepted, quarantine = parse_transaction_csv(Tables(spark, folder).csv_lines())
    return accepted.select("file_name", "line_no", cfg.KEY, F.lit(None).cast("string").alias("reason")).unionByName(
        quarantine.select("file_name", "line_no", F.lit(None).cast("bigint").alias(cfg.KEY), "reason"))


def payload_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each scoring request and record: its TransactionID, or why it was rejected.

    A request rejected as a whole has no record_index.
    """
    accepted, bad_requests, bad_records = parse_score_payloads(
        Tables(spark, folder).payloads().dropDuplicates([PAYLOAD_KEY]))
    rejected = bad_requests.withColumn("record_index", F.lit(None).cast("int")).select(
        PAYLOAD_KEY, "record_index", "reason").unionByName(bad_records.select(PAYLOAD_KEY, "record_index", "reason"))
    return accepted.select(PAYLOAD_KEY, "record_index", cfg.KEY, F.lit(None).cast("string").alias("reason")).unionByName(
        rejected.select(PAYLOAD_KEY, "record_index", F.lit(None).cast("bigint").alias(cfg.KEY), "reason"))


def _current_session_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate of the current session table, persisted once so streams join a fixed table."""
    path = fresh_work_path(spark, "session-aggregate")
    aggregate_sessions(Tables(spark, folder).sessions()).write.parquet(path)
    return spark.read.parquet(path)


def score_payload_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Score every accepted record of the stored scoring requests in one batch."""
    run = trained_run(spark, folder)
    t = Tables(spark, folder)
    out = fresh_work_path(spark, "payload-batch")
    payloads = t.payloads().dropDuplicates([PAYLOAD_KEY])
    scored, rejects = stream_payloads.score_payloads(run.bundle, payloads, _current_session_aggregate(spark, folder))
    rejects.write.mode("overwrite").parquet(os.path.join(out, "rejects"))
    scored.write.mode("overwrite").parquet(os.path.join(out, "scored"))
    return spark.read.parquet(os.path.join(out, "scored"))


def stream_score_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Score the scoring requests as a stream (exactly-once file sink) and return the sink's rows."""
    run = trained_run(spark, folder)
    t = Tables(spark, folder)
    out = fresh_work_path(spark, "payload-stream")
    stream_payloads.run_payload_scoring_stream(spark, t.path("score_payloads"), run.bundle,
                                               _current_session_aggregate(spark, folder), out)
    return spark.read.parquet(os.path.join(out, "scored"))


def stream_payload_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source request and record quality counts from a checkpointed stream."""
    out = fresh_work_path(spark, "payload-quality")
    stream_payloads.run_payload_quality_stream(spark, Tables(spark, folder).path("score_payloads"), out)
    return spark.read.parquet(os.path.join(out, "quality"))


def stream_identity_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """The session aggregate maintained by a checkpointed streaming aggregation."""
    out = fresh_work_path(spark, "session-stream")
    stream_identity.run_session_aggregate_stream(spark, Tables(spark, folder).path("identity_sessions"),
                                                 os.path.join(out, "table"), os.path.join(out, "_checkpoint"))
    return stream_identity.streamed_aggregate(spark, os.path.join(out, "table"))


def upsert_identity_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """The stored session aggregate after merging the session feed in two increments.

    Sessions of one transaction can arrive in either, so both can count towards
    its row. Each is named after its input files, so merging
    it again changes nothing.
    """
    out = fresh_work_path(spark, "session-upsert")
    sessions = Tables(spark, folder).raw("identity_sessions")
    files = ",".join(sorted(sessions.inputFiles()))
    half = F.pmod(F.xxhash64(*sessions.columns), F.lit(2))
    for part in (0, 1):
        stream_identity.upsert_sessions(spark, out, sessions.where(half == part), f"files:{files}:{part}")
    return stream_identity.stored_aggregate(spark, out)


# ---------------------------------------------------------------- reports


def monitoring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monitoring tables over the model's validation-fold scores, as one long table.

    Rows are (report, item, value, text): KPIs, histogram, risk bands, the
    review queue, the validation snapshot and the top drivers.
    """
    run = trained_run(spark, folder)
    scores = spark.read.parquet(run.path("validation_scores")).withColumnRenamed("fraud_probability", "score")
    threshold = run.bundle.decision_threshold
    return monitoring_tables(scores, threshold, feature_importance(spark, folder))


def monitoring_tables(scores: DataFrame, threshold: float, importance: DataFrame | None = None) -> DataFrame:
    """Long-format monitoring report for a score table ``(TransactionID, score[, isFraud])``."""
    def long(df: DataFrame, report: str, item, values: list[str], text=None) -> DataFrame:
        # All values of a row are unpivoted together, so each summary is computed once.
        wide = df.select(F.lit(report).alias("report"), item.cast("string").alias("item"),
                         (text if text is not None else F.lit(None).cast("string")).alias("text"),
                         *[F.col(v).cast("double").alias(v) for v in values])
        return wide.unpivot(["report", "item", "text"], values, "metric", "value").select(
            "report", "item", "metric", "value", "text")

    kpis = mon.score_kpis(scores, threshold)
    tables = [
        long(kpis, "kpis", F.lit(None), ["scored_rows", "mean_score", "flagged_rows", "critical_rows"]),
        long(mon.score_histogram(scores), "histogram", F.col("bin"), ["lower", "upper", "n"]),
        long(mon.risk_band_breakdown(scores), "risk_bands", F.col("band_order"), ["n"], F.col("risk_band")),
        long(mon.high_risk_queue(scores, threshold), "review_queue", F.col("queue_rank"), ["score"],
             F.concat_ws("|", F.col(cfg.KEY).cast("string"), "risk_band", "recommended_action")),
    ]
    if cfg.LABEL in scores.columns:
        snap = ev.validation_snapshot(scores, "score")
        tables.append(snap.select(F.lit("validation_snapshot").alias("report"), F.col("metric").alias("item"),
                                  F.lit("value").alias("metric"), "value", F.lit(None).cast("string").alias("text")))
    if importance is not None:
        tables.append(long(rank_importance(importance, 15), "top_drivers", F.col("importance_rank"), ["gain_importance"],
                           F.col("feature")))
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


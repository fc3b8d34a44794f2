"""Scoring with a saved bundle: tables, CSV file drops and JSON request payloads.

All paths build features with the same :func:`build_features` plan used in
training, impute with the bundle's medians and apply the bundle's model. A
transaction's session features come from the current session table when one
is given (so sessions that arrived after training count), otherwise from the
aggregate stored in the bundle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.operators.identity import aggregate_sessions
from riskflow.operators.model import apply_impute, predict_probability
from riskflow.operators.monitoring import recommended_action
from riskflow.plans.features import References, build_features
from riskflow.sources.bundle import Bundle, load_bundle
from riskflow.sources.sinks import write_scores
from riskflow.sources.tables import conform_transactions, read_sessions, read_transactions


def session_aggregate_for(txns: DataFrame, sessions: DataFrame | None, bundle: Bundle) -> DataFrame:
    """Session aggregate restricted to the keys being scored."""
    if sessions is None:
        if bundle.session_aggregate is None:
            return aggregate_sessions(
                txns.sparkSession.createDataFrame([], ", ".join(f"{n} {t}" for n, t in cfg.SESSION_SCHEMA)))
        return bundle.session_aggregate
    relevant = sessions.join(txns.select(cfg.KEY), cfg.KEY, "left_semi")
    return aggregate_sessions(relevant)


def score_transactions(bundle: Bundle, txns: DataFrame, sessions: DataFrame | None = None,
                       keep: tuple[str, ...] = (), session_agg: DataFrame | None = None) -> DataFrame:
    """(key, ``keep`` columns, fraud_probability) for conformed transactions.

    Session features come from ``session_agg`` when given (a precomputed
    aggregate, as streams need), else from ``sessions``, else from the bundle.
    """
    agg = session_agg if session_agg is not None else session_aggregate_for(txns, sessions, bundle)
    feats = build_features(txns, agg, References(bundle.medians, bundle.frequencies), keep=keep)
    feats = apply_impute(feats, bundle.impute_medians)
    return predict_probability(bundle.model, feats).select(cfg.KEY, *keep, "fraud_probability")


def with_decision(scored: DataFrame, bundle: Bundle) -> DataFrame:
    """Add the bundle's threshold and the approve/review action."""
    t = bundle.decision_threshold
    return scored.withColumn("threshold", F.lit(float(t))).withColumn(
        "recommended_action", recommended_action("fraud_probability", F.col("threshold")))


def score_table(spark: SparkSession, input_path: str, output_path: str, bundle_path: str,
                sessions_path: str | None = None, score_name: str = cfg.LABEL) -> DataFrame:
    """Batch scoring entry point: read a transaction table, score it, write one probability per id.

    The input must have the required scoring columns (a clear error otherwise);
    absent optional columns are NULL and extra ones are ignored. The score file
    is overwritten. Returns the written scores as a DataFrame.
    """
    bundle = load_bundle(spark, bundle_path)
    txns = read_transactions(spark, input_path, labelled=False, required=cfg.REQUIRED_SCORING_COLS)
    sessions = read_sessions(spark, sessions_path) if sessions_path else None
    scored = score_transactions(bundle, txns, sessions)
    write_scores(scored, output_path, score_name=score_name)
    return spark.read.schema(f"{cfg.KEY} bigint, {score_name} double").option("header", True).csv(output_path)


def score_frame(bundle: Bundle, raw: DataFrame, sessions: DataFrame | None = None) -> DataFrame:
    """Conform an arbitrary transaction DataFrame (required columns checked) and score it."""
    txns = conform_transactions(raw, labelled=False, required=cfg.REQUIRED_SCORING_COLS)
    return score_transactions(bundle, txns, sessions)

"""The shared feature pipeline: fit lookups, reduce sessions, build the 79 model features.

Training and every scoring path (table, CSV drop, JSON requests, stream) call
:func:`build_features`, so a transaction gets the same features wherever it is
scored. The plan is joins and projections only: one key join to the session
aggregate and a few lookup joins against small fitted tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.functions import features as ft
from riskflow.operators.identity import aggregate_sessions, attach_sessions
from riskflow.operators.projections import align_features
from riskflow.operators.references import (
    amount_features,
    fit_amount_medians,
    fit_category_frequencies,
    frequency_encode,
)


@dataclass
class References:
    """Fitted lookups: amount medians by level and categorical value shares."""

    medians: DataFrame
    frequencies: DataFrame


def fit_references(labelled: DataFrame) -> References:
    return References(fit_amount_medians(labelled), fit_category_frequencies(labelled))


def add_row_features(df: DataFrame) -> DataFrame:
    """Maturity, velocity and match-flag features: pure per-row projections."""
    cols = {}
    cols.update(ft.maturity_scores())
    cols.update(ft.velocity_features())
    cols.update(ft.match_flag_features())
    return df.withColumns(cols)


def build_features(txns: DataFrame, session_agg: DataFrame, refs: References, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key, the 79 model features (as doubles, in model order) and any ``keep`` columns.

    ``txns`` must be conformed; ``session_agg`` is :func:`aggregate_sessions` output.
    """
    x = attach_sessions(txns, session_agg)
    x = amount_features(x, refs.medians)
    x = add_row_features(x)
    x = x.withColumns(ft.interaction_features())
    x = frequency_encode(x, refs.frequencies)
    return align_features(x, cfg.MODEL_FEATURES, keep=(cfg.KEY, *keep))


def build_feature_matrix(labelled: DataFrame, unlabelled: DataFrame, sessions: DataFrame) -> DataFrame:
    """Feature table for labelled and unlabelled transactions, lookups fitted on the labelled rows.

    Adds ``source_table`` and the label (NULL for unlabelled rows) beside the
    key. Sessions are aggregated once for both tables.
    """
    refs = fit_references(labelled)
    agg = aggregate_sessions(sessions)
    lab = build_features(labelled.withColumn("source_table", F.lit("txn_train")), agg, refs,
                         keep=("source_table", cfg.LABEL))
    unl = build_features(
        unlabelled.withColumn("source_table", F.lit("txn_test")).withColumn(cfg.LABEL, F.lit(None).cast("int")),
        agg, refs, keep=("source_table", cfg.LABEL),
    )
    return lab.unionByName(unl)

"""Training, bundle round trip, batch scoring, and stream jobs (restart and stream-equals-batch)."""

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.operators.evaluation import roc_auc
from riskflow.operators.identity import aggregate_sessions
from riskflow.plans import jobs
from riskflow.plans.scoring import score_table, score_transactions
from riskflow.plans.training import train_from_folder
from riskflow.sources.bundle import load_bundle
from riskflow.sources.sinks import load_outputs
from riskflow.sources.tables import Tables
from riskflow.streaming import identity as stream_identity
from riskflow.streaming import payloads as stream_payloads
from tests.compare import assert_same_rows

# A short model keeps the mechanics tests quick; the full model is checked separately.
QUICK = {"maxIter": 10}


@pytest.fixture(scope="module")
def quick_run(spark, sf001):
    out = tempfile.mkdtemp(prefix="riskflow-train-")
    return train_from_folder(spark, sf001, out, QUICK)


def test_training_outputs(spark, sf001, quick_run):
    outs = load_outputs(spark, quick_run.out_dir)
    scores = outs["scores"]
    test_ids = Tables(spark, sf001).unlabelled().select(cfg.KEY)
    assert scores.count() == test_ids.count() == scores.select(cfg.KEY).distinct().count()
    assert scores.join(test_ids, cfg.KEY, "left_anti").count() == 0
    bounds = scores.agg(F.min(cfg.LABEL), F.max(cfg.LABEL)).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert outs["threshold_screen"].count() == 91
    imp = outs["feature_importance"]
    assert imp.count() == 79
    assert imp.agg(F.sum("gain_importance")).first()[0] == pytest.approx(1.0)
    assert outs["engineered_features"].count() == 20
    summary = outs["model_summary"].first()
    conf = summary.confusion_matrix_at_best_threshold
    valid = spark.read.parquet(quick_run.path("validation_scores"))
    assert sum(conf[0]) + sum(conf[1]) == valid.count()
    assert summary.features_before_imputation == 79 and len(summary.top_25_features) == 25


def test_bundle_round_trip_and_batch_scoring(spark, sf001, quick_run):
    bundle = load_bundle(spark, quick_run.path("bundle"))
    t = Tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="riskflow-score-")
    written = score_table(spark, t.path("txn_test"), os.path.join(out, "scores"), quick_run.path("bundle"),
                          sessions_path=t.path("identity_sessions"))
    trained = load_outputs(spark, quick_run.out_dir)["scores"]
    assert_same_rows(written.columns, [tuple(r) for r in written.collect()],
                     trained.columns, [tuple(r) for r in trained.collect()], rel=1e-12)
    # Scoring in two pieces gives the same probabilities as scoring at once.
    test = t.unlabelled()
    halves = [test.where(F.col(cfg.KEY) % 2 == i) for i in (0, 1)]
    pieces = score_transactions(bundle, halves[0], t.sessions()).unionByName(
        score_transactions(bundle, halves[1], t.sessions()))
    whole = score_transactions(bundle, test, t.sessions())
    assert_same_rows(pieces.columns, [tuple(r) for r in pieces.collect()],
                     whole.columns, [tuple(r) for r in whole.collect()], rel=1e-12)


def test_payload_stream_equals_batch_and_restarts_cleanly(spark, sf001, quick_run):
    bundle = load_bundle(spark, quick_run.path("bundle"))
    t = Tables(spark, sf001)
    agg_path = tempfile.mkdtemp(prefix="riskflow-agg-")
    aggregate_sessions(t.sessions()).write.mode("overwrite").parquet(agg_path)
    agg = spark.read.parquet(agg_path)
    out = tempfile.mkdtemp(prefix="riskflow-stream-")
    stream_payloads.run_payload_scoring_stream(spark, t.path("score_payloads"), bundle, agg, out)
    first = spark.read.parquet(os.path.join(out, "scored"))
    n_first = first.count()
    stream_payloads.run_payload_scoring_stream(spark, t.path("score_payloads"), bundle, agg, out)
    again = spark.read.parquet(os.path.join(out, "scored"))
    assert again.count() == n_first
    assert again.select("payload_id", "record_index").distinct().count() == n_first
    batch, _ = stream_payloads.score_payloads(bundle, t.payloads().dropDuplicates(["payload_id"]), agg)
    assert_same_rows(again.columns, [tuple(r) for r in again.collect()],
                     batch.columns, [tuple(r) for r in batch.collect()], rel=1e-12)


def test_quality_stream_restart(spark, sf001):
    from riskflow.sources.payloads import payload_quality_counts

    t = Tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="riskflow-quality-")
    stream_payloads.run_payload_quality_stream(spark, t.path("score_payloads"), out)
    stream_payloads.run_payload_quality_stream(spark, t.path("score_payloads"), out)
    got = spark.read.parquet(os.path.join(out, "quality"))
    want = payload_quality_counts(t.payloads().dropDuplicates(["payload_id"]))
    assert_same_rows(got.columns, [tuple(r) for r in got.collect()], want.columns, [tuple(r) for r in want.collect()])


def _split_sessions(spark, folder, parts):
    src = tempfile.mkdtemp(prefix="riskflow-sessions-")
    raw = Tables(spark, folder).raw("identity_sessions")
    for i in range(parts):
        raw.where(F.abs(F.hash(F.col(cfg.KEY), F.col("DeviceInfo"))) % parts == i).coalesce(1).write.mode(
            "append").parquet(src)
    return src


def test_session_stream_matches_batch_after_restart(spark, sf001):
    src = _split_sessions(spark, sf001, 3)
    out = tempfile.mkdtemp(prefix="riskflow-session-stream-")
    table, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    stream_identity.run_session_aggregate_stream(spark, src, table, ckpt, max_files_per_trigger=1)
    stream_identity.run_session_aggregate_stream(spark, src, table, ckpt, max_files_per_trigger=1)
    got = stream_identity.streamed_aggregate(spark, table)
    want = aggregate_sessions(Tables(spark, sf001).sessions())
    assert_same_rows(got.columns, [tuple(r) for r in got.collect()], want.columns, [tuple(r) for r in want.collect()])


def test_upsert_increments_are_idempotent(spark, sf001):
    raw = Tables(spark, sf001).raw("identity_sessions")
    # Increments overlap in keys: a transaction's sessions may arrive in both.
    in_first = F.coalesce((F.col(cfg.KEY) % 2 == 0) | (F.col("DeviceType") == "mobile"), F.lit(False))
    first, second = raw.where(in_first), raw.where(~in_first)
    root = tempfile.mkdtemp(prefix="riskflow-upsert-")
    assert stream_identity.upsert_sessions(spark, root, first, "inc-1")
    assert stream_identity.upsert_sessions(spark, root, second, "inc-2")
    assert not stream_identity.upsert_sessions(spark, root, first, "inc-1")
    got = stream_identity.stored_aggregate(spark, root)
    want = aggregate_sessions(Tables(spark, sf001).sessions())
    assert_same_rows(got.columns, [tuple(r) for r in got.collect()], want.columns, [tuple(r) for r in want.collect()])


def test_full_model_beats_chance_on_holdout(spark, sf001):
    scores = jobs.validation_fold_scores(spark, sf001)
    auc = roc_auc(scores, "fraud_probability").first()[0]
    assert auc >= 0.65


def _files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_an_increment_writes_only_its_own_rows(spark):
    sessions = spark.createDataFrame(
        [(i, "mobile", 1.0 * i) for i in range(100)], "TransactionID long, DeviceType string, id_01 double")
    root = os.path.join(tempfile.mkdtemp(prefix="riskflow-upsert-"), "store")
    assert stream_identity.stored_aggregate(spark, root).isEmpty()
    assert stream_identity.upsert_sessions(spark, root, sessions, "first")
    before = _files(root)
    late = spark.createDataFrame([(3, "desktop", 9.0)], sessions.schema)
    assert stream_identity.upsert_sessions(spark, root, late, "second")
    after = _files(root)
    assert before.items() <= after.items()
    assert spark.read.parquet(*[str(p) for p in after.keys() - before.keys()]).count() == 1
    assert not stream_identity.upsert_sessions(spark, root, late, "second")
    assert _files(root) == after
    rows = {r.TransactionID: r for r in stream_identity.stored_aggregate(spark, root).collect()}
    assert len(rows) == 100 and rows[4].session_count == 1
    assert (rows[3].session_count, rows[3].devicetype_unique_count, rows[3].agg_id_01) == (2, 2, 6.0)


def test_training_without_raw_time(spark, sf001):
    out = tempfile.mkdtemp(prefix="riskflow-train-subset-")
    features = [f for f in cfg.MODEL_FEATURES if f != cfg.TIME]
    run = train_from_folder_subset(spark, sf001, out, features)
    outs = load_outputs(spark, run.out_dir)
    assert outs["feature_importance"].count() == 78
    assert outs["model_summary"].first().features_before_imputation == 78
    assert run.bundle.features == features
    t = Tables(spark, sf001)
    scored = score_transactions(run.bundle, t.unlabelled(), t.sessions())
    assert scored.count() == t.unlabelled().count()


def train_from_folder_subset(spark, folder, out, features):
    from riskflow.plans.training import train

    t = Tables(spark, folder)
    return train(spark, t.labelled(), t.unlabelled(), t.sessions(), out, QUICK, features=features)

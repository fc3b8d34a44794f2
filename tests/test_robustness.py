"""Late requests, unusual CSV lines, a busy card, and models after their data changed."""

import os
import shutil
import tempfile
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskflow import session
from riskflow.operators.identity import aggregate_sessions
from riskflow.operators.velocity import rolling_card_velocity
from riskflow.plans import jobs, queries
from riskflow.plans.training import _fingerprint
from riskflow.sources.csv_files import parse_transaction_csv, read_headed_csv, split_fields
from riskflow.sources.payloads import payload_quality_counts
from riskflow.sources.tables import Tables
from riskflow.streaming import payloads as stream


def test_late_requests_are_counted_across_restarts(spark, sf001):
    rows = Tables(spark, sf001).payloads()
    days = [r["d"] for r in rows.select(F.to_date("received_at").alias("d")).distinct().orderBy(F.desc("d")).collect()]
    source, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    parts = [days[i::4] for i in range(4)] if len(days) < 8 else [days[i * len(days) // 4:(i + 1) * len(days) // 4] for i in range(4)]
    for i, part in enumerate(parts):  # newest first
        rows.where(F.to_date("received_at").isin(part)).coalesce(1).write.mode("append").parquet(source)
        time.sleep(0.02)
        if i % 2:  # a restart after every second file
            stream.run_payload_quality_stream(spark, source, out, max_files_per_trigger=1)
    got = {tuple(r) for r in spark.read.parquet(os.path.join(out, "quality")).collect()}
    assert got == {tuple(r) for r in payload_quality_counts(rows.dropDuplicates(["payload_id"])).collect()}


@pytest.mark.parametrize("line, fields", [
    (',"a",b', ["", "a", "b"]),
    ('1,"a ""b"" , c",', ["1", 'a "b" , c', ""]),
    ('1,"' + "x" * 50_000 + '",2', ["1", "x" * 50_000, "2"]),
    ('a,"b"', ["a", "b"]),
])
def test_split_fields(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0] == fields


def test_overlong_line_is_quarantined(spark):
    lines = spark.createDataFrame([("f", 1, "TransactionID,channel"), ("f", 2, '7,"p2p"'), ("f", 3, ',"x",y')],
                                  "file_name string, line_no long, line string")
    accepted, quarantined = parse_transaction_csv(lines, [("TransactionID", "bigint"), ("channel", "string")])
    assert [(r.TransactionID, r.channel) for r in accepted.collect()] == [(7, "p2p")]
    assert [(r.line_no, r.reason) for r in quarantined.collect()] == [(3, "wrong field count")]


def test_headed_files_with_two_column_orders(spark):
    folder = tempfile.mkdtemp()
    for name, text in (("a.csv", 'id,name\n1,"a ""b"" , c"\n'), ("b.csv", "name,id\nz,2\n")):
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    rows = read_headed_csv(spark, folder, [("id", "bigint"), ("name", "string")]).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, 'a "b" , c'), (2, "z")]


def test_card_velocity_by_hand(spark):
    inf = float("inf")
    rows = [(1, 1.0, 1000, 0.1), (2, 1.0, 1000, 0.2), (3, 1.0, 1000 + 86400, 5.0), (4, 1.0, 1001 + 86400, inf),
            (5, 1.0, 3 * 86400, 1.0), (6, 1.0, 9 * 86400, 1.0), (7, None, 5, 1.0)]
    txns = spark.createDataFrame(rows, "TransactionID long, card1 double, TransactionDT long, TransactionAmt double")
    got = {r[0]: tuple(r)[1:] for r in rolling_card_velocity(txns).collect()}
    assert got[1] == (0, 0.0, None) and got[2] == (1, 0.1, 0)
    assert got[3] == (2, pytest.approx(0.3), 86400)
    assert got[4] == (1, 5.0, 1)
    assert got[5] == (0, 0.0, 3 * 86400 - 87401)
    assert got[6] == (0, 0.0, 6 * 86400) and got[7] == (0, 0.0, None)


def test_changed_data_changes_the_model_key(spark, sf0001):
    folder = tempfile.mkdtemp()
    for name in ("txn_train", "txn_test", "identity_sessions"):
        shutil.copyfile(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    first = _fingerprint(spark, folder, None)
    assert _fingerprint(spark, folder, None) == first
    os.utime(os.path.join(folder, "txn_train.parquet"), (1, 1))
    assert _fingerprint(spark, folder, None) != first


def test_a_cluster_needs_a_shared_work_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.work_root(SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda *a: None)))


def test_every_line_and_record_has_one_outcome(spark, sf0001):
    tables = Tables(spark, sf0001)
    lines = jobs.csv_line_outcomes(spark, sf0001)
    assert lines.count() == tables.csv_lines().where("line_no > 1").count()
    assert lines.where(F.col("reason").isNull() == F.col("TransactionID").isNull()).count() == 0
    requests = jobs.payload_outcomes(spark, sf0001)
    assert requests.select("payload_id").distinct().count() == tables.payloads().select("payload_id").distinct().count()
    assert requests.count() == requests.select("payload_id", "record_index").distinct().count()


def test_session_increments_merge_to_the_whole_aggregate(spark, sf0001):
    got = jobs.upsert_identity_aggregate(spark, sf0001).select("TransactionID", "session_count")
    want = aggregate_sessions(Tables(spark, sf0001).sessions()).select(*got.columns)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_signal_report_shows_all_deciles(spark, sf0001):
    report = queries.behavioural_signal_report(spark, sf0001).collect()
    sections = {}
    for r in report:
        sections.setdefault(r[0], set()).add(r[1])
    assert len(sections["univariate_screen"]) == 15
    assert len(sections["decile_lift:c_total"]) == 10

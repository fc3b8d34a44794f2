"""Parsing of JSON scoring requests and CSV file drops, on small made-up inputs."""

import datetime

from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.sources.csv_files import first_line_per_key, parse_transaction_csv
from riskflow.sources.payloads import parse_score_payloads, payload_quality_counts
from riskflow.sources.tables import MissingColumnsError, conform_transactions

NOW = datetime.datetime(2026, 7, 1, 12, 0, 0)

# Request bodies below are invented for the test, including the broken ones.
BODIES = [
    (1, '{"records":[{"TransactionID":11,"TransactionAmt":"12.5","channel":"p2p","C1":"3","card1":7},'
        '{"TransactionAmt":3.0},{"TransactionID":null},"text",{"TransactionID":12,"zzz":1}]}'),
    (2, '{"records":[]}'),
    (3, '{"records":[{"TransactionID":13}'),
    (4, 'not json at all'),
    (5, '[{"TransactionID":14}]'),
    (6, '{"other":1}'),
    (7, '{"records":[{"TransactionID":"15","D1":"NaN"}]}'),
]


def payload_frame(spark):
    rows = [(pid, NOW, "api" if pid % 2 else "partner_gateway", body) for pid, body in BODIES]
    return spark.createDataFrame(rows, "payload_id long, received_at timestamp, source string, body string")


def test_payload_parsing(spark):
    accepted, bad_requests, bad_records = parse_score_payloads(payload_frame(spark))
    got = {(r.payload_id, r.record_index): r for r in accepted.collect()}
    assert set(got) == {(1, 0), (1, 4), (7, 0)}
    first = got[(1, 0)]
    assert first.TransactionID == 11 and first.TransactionAmt == 12.5 and first.C1 == 3 and first.card1 == 7.0
    assert got[(7, 0)].TransactionID == 15 and got[(7, 0)].D1 is None
    assert sorted(r.payload_id for r in bad_requests.collect()) == [2, 3, 4, 5, 6]
    assert sorted(r.record_index for r in bad_records.collect()) == [1, 2, 3]


def test_payload_quality_counts(spark):
    out = {r.source: r for r in payload_quality_counts(payload_frame(spark)).collect()}
    api, partner = out["api"], out["partner_gateway"]
    assert (api.requests, api.rejected_requests, api.records, api.rejected_records, api.accepted_records) == (
        4, 2, 6, 3, 3)
    assert (partner.requests, partner.rejected_requests, partner.records) == (3, 3, 0)


def test_csv_drop_parsing(spark):
    # Invented file drop: two files with different column orders, quoted domains, tokens and bad lines.
    header_a = "TransactionID,TransactionAmt,P_emaildomain,C1"
    header_b = "C1,P_emaildomain,TransactionAmt,TransactionID"
    lines = [
        ("a.csv", 1, header_a), ("a.csv", 2, '1,10.5,"mail.example",2'), ("a.csv", 3, "2,NA,#N/A,1.0"),
        ("a.csv", 4, "3,1.0"), ("a.csv", 5, ""), ("a.csv", 6, '1,10.5,"mail.example",2'), ("a.csv", 7, "null,5,x,1"),
        ("b.csv", 1, header_b), ("b.csv", 2, "4,inbox.example,7,5"), ("b.csv", 3, "1,x,2,3,4"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    accepted, quarantine = parse_transaction_csv(df)
    rows = {(r.file_name, r.line_no): r for r in accepted.collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 6), ("b.csv", 2)}
    assert rows[("a.csv", 2)].P_emaildomain == "mail.example" and rows[("a.csv", 2)].C1 == 2
    assert rows[("a.csv", 3)].TransactionAmt is None and rows[("a.csv", 3)].P_emaildomain is None
    assert rows[("a.csv", 3)].C1 == 1
    assert rows[("b.csv", 2)].TransactionID == 5 and rows[("b.csv", 2)].TransactionAmt == 7.0
    reasons = {(r.file_name, r.line_no): r.reason for r in quarantine.collect()}
    assert reasons == {("a.csv", 4): "wrong field count", ("a.csv", 5): "blank line",
                       ("a.csv", 7): "no TransactionID", ("b.csv", 3): "wrong field count"}
    once = first_line_per_key(accepted)
    assert once.count() == 3
    assert once.where(F.col(cfg.KEY) == 1).first().line_no == 2


def test_required_columns_are_checked(spark):
    df = spark.createDataFrame([(1, 2.0)], "TransactionID long, TransactionAmt double")
    try:
        conform_transactions(df, required=cfg.REQUIRED_SCORING_COLS)
    except MissingColumnsError as err:
        assert "country" in str(err)
    else:
        raise AssertionError("missing columns were not refused")


def test_conform_fills_absent_and_drops_extra(spark):
    df = spark.createDataFrame([(1, float("nan"), "x")], "TransactionID long, dist1 double, extra string")
    out = conform_transactions(df)
    assert out.columns == [n for n, _ in cfg.UNLABELLED_SCHEMA]
    row = out.first()
    assert row.dist1 is None and row.country is None

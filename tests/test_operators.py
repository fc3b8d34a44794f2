"""Hand-worked cases for the row, aggregate, ordering and metric operators, on small built rows."""

import math

import pytest
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.functions import features as ft
from riskflow.operators import evaluation as ev
from riskflow.operators import ordering
from riskflow.operators import profiling as prof
from riskflow.operators.identity import aggregate_sessions, attach_sessions, device_reputation
from riskflow.operators.references import amount_features, fit_amount_medians, fit_category_frequencies, frequency_encode
from riskflow.operators.split import chronological_split
from riskflow.session import ROWS_PER_TASK_CONF
from riskflow.sources.tables import conform_sessions, conform_transactions


def txns(spark, rows, cols):
    return conform_transactions(spark.createDataFrame(rows, cols), labelled=True)


@pytest.fixture
def small_tasks(spark):
    """Force the multi-bucket ordering path on tiny inputs."""
    spark.conf.set(ROWS_PER_TASK_CONF, "3")
    yield
    spark.conf.unset(ROWS_PER_TASK_CONF)


def test_amount_medians_and_ratios(spark):
    fit = txns(spark, [(1, 1, "KE", "p2p", 10.0), (2, 1, "KE", "p2p", 20.0), (3, 1, "KE", "card", 30.0),
                       (4, 1, "KE", "card", 100.0), (5, 1, "NG", "airtime", 0.0)],
               "TransactionID long, TransactionDT long, country string, channel string, TransactionAmt double")
    medians = fit_amount_medians(fit)
    got = {(r.level, r.group_value): r.median_amount for r in medians.collect()}
    assert got == {("global", None): 20.0, ("country", "KE"): 25.0, ("country", "NG"): 0.0,
                   ("channel", "p2p"): 15.0, ("channel", "card"): 65.0, ("channel", "airtime"): 0.0}
    score = txns(spark, [(11, 1, "KE", "p2p", 50.0), (12, 1, "NG", "airtime", 5.0), (13, 1, "UG", None, 40.0),
                         (14, 1, "KE", "card", -13.0), (15, 1, "KE", "card", None)],
                 "TransactionID long, TransactionDT long, country string, channel string, TransactionAmt double")
    out = {r[cfg.KEY]: r for r in amount_features(score, medians).collect()}
    assert out[11].log_transaction_amount == pytest.approx(3.931826, abs=1e-6)
    assert out[11].amount_vs_country_median == pytest.approx(2.0)
    assert out[11].amount_vs_channel_median == pytest.approx(3.333333, abs=1e-6)
    assert out[12].amount_vs_country_median is None and out[12].amount_vs_channel_median is None
    assert out[13].amount_vs_country_median == pytest.approx(2.0)
    assert out[13].amount_vs_channel_median == pytest.approx(2.0)
    assert out[14].log_transaction_amount == 0.0
    assert out[14].amount_vs_country_median == pytest.approx(-0.52)
    assert out[14].amount_vs_channel_median == pytest.approx(-0.2)
    assert out[15].log_transaction_amount is None and out[15].amount_vs_country_median is None


def test_session_aggregate_and_defaults(spark):
    sessions = conform_sessions(spark.createDataFrame(
        [(1, "mobile", "a", 1.0, None), (1, "mobile", None, 3.0, 4.0), (9, None, None, float("nan"), None)],
        "TransactionID long, DeviceType string, DeviceInfo string, id_01 double, id_02 double"))
    agg = aggregate_sessions(sessions)
    keys = spark.createDataFrame([(1,), (2,)], "TransactionID long")
    out = {r[cfg.KEY]: r for r in attach_sessions(keys, agg).collect()}
    one, two = out[1], out[2]
    assert (one.session_count, one.has_identity_record) == (2, 1)
    assert (two.session_count, two.has_identity_record) == (0, 0)
    assert (one.devicetype_unique_count, one.devicetype_missing_rate) == (1, 0.0)
    assert (one.deviceinfo_unique_count, one.deviceinfo_missing_rate) == (1, 0.5)
    assert (two.devicetype_unique_count, two.devicetype_missing_rate) == (0, 1.0)
    # Absent id_03..id_11 count as missing: row 1 misses 10 of 11, row 2 misses 9 of 11.
    assert one.id_numeric_missing_rate == pytest.approx((10 / 11 + 9 / 11) / 2)
    assert one.id_numeric_present_count == pytest.approx(1.5)
    assert (one.agg_id_01, one.agg_id_02) == (2.0, 4.0)
    assert two.agg_id_01 is None and two.id_numeric_missing_rate == 1.0
    assert two.identity_table_completeness == 0.0
    nan_row = {r[cfg.KEY]: r for r in agg.collect()}[9]
    assert nan_row.agg_id_01 is None and nan_row.id_numeric_missing_rate == 1.0


def test_row_features(spark):
    rows = [(1, 1, None, None, 4, 4, None, None, None, None, None, None, "T", "F", "F", None, None, None),
            (2, 1, -5, -5, None, None, None, None, None, None, None, None, None, None, None, None, None, None),
            (3, 1, 9, 9, 0, 0, 0, 0, 0, 0, 0, 0, "T", "T", "T", "T", "T", "T")]
    cols = ("TransactionID long, TransactionDT long, recipient_account_age_days long, sender_prev_txn_count long, "
            + ", ".join(f"{c} long" for c in cfg.C_COLS) + ", " + ", ".join(f"{m} string" for m in cfg.M_COLS))
    df = txns(spark, rows, cols)
    exprs = {**ft.maturity_scores(), **ft.velocity_features(), **ft.match_flag_features(), **ft.match_flag_profile()}
    out = {r[cfg.KEY]: r for r in df.select(cfg.KEY, *[c.alias(n) for n, c in exprs.items()]).collect()}
    assert out[1].recipient_maturity_score == 0.0 and out[1].recipient_risk == 1.0
    assert out[2].recipient_maturity_score == 0.0 and out[2].recipient_risk == 1.0
    assert out[3].recipient_maturity_score == pytest.approx(2.302585, abs=1e-6)
    assert out[3].recipient_risk == pytest.approx(0.1)
    assert (out[1].velocity_mean, out[1].velocity_max) == (1.0, 4.0)
    assert out[1].log_velocity_total == pytest.approx(2.197225, abs=1e-6)
    assert (out[1].m_false_count, out[1].m_available_count) == (2, 3)
    assert out[1].identity_false_rate == pytest.approx(2 / 3)
    assert out[1].identity_completeness == 0.5
    assert (out[2].m_false_count, out[2].identity_false_rate, out[2].identity_completeness) == (0, 0.0, 0.0)
    assert out[2].m_match_rate is None
    assert out[3].m_match_rate == 1.0


def test_frequency_encoding(spark):
    fit = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "country string")
    freqs = fit_category_frequencies(fit, ["country"])
    assert sum(r.share for r in freqs.collect()) == pytest.approx(1.0)
    score = spark.createDataFrame([(1, "a"), (2, None), (3, "z")], "TransactionID long, country string")
    out = {r[0]: r[1] for r in frequency_encode(score, freqs, ["country"]).select(cfg.KEY, "country_freq").collect()}
    assert out == {1: 0.5, 2: 0.25, 3: 0.0}


@pytest.mark.parametrize("buckets", ["one", "many"])
def test_rank_deciles_thirteen_values(spark, request, buckets):
    if buckets == "many":
        request.getfixturevalue("small_tasks")
    df = spark.createDataFrame([(i, float(i)) for i in range(13)], "TransactionID long, v double")
    got = [r.decile for r in prof.rank_deciles(df, "v").orderBy("v").collect()]
    assert got == [0, 0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9, 9]


def test_percentile_rank_ties(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 2.0), (4, 3.0), (5, None)], "TransactionID long, v double")
    out = {r[0]: (r[1], r[2]) for r in prof.percentile_rank(df, "v").collect()}
    assert out[1][0] == 0.25 and out[2][0] == 0.625 and out[3][0] == 0.625 and out[4][0] == 1.0
    assert out[4][1] == 0.25 and out[1][1] == 1.0 and out[5] == (None, None)


@pytest.mark.parametrize("buckets", ["one", "many"])
def test_chronological_split_counts(spark, request, buckets):
    if buckets == "many":
        request.getfixturevalue("small_tasks")
    df = spark.createDataFrame([(i, 10 * (i // 2)) for i in range(7)], "TransactionID long, TransactionDT long")
    folds = {r.TransactionID: r.fold for r in chronological_split(df).collect()}
    assert [folds[i] for i in range(7)] == ["train"] * 5 + ["validation"] * 2


def test_running_total_same_with_many_buckets(spark):
    rows = [(i, float(i % 7)) for i in range(200)]
    df = spark.createDataFrame(rows, "TransactionID long, v double")
    one = {r[0]: r[1] for r in ordering.row_rank(df, ["v", "TransactionID"]).select("TransactionID", "rank").collect()}
    spark.conf.set(ROWS_PER_TASK_CONF, "17")
    try:
        many = {r[0]: r[1] for r in ordering.row_rank(df, ["v", "TransactionID"]).select("TransactionID", "rank").collect()}
        med_many = {r[0]: r[1] for r in ordering.exact_medians(df.withColumn("g", F.col("TransactionID") % 3), "v", ["g"]).collect()}
    finally:
        spark.conf.unset(ROWS_PER_TASK_CONF)
    assert one == many
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [one[k] for k, _ in expected] == list(range(1, 201))
    med_one = {r[0]: r[1] for r in ordering.exact_medians(df.withColumn("g", F.col("TransactionID") % 3), "v", ["g"]).collect()}
    assert med_one == med_many


METRIC_ROWS = [(1, 0.9, 1), (2, 0.8, 0), (3, 0.8, 1), (4, 0.6, 0), (5, 0.4, 1), (6, 0.2, 0), (7, 0.1, 0), (8, 0.1, 0)]


def metric_frame(spark):
    return spark.createDataFrame(METRIC_ROWS, "TransactionID long, score double, isFraud int")


def test_average_precision_and_roc(spark):
    df = metric_frame(spark)
    assert ev.average_precision(df).first()[0] == pytest.approx(0.755556, abs=1e-6)
    assert ev.roc_auc(df).first()[0] == pytest.approx(0.833333, abs=1e-6)


def test_metrics_null_without_a_class(spark):
    df = spark.createDataFrame([(1, 0.3, 0), (2, 0.4, 0)], "TransactionID long, score double, isFraud int")
    assert ev.average_precision(df).first()[0] is None
    assert ev.roc_auc(df).first()[0] is None


def test_best_threshold_and_confusion(spark):
    df = metric_frame(spark)
    best = ev.best_threshold(ev.threshold_screen(df)).first()
    assert best.threshold == 0.20999999999999996
    assert (best.precision, best.recall, best.f1) == (0.6, 1.0, pytest.approx(0.75))
    conf = ev.confusion_at_best(df).first()
    assert (conf.tn, conf.fp, conf.fn, conf.tp) == (3, 2, 0, 3)
    last = ev.threshold_screen(df).where(F.col("threshold") == 0.95).first()
    assert (last.precision, last.recall, last.f1) == (0.0, 0.0, 0.0)


def test_threshold_grid_is_published_grid():
    grid = cfg.threshold_grid()
    assert len(grid) == 91 and grid[0] == 0.05 and grid[-1] == 0.95
    assert grid[70] == 0.7499999999999999


def test_univariate_screen_brute_force(spark):
    rows = [(i, float(i % 5) if i % 4 else None, (i * 7) % 3 == 0 and 1 or 0) for i in range(60)]
    df = spark.createDataFrame(rows, "TransactionID long, x double, isFraud int")
    got = ev.univariate_screen(df, ["x"]).first()
    vals = sorted(v for _, v, _ in rows if v is not None)
    n = len(vals)
    med = (vals[(n - 1) // 2] + vals[n // 2]) / 2
    filled = [(v if v is not None else med, y) for _, v, y in rows]

    def ap(pairs):
        pos = sum(y for _, y in pairs)
        total = 0.0
        for s in sorted({s for s, _ in pairs}, reverse=True):
            at = [y for v, y in pairs if v >= s]
            gain = sum(y for v, y in pairs if v == s) / pos
            total += gain * (sum(at) / len(at))
        return total

    high = ap(filled)
    low = ap([(-v, y) for v, y in filled])
    assert got.best_univariate_ap == pytest.approx(max(high, low))
    assert got.direction == ("high" if high >= low else "low")


def test_drift_psi_identical_tables_is_zero(spark):
    df = spark.createDataFrame([(i, float(i % 13), float(i)) for i in range(100)], "TransactionID long, a double, b double")
    out = {r.feature: r for r in prof.drift_psi(df, df, ["a", "b"]).collect()}
    assert out["a"].psi == pytest.approx(0.0) and out["b"].psi == pytest.approx(0.0)
    assert out["b"].bins == 10


def test_drift_psi_brute_force(spark):
    exp_rows = [(i, float((i * 37) % 50) if i % 9 else None) for i in range(300)]
    act_rows = [(1000 + i, float((i * 11) % 70) if i % 5 else None) for i in range(120)]
    exp = spark.createDataFrame(exp_rows, "TransactionID long, a double")
    act = spark.createDataFrame(act_rows, "TransactionID long, a double")
    got = prof.drift_psi(exp, act, ["a"]).first()
    present = sorted((v, k) for k, v in exp_rows if v is not None)
    n = len(present)
    dec = [max(0, -(-(10 * r) // (n - 1)) - 1) for r in range(n)]
    cuts = [min(v for (v, _), d in zip(present, dec) if d == j) for j in range(1, 10) if j in dec]

    def bins(rows):
        out = {}
        for _, v in rows:
            b = -1 if v is None else sum(1 for c in cuts if c <= v)
            out[b] = out.get(b, 0) + 1
        return {b: c / len(rows) for b, c in out.items()}

    e, a = bins(exp_rows), bins(act_rows)
    psi = 0.0
    for b in set(e) | set(a):
        eb, ab = max(e.get(b, 0.0), 1e-4), max(a.get(b, 0.0), 1e-4)
        psi += (ab - eb) * math.log(ab / eb)
    assert got.psi == pytest.approx(psi)
    assert got.bins == len(set(e) | set(a))


def test_decile_starts_match_the_decile_rule():
    for n in range(0, 400):
        ranks = range(1, n + 1)
        dec = {r: (0 if n <= 1 else max(0, -(-(10 * (r - 1)) // (n - 1)) - 1)) for r in ranks}
        expected = [min(r for r in ranks if dec[r] == j) for j in range(1, 10) if j in dec.values()]
        assert prof.decile_starts(n) == expected, n


def test_device_reputation(spark):
    labelled = txns(spark, [(1, 1, 10.0, 1), (2, 2, 20.0, 0), (3, 3, None, 1), (4, 4, 5.0, 0)],
                    "TransactionID long, TransactionDT long, TransactionAmt double, isFraud int")
    # Made-up device strings: case copies, trailing blanks, a build suffix, empty and NULL.
    sessions = conform_sessions(spark.createDataFrame(
        [(1, "SM-G930V Build/NRD90M"), (1, "sm-g930v"), (1, "sm-g930v"), (2, "SM-G930V  "),
         (3, "Windows"), (3, "   "), (4, None), (9, "windows"), (2, "iOS Device")],
        "TransactionID long, DeviceInfo string"))
    got = {r.device: (r.n_transactions, r.fraud_count, r.fraud_rate, r.amount_total)
           for r in device_reputation(labelled, sessions).collect()}
    assert got == {"sm-g930v": (2, 1, 0.5, 30.0), "windows": (1, 1, 1.0, 0.0),
                   "ios device": (1, 0, 0.0, 20.0)}

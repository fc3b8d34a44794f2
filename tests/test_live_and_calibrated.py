"""Consolidated arrivals, calibrated scores and weekly drift, on small made-up rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.operators.calibration import calibrated, fit_calibration, load_calibration, save_calibration
from riskflow.operators.consolidation import LIVE_COLUMNS, consolidate_arrivals
from riskflow.operators.profiling import drift_psi


def arrivals(spark, rows, columns, seed):
    random.Random(seed).shuffle(rows)
    df = spark.createDataFrame(rows, f"TransactionID long, country string, C1 long, TransactionAmt double, {columns}")
    extra = [c.split()[0] for c in columns.split(", ")]
    return df.select(
        *[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in cfg.UNLABELLED_SCHEMA], *extra)


@pytest.mark.parametrize("seed", [1, 2])
def test_each_column_takes_its_own_latest_value(spark, seed):
    lines = arrivals(spark, [(1, "KE", 5, None, "b", 2), (1, "NG", None, 7.0, "b", 10), (1, None, 4, 6.0, "a", 99), (2, "KE", None, None, "a", 3),
                             (2, "KE", None, None, "a", 3)], "file_name string, line_no long", seed)
    records = arrivals(spark, [(1, None, 9, None, "2026-01-02 00:00:00", 8, 0), (1, "UG", 8, None, "2026-01-02 00:00:00", 7, 1),
                               (1, "TZ", 7, None, "2026-01-01 00:00:00", 9, 0), (3, "KE", 1, 1.0, "2026-01-01 00:00:00", 9, 1),
                               (3, "NG", None, 2.0, "2026-01-01 00:00:00", 9, 0)],
                       "received_at string, payload_id long, record_index int", seed)
    got = {r[cfg.KEY]: r for r in consolidate_arrivals(lines, records).collect()}
    assert {i: (r.arrivals, r.country, r.C1, r.TransactionAmt) for i, r in got.items()} == {
        1: (6, "UG", 9, 7.0), 2: (2, "KE", None, None), 3: (2, "KE", 1, 1.0)}
    assert len(LIVE_COLUMNS) == 58


def test_calibrated_scores_keep_order_and_rate(spark, tmp_path):
    random_ = random.Random(3)
    rows = [(i, s := round(random_.random(), 2), int(random_.random() < s ** 3)) for i in range(3000)]
    scored = spark.createDataFrame(rows, "TransactionID long, s double, isFraud int")
    save_calibration(fit_calibration(scored, "s"), str(tmp_path))
    model = load_calibration(spark, str(tmp_path))
    got = calibrated(scored, model, "s", "p").collect()
    rate = sum(r[2] for r in rows) / len(rows)
    assert sum(r.p for r in got) / len(rows) == pytest.approx(rate, rel=1e-6)
    assert sum((r.p - r.isFraud) ** 2 for r in got) < sum((rate - r.isFraud) ** 2 for r in got)
    pairs = sorted({(r.s, r.p) for r in got})
    assert len(pairs) == len({s for s, _ in pairs}) and [p for _, p in pairs] == sorted(p for _, p in pairs)
    others = spark.createDataFrame([(x / 977,) for x in range(-5, 990)], "s double")
    mapped = [r.p for r in calibrated(others, model, "s", "p").orderBy("s").collect()]
    assert mapped == sorted(mapped) and 0 <= mapped[0] and mapped[-1] <= 1
    assert fit_calibration(scored.where("false"), "s") is None and load_calibration(spark, f"{tmp_path}/none") is None

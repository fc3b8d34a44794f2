"""Network risk against a direct solution of its equations; signal combinations by hand."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskflow.operators.combinations import HIGH, LOW, signal_combinations
from riskflow.operators.network import network_risk
from riskflow.plans import queries


def solved(txns, sessions):
    """{card: (links, risk)} from the dense system of equations."""
    devices = {}
    for key, device in sessions:
        if device and device.strip():
            devices.setdefault(key, set()).add(device.strip().lower())
    labels = [y for _, _, y in txns if y is not None]
    own, links = {}, {}
    for key, card, y in txns:
        if card is not None:
            own.setdefault(card, []).extend([] if y is None else [y])
            for d in devices.get(key, ()):
                links[card, d] = links.get((card, d), 0) + 1
    cards, names = sorted(own), sorted({d for _, d in links})
    weight = np.zeros((len(cards), len(names)))
    for (card, d), n in links.items():
        weight[cards.index(card), names.index(d)] = n
    base = np.array([np.mean(own[c]) if own[c] else np.mean(labels) for c in cards])
    n = weight.sum(1)
    spread = (weight / np.maximum(n, 1)[:, None]) @ (weight / weight.sum(0)).T
    half = np.where(n > 0, 0.5, 0.0)
    risk = np.linalg.solve(np.eye(len(cards)) - half[:, None] * spread, (1 - half) * base)
    return {c: (int(k), r) for c, k, r in zip(cards, n, risk, strict=True)}


def test_risk_reaches_an_account_through_a_shared_device(spark):
    txns = spark.createDataFrame([(1, 10.0, 1), (2, 20.0, 0), (3, 30.0, 0), (4, 40.0, None)],
                                 "TransactionID long, card1 double, isFraud int")
    sessions = spark.createDataFrame([(1, "Phone"), (1, " phone"), (2, "phone "), (3, ""), (3, None)],
                                     "TransactionID long, DeviceInfo string")
    got = {r.card1: r for r in network_risk(txns, sessions).collect()}
    assert (got[10.0].links, got[30.0].links, got[30.0].device_risk, got[30.0].risk) == (1, 0, None, 0.0)
    assert [round(got[c].risk, 7) for c in (10.0, 20.0)] == [0.75, 0.25]
    assert got[40.0].own_fraud_rate is None and got[40.0].risk == pytest.approx(1 / 3)
    assert network_risk(txns.limit(0), sessions).collect() == []


def test_combinations_by_hand(spark):
    rows = [(i, float(i), 20 - i, int(i >= 19)) for i in range(1, 21)] + [(21, None, None, 0)]
    df = spark.createDataFrame(rows, "TransactionID long, a double, b long, isFraud int")
    signals = {"large": (F.col("a"), HIGH), "few": (F.col("b"), LOW), "none": (F.lit(None).cast("double"), HIGH)}
    got = {r.signals: tuple(r)[1:] for r in signal_combinations(df, signals).collect()}
    # Of 20 values, ranks 1 and 2 are the bottom decile and ranks 19 and 20 the top one.
    assert got == {
        "few": (2, 2, 1.0, 2 / 21), "large": (2, 2, 1.0, 2 / 21), "none": (0, 0, None, 2 / 21),
        "few+large": (2, 2, 1.0, 1.0), "few+none": (0, 0, None, 1.0), "large+none": (0, 0, None, 1.0),
        "few+large+none": (0, 0, None, 1.0)}

"""History as of a moment, bursts and domain corrections, against plain loops over small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.operators.bursts import activity_bursts
from riskflow.operators.domains import domain_corrections
from riskflow.sources.tables import conform_transactions


def made_up_transactions(n=400, seconds=30_000):
    """(id, time, card, channel, domain, label); many share a second, and a third have one card and channel."""
    random_ = random.Random(6)
    return [(i, random_.randrange(0, seconds, 50), random_.choice([1.0, 1.0, 2.0, 3.5, None, float("nan")]),
             random_.choice(["p2p", "p2p", "card", None]), random_.choice([" A.com", "a.com", "b.com", "  ", None]),
             random_.choice([0, 0, 1, None])) for i in range(n)]


def frame(spark, rows):
    schema = "TransactionID long, TransactionDT long, card1 double, channel string, P_emaildomain string, isFraud int"
    return conform_transactions(spark.createDataFrame(rows, schema), labelled=True).repartition(5)


def rate(labels):
    known = [x for x in labels if x is not None]
    return sum(known) / len(known) if known else None


def test_bursts_end_after_a_pause(spark):
    rows = made_up_transactions(150, 400_000)
    txns = frame(spark, rows).withColumn("ratio", F.when(F.col(cfg.KEY) % 3 > 0, F.col(cfg.KEY) * 0.5))
    got = {(r.card1, r.burst_start): tuple(r)[2:] for r in activity_bursts(txns, "ratio").collect()}
    expected = {}
    for card in (1.0, 2.0, 3.5):
        burst = []
        for r in [*sorted((r for r in rows if r[2] == card), key=lambda r: r[1]), None]:
            if burst and (r is None or r[1] - burst[-1][1] > 3600):
                fraud = rate([b[5] for b in burst])
                expected[card, burst[0][1]] = (burst[-1][1] - burst[0][1], len(burst), sum(b[0] * 0.5 for b in burst if b[0] % 3),
                                               fraud if fraud is None else pytest.approx(fraud))
                burst = []
            burst.append(r)
    assert got == expected


def test_misspelt_domains_end_at_the_common_one(spark):
    uses = {"mail.com": 1000, "mial.com": 90, "mail.con": 100, "mai.con": 9, "nail.com": 100, "other.org": 3, "üail.com": 1, "x": 1, "mail.comm.x": 1}
    rows = [(f" {d.upper()}" if i % 2 else d,) for d, n in uses.items() for i in range(n)] + [(None,), ("  ",)]
    txns = spark.createDataFrame(rows, "P_emaildomain string").withColumn("R_emaildomain", F.lit(None).cast("string"))
    got = {r.domain: (r.uses, r.corrected_domain) for r in domain_corrections(txns).collect()}
    end = {"mial.com": "mail.com", "mail.con": "mail.com", "mai.con": "mail.com", "nail.com": "mail.com", "üail.com": "mail.com"}
    assert got == {d: (n, end.get(d, d)) for d, n in uses.items()}

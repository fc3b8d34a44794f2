"""Fraud risk that spreads between card accounts through the devices they share.

A device is as risky as the accounts seen on it, and an account is half as
risky as its own record and half as its devices. The risks that satisfy both
are the solution of one linear system over the (card, device) links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.operators.graph import clean_device
from riskflow.session import fits_broadcast, materialize

# The system's matrix has its eigenvalues between these: an account keeps half of its risk to itself.
_LEAST, _MOST = 0.5, 1.0


def _weighted_mean(links: DataFrame, risks: DataFrame, of: str, to: str, out: str) -> DataFrame:
    """Per ``to``, the mean risk of the ``of`` nodes on its links."""
    small = F.broadcast(risks) if fits_broadcast(risks) else risks
    return links.join(small, of).groupBy(to).agg((F.sum(F.col("n") * F.col("risk")) / F.sum("n")).alias(out))


def network_risk(txns: DataFrame, sessions: DataFrame, card: str = "card1", tolerance: float = 1e-8) -> DataFrame:
    """Per card account: its links, own fraud rate, the mean risk of its devices, and its risk.

    ``txns`` holds labelled and unlabelled rows together. A link is a transaction
    on a device, however many sessions say so. An account without labelled
    transactions counts with the overall fraud rate as its own.

    Chebyshev iteration solves the system in about a dozen rounds, where plain
    substitution would halve the error each time and take twice as many. A round
    is two joins and two grouped means over counted (card, device) pairs, and is
    checkpointed. The largest change that a further substitution would make
    bounds the error: all risks are within ``tolerance`` when the loop ends.
    """
    devices = sessions.select(cfg.KEY, clean_device().alias("device")).where(F.col("device").isNotNull())
    known = txns.where(F.col(card).isNotNull()).withColumn("card", F.col(card) + F.lit(0.0))  # -0.0 is 0.0
    links = materialize(known.select(cfg.KEY, "card").join(devices, cfg.KEY).distinct().groupBy("card", "device").agg(
        F.count(F.lit(1)).alias("n")))
    overall = txns.agg(F.avg(cfg.LABEL).alias("overall"))
    cards = known.groupBy("card").agg(F.avg(cfg.LABEL).alias("own_fraud_rate")).crossJoin(F.broadcast(overall))
    own = F.coalesce("own_fraud_rate", "overall")
    state = materialize(cards.join(links.groupBy("card").agg(F.sum("n").alias("links")), "card", "left").select(
        "card", "own_fraud_rate", F.coalesce("links", F.lit(0)).alias("links"), own.alias("own"), own.alias("risk"),
        F.lit(0.0).alias("step")))

    centre, spread = (_MOST + _LEAST) / 2, (_MOST - _LEAST) / 2
    length, keep = 1 / centre, 0.0
    while True:
        on_devices = materialize(_weighted_mean(links, state.select("card", "risk"), "card", "device", "risk"))
        from_devices = _weighted_mean(links, on_devices, "device", "card", "device_risk")
        joined = state.join(from_devices, "card", "left")
        substituted = F.when(F.col("device_risk").isNull(), F.col("own")).otherwise((F.col("own") + F.col("device_risk")) / 2)
        current = materialize(joined.withColumn("substituted", substituted))
        change = current.agg(F.max(F.abs(F.col("substituted") - F.col("risk")))).first()[0]
        if change is None or change <= tolerance / 4:
            return current.select(F.col("card").alias(card), "links", "own_fraud_rate", "device_risk",
                                  F.col("substituted").alias("risk"))
        step = F.col("substituted") - F.col("risk") + F.lit(keep) * F.col("step")
        state = current.select("card", "own_fraud_rate", "links", "own", (F.col("risk") + F.lit(length) * step).alias("risk"),
                               step.alias("step"))
        keep = (spread * length) ** 2 / (2 if keep == 0 else 4)
        length = 1 / (centre - keep / length)

"""Bursts of activity: runs of one card's transactions without a longer pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow import config as cfg

HOUR = 3600
# Slots of time as multiples of the pause. Within a slot a card has at most this many bursts and one.
_PAUSES_PER_SLOT = 4


def activity_bursts(txns: DataFrame, measure: str, card: str = "card1", pause: int = HOUR, label: str = cfg.LABEL) -> DataFrame:
    """Per burst of a card: start, length, transactions, total of ``measure`` and fraud rate of its labelled rows.

    A transaction continues the burst of the card's previous one if it comes at
    most ``pause`` seconds later. Rows without a card are left out, a NULL
    measure adds nothing and a NULL label does not count.

    Bursts are first cut within slots of time, which divides a hot card, and
    then joined where one slot's last burst runs on into the next.
    """
    rows = txns.where(F.col(card).isNotNull()).select(
        F.col(card).alias("card"), F.floor(F.col(cfg.TIME) / (pause * _PAUSES_PER_SLOT)).alias("slot"),
        F.col(cfg.TIME).alias("start"), F.col(cfg.TIME).alias("end"), F.lit(1).cast("bigint").alias("txns"),
        F.coalesce(F.col(measure), F.lit(0.0)).alias("total"), F.when(F.col(label) == 1, 1).otherwise(0).alias("frauds"),
        F.when(F.col(label).isNotNull(), 1).otherwise(0).alias("labelled"))
    found = _joined(_joined(rows, ["card", "slot"], pause), ["card"], pause)
    return found.select(
        F.col("card").alias(card), F.col("start").alias("burst_start"), (F.col("end") - F.col("start")).alias("length_seconds"),
        "txns", F.col("total").alias("amount_ratio_total"),
        F.try_divide(F.col("frauds").cast("double"), F.nullif("labelled", F.lit(0))).alias("fraud_rate"))


def _joined(parts: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """One row for each run of parts that follow each other within ``pause``, in order of their start."""
    ordered = Window.partitionBy(*keys).orderBy("start", "end")
    apart = F.coalesce(F.col("start") - F.lag("end").over(ordered) > pause, F.lit(True)).cast("int")
    run = F.sum("_apart").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return parts.withColumn("_apart", apart).withColumn("_run", run).groupBy(*keys, "_run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        *[F.sum(c).alias(c) for c in ("txns", "total", "frauds", "labelled")]).drop("_run")

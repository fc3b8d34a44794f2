"""Rolling per-account velocity: transactions and amount of the same card in the previous 24 hours.

Time is cut into short slots, a whole number of which make up the window. What
lies in the window before a row is then the end of the window's oldest slot, the
whole slots after it, and the start of the row's own slot. The two ends are
running totals within one (card, slot), the middle comes from a small table of
slot totals. So a hot card is divided by slot, the work grows with its rows and
not with their square, and totals are only ever added: nothing in the window
gives exactly 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.functions.columns import nan_to_null

DAY = 86400
# About how many slots the window has.
SLOTS = 96


def rolling_card_velocity(txns: DataFrame, card: str = "card1", window_seconds: int = DAY) -> DataFrame:
    """Per row: earlier same-card rows within the window, their amount, and seconds since the previous row.

    Earlier rows are those of the same card with time in [t - window, t), or at
    time t with a smaller key. A NULL card matches no row; keys are unique.
    """
    slot = next(n for n in range(max(1, window_seconds // SLOTS), window_seconds + 1) if window_seconds % n == 0)
    slots = window_seconds // slot
    base = txns.select(cfg.KEY, F.col(card).alias("_card"), F.col(cfg.TIME).alias("_t"),
                       F.coalesce(nan_to_null(F.col(cfg.AMOUNT)), F.lit(0.0)).alias("_amt"))
    carded = base.where(F.col("_card").isNotNull()).withColumn("_slot", F.floor(F.col("_t") / slot))

    before = Window.partitionBy("_card", "_slot").orderBy("_t", cfg.KEY)
    so_far = before.rowsBetween(Window.unboundedPreceding, -1)
    start = carded.select(cfg.KEY, "_card", "_slot", "_t", F.count(F.lit(1)).over(so_far).alias("_n"),
                          F.coalesce(F.sum("_amt").over(so_far), F.lit(0.0)).alias("_sum"),
                          F.lag("_t").over(before).alias("_prev"))

    # Each row asks the window's oldest slot for what happened there at the window's first second or later.
    asked = carded.select(cfg.KEY, "_card", (F.col("_slot") - slots).alias("_slot"), (F.col("_t") - window_seconds).alias("_t"),
                          F.lit(0.0).alias("_amt"), F.lit(0).alias("_counts"))
    backwards = Window.partitionBy("_card", "_slot").orderBy(F.desc("_t"), F.desc("_counts")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    end = carded.withColumn("_counts", F.lit(1)).unionByName(asked).select(
        cfg.KEY, "_counts", F.sum("_counts").over(backwards).alias("_n_end"), F.sum("_amt").over(backwards).alias("_sum_end")
    ).where(F.col("_counts") == 0).drop("_counts")

    by_slot = Window.partitionBy("_card").orderBy("_slot")
    between = by_slot.rangeBetween(1 - slots, -1)
    middle = carded.groupBy("_card", "_slot").agg(
        F.count(F.lit(1)).alias("_in_slot"), F.sum("_amt").alias("_slot_sum"), F.max("_t").alias("_last")).select(
        "_card", "_slot", F.coalesce(F.sum("_in_slot").over(between), F.lit(0)).alias("_n_mid"),
        F.coalesce(F.sum("_slot_sum").over(between), F.lit(0.0)).alias("_sum_mid"),
        F.lag("_last").over(by_slot).alias("_prior"))

    carded_out = start.join(middle, ["_card", "_slot"]).join(end, cfg.KEY).select(
        cfg.KEY, (F.col("_n") + F.col("_n_mid") + F.col("_n_end")).cast("bigint").alias("card_txn_24h"),
        (F.col("_sum") + F.col("_sum_mid") + F.col("_sum_end")).cast("double").alias("card_amount_24h"),
        (F.col("_t") - F.coalesce("_prev", "_prior")).cast("bigint").alias("seconds_since_prev"))
    no_card = base.where(F.col("_card").isNull()).select(
        cfg.KEY, F.lit(0).cast("bigint").alias("card_txn_24h"), F.lit(0.0).alias("card_amount_24h"),
        F.lit(None).cast("bigint").alias("seconds_since_prev"))
    return carded_out.unionByName(no_card)

"""Fitted lookups: amount medians and categorical value shares.

Both are fitted once on labelled rows and stored as small long-format tables,
``(level, group_value, median_amount, n)`` and ``(column_name, value, n,
share)``. Applying them is a left join, so a stream or a batch uses the same
code; the optimizer broadcasts the lookup when its measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.functions.features import ratio_to
from riskflow.operators.ordering import exact_medians
from riskflow.session import fits_broadcast, materialize_small

MEDIAN_LEVELS = ("country", "channel")


def fit_amount_medians(txns: DataFrame, levels: Sequence[str] = MEDIAN_LEVELS) -> DataFrame:
    """Exact interpolated median amount: globally and per non-NULL value of each level column.

    One row per (level, group_value); the global row has a NULL group_value.
    ``n`` counts all of the group's rows, ``median_amount`` only non-missing
    amounts (NULL when there are none). All levels go through one long table,
    so the medians share one distributed selection.
    """
    parts = [txns.select(F.lit("global").alias("level"), F.lit(None).cast("string").alias("group_value"),
                         F.col(cfg.AMOUNT).alias("amount"))]
    for level in levels:
        parts.append(
            txns.where(F.col(level).isNotNull()).select(
                F.lit(level).alias("level"), F.col(level).cast("string").alias("group_value"),
                F.col(cfg.AMOUNT).alias("amount"))
        )
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    counts = long.groupBy("level", "group_value").agg(F.count(F.lit(1)).alias("n"))
    medians = exact_medians(long, "amount", ["level", "group_value"], out="median_amount")
    cond = (counts["level"] == medians["level"]) & counts["group_value"].eqNullSafe(medians["group_value"])
    fitted = counts.join(medians, cond, "left").select(
        counts["level"], counts["group_value"], medians["median_amount"], counts["n"].cast("bigint").alias("n")
    )
    return materialize_small(fitted)


def fit_category_frequencies(txns: DataFrame, columns: Sequence[str] = tuple(cfg.CATEGORICAL_COLS)) -> DataFrame:
    """Share of each value (NULL included) of each categorical column among all rows.

    One ``unpivot`` and one ``groupBy`` cover every column; shares of a column
    sum to 1. The fitted table is bounded by the number of distinct values and
    is checkpointed, like the medians.
    """
    long = txns.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    total = txns.agg(F.count(F.lit(1)).alias("_total"))
    fitted = counts.crossJoin(F.broadcast(total)).select(
        "column_name", "value", F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.col("_total")).cast("double").alias("share"),
    )
    return materialize_small(fitted)


def lookup_group_median(df: DataFrame, medians: DataFrame, group_col: str, out: str,
                        broadcast: bool | None = None) -> DataFrame:
    """Add ``out``: the fitted median of the row's ``group_col`` value.

    An unseen or NULL group, or a group whose median is NULL, takes the global
    median. The lookup is broadcast when its size is within the bound.
    """
    if broadcast is None:
        broadcast = fits_broadcast(medians)
    level = medians.where(F.col("level") == group_col).select(
        F.col("group_value").alias(f"_gv_{out}"), F.col("median_amount").alias(f"_gm_{out}")
    )
    level = F.broadcast(level) if broadcast else level
    glob = medians.where(F.col("level") == "global").select(F.col("median_amount").alias(f"_glob_{out}"))
    joined = df.join(level, df[group_col].cast("string") == level[f"_gv_{out}"], "left")
    # The global row is a single row by construction, so broadcasting it is bounded.
    joined = joined.crossJoin(F.broadcast(glob))
    return joined.withColumn(out, F.coalesce(F.col(f"_gm_{out}"), F.col(f"_glob_{out}"))).drop(
        f"_gv_{out}", f"_gm_{out}", f"_glob_{out}"
    )


def amount_features(df: DataFrame, medians: DataFrame) -> DataFrame:
    """Log amount and amount relative to the fitted country and channel medians."""
    from riskflow.functions.features import log_amount

    small = fits_broadcast(medians)
    out = lookup_group_median(df, medians, cfg.COUNTRY, "_country_median", small)
    out = lookup_group_median(out, medians, cfg.CHANNEL, "_channel_median", small)
    return (
        out.withColumn("log_transaction_amount", log_amount())
        .withColumn("amount_vs_country_median", ratio_to(cfg.AMOUNT, F.col("_country_median")))
        .withColumn("amount_vs_channel_median", ratio_to(cfg.AMOUNT, F.col("_channel_median")))
        .drop("_country_median", "_channel_median")
    )


def frequency_encode(df: DataFrame, frequencies: DataFrame,
                     columns: Sequence[str] = tuple(cfg.CATEGORICAL_COLS)) -> DataFrame:
    """Add ``<c>_freq`` per categorical column: the value's fitted share, 0 if unseen.

    A NULL value matches the fitted share of NULL (a null-safe join). The
    lookups are broadcast when the fitted table is within the size bound.
    """
    out = df
    small = fits_broadcast(frequencies)
    for c in columns:
        lookup = frequencies.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_fv_{c}"), F.col("share").alias(f"_fs_{c}")
        )
        lookup = F.broadcast(lookup) if small else lookup
        out = out.join(lookup, out[c].cast("string").eqNullSafe(lookup[f"_fv_{c}"]), "left")
        out = out.withColumn(f"{c}_freq", F.coalesce(F.col(f"_fs_{c}"), F.lit(0.0))).drop(f"_fv_{c}", f"_fs_{c}")
    return out


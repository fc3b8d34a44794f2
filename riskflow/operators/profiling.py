"""Exploratory profiling of labelled transactions: segment rates, deciles, ranks and audits.

These are the behavioural-signal tables an analyst reads before modelling:
fraud rate by channel and by value decile, class-conditional medians, key and
leakage audits. Global orderings go through :mod:`riskflow.operators.ordering`,
so none of them sorts a whole table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.functions.columns import bucket_by_edges
from riskflow.functions.features import ratio_to
from riskflow.operators.ordering import (
    column_medians,
    decile_of_rank,
    exact_medians,
    nth_values,
    row_rank,
    running_total,
)
from riskflow.session import fits_broadcast, materialize
from riskflow.operators.references import fit_amount_medians, lookup_group_median

DECILES = 10


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left") -> DataFrame:
    """Null-safe equi-join on same-named columns, keeping the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def segment_fraud_rate(txns: DataFrame, by: str = cfg.CHANNEL) -> DataFrame:
    """Per non-NULL ``by`` value: rows, fraud rate and exact median amount, highest rate first."""
    rows = txns.where(F.col(by).isNotNull())
    stats = rows.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.col(cfg.LABEL).cast("double")).alias("fraud_rate"),
    )
    medians = exact_medians(rows.select(by, cfg.AMOUNT), cfg.AMOUNT, [by], out="amount_median")
    return _join_on(stats, medians, [by]).select(by, "n", "fraud_rate", "amount_median").orderBy(
        F.col("fraud_rate").desc(), F.col(by).asc()
    )


def channel_risk_slice(txns: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per channel: fraud rate, median amount, mean amount-to-country-median ratio, mean sessions.

    The ratio uses medians fitted on the same rows, with the global median for a
    NULL country; the session count is the number of session rows of the
    transaction (0 without any). One distributed median selection fits the
    global, per-country and per-channel medians together.
    """
    medians = fit_amount_medians(txns, levels=(cfg.COUNTRY, cfg.CHANNEL))
    with_median = lookup_group_median(txns, medians, cfg.COUNTRY, "_country_median")
    with_ratio = with_median.withColumn("_ratio", ratio_to(cfg.AMOUNT, F.col("_country_median")))
    per_txn = sessions.groupBy(cfg.KEY).agg(F.count(F.lit(1)).alias("_sessions"))
    rows = with_ratio.where(F.col(cfg.CHANNEL).isNotNull()).join(per_txn, cfg.KEY, "left")
    stats = rows.groupBy(cfg.CHANNEL).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.col(cfg.LABEL).cast("double")).alias("fraud_rate"),
        F.avg("_ratio").alias("mean_amount_ratio"),
        F.avg(F.coalesce(F.col("_sessions"), F.lit(0)).cast("double")).alias("mean_session_count"),
    )
    channel_medians = medians.where(F.col("level") == cfg.CHANNEL).select(
        F.col("group_value").alias(cfg.CHANNEL), F.col("median_amount").alias("amount_median"))
    return stats.join(channel_medians, cfg.CHANNEL, "left").select(
        cfg.CHANNEL, "n", "fraud_rate", "amount_median", "mean_amount_ratio", "mean_session_count"
    )


def ratio_to_own_median(txns: DataFrame, groups: Sequence[str] = (cfg.COUNTRY, cfg.CHANNEL)) -> DataFrame:
    """Per row, amount over the exact median amount of its own group in the same table.

    NULL when the group key is NULL, the median is NULL or 0, or the amount is
    missing; there is no global fallback. The medians are computed as an
    aggregate joined back on the group key rather than a window partitioned by
    it, so a group with a third of all rows still spreads over many tasks.
    """
    out = txns
    for g in groups:
        med = exact_medians(txns.where(F.col(g).isNotNull()).select(g, cfg.AMOUNT), cfg.AMOUNT, [g],
                            out=f"_own_{g}")
        med = materialize(med)
        out = out.join(F.broadcast(med) if fits_broadcast(med) else med, g, "left")
        out = out.withColumn(f"amt_vs_{g}_median", ratio_to(cfg.AMOUNT, F.col(f"_own_{g}"))).drop(f"_own_{g}")
    return out


def rank_deciles(df: DataFrame, value: str, key: str = cfg.KEY, out: str = "decile",
                 keep: Sequence[str] = ()) -> DataFrame:
    """Equal-count decile (0-9) of non-NULL ``value``, ranked by (value, key); NULL values are dropped.

    Returns key, value, ``out`` and ``keep`` columns.
    """
    rows = df.where(F.col(value).isNotNull()).select(key, value, *keep)
    n = rows.count()
    ranked = row_rank(rows, [value, key], out="_rank", n=n)
    return ranked.withColumn("_n", F.lit(n).cast("bigint")).select(
        key, value, *keep, decile_of_rank("_rank", "_n").alias(out)
    )


def decile_lift(df: DataFrame, value: Column, label: str = cfg.LABEL) -> DataFrame:
    """Per decile of ``value``: rows, fraud rate, and min, exact median and max of the value."""
    rows = df.select(cfg.KEY, label, value.cast("double").alias("value"))
    # The medians read the deciles several times, so the rows are ranked once and kept.
    dec = materialize(rank_deciles(rows, "value", keep=(label,)).select("decile", "value", label))
    stats = dec.groupBy("decile").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.col(label).cast("double")).alias("fraud_rate"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
    )
    medians = exact_medians(dec, "value", ["decile"], out="value_median")
    return stats.join(medians, "decile", "left").select(
        "decile", "n", "fraud_rate", "value_min", "value_median", "value_max"
    )


def percentile_rank(df: DataFrame, value: str, key: str = cfg.KEY, prefix: str = "pct_rank") -> DataFrame:
    """Average-rank percentile of ``value`` in both directions: (rows before + (ties + 1)/2) / n.

    Computed from a per-value count table and one running total over distinct
    values, then joined back, so ties never need a row-level sort. NULL values
    get NULL.
    """
    present = df.where(F.col(value).isNotNull())
    counts = present.groupBy(value).agg(F.count(F.lit(1)).alias("_ties"))
    totals = present.agg(F.count(F.lit(1)).alias("_n"))
    cum = running_total(counts, [value], "_cum", weight="_ties")
    cum = cum.crossJoin(F.broadcast(totals))
    half = (F.col("_ties") + F.lit(1)) / F.lit(2.0)
    ranks = cum.select(
        F.col(value).alias("_v"),
        ((F.col("_cum") - F.col("_ties") + half) / F.col("_n")).alias(f"{prefix}_asc"),
        ((F.col("_n") - F.col("_cum") + half) / F.col("_n")).alias(f"{prefix}_desc"),
    )
    return df.join(ranks, df[value] == ranks["_v"], "left").select(key, f"{prefix}_asc", f"{prefix}_desc")


def portfolio_baseline(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Row counts, fraud count and rate, time ranges, and whether the later period starts after."""
    lab = labelled.agg(
        F.count(F.lit(1)).cast("bigint").alias("train_rows"),
        F.count(F.when(F.col(cfg.LABEL) == 1, 1)).cast("bigint").alias("fraud_count"),
        F.min(cfg.TIME).alias("train_dt_min"),
        F.max(cfg.TIME).alias("train_dt_max"),
    )
    unl = unlabelled.agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.min(cfg.TIME).alias("test_dt_min"),
        F.max(cfg.TIME).alias("test_dt_max"),
    )
    return lab.crossJoin(unl).select(
        "train_rows", "test_rows", "fraud_count",
        F.try_divide(F.col("fraud_count").cast("double"), F.col("train_rows")).alias("fraud_rate"),
        F.col("train_dt_min").cast("bigint").alias("train_dt_min"),
        F.col("train_dt_max").cast("bigint").alias("train_dt_max"),
        F.col("test_dt_min").cast("bigint").alias("test_dt_min"),
        F.col("test_dt_max").cast("bigint").alias("test_dt_max"),
        (F.col("test_dt_min") > F.col("train_dt_max")).alias("test_after_train"),
    )


def review_flag_audit(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Per table and review-flag value (NULL its own group): rows, share, and fraud rate where labelled."""
    def part(df: DataFrame, name: str, labelled_table: bool) -> DataFrame:
        total = df.agg(F.count(F.lit(1)).alias("_total"))
        rate = F.avg(F.col(cfg.LABEL).cast("double")) if labelled_table else F.lit(None).cast("double")
        grouped = df.groupBy(F.col(cfg.REVIEW_FLAG).alias("flag_value")).agg(
            F.count(F.lit(1)).cast("bigint").alias("n"), rate.alias("fraud_rate"))
        return grouped.crossJoin(F.broadcast(total)).select(
            F.lit(name).alias("source_table"), "flag_value", "n",
            (F.col("n") / F.col("_total")).alias("share"), "fraud_rate")

    return part(labelled, "txn_train", True).unionByName(part(unlabelled, "txn_test", False))


def numeric_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric ``columns`` into (feature, value) rows, values as double."""
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(keep), list(columns), "feature", "value"
    )


def feature_class_profile(labelled: DataFrame, columns: Sequence[str] = tuple(cfg.NUMERIC_PROFILE_COLS)) -> DataFrame:
    """Per numeric column: percent missing and exact medians among legitimate and fraudulent rows.

    The rows stay wide throughout; the result is one row per column.
    """
    columns = list(columns)
    of_class = {(c, k): F.when(F.col(cfg.LABEL) == k, F.col(c)) for c in columns for k in (0, 1)}
    medians = column_medians(labelled, {f"{c} {k}": e for (c, k), e in of_class.items()})
    counts = labelled.agg(F.count(F.lit(1)).alias("n"), *[F.count(c).alias(f"n_{c}") for c in columns]).first()
    if not counts["n"]:
        columns = []
    return labelled.sparkSession.createDataFrame(
        [(c, (counts["n"] - counts[f"n_{c}"]) * 100.0 / counts["n"], medians[f"{c} 0"], medians[f"{c} 1"]) for c in columns],
        "feature string, missing_pct double, legit_median double, fraud_median double")


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and top-level column count of each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def card_reputation(labelled: DataFrame) -> DataFrame:
    """Fraud history per non-NULL card1: rows, frauds, rate, first and last time, amount total.

    A plain aggregate: every function is partial-aggregated, so the hot card1
    value costs one partial row per map task.
    """
    return labelled.where(F.col("card1").isNotNull()).groupBy("card1").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count(F.when(F.col(cfg.LABEL) == 1, 1)).cast("bigint").alias("fraud_count"),
        F.min(cfg.TIME).cast("bigint").alias("first_dt"),
        F.max(cfg.TIME).cast("bigint").alias("last_dt"),
        F.coalesce(F.sum(cfg.AMOUNT), F.lit(0.0)).alias("amount_total"),
    ).select("card1", "n", "fraud_count", (F.col("fraud_count") / F.col("n")).alias("fraud_rate"),
             "first_dt", "last_dt", "amount_total")


def clean_domain(c: str) -> Column:
    """E-mail domain with surrounding white space removed and lower-cased; empty becomes NULL."""
    trimmed = F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def email_domain_profile(labelled: DataFrame, column: str = "P_emaildomain") -> DataFrame:
    """Fraud rate per cleaned domain, with the number of raw spellings that fold into it."""
    return labelled.withColumn("domain", clean_domain(column)).groupBy("domain").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.col(cfg.LABEL).cast("double")).alias("fraud_rate"),
        F.count_distinct(F.col(column)).cast("bigint").alias("raw_variants"),
    )


APPROX_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_amount_quantiles(labelled: DataFrame, qs: Sequence[float] = APPROX_QUANTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate amount quantiles globally and per country, with rank error about 1/accuracy.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so memory does not grow with the data.
    """
    amounts = labelled.where(F.col(cfg.AMOUNT).isNotNull())
    long = amounts.select(F.lit("global").alias("level"), F.lit(None).cast("string").alias("group_value"),
                          cfg.AMOUNT).unionByName(
        amounts.where(F.col(cfg.COUNTRY).isNotNull()).select(
            F.lit("country").alias("level"), F.col(cfg.COUNTRY).alias("group_value"), cfg.AMOUNT))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    sketched = long.groupBy("level", "group_value").agg(
        F.percentile_approx(cfg.AMOUNT, q_arr, accuracy).alias("_amounts"))
    return sketched.select("level", "group_value", F.posexplode("_amounts").alias("_i", "amount")).select(
        "level", "group_value", F.element_at(q_arr, F.col("_i") + 1).alias("q"), "amount")


def decile_starts(n: int) -> list[int]:
    """First 1-based rank of each present decile 1..9 among n ranked rows.

    Rank r (r >= 2) is in decile ceil(10(r-1)/(n-1)) - 1, so decile j holds the
    ranks with j(n-1)/10 < r-1 <= (j+1)(n-1)/10; it is absent when no integer
    lies in that interval.
    """
    if n < 2:
        return []
    out = []
    for j in range(1, 10):
        q = j * (n - 1) // 10
        if (q + 1) * 10 <= (j + 1) * (n - 1) and q + 2 <= n:
            out.append(q + 2)
    return out


def drift_psi(expected: DataFrame, actual: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Population stability index of each column, on deciles of the expected (earlier) table.

    Decile cut points are the smallest expected value of deciles 1..9 (ranked
    by value then key); a value's bin is the number of cut points at or below
    it, and missing values form bin -1. Shares are floored at 0.0001.

    Deciles of n ranked rows start at fixed ranks (decile j starts at rank
    floor(j(n-1)/10) + 2), so the cut points are order statistics: they are
    read from a per-(column, value) count table with one running count per
    column, never ranking rows. They are at most nine fitted scalars per
    column and become a literal comparison tree; bins are then assigned to
    distinct values, not rows.
    """
    columns = list(columns)
    exp_counts = numeric_long(expected, columns).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_c"))
    act_counts = numeric_long(actual, columns).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_c"))
    exp_counts = materialize(exp_counts)
    sizes = {r["feature"]: r["_n"] for r in exp_counts.where(F.col("value").isNotNull()).groupBy("feature").agg(
        F.sum("_c").alias("_n")).collect()}
    starts = {c: decile_starts(n) for c, n in sizes.items()}
    ranks = {c: rs for c, rs in starts.items() if rs}
    found = nth_values(exp_counts, "value", "_c", "feature", ranks) if ranks else {}
    edges = {c: [found[(c, r)] for r in starts.get(c, [])] for c in columns}
    branches = None
    for c in columns:
        e = bucket_by_edges(F.col("value"), sorted(edges.get(c, []))) if edges.get(c) else F.lit(0)
        cond = F.col("feature") == c
        branches = F.when(cond, e) if branches is None else branches.when(cond, e)
    bin_expr = F.when(F.col("value").isNull(), F.lit(-1)).otherwise(branches).cast("int")

    def shares(counts: DataFrame, df: DataFrame, tag: str) -> DataFrame:
        total = df.agg(F.count(F.lit(1)).alias(f"_{tag}_total"))
        per_bin = counts.groupBy("feature", bin_expr.alias("bin")).agg(F.sum("_c").alias(f"_{tag}_n"))
        return per_bin.crossJoin(F.broadcast(total)).select(
            "feature", "bin", (F.col(f"_{tag}_n") / F.col(f"_{tag}_total")).alias(tag))

    both = shares(exp_counts, expected, "e").join(shares(act_counts, actual, "a"), ["feature", "bin"], "full_outer")
    e = F.greatest(F.coalesce("e", F.lit(0.0)), F.lit(0.0001))
    a = F.greatest(F.coalesce("a", F.lit(0.0)), F.lit(0.0001))
    return both.groupBy("feature").agg(
        F.sum((a - e) * F.log(a / e)).alias("psi"),
        F.count(F.lit(1)).cast("int").alias("bins"),
    )


def score_drift(expected: DataFrame, actual: DataFrame, group: str, score: str = "score") -> DataFrame:
    """(group, psi): stability of the score in each group of ``actual`` against all of ``expected``.

    The same index as :func:`drift_psi` for one column, with its cut points and
    expected shares computed once for all groups.
    """
    counts = materialize(expected.groupBy(F.lit(score).alias("feature"), F.col(score).alias("value")).agg(F.count(F.lit(1)).alias("_c")))
    ranks = decile_starts(expected.where(F.col(score).isNotNull()).count())
    cuts = sorted(nth_values(counts, "value", "_c", "feature", {score: ranks}).values()) if ranks else []

    def bin_of(value: str) -> Column:
        return F.when(F.col(value).isNull(), F.lit(-1)).otherwise(bucket_by_edges(F.col(value), cuts) if cuts else F.lit(0))

    # At most eleven bins.
    per_bin = {r["bin"]: r["n"] for r in counts.groupBy(bin_of("value").alias("bin")).agg(F.sum("_c").alias("n")).collect()}
    total = max(sum(per_bin.values()), 1)
    bins = range(-1, len(cuts) + 1)
    found = actual.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), *[
        F.count(F.when(bin_of(score) == b, 1)).alias(f"_b{b + 1}") for b in bins])
    psi = F.lit(0.0)
    for b in bins:
        e, a = max(per_bin.get(b, 0) / total, 0.0001), F.greatest(F.col(f"_b{b + 1}") / F.col("_n"), F.lit(0.0001))
        psi = psi + F.when((F.col(f"_b{b + 1}") > 0) | F.lit(b in per_bin), (a - e) * F.log(a / e)).otherwise(0.0)
    return found.select(group, psi.alias("psi"))

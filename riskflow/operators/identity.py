"""Device-session reductions: the per-transaction session aggregate and its uses.

The session feed has zero, one or many rows per transaction (exact repeats
included). Everything here is one ``groupBy(TransactionID).agg(...)`` whose
aggregates are all partial-aggregated map-side (counts, sums, small sets), so a
transaction with a huge number of sessions still sends only one partial row per
map task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.functions.columns import count_true

# Values a transaction without any session takes in the aggregate columns.
SESSION_DEFAULTS = {
    "session_count": 0,
    "devicetype_unique_count": 0,
    "deviceinfo_unique_count": 0,
    "devicetype_missing_rate": 1.0,
    "deviceinfo_missing_rate": 1.0,
    "id_numeric_missing_rate": 1.0,
    "id_numeric_present_count": 0.0,
}


def _missing_ids() -> Column:
    return count_true([F.col(c).isNull() for c in cfg.ID_NUMERIC_COLS])


def session_state_exprs() -> list[Column]:
    """Mergeable per-transaction state: counts, sums and distinct-value sets.

    Every column combines across increments by summing (or set union), which
    is what lets a stored aggregate absorb new session rows without rereading
    old ones.
    """
    exprs = [
        F.count(F.lit(1)).alias("st_rows"),
        F.collect_set("DeviceType").alias("st_device_types"),
        F.count(F.when(F.col("DeviceType").isNull(), 1)).alias("st_device_type_nulls"),
        F.collect_set("DeviceInfo").alias("st_device_infos"),
        F.count(F.when(F.col("DeviceInfo").isNull(), 1)).alias("st_device_info_nulls"),
        F.sum(_missing_ids()).alias("st_missing_ids"),
    ]
    for c in cfg.ID_NUMERIC_COLS:
        exprs.append(F.sum(c).alias(f"st_sum_{c}"))
        exprs.append(F.count(c).alias(f"st_n_{c}"))
    return exprs


STATE_COLUMNS = (
    ["st_rows", "st_device_types", "st_device_type_nulls", "st_device_infos", "st_device_info_nulls",
     "st_missing_ids"]
    + [f"st_{p}_{c}" for c in cfg.ID_NUMERIC_COLS for p in ("sum", "n")]
)


def session_state(sessions: DataFrame) -> DataFrame:
    """Per-transaction mergeable state of conformed session rows."""
    return sessions.groupBy(cfg.KEY).agg(*session_state_exprs())


def merge_session_state(states: DataFrame) -> DataFrame:
    """Combine several state rows per key into one (sums add, device sets unite)."""
    exprs = []
    for c in STATE_COLUMNS:
        if c in ("st_device_types", "st_device_infos"):
            exprs.append(F.array_distinct(F.flatten(F.collect_list(c))).alias(c))
        else:
            exprs.append(F.sum(c).alias(c))
    return states.groupBy(cfg.KEY).agg(*exprs)


def finalize_session_state(states: DataFrame) -> DataFrame:
    """The 18 session features from mergeable state."""
    n_ids = len(cfg.ID_NUMERIC_COLS)
    rows = F.col("st_rows").cast("double")
    cols = [
        F.col(cfg.KEY),
        F.col("st_rows").cast("bigint").alias("session_count"),
        F.size("st_device_types").cast("bigint").alias("devicetype_unique_count"),
        (F.col("st_device_type_nulls") / rows).alias("devicetype_missing_rate"),
        F.size("st_device_infos").cast("bigint").alias("deviceinfo_unique_count"),
        (F.col("st_device_info_nulls") / rows).alias("deviceinfo_missing_rate"),
        (F.col("st_missing_ids") / (rows * n_ids)).alias("id_numeric_missing_rate"),
        ((rows * n_ids - F.col("st_missing_ids")) / rows).alias("id_numeric_present_count"),
    ]
    cols += [F.try_divide(F.col(f"st_sum_{c}"), F.nullif(F.col(f"st_n_{c}"), F.lit(0)).cast("double"))
             .alias(f"agg_{c}") for c in cfg.ID_NUMERIC_COLS]
    return states.select(*cols)


def aggregate_sessions(sessions: DataFrame) -> DataFrame:
    """One row of 18 session features per transaction that has sessions.

    ``sessions`` must be conformed (NaN already NULL). Distinct device counts
    exclude NULL and compare strings exactly; rates and means are over all of
    the transaction's rows, repeats included. Built as mergeable state plus a
    projection, so the same code serves batch, incremental and stream use.
    """
    return finalize_session_state(session_state(sessions))


def attach_sessions(txns: DataFrame, session_agg: DataFrame) -> DataFrame:
    """Left-join the session aggregate on the key and fill no-session defaults.

    The aggregate has one row per key, so transactions never multiply. Both
    sides grow with the data, so the join strategy is left to the optimizer
    (adaptive execution broadcasts the aggregate only when it is measured small).
    """
    joined = txns.join(session_agg, cfg.KEY, "left")
    return fill_session_defaults(joined)


def fill_session_defaults(df: DataFrame) -> DataFrame:
    """No session: counts 0, missing rates 1; ``agg_id_*`` stay NULL. Adds the presence flags."""
    out = df.fillna({k: v for k, v in SESSION_DEFAULTS.items() if k in df.columns})
    return out.withColumn(
        "has_identity_record", F.when(F.col("session_count") > 0, 1).otherwise(0).cast("int")
    ).withColumn(
        "identity_table_completeness", (F.lit(1.0) - F.coalesce(F.col("id_numeric_missing_rate"), F.lit(1.0)))
    )


def identity_features(txns: DataFrame, sessions: DataFrame) -> DataFrame:
    """Session features of each transaction in ``txns``, with defaults for those without sessions.

    Sessions of other transactions are dropped before aggregating, by a
    semi-join on the key, so the aggregate only covers keys that are scored.
    """
    keys = txns.select(cfg.KEY)
    relevant = sessions.join(keys, cfg.KEY, "left_semi")
    agg = aggregate_sessions(relevant)
    out = attach_sessions(keys, agg)
    return out.select(
        cfg.KEY,
        "session_count",
        "devicetype_unique_count",
        "devicetype_missing_rate",
        "deviceinfo_unique_count",
        "deviceinfo_missing_rate",
        "id_numeric_missing_rate",
        "id_numeric_present_count",
        "has_identity_record",
        "identity_table_completeness",
        *[f"agg_{c}" for c in cfg.ID_NUMERIC_COLS],
    )


def identity_profile(sessions: DataFrame) -> DataFrame:
    """Exploratory per-transaction profile: counts, device diversity, and per-attribute mean and missing rate."""
    exprs = [
        F.count(F.lit(1)).alias("identity_session_count"),
        F.size(F.collect_set("DeviceType")).cast("bigint").alias("device_type_nunique"),
        F.avg(F.col("DeviceType").isNull().cast("double")).alias("device_type_missing_rate"),
        F.size(F.collect_set("DeviceInfo")).cast("bigint").alias("device_info_nunique"),
        F.avg(F.col("DeviceInfo").isNull().cast("double")).alias("device_info_missing_rate"),
    ]
    for c in cfg.ID_NUMERIC_COLS:
        exprs.append(F.avg(c).alias(f"{c}_mean"))
        exprs.append(F.avg(F.col(c).isNull().cast("double")).alias(f"{c}_missing_rate"))
    return sessions.groupBy(cfg.KEY).agg(*exprs)


def identity_key_audit(sessions: DataFrame) -> DataFrame:
    """Rows, distinct transactions, surplus rows and transactions with several sessions."""
    per_key = sessions.groupBy(cfg.KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").cast("bigint").alias("session_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_transactions"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("surplus_rows"),
        F.count(F.when(F.col("_n") >= 2, 1)).cast("bigint").alias("transactions_with_several"),
    ).select(
        F.coalesce("session_rows", F.lit(0).cast("bigint")).alias("session_rows"),
        "distinct_transactions",
        F.coalesce("surplus_rows", F.lit(0).cast("bigint")).alias("surplus_rows"),
        "transactions_with_several",
    )


def identity_coverage(tables: dict[str, DataFrame], sessions: DataFrame) -> DataFrame:
    """Per named transaction table: rows, rows whose key has a session, and the share.

    A left join to the distinct session keys keeps every transaction once,
    however many sessions it has.
    """
    keys = sessions.select(cfg.KEY).distinct().withColumn("_has", F.lit(1))
    parts = []
    for name, txns in tables.items():
        part = (
            txns.select(cfg.KEY)
            .join(keys, cfg.KEY, "left")
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.count("_has").cast("bigint").alias("with_session"),
            )
            .select(
                F.lit(name).alias("source_table"),
                "rows",
                "with_session",
                F.try_divide(F.col("with_session").cast("double"), F.col("rows")).alias("coverage"),
            )
        )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_device(c: str | Column = "DeviceInfo") -> Column:
    """Device string for grouping: lower case, trailing ``build/...`` suffix dropped, trimmed.

    Lower-case copies, trailing blanks and firmware build suffixes of the same
    device then fall together; an empty result is NULL.
    """
    s = F.regexp_replace(F.lower(F.col(c) if isinstance(c, str) else c), r"\s*build/.*$", "")
    s = F.trim(s)
    return F.when(F.length(s) > 0, s)


def device_reputation(txns: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per cleaned device string: labelled transactions seen on it, their fraud count and rate.

    A transaction counts once per device however many sessions link them.
    Distinct (device, transaction) pairs are formed before the join, so exact
    repeats and multi-session transactions shrink map-side, and the pair
    shuffle hashes on both columns: a device on a third of all sessions still
    spreads over many tasks. The per-device counts are partial-aggregated.
    """
    pairs = (
        sessions.select(clean_device().alias("device"), cfg.KEY)
        .where(F.col("device").isNotNull())
        .distinct()
    )
    linked = pairs.join(txns.select(cfg.KEY, cfg.LABEL, cfg.AMOUNT), cfg.KEY, "inner")
    return (
        linked.groupBy("device")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_transactions"),
            F.count(F.when(F.col(cfg.LABEL) == 1, 1)).cast("bigint").alias("fraud_count"),
            F.avg(F.col(cfg.LABEL).cast("double")).alias("fraud_rate"),
            F.coalesce(F.sum(cfg.AMOUNT), F.lit(0.0)).cast("double").alias("amount_total"),
        )
        .orderBy(F.col("fraud_count").desc(), F.col("n_transactions").desc(), F.col("device").asc())
    )

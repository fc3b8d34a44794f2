"""Which risk signals say more together than apart."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.operators.ordering import nth_values
from riskflow.session import materialize, materialize_small

HIGH, LOW = "high", "low"


def tail_limits(df: DataFrame, signals: Mapping[str, tuple[Column, str]]) -> dict[str, float | None]:
    """Per signal, the smallest value of the top decile (HIGH) or the largest of the bottom one (LOW).

    Deciles are those of :func:`riskflow.operators.ordering.decile_of_rank`. The
    limit is None where the decile has no rows.
    """
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("signal"), value.cast("double").alias("value")) for name, (value, _) in signals.items()
    ])).alias("v")).select("v.*").where(F.col("value").isNotNull())
    counted = materialize(values.groupBy("signal", "value").agg(F.count(F.lit(1)).alias("n")))
    totals = {r["signal"]: r["n"] for r in counted.groupBy("signal").agg(F.sum("n").alias("n")).collect()}
    ranks = {name: 2 + 9 * (n - 1) // 10 if signals[name][1] == HIGH else 1 + (n - 1) // 10 for name, n in totals.items()}
    found = nth_values(counted, "value", "n", "signal", {s: [r] for s, r in ranks.items()}) if ranks else {}
    return {name: found.get((name, ranks.get(name))) for name in signals}


def signal_combinations(df: DataFrame, signals: Mapping[str, tuple[Column, str]], label: str = cfg.LABEL) -> DataFrame:
    """Per non-empty set of signals: rows that show all of them, their fraud, and the best rate among its parts.

    A signal is a value and the end of its distribution that is risky (HIGH or
    LOW): a row shows it when its value reaches into that end's decile, so equal
    values are treated alike. The parts of a set are the sets with one signal
    fewer; that of a single signal is the whole table. One pass counts the rows of each exact
    pattern, and the sets are sums over those few counts.
    """
    names = sorted(signals)
    limits = tail_limits(df, signals)

    def shown(name: str) -> Column:
        value, end = signals[name]
        limit = F.lit(limits[name]).cast("double")
        return F.coalesce(value >= limit if end == HIGH else value <= limit, F.lit(False))

    pattern = reduce(lambda a, b: a + b, [F.when(shown(name), 1 << i).otherwise(0) for i, name in enumerate(names)])
    patterns = df.groupBy(pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(label) == 1, 1)).alias("fraud"))
    sets = df.sparkSession.range(1 << len(names)).select(F.col("id").cast("int").alias("set"))
    whole = F.col("set").bitwiseAND(F.col("pattern")) == F.col("set")
    totals = materialize_small(sets.join(F.broadcast(patterns), whole, "left").groupBy("set").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("n"), F.coalesce(F.sum("fraud"), F.lit(0)).alias("fraud_count")).withColumn(
        "fraud_rate", F.try_divide("fraud_count", "n")))
    without_one = F.explode(F.array(*[F.col("set").bitwiseAND(~(1 << i)) for i in range(len(names))])).alias("part")
    parts = totals.select("set", without_one).where(F.col("part") != F.col("set")).join(
        totals.select(F.col("set").alias("part"), "fraud_rate"), "part").groupBy("set").agg(
        F.max("fraud_rate").alias("best_part_rate"))
    label_of = F.concat_ws("+", *[F.when(F.col("set").bitwiseAND(1 << i) != 0, name) for i, name in enumerate(names)])
    return totals.join(parts, "set").select(label_of.alias("signals"), "n", "fraud_count", "fraud_rate", "best_part_rate")

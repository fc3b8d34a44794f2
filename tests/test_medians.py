"""Exact medians by brackets: ties, NULL groups, hot values, and medians that the first bracket misses."""

import statistics
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from riskflow.operators import ordering


def groups(spark):
    random_ = random.Random(4)
    rows = [("ties", float(v)) for v in (1, 1, 2, 2, 2, 9)] + [(None, 5.0), (None, 8.0), ("one", 3.0), ("none", None)]
    rows += [("hot", 7.0)] * 3000 + [("hot", float(i)) for i in range(2000)]
    rows += [("wide", random_.lognormvariate(0, 9)) for _ in range(25_000)] + [("halves", v) for v in [0.0] * 500 + [1.0] * 500]
    random_.shuffle(rows)
    return rows, spark.createDataFrame(rows, "g string, v double").repartition(7)


def expected(rows):
    return {g: median(v for k, v in rows if k == g and v is not None) for g in {k for k, v in rows if v is not None}}


@pytest.mark.parametrize("brackets", [None, (1e-9, 1e-9, 0.5)])
def test_medians_per_group(spark, monkeypatch, brackets):
    if brackets:  # so narrow that even counts have one middle value outside
        monkeypatch.setattr(ordering, "_BRACKETS", brackets)
    rows, table = groups(spark)
    assert {r.g: r.m for r in ordering.exact_medians(table, "v", ["g"], "m").collect()} == expected(rows)
    assert [r.median for r in ordering.exact_medians(table, "v").collect()] == [median(v for _, v in rows if v is not None)]
    assert ordering.exact_medians(table.where("false"), "v", ["g"]).count() == 0


@pytest.mark.parametrize("brackets", [None, (1e-9, 1e-9, 0.5)])
def test_medians_of_many_columns(spark, monkeypatch, brackets):
    if brackets:
        monkeypatch.setattr(ordering, "_BRACKETS", brackets)
    rows, table = groups(spark)
    wide = {g: F.when(F.col("g") == g, F.col("v")) for g in ("ties", "one", "none", "hot", "wide", "halves")}
    assert ordering.column_medians(table, wide) == {g: expected(rows).get(g) for g in wide}
    assert ordering.column_medians(table.where("false"), ["v"]) == {"v": None}


def test_column_medians_of_any_size_and_sign_without_a_row_per_value(spark, monkeypatch):
    random_ = random.Random(3)
    made = [(random_.uniform(-1, 1) * 10.0 ** random_.randrange(-200, 200), float(random_.randrange(-2, 3)),
             random_.choice([None, -1.5]), None, -0.0 if i % 2 else 8.0) for i in range(1000)]
    table = spark.createDataFrame(made, "a double, b double, c double, d double, e double").repartition(5)
    monkeypatch.setattr(ordering.F, "posexplode", None)
    got = ordering.column_medians(table, table.columns)
    wanted = {name: [v for v in column if v is not None] for name, column in zip("abcde", zip(*made))}
    assert got == {name: statistics.median(v) if v else None for name, v in wanted.items()}

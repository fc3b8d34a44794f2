"""Distributed global order: running totals, row ranks, k-th values and exact medians.

A window ordered over a whole table runs in one task. These helpers keep the
answer exact without that bottleneck: when a table holds more rows than one task
should sort (``riskflow.ordering.rowsPerTask``), rows are cut into contiguous
range buckets by boundaries chosen from a bounded sample, each bucket is
totalled, the running offsets of the (small) bucket table are joined back, and
a window partitioned by bucket finishes the job. Boundaries only affect balance,
never the result, and they are literals, so a recomputed task lands its rows in
the same bucket. Ordering on ``(value, key)`` lets even a single hot value be
split across buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.columns import bucket_by_edges
from riskflow.session import SAMPLE_PER_BUCKET, fits_broadcast, materialize_small, rows_per_task

MAX_BUCKETS = 10_000
_BUCKET = "_range_bucket"


def _order_key(df: DataFrame, cols: Sequence[str]) -> Column:
    if len(cols) == 1:
        return F.col(cols[0])
    return F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(cols)])


def _edge_literal(df: DataFrame, cols: Sequence[str], values: Sequence) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    if len(cols) == 1:
        return F.lit(values[0]).cast(types[cols[0]])
    return F.struct(*[F.lit(v).cast(types[c]).alias(f"k{i}") for i, (c, v) in enumerate(zip(cols, values))])


def _nulls_first(values: tuple) -> tuple:
    return tuple((0, 0) if v is None else (1, v) for v in values)


def bucket_count(n: int, per_task: int) -> int:
    return max(1, min(MAX_BUCKETS, math.ceil(n / max(per_task, 1))))


def range_bucket(df: DataFrame, key_cols: Sequence[str], buckets: int, seed: int = 7) -> Column:
    """An expression giving each row's range bucket (0..buckets-1) over ``key_cols``.

    Boundaries come from a sample of about ``SAMPLE_PER_BUCKET`` rows per bucket,
    so the rows reaching the driver are bounded by the bucket count, not by the
    table. Key columns must be non-null.
    """
    if buckets <= 1:
        return F.lit(0)
    n = df.count()
    fraction = min(1.0, SAMPLE_PER_BUCKET * buckets / max(n, 1))
    rows = df.select(*key_cols).sample(False, fraction, seed).collect()
    sample = sorted((tuple(r) for r in rows), key=_nulls_first)
    if len(sample) < 2:
        return F.lit(0)
    edges = []
    for i in range(1, buckets):
        edge = sample[min(len(sample) - 1, (i * len(sample)) // buckets)]
        if not edges or _nulls_first(edge) > _nulls_first(edges[-1]):
            edges.append(edge)
    if edges and edges[0] == sample[0]:
        edges = edges[1:]
    edge_cols = [_edge_literal(df, key_cols, e) for e in edges]
    return bucket_by_edges(_order_key(df, key_cols), edge_cols)


def running_total(
    df: DataFrame,
    order_cols: Sequence[str],
    out: str,
    weight: str | None = None,
    group_cols: Sequence[str] = (),
    n: int | None = None,
) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``weight`` (1 per row when None).

    The sum runs within each group of ``group_cols`` in ascending ``order_cols``
    order, which should be a total order within a group (include the key).
    Order columns must be non-null.
    """
    return running_totals(df, order_cols, {out: weight}, group_cols, n)


def running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    sums: dict[str, str | None],
    group_cols: Sequence[str] = (),
    n: int | None = None,
) -> DataFrame:
    """Add one inclusive running sum per ``{out: weight}`` entry (weight None counts rows)."""
    weights = {o: (F.col(w) if w else F.lit(1).cast("bigint")) for o, w in sums.items()}
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    spark = df.sparkSession
    if n is None:
        n = df.count()
    buckets = bucket_count(n, rows_per_task(spark))
    frame = (Window.unboundedPreceding, Window.currentRow)
    if buckets <= 1:
        win = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
        win = win.orderBy(*order_cols).rowsBetween(*frame)
        return df.withColumns({o: F.sum(w).over(win) for o, w in weights.items()})

    bucketed = df.withColumn(_BUCKET, range_bucket(df, group_cols + order_cols, buckets))
    totals = bucketed.groupBy(*group_cols, _BUCKET).agg(
        *[F.sum(w).alias(f"_t_{o}") for o, w in weights.items()])
    before = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_o_{c}") for c in group_cols], F.col(_BUCKET).alias("_o_b"),
        *[F.coalesce(F.sum(f"_t_{o}").over(before), F.lit(0)).alias(f"_off_{o}") for o in weights],
    )
    cond = bucketed[_BUCKET] == offsets["_o_b"]
    for c in group_cols:
        cond = cond & bucketed[c].eqNullSafe(offsets[f"_o_{c}"])
    joined = bucketed.join(offsets, cond, "inner")
    win = Window.partitionBy(*group_cols, _BUCKET).orderBy(*order_cols).rowsBetween(*frame)
    result = joined.withColumns({o: F.col(f"_off_{o}") + F.sum(w).over(win) for o, w in weights.items()})
    return result.drop(_BUCKET, "_o_b", *[f"_o_{c}" for c in group_cols], *[f"_off_{o}" for o in weights])


def row_rank(df: DataFrame, order_cols: Sequence[str], out: str = "rank",
             group_cols: Sequence[str] = (), n: int | None = None) -> DataFrame:
    """1-based row number in ascending ``order_cols`` order (a total order)."""
    return running_total(df, order_cols, out, None, group_cols, n)


def kth_row(df: DataFrame, order_cols: Sequence[str], k: int, n: int | None = None) -> tuple | None:
    """The ``order_cols`` values of the k-th row (1-based) in ascending order.

    Only the range bucket that holds rank k is ranked; the others are counted.
    Returns None when the table has fewer than k rows.
    """
    order_cols = list(order_cols)
    if n is None:
        n = df.count()
    if k < 1 or k > n:
        return None
    spark = df.sparkSession
    buckets = bucket_count(n, rows_per_task(spark))
    keyed = df.select(*order_cols)
    if buckets > 1:
        keyed = keyed.withColumn(_BUCKET, range_bucket(keyed, order_cols, buckets))
        counts = sorted((r[0], r[1]) for r in keyed.groupBy(_BUCKET).count().collect())
        before = 0
        for b, c in counts:
            if before + c >= k:
                keyed = keyed.where(F.col(_BUCKET) == b).drop(_BUCKET)
                k -= before
                break
            before += c
    ranked = keyed.withColumn("_k", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order_cols)))
    row = ranked.where(F.col("_k") == k).select(*order_cols).first()
    return tuple(row) if row is not None else None


def decile_of_rank(rank: str, n: str) -> Column:
    """Equal-count decile 0..9 of 1-based rank r among n: max(0, ceil(10(r-1)/(n-1)) - 1).

    Exact integer arithmetic; 0 when n = 1.
    """
    ceil_part = F.expr(f"(10 * ({rank} - 1) + ({n} - 1) - 1) div ({n} - 1)")
    return F.when(F.col(n) <= 1, F.lit(0)).otherwise(F.greatest(F.lit(0), ceil_part - 1)).cast("int")


# Quantile sketches may be off by one rank in this many. The first bracket reaches a little beyond that error; a median
# outside it is looked for in a wider one, and the last holds everything.
_SKETCH_ACCURACY = 1_000
_BRACKETS = (2 / _SKETCH_ACCURACY, 0.02, 0.5)


def _bracket(value: Column, margin: float) -> Column:
    """A value at or below the median and one at or above it, from a sketch of bounded size."""
    return F.percentile_approx(value, F.array(F.lit(0.5 - margin), F.lit(0.5 + margin)), F.lit(_SKETCH_ACCURACY))


def _middle(cells: DataFrame, groups: Sequence[str], below: Column, n: Column) -> DataFrame:
    """(groups, median) from counted values within the brackets; ``below`` counts the values before a group's bracket.

    The median is the mean of the values at ranks (n + 1) div 2 and n div 2 + 1;
    it is NULL where the bracket misses one of them.
    """
    ordered = Window.partitionBy(*groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = cells.withColumn("_to", below + F.sum("_c").over(ordered)).withColumn("_n", n)

    def value_at(rank: str) -> Column:
        at = F.expr(rank)
        return F.max(F.when((F.col("_to") - F.col("_c") < at) & (at <= F.col("_to")), F.col("_v")))

    return ranked.groupBy(*groups).agg(((value_at("(_n + 1) div 2") + value_at("_n div 2 + 1")) / 2).alias("_median"))


def exact_medians(df: DataFrame, value: str, group_cols: Sequence[str] = (), out: str = "median") -> DataFrame:
    """Exact interpolated median of non-null ``value`` per group: one row per group with values.

    A sketch brackets each group's median. One more pass counts the values below
    the bracket and keeps only the distinct ones within it, so no task ever
    holds a group's values, whatever its size. Groups without a non-null value
    give no row; NULL group keys are kept as groups.
    """
    groups = [f"_g{i}" for i in range(len(group_cols))]
    rows = df.where(F.col(value).isNotNull()).select(
        *[F.col(c).alias(g) for c, g in zip(group_cols, groups, strict=True)], F.col(value).cast("double").alias("_v"))
    found = []
    for margin in _BRACKETS:
        brackets = materialize_small(rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), _bracket(F.col("_v"), margin).alias("_b")))
        bracketed = _join_groups(rows, brackets, groups)
        place = F.when(F.col("_v") < F.col("_b")[0], -1).when(F.col("_v") > F.col("_b")[1], 1).otherwise(0)
        cells = bracketed.groupBy(*groups, place.alias("_place"), F.when(place == 0, F.col("_v")).alias("_v")).agg(
            F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"))
        whole = Window.partitionBy(*groups)
        cells = cells.withColumn("_below", F.coalesce(F.sum(F.when(F.col("_place") == -1, F.col("_c"))).over(whole), F.lit(0)))
        medians = materialize_small(_middle(cells.where("_place = 0"), groups, F.col("_below"), F.col("_n")))
        found.append(medians.where(F.col("_median").isNotNull()))
        missed = medians.where(F.col("_median").isNull()).select(*groups)
        if missed.isEmpty():
            break
        rows = _join_groups(rows, missed, groups)
    result = reduce(lambda a, b: a.unionByName(b), found)
    return result.select(*[F.col(g).alias(c) for c, g in zip(group_cols, groups, strict=True)], F.col("_median").alias(out))


def _join_groups(rows: DataFrame, table: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``rows`` with the columns of their group's row in ``table``; NULL keys match each other."""
    renamed = table.select(*[F.col(g).alias(f"_r{g}") for g in groups], *[c for c in table.columns if c not in groups])
    renamed = F.broadcast(renamed) if fits_broadcast(table) else renamed
    same = reduce(lambda a, b: a & b, [rows[g].eqNullSafe(renamed[f"_r{g}"]) for g in groups], F.lit(True))
    return rows.join(renamed, same).drop(*[f"_r{g}" for g in groups])


def _cell(values: np.ndarray) -> np.ndarray:
    """Each double's cell, 0 to 65,535, by its upper 16 bits: a larger value never has a smaller cell."""
    upper = (values + 0.0).view(np.int64) >> 48
    return np.where(upper < 0, -1 - (upper & 0x7FFF), upper) + 0x8000


def column_medians(df: DataFrame, columns: Sequence[str] | dict[str, Column]) -> dict[str, float | None]:
    """Exact median of each column (or named expression) over its non-null values, as fitted scalars.

    ``columns`` is a list of column names or a dict of output name to
    expression (e.g. a column masked to one class with ``when``). One pass counts
    the values by cell, which tells the cells that hold the middle ones; another
    keeps only the distinct values there. Both read the columns side by side, so
    rows are not multiplied by the number of columns. An all-NULL column gives None.
    """
    exprs = {c: F.col(c) for c in columns} if not isinstance(columns, dict) else dict(columns)
    if not exprs:
        return {}
    values = df.select(*[e.cast("double").alias(f"c{i}") for i, e in enumerate(exprs.values())])

    width = len(exprs)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, 1 << 16), dtype=np.int64)
        for batch in batches:
            for own, column in zip(total, batch.columns, strict=True):
                own += np.bincount(_cell(column.drop_null().to_numpy()), minlength=1 << 16)
        column, cell = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"column": column, "cell": cell, "n": total[column, cell]})

    found = values.mapInArrow(counts, "column long, cell long, n long").groupBy("column", "cell").agg(F.sum("n").alias("n")).toArrow()
    column, cell, n = (found.column(c).to_numpy() for c in ("column", "cell", "n"))
    middle = {}  # by column: first and last cell of the middle values, values before them, all values
    for i in np.unique(column).tolist():
        order = np.flatnonzero(column == i)
        order = order[np.argsort(cell[order])]
        upto = np.cumsum(n[order])
        first, last = np.searchsorted(upto, [(upto[-1] + 1) // 2, upto[-1] // 2 + 1])
        middle[i] = int(cell[order[first]]), int(cell[order[last]]), int(upto[first] - n[order[first]]), int(upto[-1])
    if not middle:
        return dict.fromkeys(exprs)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (first, last, *_) in middle.items():
                v = batch.column(i).drop_null().to_numpy()
                cells = _cell(v)
                kept, times = np.unique(v[(cells >= first) & (cells <= last)], return_counts=True)
                yield pa.RecordBatch.from_pydict({"_g0": np.full(len(kept), i), "_v": kept, "_c": times})

    counted = values.mapInArrow(within, "_g0 long, _v double, _c long").groupBy("_g0", "_v").agg(F.sum("_c").alias("_c"))
    below, size = (F.create_map(*[F.lit(x).cast("long") for i, m in middle.items() for x in (i, m[at])])[F.col("_g0")] for at in (2, 3))
    medians = {r["_g0"]: r["_median"] for r in _middle(counted, ["_g0"], below, size).collect()}
    return {name: medians.get(i) for i, name in enumerate(exprs)}


def nth_values(counted: DataFrame, value: str, weight: str, group: str, ranks: dict[str, list[int]]) -> dict:
    """The value at each requested 1-based rank per group, from a (group, value, weight) count table.

    ``ranks`` maps a group to its ranks; returns {(group, rank): value}. Only
    rows whose running count crosses a requested rank come back to the driver,
    so the result is bounded by the number of requested ranks.
    """
    cum = running_total(counted.where(F.col(value).isNotNull()), [value], "_ncum", weight=weight,
                        group_cols=[group])
    start = F.col("_ncum") - F.col(weight)
    wanted = F.create_map(*[x for g, rs in ranks.items() for x in (F.lit(g), F.array(*[F.lit(int(r)) for r in rs]))])
    crosses = F.exists(F.coalesce(wanted[F.col(group)], F.array().cast("array<int>")),
                       lambda r: (start < r) & (r <= F.col("_ncum")))
    rows = cum.where(crosses).select(group, value, "_ncum", weight).collect()
    out = {}
    for row in rows:
        lo = row["_ncum"] - row[weight]
        for r in ranks.get(row[group], []):
            if lo < r <= row["_ncum"]:
                out[(row[group], r)] = row[value]
    return out

"""Small column-expression helpers shared by every operator.

Missing values arrive as NULL or, in floating-point columns, as NaN. Sources
turn NaN into NULL once, with :func:`nan_to_null`; after that every operator
treats NULL as the only missing marker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_missing(c: str | Column) -> Column:
    """True when the value is NULL or NaN (never NULL itself)."""
    x = col(c)
    return x.isNull() | F.isnan(x)


def clip0(c: str | Column) -> Column:
    """Negative values become 0; NULL stays NULL."""
    x = col(c)
    return F.when(x < 0, F.lit(0)).otherwise(x)


def zero_if_null_or_negative(c: str | Column) -> Column:
    x = col(c)
    return F.when(x.isNull() | (x < 0), F.lit(0)).otherwise(x)


def count_true(conditions: Sequence[Column]) -> Column:
    """Number of the boolean expressions that are true (NULL counts as false)."""
    total = F.lit(0).cast("bigint")
    for cond in conditions:
        total = total + F.when(cond, 1).otherwise(0)
    return total


def sum_null_as_zero(columns: Sequence[str | Column]) -> Column:
    total = F.lit(0).cast("bigint")
    for c in columns:
        total = total + F.coalesce(col(c), F.lit(0))
    return total


def bucket_by_edges(x: str | Column, edges: Sequence[float | int | Column], strict: bool = False) -> Column:
    """Index of ``x`` among sorted literal ``edges``, by a balanced comparison tree.

    Returns the number of edges ``e`` with ``e <= x`` (or ``e < x`` when
    ``strict``), i.e. an integer in ``0..len(edges)``. The tree has depth
    log2(len(edges)), so a row pays a handful of comparisons and the expression
    stays inside whole-stage code generation. NULL input gives NULL. Edges may
    be Columns, e.g. struct literals compared field by field.
    """
    value = col(x)

    def passes(edge: float | int | Column) -> Column:
        e = edge if isinstance(edge, Column) else F.lit(edge)
        return value > e if strict else value >= e

    def build(lo: int, hi: int) -> Column:
        # The answer lies in lo..hi; edges[lo..hi-1] decide it.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(passes(edges[mid - 1]), build(mid, hi)).otherwise(build(lo, mid - 1))

    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(build(0, len(edges)).cast("int"))

"""Nearest vectors by inner product, with one vantage-point tree per shard.

A further coordinate gives all candidates the same length, which turns the
largest inner product into the smallest distance. The triangle inequality then
rules out branches of the tree; ``relax`` above one rules out more of them for
speed, and one keeps the search exact. Queries travel in blocks to every
shard, and each shard returns its nearest only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.llm.vectors import matrix, vectors
from riskflow.session import materialize

_LEAF = 256


class VantagePointTree:
    """Splits points by their distance from a vantage point, half and half, down to small leaves."""

    def __init__(self, points: np.ndarray, seed: int = 5):
        self._points = points
        self._random = np.random.default_rng(seed)
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray) -> tuple:
        if len(rows) <= _LEAF:
            return (rows,)
        vantage = self._points[self._random.choice(rows)]
        distance = np.linalg.norm(self._points[rows] - vantage, axis=1)
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2  # by rank, so that many equal points are divided too
        near, far = order[:half], order[half:]
        return vantage, distance[near[-1]], distance[far[0]], self._build(rows[near]), self._build(rows[far])


class Search:
    """The ``k`` best candidates of one shard for a block of queries."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 relax: float):
        # Equal lengths for all points; a query's own length shifts its distances alike.
        norms = (points ** 2).sum(axis=1)
        self._longest = norms.max()
        lifted = np.column_stack([points, np.sqrt(np.maximum(self._longest - norms, 0))])
        self._tree = VantagePointTree(lifted)
        self._ids, self._points, self._query_ids, self._queries, self._relax = ids, points, query_ids, queries, relax
        self._lifted = np.column_stack([queries, np.zeros(len(queries))])
        self._lengths = (queries ** 2).sum(axis=1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self._bound = np.full(len(queries), -np.inf)
        everything = np.arange(len(queries))
        self._visit(self._tree.root, everything, first=True)  # one leaf each, for a first bound
        self._bound = self.scores[:, -1].copy()
        self.scores[:], self.found[:] = -np.inf, np.iinfo(np.int64).max
        self._visit(self._tree.root, everything, first=False)

    def _radius(self, rows: np.ndarray) -> np.ndarray:
        """Distance within which a query's better candidates must lie."""
        worst = np.maximum(self._bound[rows], self.scores[rows, -1])
        squared = self._lengths[rows] + self._longest - 2 * worst
        return np.where(np.isfinite(worst), np.sqrt(np.maximum(squared, 0)) * (1 + 1e-9) + 1e-9, np.inf)

    def _visit(self, node: tuple, rows: np.ndarray, first: bool) -> None:
        if not len(rows):
            return
        if len(node) == 1:
            self._scan(node[0], rows)
            return
        vantage, inner, outer, near, far = node
        distance = np.linalg.norm(self._lifted[rows] - vantage, axis=1)
        if first:
            inside = distance <= (inner + outer) / 2
            self._visit(near, rows[inside], True)
            self._visit(far, rows[~inside], True)
            return
        self._visit(near, rows[(distance - inner) * self._relax <= self._radius(rows)], False)
        self._visit(far, rows[(outer - distance) * self._relax <= self._radius(rows)], False)

    def _scan(self, leaf: np.ndarray, rows: np.ndarray) -> None:
        scores = self._queries[rows] @ self._points[leaf].T
        ids = self._ids[leaf]
        scores[self._query_ids[rows][:, None] == ids] = -np.inf
        better = (scores >= self.scores[rows, -1:]).any(axis=1)
        rows, scores = rows[better], scores[better]
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, best, axis=1)
        self.found[rows] = np.take_along_axis(ids, best, axis=1)


def nearest(table: DataFrame, is_query: Column, k: int = 20, relax: float = 1.0, shard_rows: int = 50_000,
            query_rows: int = 10_000) -> DataFrame:
    """Each query's ``k`` rows with the largest inner product: query_id, rank, vec_id, score.

    ``is_query`` is a condition on ``vec_id``; a query is never its own
    neighbour. Ties go to the smaller vec_id. Vectors that are null, zero or hold
    null or non-finite components take no part, and vectors of different lengths
    are never compared. With fewer than ``k`` candidates all are returned.
    """
    rows = materialize(vectors(table).withColumn("size", F.size("vector")).withColumn("query", is_query))
    n, queries = rows.agg(F.count("*"), F.count_if("query")).first()
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-queries // query_rows))
    spread = F.xxhash64("vec_id")
    candidates = rows.withColumn("shard", F.pmod(spread, F.lit(shards))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = rows.where("query").withColumn("block", F.pmod(spread, F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    cell = ["size", "shard", "block"]

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(points) or not len(queries):
            empty = pa.array([], pa.int64())
            return pa.table({"query_id": empty, "vec_id": empty, "score": pa.array([], pa.float64())})
        ids, query_ids = (t.column("vec_id").to_numpy() for t in (points, queries))
        got = Search(ids, matrix(points.column("vector")), query_ids, matrix(queries.column("vector")), k, relax)
        real = np.isfinite(got.scores)
        return pa.table({"query_id": np.repeat(query_ids, real.sum(axis=1)), "vec_id": got.found[real],
                         "score": got.scores[real]})

    each = candidates.select(*cell, "vec_id", "vector").groupBy(*cell).cogroup(
        asked.select(*cell, "vec_id", "vector").groupBy(*cell)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return each.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

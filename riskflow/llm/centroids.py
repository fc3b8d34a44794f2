"""Centroid clustering of integer vectors, with the dimensions split over tasks.

Vectors lie in shards of a few thousand rows and a few columns. In each round
the shards compute squared distances to their slice of the centroids, the
slices' distances are added up per row and give the nearest centroid, and each
shard then adds up its own columns per cluster for the next centroids. Only
centroids pass through the driver. All arithmetic is on whole numbers, so the
result does not depend on the order of rows or tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.frames import stored

# Rows and columns of a shard, and bytes of shards that a task handles.
SHARD_ROWS, SHARD_COLUMNS = 4096, 32
_TASK_BYTES = 64 << 20
# Largest scaled component: differences squared and added over thousands of dimensions still fit 64 bits.
_LARGEST = 1 << 24


def whole_vectors(table: DataFrame, dimensions: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id long, vector array<double>) of rows with an id and exactly ``dimensions`` finite components."""
    vector = table[vector_col].cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = table.select(table[id_col].cast("long").alias("vec_id"), vector.alias("vector"))
    return rows.where(table[id_col].isNotNull() & F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False)))


def scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    out = np.floor(vectors * scale)
    if np.abs(out).max(initial=0) > _LARGEST:
        raise ValueError(f"a vector has a component beyond {_LARGEST // scale}; choose a smaller scale")
    return out.astype(np.int32)


def first_centroids(vectors: DataFrame, dimensions: int, clusters: int, salt: str, scale: int) -> np.ndarray:
    """The ``clusters`` vectors with the smallest SHA-256 of ``salt`` and their id, in that order."""
    drawn = vectors.orderBy(F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256), "vector").limit(clusters)
    rows = [r["vector"] for r in drawn.collect()]
    return scaled(np.array(rows, dtype=np.float64).reshape(-1, dimensions), scale).astype(np.int64)


def _shards(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows (first column, group of rows, ids, components); ids only with the first columns."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        for b in batches:
            ids = b.column("vec_id").to_numpy(zero_copy_only=False)
            rows = scaled(b.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(b), -1), scale)
            for at in range(0, len(b), SHARD_ROWS):
                part = rows[at:at + SHARD_ROWS]
                columns = range(0, rows.shape[1], SHARD_COLUMNS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns, pa.int32()), pa.array([group] * len(columns), pa.int64()),
                     pa.array([b"" if c else ids[at:at + SHARD_ROWS].tobytes() for c in columns], pa.binary()),
                     pa.array([part[:, c:c + SHARD_COLUMNS].tobytes() for c in columns], pa.binary())],
                    names=["first", "rows", "ids", "data"])
                group += 1

    return vectors.mapInArrow(cut, "first int, rows long, ids binary, data binary")


def _place(key: tuple[int, int]) -> int:
    """A shard's partition; also spreads the row groups of one input task."""
    return (key[1] >> 32) * 31 + key[1] * 7 + key[0]


def _few_tasks(rdd: RDD) -> RDD:
    """The same rows in a few tasks per core, each going through its partitions one by one."""
    most = 4 * rdd.ctx.defaultParallelism
    return rdd.coalesce(most) if rdd.getNumPartitions() > most else rdd


def _distances(data: bytes, centroids: np.ndarray) -> np.ndarray:
    """(rows, clusters) squared distances within a shard's columns."""
    rows = np.frombuffer(data, dtype=np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
    return np.stack([((rows - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _nearest(shards: RDD, centroids: np.ndarray, partitions: int) -> RDD:
    """Per group of rows: ids, nearest centroid and squared distance of each row; ties go to the smaller number."""

    def partial(shard: tuple) -> tuple[int, tuple[bytes, np.ndarray]]:
        (first, rows), (ids, data) = shard
        return rows, (ids, _distances(data, centroids[:, first:first + SHARD_COLUMNS]))

    def chosen(total: tuple[bytes, np.ndarray]) -> tuple[bytes, np.ndarray, np.ndarray]:
        ids, distances = total
        return ids, distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)

    return _few_tasks(shards).map(partial).reduceByKey(lambda a, b: (a[0] or b[0], a[1] + b[1]), partitions).mapValues(chosen)


def _moved(shards: RDD, nearest: RDD, centroids: np.ndarray, partitions: int) -> np.ndarray:
    """The next centroids: each shard adds up its own columns by cluster; empty clusters stay where they are."""
    k, firsts = len(centroids), range(0, centroids.shape[1], SHARD_COLUMNS)
    # Labels travel to the shards, which stay where they are: both sides have the same partitioning.
    labels = nearest.flatMap(lambda x: [((first, x[0]), x[1][1]) for first in firsts]).partitionBy(partitions, _place)

    def add_up(items: Iterable[tuple]) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        cluster_of, sums = {}, {}
        for (first, rows), value in items:  # all labels come before the first shard
            if isinstance(value, np.ndarray):
                cluster_of[first, rows] = value
                continue
            own = cluster_of.pop((first, rows))
            width = min(SHARD_COLUMNS, centroids.shape[1] - first)
            data = np.frombuffer(value[1], dtype=np.int32).reshape(-1, width).astype(np.int64)
            total, n = sums.setdefault(first, (np.zeros((k, width), dtype=np.int64), np.zeros(k, dtype=np.int64)))
            for c in range(k):
                total[c] += data[own == c].sum(axis=0)
            n += np.bincount(own, minlength=k)
        yield from sums.items()

    # One small sum for each task and slice.
    found: dict[int, list] = {}
    for first, (total, n) in _few_tasks(labels.union(shards)).mapPartitions(add_up).collect():
        own = found.setdefault(first, [0, 0])
        own[0], own[1] = own[0] + total, own[1] + n
    slices = []
    for first, (total, n) in sorted(found.items()):
        old = centroids[:, first:first + SHARD_COLUMNS]
        slices.append(np.where(n[:, None] > 0, total // np.maximum(n, 1)[:, None], old))
    return np.hstack(slices)


def cluster(table: DataFrame, dimensions: int = 64, clusters: int = 8, rounds: int = 10, scale: int = 1024,
            salt: str = "3:") -> DataFrame:
    """Lloyd's algorithm over the vectors of ``table`` (vec_id, embedding), in exact whole numbers.

    A component x counts as floor(scale * x). Returns per vector: vec_id,
    cluster, distance (squared, to its centroid), cluster_inertia and inertia
    (distances added up over its cluster and over all), centroid_sha256.

    Rows without an id, with a null vector, another number of components, or a
    null or non-finite one are left out; zero vectors stay. Ties go to the
    centroid with the smaller number. Repeated rows count each. With fewer
    vectors than ``clusters`` each starts one; an empty table gives an empty
    result.
    """
    spark = table.sparkSession
    vectors = whole_vectors(table, dimensions)
    centroids = first_centroids(vectors, dimensions, clusters, salt, scale)
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return _with_totals(spark.createDataFrame([], schema), centroids)
    kept = stored(_shards(vectors, scale), "vector-shards")
    n = kept.count()
    partitions = max(min(n, spark.sparkContext.defaultParallelism),
                     math.ceil(n * SHARD_ROWS * SHARD_COLUMNS * 4 / _TASK_BYTES))
    shards = kept.rdd.map(lambda r: ((r["first"], r["rows"]), (bytes(r["ids"]), bytes(r["data"])))).partitionBy(
        partitions, _place).persist(StorageLevel.MEMORY_AND_DISK)
    partitions = shards.getNumPartitions()
    for _ in range(rounds):
        centroids = _moved(shards, _nearest(shards, centroids, partitions), centroids, partitions)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for columns in zip(*(b.column(c).to_pylist() for c in ("ids", "cluster", "distance")), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x, dtype=t)) for x, t in zip(
                    columns, (np.int64, np.int32, np.int64), strict=True)], names=["vec_id", "cluster", "distance"])

    last = _nearest(shards, centroids, partitions).map(lambda x: (x[1][0], x[1][1].tobytes(), x[1][2].tobytes()))
    found = stored(spark.createDataFrame(last, "ids binary, cluster binary, distance binary").mapInArrow(rows, schema),
                   "nearest-centroids")
    shards.unpersist()
    return _with_totals(found, centroids)


def _with_totals(found: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds the inertia of each row's cluster and of all, and its centroid's digest; one small row per cluster."""
    totals = {r["cluster"]: int(r["total"]) for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    per_cluster = found.sparkSession.createDataFrame(
        [(c, totals.get(c, 0), sum(totals.values()), d) for c, d in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

"""Centroid clustering against the same steps on plain integers."""

import hashlib
import math

import pytest

from riskflow.llm import centroids


def plain_clusters(rows, k, rounds, dimensions):
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centres = [kept[i] for i in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centres))

    for _ in range(rounds):
        label = {i: nearest(v)[1] for i, v in kept.items()}
        for j in range(len(centres)):
            own = [kept[i] for i in kept if label[i] == j]
            if own:
                centres[j] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = {i: nearest(v) for i, v in kept.items()}
    per_cluster = {j: sum(d for d, c in found.values() if c == j) for j in range(len(centres))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {i: (c, d, per_cluster[c], sum(per_cluster.values()), digest[c]) for i, (d, c) in found.items()}


def made_up_rows(n, dimensions):
    rows = [(i * 3, [math.sin(i * 0.37 * (d + 1)) + i % 5 for d in range(dimensions)]) for i in range(n)]
    odd = [None, [], [1.0] * (dimensions - 1), [math.nan] * dimensions, [None] * dimensions, [math.inf] + [0.0] * (dimensions - 1),
           [0.0] * dimensions, [0.0] * dimensions]
    return rows + [(1000 + i * 3 + 1, v) for i, v in enumerate(odd)]


@pytest.mark.parametrize("n", [0, 3, 200])
def test_clusters_equal_plain_integers(spark, monkeypatch, n):
    monkeypatch.setattr(centroids, "SHARD_ROWS", 16)
    monkeypatch.setattr(centroids, "SHARD_COLUMNS", 4)
    rows = made_up_rows(n, 10)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' AS cluster", "1 AS distance")
    got = centroids.cluster(table.repartition(3), dimensions=10, clusters=5, rounds=4).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == plain_clusters(rows, 5, 4, 10)
    assert centroids.cluster(table.where("false"), dimensions=10).count() == 0

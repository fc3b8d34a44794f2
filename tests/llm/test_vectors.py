"""Vector operators against brute force."""

import numpy as np
from pyspark.sql import functions as F

from riskflow.llm import embedding_groups, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] + [1.0] * 15, 1), (9003, [None] + [1.0] * 15, 1),
       (9004, [1.0] * 3, 1)]


def rows(copies):
    random = np.random.default_rng(8)
    free, centre = random.normal(size=(900, 16)), random.normal(size=16)
    near = centre + 0.05 * random.normal(size=(copies, 16))
    points = np.vstack([free, near, near[:3], 3 * near[:2]]).astype(np.float32)
    return points.astype(float)


def test_links_equal_all_pairs(spark):
    points = rows(1500)  # one group larger than a comparison's block
    table = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)] + ODD, SCHEMA).repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_groups.linked_vectors(table).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    root = np.arange(len(points))
    for _ in range(20):
        root = np.where(linked, root, len(points)).min(axis=1)
    degree = linked.sum(axis=1) - 1
    assert all(got[i][0] <= degree[i] for i in range(len(points)))
    assert sum(got[i][0] for i in range(len(points))) >= 0.99 * degree.sum()
    assert np.mean([got[i][1] == root[i] for i in range(len(points))]) > 0.99
    assert all(got[r[0]] == (0, r[0], True) for r in ODD)
    assert embedding_groups.linked_vectors(table.where("false")).count() == 0


def test_nearest_equal_brute_force(spark):
    points = rows(400)
    table = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)] + ODD, SCHEMA).repartition(4)
    got: dict = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, shard_rows=500, query_rows=30).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(got) == list(range(0, len(points), 20))
    for q, found in got.items():
        scores = points @ points[q]
        scores[q] = -np.inf
        assert found == np.lexsort((np.arange(len(points)), -scores))[:20].tolist()
    assert neighbours.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert neighbours.nearest(table.where("false"), F.col("vec_id") == 0).count() == 0

"""Near-duplicate embeddings through a forest of random-projection trees.

Each tree splits the vectors again and again along random directions; vectors
close to a split go both ways. Vectors that share a leaf of any tree are
compared, and every link found is counted in the first leaf its two vectors
share. The trees are drawn from a bounded sample, which decides the splits only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.vectors import matrix, vectors
from riskflow.operators.graph import connected_components
from riskflow.session import materialize

# Most vectors one comparison takes from either side.
_BLOCK = 1024


@dataclass(frozen=True)
class Tree:
    directions: np.ndarray  # (levels, size) unit vectors
    splits: np.ndarray  # threshold of each node in heap order; NaN for a leaf
    spill: float

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf a row falls in."""
        places = unit @ self.directions.T
        rows, nodes, done = np.arange(len(unit)), np.ones(len(unit), dtype=np.int64), []
        for level in range(len(self.directions)):
            split = self.splits[nodes]
            ended = np.isnan(split)
            done.append((rows[ended], nodes[ended]))
            rows, nodes, split = rows[~ended], nodes[~ended], split[~ended]
            at = places[rows, level]
            left, right = at <= split + self.spill, at >= split - self.spill
            rows, nodes = np.concatenate([rows[left], rows[right]]), np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        done.append((rows, nodes))
        return tuple(np.concatenate(x) for x in zip(*done, strict=True))


def grow_tree(sample: np.ndarray, leaf_share: float, spill: float, seed: int) -> Tree:
    """Splits the sample until a leaf holds ``leaf_share`` of it, or cannot be split without copying most of it."""
    random = np.random.default_rng(seed)
    levels = int(min(24, max(0, np.ceil(np.log2(1 / leaf_share))) + 2))
    directions = random.normal(size=(levels, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    splits = np.full(2 ** (levels + 1), np.nan)
    todo = [(1, 0, np.arange(len(sample)))]
    while todo:
        node, level, rows = todo.pop()
        if level == levels or len(rows) <= max(leaf_share * len(sample), 8):
            continue
        at = np.sort(sample[rows] @ directions[level])
        options = at[(len(at) * np.linspace(0.3, 0.7, 17)).astype(int)]
        near = np.searchsorted(at, options + spill, "right") - np.searchsorted(at, options - spill)
        best = int(near.argmin())  # through a gap, so that a dense group stays together
        if near[best] > 0.5 * len(rows):
            continue
        splits[node] = options[best]
        place = sample[rows] @ directions[level]
        todo += [(2 * node, level + 1, rows[place <= options[best] + spill]),
                 (2 * node + 1, level + 1, rows[place >= options[best] - spill])]
    return Tree(directions, splits, spill)


def _links(key: tuple, table: pa.Table, least: float) -> pa.Table:
    """For each vector of one leaf's two blocks: new links, and the smallest vector it reaches over them."""
    leaf, first, second = (k.as_py() for k in key)
    ids, unit, block = table.column("vec_id").to_numpy(), matrix(table.column("unit")), table.column("block").to_numpy()
    lists = table.column("leaves").combine_chunks()
    flat = lists.flatten().to_numpy()
    owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
    earlier = flat < leaf
    codes, code = np.unique(flat[earlier], return_inverse=True)
    seen = np.zeros((len(ids), max(len(codes), 1)), dtype=np.float32)
    seen[owner[earlier], code] = 1
    a, b = np.flatnonzero(block == first), np.flatnonzero(block == second)
    linked = (unit[a] @ unit[b].T >= least) & (seen[a] @ seen[b].T == 0) & (ids[a][:, None] != ids[b])
    x, y = np.nonzero(linked)
    x, y = a[x], b[y]
    count = np.bincount(x, minlength=len(ids))
    if first != second:
        count += np.bincount(y, minlength=len(ids))
    root = ids.copy()
    while True:  # smallest id over the links, until nothing changes
        before = root.copy()
        np.minimum.at(root, x, before[y])
        np.minimum.at(root, y, before[x])
        if (root == before).all():
            break
    some = count > 0
    return pa.table({"vec_id": ids[some], "links": count[some], "root": root[some]})


def linked_vectors(table: DataFrame, least: float = 0.9, trees: int = 6, leaf_rows: int = 512, spill: float = 0.03,
                   sample_rows: int = 20_000) -> DataFrame:
    """Per vector: n_links, component_id (smallest vec_id reachable, itself included) and kept.

    Two vectors link if their cosine is at least ``least``; no link below it is
    made, and one above it is missed only if every tree separates the two.
    Vectors that are null, zero or hold null or non-finite components, or whose
    vec_id is null, link with nothing; so do vectors of different lengths.
    Repeated rows of one vec_id do not link with each other. ``sample_rows``
    bounds what the splits are drawn from; every row is indexed and compared.
    """
    every = table.select(table["vec_id"].cast("long").alias("vec_id"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unit = materialize(vectors(table).withColumn("length", length).select(
        "vec_id", F.transform("vector", lambda x: x / F.col("length")).alias("unit"), F.size("vector").alias("size")))
    found = []
    for size, n in sorted((r["size"], r["count"]) for r in unit.groupBy("size").count().collect()):
        own = unit.where(F.col("size") == size)
        sample = matrix(pa.array([r["unit"] for r in own.where(
            F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, sample_rows / n)) + 1).select(
            "unit").collect()], pa.list_(pa.float64())))
        forest = [grow_tree(sample, leaf_rows / n, spill, seed) for seed in range(trees)] if len(sample) else [
            Tree(np.zeros((0, size)), np.full(2, np.nan), spill)]
        found.append(_compare(own, forest, least))
    if not found:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.col("vec_id").isNotNull().alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = materialize(links)
    roots = connected_components(links.select(F.col("vec_id").alias("src"), F.col("root").alias("dst"))).select(
        F.col("node").alias("vec_id"), "root")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    component = F.coalesce("root", "vec_id")
    return every.join(counts, "vec_id", "left").join(roots, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))


def _compare(unit: DataFrame, forest: list[Tree], least: float) -> DataFrame:
    """(vec_id, links, root) from every leaf; a large leaf is compared block by block."""

    def place(batches):
        for b in batches:
            points = matrix(b.column("unit"))
            parts = [tree.leaves(points) for tree in forest]
            rows = np.concatenate([r for r, _ in parts])
            leaves = np.concatenate([leaf + (i << 32) for i, (_, leaf) in enumerate(parts)])
            order = np.argsort(rows, kind="stable")
            offsets = np.searchsorted(rows[order], np.arange(len(points) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id"), b.column("unit"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(leaves[order]))],
                names=["vec_id", "unit", "leaves"])

    placed = materialize(unit.select("vec_id", "unit").mapInArrow(
        place, "vec_id long, unit array<double>, leaves array<long>"))
    in_leaf = placed.select("vec_id", "unit", "leaves", F.explode("leaves").alias("leaf"))
    blocks = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(
        F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks")).where(F.col("blocks") > 0)
    own = in_leaf.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    pairs = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
    return pairs.select("leaf", "first", "second", "block", "vec_id", "unit", "leaves").groupBy(
        "leaf", "first", "second").applyInArrow(lambda key, t: _links(key, t, least), "vec_id long, links long, root long")

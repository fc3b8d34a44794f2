"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints within ``max_bits`` differ by at most ``max_bits // segments``
bits in one of their segments. So each distinct fingerprint looks up, in a
table keyed by segment values, every value in that small Hamming ball around
its own segments, and the full distance decides. Copies share a fingerprint
and count as one throughout; no pairs are made of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.frames import texts
from riskflow.operators.graph import connected_components
from riskflow.session import materialize

# Shingle hashes turned into bits at a time; bounds memory for very long texts.
_HASHES = 1 << 16


def fingerprint(text: str, words: int, seed: int) -> int:
    """64-bit SimHash: a bit is 1 if it is set in over half of the shingles' hashes."""
    from xxhash import xxh64_intdigest

    tokens = text.encode().lower().split()  # of bytes: only A-Z change, only ASCII white space splits
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends[words - 1:] - 1).tolist() or [len(joined)]
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), _HASHES):
        hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in
                           zip(starts[at:at + _HASHES], ends[at:at + _HASHES], strict=False)], dtype=">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fp): each whole text's fingerprint as a signed long; 0 without words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = [fingerprint(t, words, seed) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(fps, pa.int64())], names=["doc_id", "fp"])

    return texts(docs).mapInArrow(hashed, "doc_id long, fp long")


def close_pairs(fps: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Pairs (src, dst) of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fps`` has one row per fingerprint in column ``fp``. Every pair is found.
    """
    width = 64 // segments
    radius = max_bits // segments
    ball = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    low = (1 << width) - 1
    table = fps.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned("fp", i * width).bitwiseAND(F.lit(low)).alias("value"))
        for i in range(segments)])).alias("s")).select("fp", "s.segment", "s.value")
    probes = table.select(F.col("fp").alias("other"), "segment", F.explode(F.array(*[
        F.col("value").bitwiseXOR(F.lit(mask).cast("long")) for mask in ball])).alias("value"))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits
    return probes.join(table, ["segment", "value"]).where((F.col("fp") < F.col("other")) & near).select(
        F.col("fp").alias("src"), F.col("other").alias("dst")).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Per document: fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over links.

    Texts are lower-cased (A-Z) and split at ASCII white space; their shingles
    of ``words`` words count as often as they occur. A text with fewer words is
    one shingle; null and empty texts and those without words have fingerprint
    zero and are linked like any other. Repeated rows stay; a row without a
    doc_id links others but cannot name a component (null if it only meets its
    like). An empty table gives an empty result.
    """
    hashed = materialize(fingerprints(docs, words))
    classes = materialize(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_doc")))
    roots = connected_components(close_pairs(classes.select("fp"), max_bits, segments)).select(
        F.col("node").alias("fp"), "root")
    rooted = classes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    members = materialize(rooted.select("fp", "root").join(named, "root").select("fp", "component_id"))
    return hashed.join(members, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows, with all their columns, without those near-duplicate to a document with a smaller doc_id.

    One document of each group that :func:`near_duplicates` finds stays; rows
    without a doc_id stay.
    """
    dropped = near_duplicates(docs, words, max_bits).where(F.col("doc_id") != F.col("component_id"))
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)

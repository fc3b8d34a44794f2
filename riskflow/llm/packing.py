"""Packing whole documents into fixed-length training sequences.

Each document's token ids are cut into full sequences and one rest. The rests'
length histogram goes through a cutting-stock plan; every piece then finds its
sequence from its rank among the pieces of its length. Only the histogram and
the plan, both bounded by the sequence length, pass through the driver.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.llm.cutting_stock import plan_bins
from riskflow.llm.frames import by_bytes, texts
from riskflow.llm.tokens import GROUP_BYTES, id_encoder
from riskflow.session import materialize

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, kind int, task int, nth long"
_BUNDLES = "kind int, low long, high long, pieces long, size int, first_bundle long"
_PLAN = "size int, low long, high long, each long, first_sequence long"
# Pieces shorter than this are counted by exact length and planned in bundles of at most _BUNDLE tokens.
_SHORT, _BUNDLE = 128, 256


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, step: int) -> DataFrame:
    """Every document's ids in pieces of at most ``capacity``, ranked within (task, kind).

    ``kind`` is the length of a short piece, and minus the length in steps,
    rounded up, of any other. ``nth`` counts the task's earlier pieces of that
    kind, so no shuffle is needed to rank them.
    """
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = id_encoder(tokenizer_json), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for b in batches:
            docs_ = list(zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist(), strict=True))
            for group in by_bytes(docs_, [len(t) for _, t in docs_], GROUP_BYTES):
                found, begins = encoder.encode([t.encode() for _, t in group])
                rows: list[tuple] = []
                for (doc, _), first, last in zip(group, begins[:-1].tolist(), begins[1:].tolist(), strict=True):
                    ids = memoryview(found[first:last].tobytes() + end)
                    n = len(ids) // 4
                    for start in range(0, n, capacity):
                        length = min(capacity, n - start)
                        kind = length if length < _SHORT else -length // step
                        rows.append((doc, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), n, kind,
                                     task, seen[kind]))
                        seen[kind] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 5 + [pa.int32()] * 2
                                                    + [pa.int64()], strict=True)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "kind", "task", "nth"])

    return texts(docs).mapInArrow(cut, _PIECES)


def _bundle_rows(histogram: dict[int, int], step: int, capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """For each kind of piece, how many go to a bundle, the bundles' size in steps and their ranks in that size.

    Equal short pieces are bundled so that rounding up to a step wastes little;
    the few left over stand alone.
    """
    rows, bundles = [], Counter[int]()
    for kind, n in sorted(histogram.items()):
        most = max(1, min(_BUNDLE, capacity) // kind) if kind > 0 else 1
        each = max(range(1, most + 1), key=lambda k: (k * kind / (-(-k * kind // step) * step), -k)) if kind > 0 else 1
        for low, high, pieces in ((0, n // each * each, each), (n // each * each, n, 1)):
            if high > low:
                size = -(-pieces * kind // step) if kind > 0 else -kind
                rows.append((kind, low, high, pieces, size, bundles[size]))
                bundles[size] += (high - low) // pieces
    return rows


def _plan_rows(histogram: dict[int, int], capacity_steps: int) -> list[tuple[int, int, int, int, int]]:
    """For each size, which ranks go to which run of sequences, and how many of them to each."""
    sizes = np.array(sorted(histogram), dtype=np.int64)
    plan = plan_bins(sizes, np.array([histogram[s] for s in sizes], dtype=np.int64), capacity_steps)
    used, sequence, rows = np.zeros(len(sizes), dtype=np.int64), 0, []
    for pattern, times in plan:
        for k in np.flatnonzero(pattern):
            low = int(used[k])
            used[k] += int(pattern[k]) * times
            rows.append((int(sizes[k]), low, int(used[k]), int(pattern[k]), sequence))
        sequence += times
    return rows


def _within(rows: DataFrame, ranges: DataFrame, key: str, rank: str) -> DataFrame:
    """``rows`` with the columns of their key's range that holds their rank; ``ranges`` is bounded by the capacity."""
    return rows.join(F.broadcast(ranges), key).where((F.col(rank) >= F.col("low")) & (F.col(rank) < F.col("high")))


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 2, capacity: int = 4096,
                   step: int = 16) -> DataFrame:
    """One row per piece of a document, with its sequence and its offset there.

    Each document is its token ids and ``end_id``; each id lies in exactly one
    piece, and a document no longer than ``capacity`` is never cut. A null or
    empty text is the end id alone. Repeated rows and null ids are packed like
    any other; an empty table gives an empty result. ``step`` is the grain of
    the plan: a finer one pads less and plans longer.

    Columns: doc_id, start, length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), doc_tokens, sequence_id, offset.
    """
    if capacity % step:
        raise ValueError("capacity must be a multiple of step")
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, tokenizer_json, end_id, capacity, step))
    # One row per (task, kind): ranks continue from task to task.
    per_task = pieces.groupBy("kind", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("kind").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("kind", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    bundles = _bundle_rows({r["kind"]: r["n"] for r in pieces.groupBy("kind").agg(F.count("*").alias("n")).collect()},
                           step, capacity)
    histogram: Counter[int] = Counter()
    for _, low, high, each, size, _ in bundles:
        histogram[size] += (high - low) // each
    plan = _plan_rows(histogram, capacity // step)
    ranked = pieces.join(offsets, ["kind", "task"]).withColumn("rank", F.col("base") + F.col("nth"))
    bundled = _within(ranked, spark.createDataFrame(bundles, _BUNDLES), "kind", "rank").withColumn(
        "bundle", F.col("first_bundle") + F.floor((F.col("rank") - F.col("low")) / F.col("pieces"))).drop("low", "high")
    placed = _within(bundled, spark.createDataFrame(plan, _PLAN), "size", "bundle").withColumn(
        "sequence_id", F.col("first_sequence") + F.floor((F.col("bundle") - F.col("low")) / F.col("each")))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("long").alias("offset"))

"""A sparse document-term matrix of whole texts, in shards with one numbering of words for all.

A shard's texts are cut into words many at a time, and each document becomes
its distinct words and their counts. The shards' distinct words then meet in
ranges of their hashes, where every word gets its number, and the numbers go
back to the shards. Texts are read once and never shuffled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.frames import by_bytes, packed, stored, unpacked

SHARD_BYTES = 4 << 20
# Bytes of words that one task numbers.
_RANGE_BYTES = 48 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_HASHES = 1 << 32


def binary_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte strings that lie one after another in ``data``, without a copy."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def count_words(batch: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of several texts, and a sparse matrix: each row's end, columns and counts.

    Words are the longest runs without ASCII white space; case matters.
    """
    code = np.frombuffer(b"\n".join([*batch, b""]), dtype=np.uint8)
    space = _SPACE[code]
    starts = np.flatnonzero(np.diff(space, prepend=~space[:1]))  # of runs of space and of words, in turn
    runs = binary_array(code, np.append(starts[1:], len(code)) if len(starts) else starts).dictionary_encode()
    is_word = np.ones(len(runs.dictionary), dtype=bool)
    indices = runs.indices.to_numpy()
    is_word[indices[space[starts]]] = False
    words = np.flatnonzero(is_word)
    column = np.cumsum(is_word) - 1
    kept = ~space[starts]
    text_ends = np.cumsum([len(t) + 1 for t in batch], dtype=np.int64)
    row = np.searchsorted(text_ends, starts[kept], "right")
    cells = np.sort(row * len(runs.dictionary) + column[indices[kept]])
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    counts = np.diff(first, append=len(cells))
    cells = cells[first]
    ends = np.searchsorted(cells, np.arange(1, len(batch) + 1) * len(runs.dictionary))
    return runs.dictionary.take(pa.array(words)), ends, cells % max(len(runs.dictionary), 1), counts


def _counted(docs: DataFrame, text_col: str, facts: Callable[[list[bytes]], dict[str, np.ndarray]] | None,
             fact_types: str) -> DataFrame:
    """One row per shard: its documents' other columns and facts, its matrix, and its words in order of their hash."""
    others = [c for c in docs.columns if c != text_col]
    row_type = docs.select(*others).schema
    for part in filter(None, fact_types.split(", ")):
        row_type = row_type.add(*part.split(" "))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for b in batches:
            at = 0
            sizes = pc.fill_null(pc.binary_length(b.column(text_col)), 0).to_pylist()
            for rows in by_bytes(range(len(b)), sizes, SHARD_BYTES):
                part = b.slice(at, len(rows))
                at += len(rows)
                group = [(t or "").encode() for t in part.column(text_col).to_pylist()]
                words, ends, columns, counts = count_words(group)
                hashes = np.fromiter(map(zlib.crc32, words.to_pylist()), dtype=np.int64, count=len(words))
                order = np.argsort(hashes, kind="stable")
                place = np.empty(len(order), dtype=np.int64)
                place[order] = np.arange(len(order))
                words = words.take(pa.array(order))
                found = facts(group) if facts else {}
                documents = pa.StructArray.from_arrays(
                    [*(part.column(c) for c in others), *(pa.array(x) for x in found.values())], names=[*others, *found])
                _, offsets, data = words.buffers()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), documents),
                     *(pa.array([x], pa.binary()) for x in (
                         packed(ends), packed(place[columns]), packed(counts), packed(hashes[order] >> 1),
                         packed(np.diff(np.frombuffer(offsets, np.int32)[:len(words) + 1])), (data or pa.py_buffer(b"")).to_pybytes()))],
                    names=["shard", "documents", "ends", "columns", "counts", "hashes", "lengths", "words"])
                shard += 1

    schema = (f"shard long, documents array<{row_type.simpleString()}>, ends binary, columns binary, counts binary, "
              "hashes binary, lengths binary, words binary")
    return docs.select(*others, docs[text_col].cast("string").alias(text_col)).mapInArrow(count, schema)


def _numbers(shards: DataFrame) -> DataFrame:
    """(shard, numbers): one number for each of a shard's words, in their order; equal words have equal numbers everywhere."""
    size = shards.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    ranges = max(shards.sparkSession.sparkContext.defaultParallelism, math.ceil(size / _RANGE_BYTES))
    limits = np.arange(1, ranges) * (_HASHES // 2) // ranges

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for shard, hashes, lengths, words in zip(*(b.column(c).to_pylist() for c in ("shard", "hashes", "lengths", "words")),
                                                     strict=True):
                lengths = unpacked(lengths)
                cuts = np.concatenate([[0], np.searchsorted(unpacked(hashes), limits), [len(lengths)]])
                ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
                some = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(some), pa.int64()), pa.array(some.astype(np.int32)),
                     pa.array([packed(lengths[cuts[r]:cuts[r + 1]]) for r in some], pa.binary()),
                     pa.array([words[ends[cuts[r]]:ends[cuts[r + 1]]] for r in some], pa.binary())],
                    names=["shard", "range", "lengths", "words"])

    def number(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        lengths = [unpacked(x) for x in table["lengths"].to_pylist()]
        data = np.frombuffer(b"".join(table["words"].to_pylist()), dtype=np.uint8)
        found = binary_array(data, np.cumsum(np.concatenate(lengths))).dictionary_encode().indices.to_numpy()
        parts = np.split(found, np.cumsum([len(x) for x in lengths])[:-1])
        return pa.table({"shard": table["shard"], "range": table["range"], "numbers": pa.array(map(packed, parts), pa.binary())})

    parts = shards.select("shard", "hashes", "lengths", "words").mapInArrow(
        divide, "shard long, range int, lengths binary, words binary")
    numbered = parts.groupBy("range").applyInArrow(number, "shard long, range int, numbers binary")
    return numbered.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("range", "numbers"))).alias("ranges"))


def document_terms(docs: DataFrame, text_col: str = "text", facts: Callable[[list[bytes]], dict[str, np.ndarray]] | None = None,
                   fact_types: str = "") -> DataFrame:
    """The document-term matrix of ``docs`` in shards of about ``SHARD_BYTES`` of text, one row each.

    Columns: ``documents`` (the documents' other columns, in the order of the
    matrix rows), and as little-endian numbers ``row_ends`` (int32), ``terms``
    (int64, the same number for a word in every shard) and ``counts`` (int32).
    ``facts`` may compute further values of the texts while they are at hand;
    ``fact_types`` names and types them. A null text has no words. Repeated rows
    are rows of their own; an empty table gives no shards.
    """
    shards = stored(_counted(docs, text_col, facts, fact_types), "document-terms")

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(len(b)):
                ranges = b.column("ranges")[i].as_py() or []
                numbers = np.concatenate([np.zeros(0, np.int64), *(
                    unpacked(r["numbers"]).astype(np.int64) + (r["range"] << 32) for r in ranges)])
                ends, columns, counts = (unpacked(b.column(c)[i].as_py()) for c in ("ends", "columns", "counts"))
                yield pa.RecordBatch.from_arrays(
                    [b.column("documents").slice(i, 1), *(pa.array([x.tobytes()]) for x in (ends, numbers[columns], counts))],
                    names=["documents", "row_ends", "terms", "counts"])

    joined = shards.select("shard", "documents", "ends", "columns", "counts").join(_numbers(shards), "shard", "left")
    documents = shards.schema["documents"].dataType.simpleString()
    return joined.mapInArrow(assemble, f"documents {documents}, row_ends binary, terms binary, counts binary")


def term_totals(matrix: DataFrame) -> DataFrame:
    """Per document of :func:`document_terms`: its other columns, n_words and n_distinct (row sums and nonzero counts)."""
    columns = matrix.schema["documents"].dataType.elementType

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(len(b)):
                documents = b.column("documents").slice(i, 1).flatten()
                ends, counts = (np.frombuffer(b.column(c)[i].as_py(), dtype=np.int32) for c in ("row_ends", "counts"))
                before = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [*documents.flatten(), pa.array(np.diff(before[ends], prepend=0)), pa.array(np.diff(ends, prepend=0).astype(np.int64))],
                    names=[*columns.names, "n_words", "n_distinct"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    return matrix.mapInArrow(totals, f"{fields}, n_words long, n_distinct long")

"""Removal of every byte that lies in a long passage seen earlier in the corpus.

A passage of ``LENGTH`` bytes is represented by its anchor, the short string in
it with the smallest hash, so equal passages have equal anchors wherever they
stand and only one position in about forty travels. Anchors that occur once
are done. Where an anchor's whole surroundings repeat, all but the first
occurrence go. Only where they differ in part are the surroundings themselves
gathered and sorted, forwards and backwards, by deep-shallow suffix sorting;
the sorted prefixes then tell exactly which passages repeat. An anchor with very
many different surroundings, as where a licence ends before each document's own
text, would bring them all to one task; its passages are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riskflow.llm.frames import by_bytes, stored, texts
from riskflow.llm.suffix_sort import prefix_classes, sort_strings

LENGTH = 100
_ANCHOR = 24
# Every passage holds its anchor and, on one side of it, the rest of a core; the other bytes lie around the core.
_CORE = (LENGTH + _ANCHOR) // 2
_OUTER = LENGTH - _CORE
# Bytes read at a time; longer texts are read in blocks that overlap by LENGTH - 1.
_BLOCK = 1 << 19
# Bytes of text behind one group of anchors, which one task sorts.
_BUCKET_BYTES = 16 << 20
# Different surroundings of one anchor that one task may compare.
_COMMON = 5000
_PLACE_BITS = 21  # of a position among the bytes read at a time


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of an odd base and of its inverse."""
    base, n = 0xD1342543DE82EF95, 2 * _BLOCK + 2 * LENGTH
    powers = []
    for b in (base, pow(base, -1, 1 << 64)):
        factors = np.full(n + 1, b, dtype=np.uint64)
        factors[0] = 1
        powers.append(np.cumprod(factors))
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64), *powers


def _blocks(rows: list[tuple[int, bytes]]) -> Iterator[tuple[int, int, bytes]]:
    """(doc, start, bytes) such that every passage lies in exactly one block."""
    for doc, text in rows:
        for start in range(0, max(len(text) - LENGTH + 1, 0), _BLOCK):
            yield doc, start, text[start:start + _BLOCK + LENGTH - 1]


def find_anchors(blocks: list[tuple[int, int, bytes]], common: np.ndarray) -> np.ndarray:
    """Rows of (anchor hash, surroundings hash, doc, place), one for each run of passages with the same anchor.

    ``place`` packs the first passage's start, the anchor's distance from it,
    and how many further passages the run has. Where the anchor is one of
    ``common``, each passage is a run and its own anchor.
    """
    bytes_, powers, inverse = _tables()
    data = np.frombuffer(b"".join(b for _, _, b in blocks), dtype=np.uint8)
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(bytes_[data] * powers[:n], out=sums[1:])
    grams = _mix((sums[_ANCHOR:] - sums[:-_ANCHOR]) * inverse[:n - _ANCHOR + 1])
    # The smallest hash in each passage, leftmost first: its position is part of the number.
    least = (grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(grams), dtype=np.uint64)
    span, want = 1, LENGTH - _ANCHOR + 1
    while span < want:
        step = min(span, want - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    sizes = np.array([len(b) for _, _, b in blocks])
    ends = np.cumsum(sizes)
    whole = np.ones(len(anchor) + 1, dtype=bool)  # passages that do not cross into the next block
    whole[-1] = False
    for end in ends[:-1].tolist():
        whole[end - LENGTH + 1:end] = False
    change = np.diff(anchor) != 0
    first = whole[:-1].copy()
    first[1:] &= change | ~whole[:-2]
    last = whole[:-1].copy()
    last[:-1] &= change | ~whole[1:-1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last)
    at = anchor[start]
    shape = ((at - start) << 8 | (stop - start)).astype(np.int64)
    name = grams[at]
    if len(common):
        split = np.isin(name.view(np.int64), common)
        sizes_of = (stop - start + 1)[split]
        single = np.arange(sizes_of.sum()) + np.repeat(start[split] - np.cumsum(sizes_of) + sizes_of, sizes_of)
        start, stop = np.append(start[~split], single), np.append(stop[~split], single)
        shape = np.append(shape[~split], np.zeros_like(single))
        name = np.append(name[~split], _mix((sums[single + LENGTH] - sums[single]) * inverse[single]))
    around = _mix((sums[stop + LENGTH] - sums[start]) * inverse[start] + shape.astype(np.uint64))
    block = np.searchsorted(ends, start, "right")
    docs, starts = (np.array([b[i] for b in blocks], dtype=np.int64) for i in (0, 1))
    place = (start - (ends - sizes)[block] + starts[block]) << 16 | shape
    return np.stack([name.view(np.int64), around.view(np.int64), docs[block], place])


def _first_of_each(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows in order of (anchor, surroundings, doc, place), and each one's first with equal surroundings."""
    rows = rows[:, np.lexsort(rows[::-1])]
    new = np.ones(rows.shape[1], dtype=bool)
    new[1:] = (np.diff(rows[:2]) != 0).any(axis=0)
    return rows, np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _later(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows that stand after the first occurrence; copies of one document row do not count as later."""
    return (rows[2:] != rows[2:, first]).any(axis=0)


def _removed(rows: np.ndarray) -> np.ndarray:
    """(doc, start and length) of runs whose passages all repeat; neighbouring single passages become one run."""
    rows = rows[2:, np.lexsort((rows[3], rows[2]))]
    doc, start, more = rows[0], rows[1] >> 16, rows[1] & 255
    joined = (np.diff(doc) == 0) & (np.diff(start) == 1) & (more[1:] == 0) & (more[:-1] == 0) & (np.diff(start >> 6) == 0)
    first = np.flatnonzero(np.append(True, ~joined)[:len(doc)])
    more = np.maximum(more[first], np.diff(first, append=len(doc)) - 1)
    return np.stack([doc[first], start[first] << 8 | (more + LENGTH)])


_FOUND = "doc_id long, span long, open boolean"


def _found(spans: np.ndarray, open_: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(spans[0]), pa.array(spans[1]), pa.array(np.full(spans.shape[1], open_))],
                                      names=["doc_id", "span", "open"])


def _anchors_of(batch: pa.RecordBatch, common: np.ndarray) -> Iterator[np.ndarray]:
    rows = list(zip(batch.column("doc_id").to_pylist(), batch.column("bytes").to_pylist(), strict=True))
    blocks = list(_blocks(rows))
    for group in by_bytes(blocks, [len(x[2]) for x in blocks], _BLOCK):
        yield find_anchors(group, common)


def _bytes_of(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("binary").alias("bytes"))


def common_anchors(docs: DataFrame, limit: int) -> np.ndarray:
    """Anchors with about ``limit`` different surroundings or more, counted on a share of all surroundings."""
    one_in = max(1, limit // 20)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for rows in _anchors_of(b, np.zeros(0, dtype=np.int64)):
                drawn = rows[:2, rows[1].view(np.uint64) % np.uint64(one_in) == 0]
                yield pa.RecordBatch.from_arrays([pa.array(drawn[0]), pa.array(drawn[1])], names=["anchor", "around"])

    drawn = _bytes_of(docs).mapInArrow(draw, "anchor long, around long").distinct()
    found = drawn.groupBy("anchor").count().where(F.col("count") >= limit // one_in).select("anchor").collect()
    return np.array(sorted(r["anchor"] for r in found), dtype=np.int64)


def repeated_anchors(docs: DataFrame, buckets: int, common: np.ndarray) -> DataFrame:
    """(doc_id, span, open): removed spans, and, where open, places whose surroundings repeat in part.

    Passages at ``common`` anchors are settled here, each by itself.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts = list(_anchors_of(b, common))
            if parts:
                found, first = _first_of_each(np.concatenate(parts, axis=1))
                own = first == np.arange(len(first))
                # Only the first of equal surroundings is compared with other tasks'; the others are settled.
                settled = _removed(found[:, ~own & _later(found, first)])
                found = found[:, own]
                bucket = (found[0].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
                found = found[:, np.lexsort((found[2], bucket))]
                cuts = np.searchsorted(np.sort(bucket), np.arange(buckets + 1))
                filled = np.flatnonzero(np.diff(cuts))
                payloads = []
                for k in filled.tolist():
                    part = found[:, cuts[k]:cuts[k + 1]].copy()
                    part[2, 1:] = np.diff(part[2])  # small numbers compress well
                    payloads.append(part.tobytes())
                if settled.size:
                    filled = np.append(filled, settled[0, 0] % buckets)
                    payloads.append(settled.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled, pa.int64()), pa.array(payloads, pa.binary()),
                     pa.array([i == len(payloads) - 1 and settled.size > 0 for i in range(len(payloads))])],
                    names=["bucket", "payload", "settled"])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        parts, out = [np.zeros((4, 0), dtype=np.int64)], []
        for payload, settled in zip(table.column("payload").to_pylist(), table.column("settled").to_pylist(), strict=True):
            part = np.frombuffer(payload, dtype=np.int64).reshape(2 if settled else 4, -1)
            if settled:
                out.append(_found(part, False))
            else:
                parts.append(np.stack([part[0], part[1], np.cumsum(part[2]), part[3]]))
        rows, first = _first_of_each(np.concatenate(parts, axis=1))
        own = first == np.arange(len(first))
        out.append(_found(_removed(rows[:, ~own & _later(rows, first)]), False))
        rows = rows[:, own]
        same = np.diff(rows[0]) == 0
        shared = np.append(same, False) | np.insert(same, 0, False) if rows.shape[1] else np.zeros(0, dtype=bool)
        out.append(_found(rows[2:, shared], True))
        return pa.Table.from_batches(out)

    sent = _bytes_of(docs).mapInArrow(
        send, "bucket long, payload binary, settled boolean")
    return sent.groupBy("bucket").applyInArrow(compare, _FOUND)


def partial_repeats(docs: DataFrame, places: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, span) of repeated passages at places whose surroundings repeat in part.

    Places meet by the core that all passages they could share contain, so even
    a very common line is divided by what stands next to it.
    """
    width = LENGTH + _OUTER

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.random.default_rng(11).integers(1, 1 << 63, _CORE, dtype=np.uint64) | np.uint64(1)
        for b in batches:
            records: list[np.ndarray] = []
            for doc, text, spans in zip(*(b.column(c).to_pylist() for c in ("doc_id", "bytes", "places")), strict=True):
                place = np.array(spans, dtype=np.int64)
                near, more = place >> 8 & 255, place & 255  # the anchor's distance from the first and, less more, last passage
                at = (place >> 16) + near
                padded = np.frombuffer(bytes(_OUTER) + text + bytes(_OUTER), dtype=np.uint8)
                views = np.lib.stride_tricks.sliding_window_view(padded, width)
                # Passages that begin up to _OUTER before the anchor share the core from the anchor on, others that up to its end.
                for core, low, high in ((at, near - more, np.minimum(near, _OUTER)),
                                        (at - _OUTER, np.maximum(near - more - _OUTER, 1), near - _OUTER)):
                    some = low <= high
                    around = views[core[some]]
                    group = _mix((around[:, _OUTER:_OUTER + _CORE] * weights).sum(axis=1, dtype=np.uint64))
                    record = np.zeros((len(group), 24 + 2 + 2 * _OUTER), dtype=np.uint8)
                    record[:, :24] = np.stack([group.view(np.int64), np.full(len(group), doc), core[some]],
                                              axis=1).view(np.uint8)
                    record[:, 24], record[:, 25] = low[some], high[some]
                    record[:, 26:26 + _OUTER] = around[:, :_OUTER][:, ::-1]
                    record[:, 26 + _OUTER:] = around[:, _OUTER + _CORE:]
                    records.append(record)
            rows = np.concatenate([np.zeros((0, 26 + 2 * _OUTER), dtype=np.uint8), *records])
            bucket = (np.ascontiguousarray(rows[:, :8]).view(np.uint64)[:, 0] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            filled, cuts = np.unique(bucket[order], return_index=True)
            payloads = [rows[part].tobytes() for part in np.split(order, cuts[1:])] if len(rows) else []
            yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array(payloads, pa.binary())],
                                             names=["bucket", "payload"])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table.column("payload").to_pylist()), dtype=np.uint8).reshape(-1, 26 + 2 * _OUTER)
        group, doc, core = np.ascontiguousarray(rows[:, :24]).view(np.int64).T
        order = np.lexsort((core, doc))  # from here on an earlier row stands earlier in the corpus
        rows, group, doc, core = rows[order], group[order], doc[order], core[order]
        before = sort_strings(group, rows[:, 26:26 + _OUTER])
        after = sort_strings(group, rows[:, 26 + _OUTER:])
        least, most = np.full(len(rows), LENGTH), np.full(len(rows), -1)
        for left in range(_OUTER + 1):  # passages with so many bytes before the core
            at = np.flatnonzero((rows[:, 24] <= left) & (left <= rows[:, 25]))
            code = prefix_classes(*before, left)[at] * (len(rows) + 1) + prefix_classes(*after, _OUTER - left)[at]
            _, first, same = np.unique(code, return_index=True, return_inverse=True)
            first = at[first[same]]
            again = at[(doc[first] != doc[at]) | (core[first] != core[at])]
            least[again] = np.minimum(least[again], left)
            most[again] = left
        found = most >= 0
        spans = np.stack([doc, (core - most) << 8 | (most - least + LENGTH)])[:, found]
        return pa.table({"doc_id": spans[0], "span": spans[1]})

    wanted = places.groupBy("doc_id").agg(F.collect_list("span").alias("places"))
    sent = docs.join(wanted, "doc_id").select("doc_id", F.col("text").cast("binary").alias("bytes"), "places").mapInArrow(
        gather, "bucket long, payload binary")
    return sent.groupBy("bucket").applyInArrow(compare, "doc_id long, span long")


def _cut(text: bytes, spans: list[int] | None) -> tuple[bytes, int]:
    """What is left of a text, and how many separate runs of bytes were removed."""
    if not spans:
        return text, 0
    edges = np.zeros(len(text) + 1, dtype=np.int32)
    start = np.array(spans, dtype=np.int64) >> 8
    np.add.at(edges, start, 1)
    np.add.at(edges, start + (np.array(spans, dtype=np.int64) & 255), -1)
    keep = np.cumsum(edges[:-1]) == 0
    return np.frombuffer(text, dtype=np.uint8)[keep].tobytes(), int((np.diff(keep.astype(np.int8), prepend=1) == -1).sum())


def _spans(known: DataFrame, common: int) -> DataFrame:
    """(doc_id, spans): what to remove of each document that repeats anything."""
    total = known.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(1, -(-total // _BUCKET_BYTES))
    found = stored(repeated_anchors(known, buckets, common_anchors(known, common)), "repeats")
    spans = found.where(~F.col("open")).select("doc_id", "span").unionByName(
        partial_repeats(known, found.where("open"), buckets))
    return spans.groupBy("doc_id").agg(F.collect_set("span").alias("spans"))


def _comparable(docs: DataFrame) -> DataFrame:
    return texts(docs).where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))


def measure_repeats(docs: DataFrame, common: int = _COMMON) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans (runs of removed bytes) and kept_sha256 (of the bytes that stay).

    Removed is each byte covered by a string of 100 bytes that also starts
    earlier: in a document with a smaller doc_id, or earlier in the same one.
    Strings overlap freely, never cross documents, and are judged on the input.
    Null and empty texts have 0 bytes. Rows without a doc_id have no place in the
    order and stay whole; repeated rows of one doc_id count as one document.
    ``common`` only divides the work: from so many different surroundings on, an
    anchor's passages are compared one by one.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, spans in zip(b.column("bytes").to_pylist(), b.column("spans").to_pylist(), strict=True):
                kept, n = _cut(text, spans)
                rows.append((len(text), len(text) - len(kept), n, hashlib.sha256(kept).hexdigest()))
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return texts(docs).join(_spans(_comparable(docs), common), "doc_id", "left").select(
        "doc_id", F.col("text").cast("binary").alias("bytes"), "spans").mapInArrow(
        measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, common: int = _COMMON) -> DataFrame:
    """The same rows and columns, with the repeated passages taken out of ``text``.

    What counts as repeated is told in :func:`measure_repeats`. A character that
    a removed passage cuts in two goes as a whole; null texts stay null.
    """
    spans = _spans(_comparable(docs), common).select(F.col("doc_id").alias("id"), "spans")
    rows = docs.select(F.struct("*").alias("row")).join(spans, F.col("row.doc_id") == F.col("id"), "left")
    kept = StructType([StructField("row", docs.select(F.struct("*").alias("row")).schema["row"].dataType)])
    text_at = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row = b.column("row")
            fields = row.flatten()
            fields[text_at] = pa.array(
                [t if t is None or not s else _cut(t.encode(), s)[0].decode("utf-8", "ignore")
                 for t, s in zip(fields[text_at].to_pylist(), b.column("spans").to_pylist(), strict=True)], row.type[text_at].type)
            yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(fields, fields=list(row.type))], names=["row"])

    return rows.select("row", "spans").mapInArrow(cut, kept).select("row.*")

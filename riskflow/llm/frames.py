"""Shared input handling of the corpus operators.

Every operator reads exactly the columns it is told to and names its own
working columns, so further input columns, whatever they are called, can
neither clash nor be shuffled. A null text counts as the empty text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.session import work_root

# Bytes of text that a filter tests together.
TESTED_BYTES = 4 << 20


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id long, text string) of a document table; null texts become empty."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))


def by_bytes(items: Sequence, sizes: Sequence[int], limit: int) -> Iterator[list]:
    """Consecutive groups of items whose sizes add up to about ``limit``; a larger item stands alone."""
    group: list = []
    total = 0
    for item, size in zip(items, sizes, strict=True):
        if group and total + size > limit:
            yield group
            group, total = [], 0
        group.append(item)
        total += size
    if group:
        yield group


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back; smaller than a checkpoint."""
    path = f"{work_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**31, compressed: their lowest bytes first, then the next ones, as the high ones are mostly zero."""
    planes = np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(4, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:4], "little")
    planes = np.frombuffer(pa.decompress(data[4:], 4 * n, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<i4").ravel()


def keep_texts(docs: DataFrame, wanted: Callable[[], Callable[[list[str]], np.ndarray]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text passes a test made once in each task.

    The test gets texts (null: empty), about ``TESTED_BYTES`` at a time, and
    returns one boolean each. No shuffle.
    """

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = wanted()
        for b in batches:
            sizes = pc.fill_null(pc.binary_length(b.column("text")), 0).to_pylist()
            at = 0
            for group in by_bytes(range(len(b)), sizes, TESTED_BYTES):
                part = b.slice(at, len(group))
                at += len(group)
                yield part.filter(pa.array(passes([t or "" for t in part.column("text").to_pylist()]), pa.bool_()))

    return docs.mapInArrow(chosen, docs.schema)

"""How filters of a corpus act together: what each removes, in every order of applying them."""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.llm.term_matrix import document_terms, term_totals

# One letter per filter, and its bit in a document's set of failures.
FILTERS = "ABCDE"
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#$%&*|")] = True


def text_facts(batch: list[bytes]) -> dict[str, np.ndarray]:
    """Per text: capitals A-Z, code points, whether it has one of the symbols ``#$%&*|``, and a digest."""
    code = np.frombuffer(b"\n".join([*batch, b""]), dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in batch], dtype=np.int64)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(flags), ends), prepend=0).astype(np.int64)

    return {"capitals": per_text((code >= 65) & (code <= 90)),
            "code_points": np.diff(ends, prepend=0) - 1 - per_text((code & 0xC0) == 0x80),
            "symbols": per_text(_SYMBOLS[code]) > 0,
            "digest": np.array([hashlib.blake2b(t, digest_size=20).digest() for t in batch], dtype=object)}


def _failures() -> Column:
    """The set of filters A to D that a document fails, as bits."""
    tests = [F.col("n_words") < 100, 100 * F.col("n_distinct") < 80 * F.col("n_words"),
             100 * F.col("capitals") > 10 * F.col("code_points"), F.col("symbols")]
    return sum((t.cast("int") * (1 << k) for k, t in enumerate(tests)), F.lit(0))


def _outcomes(spark: SparkSession) -> DataFrame:
    """For every set of failures, order and step: what happens to a document with these failures. A fixed small table."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        name = "".join(FILTERS[k] for k in order)
        for failed in range(1 << len(FILTERS)):
            earlier = 0
            for step, k in enumerate(order, 1):
                fails, gone = failed >> k & 1, int(failed & earlier != 0)
                earlier |= 1 << k
                rows.append((failed, name, step, int(not failed & earlier), int(fails and not gone), int(fails and gone),
                             int(failed == 1 << k)))
    return spark.createDataFrame(rows, "failed int, filter_order string, step int, kept int, removed int, redundant int, alone int")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each part of a corpus, in all 120 orders.

    A document fails A with under 100 words, B if under 80 % of them are
    distinct, C if over 10 % of its characters are capitals A-Z, D with one of
    the symbols ``#$%&*|``, and E if a document with a smaller doc_id has the
    same text. A part is a value of ``lang``; null counts as empty.

    Returns per part, filter_order and step: kept, removed, redundant (failed,
    but removed earlier), unique_fails (failing only this filter), good_lost and
    toxic_lost (removed with label quality = 1 or toxic = 1) and shapley (what
    the step's filter removes, added up over all orders).

    Null texts count as empty. Of repeated rows one passes E. Unlabelled
    documents and null labels count as neither good nor toxic; of repeated
    labels the largest counts. An empty table gives an empty result.
    """
    parts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["lang"].cast("string"), F.lit("")).alias("part"),
                        docs["text"].alias("text"))
    counted = term_totals(document_terms(parts, "text", text_facts,
                                         "capitals long, code_points long, symbols boolean, digest binary"))
    marks = labels.groupBy(labels["doc_id"].cast("long").alias("doc_id")).agg(
        F.max((labels["quality"] == 1).cast("int")).alias("good"), F.max((labels["toxic"] == 1).cast("int")).alias("toxic"))
    marked = counted.withColumn("failed", _failures()).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Equal texts fail the same filters, so a text's copies come down to a few rows before the first of them is found.
    kinds = ["part", "failed", "good", "toxic"]
    copies = marked.groupBy("digest", *kinds).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    of_text = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), *kinds)
    split = copies.withColumn("passes", (F.row_number().over(of_text) == 1).cast("long")).select(*kinds, F.explode(F.array(
        F.struct(F.lit(0).alias("again"), F.col("passes").alias("n")),
        F.struct(F.lit(1).alias("again"), (F.col("n") - F.col("passes")).alias("n")))).alias("x"))
    sets = split.groupBy("part", (F.col("failed") + F.col("x.again") * (1 << 4)).alias("failed"), "good", "toxic").agg(
        F.sum("x.n").alias("n")).where("n > 0")

    def total(flag: Column) -> Column:
        return F.sum(F.col("n") * flag).cast("long")

    steps = sets.join(F.broadcast(_outcomes(docs.sparkSession)), "failed").groupBy("part", "filter_order", "step").agg(
        total(F.col("kept")).alias("kept"), total(F.col("removed")).alias("removed"), total(F.col("redundant")).alias("redundant"),
        total(F.col("alone")).alias("unique_fails"), total(F.col("removed") * F.col("good")).alias("good_lost"),
        total(F.col("removed") * F.col("toxic")).alias("toxic_lost"))
    of_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return steps.withColumn("shapley", F.sum("removed").over(of_filter))

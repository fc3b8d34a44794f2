"""Toxicity scores from a learned lexicon, misspellings included.

Terms come from labelled documents: words, and stems of words, that are common
in toxic and rare in other texts and that stand in many different contexts, so
the words of one copied text do not become terms. Each text's words run through
one automaton for terms, their misspellings and stems. The window of text around
a hit tells use from quotation. A logistic regression on the counts gives the
score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.frames import by_bytes, keep_texts, stored, texts
from riskflow.llm.term_automaton import EXACT, FUZZY, STEM, TermAutomaton

# Letters, with single digits or symbols between them that may stand for a letter.
_WORD = re.compile(r"[^\W\d_]+(?:[\d*@$][^\W\d_]+)*")
_STEM_LENGTHS = (4, 5)
_QUOTES = "\"“”„«»"
# Words a task remembers before it starts afresh, and characters read at a time.
_REMEMBERED, _GROUP_CHARS = 150_000, 2 << 20
# What each text is scored on: hits by kind in plain use, and hits within quotation.
FEATURES = ("exact", "fuzzy", "stem", "quoted")


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[str]
    stems: list[str]
    weights: np.ndarray  # intercept, then one for each column of _damped


def quoted(text: str, start: int, end: int, window: int) -> bool:
    """Whether the hit stands between quotation marks within ``window`` characters on either side."""
    before, after = text[max(0, start - window):start], text[end:end + window]
    return any(q in before for q in _QUOTES) and any(q in after for q in _QUOTES) and (
        sum(map(before.count, '"')) % 2 == 1 or any(before.rfind(o) > before.rfind(c) for o, c in ("“”", "„“", "«»", "»«")))


@lru_cache(maxsize=1)
def automaton_of(terms: tuple[str, ...], stems: tuple[str, ...]) -> TermAutomaton:
    """One automaton for all tasks that a Python worker runs."""
    return TermAutomaton(terms, stems)


class TermCounter:
    """Counts a text's hits by kind; remembers what each distinct word is."""

    def __init__(self, terms: list[str], stems: list[str], window: int):
        self._automaton = automaton_of(tuple(terms), tuple(stems))
        self._window = window
        self._known: dict[str, int] = {}

    def features(self, batch: list[str]) -> np.ndarray:
        out = np.zeros((len(batch), len(FEATURES)))
        at = 0
        for group in by_bytes(batch, [len(t) for t in batch], _GROUP_CHARS):
            words = [_WORD.findall(t.lower()) for t in group]
            if len(self._known) > _REMEMBERED:
                self._known.clear()
            new = [w for w in {w for ws in words for w in ws} if w not in self._known]
            self._known.update(zip(new, self._automaton.match(new), strict=True))
            for text, ws in zip(group, words, strict=True):
                if any(map(self._known.__getitem__, ws)):
                    self._count(text, out[at])
                at += 1
        return out

    def _count(self, text: str, row: np.ndarray) -> None:
        """Counts distinct words, so that one repeated word weighs once; as quoted only if it always is."""
        lowered = text.lower()
        found: dict[str, int] = {}
        for m in _WORD.finditer(lowered):
            kind = self._known[m[0]]
            if kind and found.get(m[0], 3) == 3:
                plain = {EXACT: 0, FUZZY: 1, STEM: 2}[kind]
                found[m[0]] = 3 if quoted(lowered, m.start(), m.end(), self._window) else plain
        for column in found.values():
            row[column] += 1


def learn_terms(sample: DataFrame) -> tuple[list[str], list[str]]:
    """All terms and stems that (text, toxic) rows give evidence of, in alphabetical order.

    An entry is at least twenty times as frequent in toxic texts, stands there
    after about six different words at least, and in so many of them that a word
    without any bearing would do so once in a million.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}
        for b in batches:
            for text, toxic in zip(b.column("text").to_pylist(), b.column("toxic").to_pylist(), strict=True):
                words = _WORD.findall(text.lower())
                entries: dict[str, int] = {}
                for before, w in zip(["", *words], words, strict=False):
                    context = 1 << (sum(before.encode()) * 31 + len(before)) % 62 if toxic else 0
                    entries[w] = entries.get(w, 0) | context
                    for k in _STEM_LENGTHS:
                        if len(w) > k:
                            stem = w[:k] + "*"
                            entries[stem] = entries.get(stem, 0) | context
                for e, contexts in entries.items():
                    row = seen.setdefault(e, [0, 0, 0])
                    row[0] += toxic
                    row[1] += 1 - toxic
                    row[2] |= contexts
            if len(seen) > _REMEMBERED:
                yield table(seen)
                seen = {}
        yield table(seen)

    def table(seen: dict[str, list[int]]) -> pa.RecordBatch:
        columns = zip(*seen.values(), strict=True) if seen else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), *(pa.array(c, pa.int64()) for c in columns)],
                                          names=["entry", "toxic", "clean", "contexts"])

    sizes = sample.groupBy("toxic").count().collect()
    n = {r["toxic"]: r["count"] for r in sizes}
    share = max(n.get(1, 0), 1) / max(sum(n.values()), 2)
    enough = max(3, math.ceil(math.log(1e-6) / math.log(min(share, 0.5))))
    ratio = F.lit(20.0 * max(n.get(1, 0), 1) / max(n.get(0, 0), 1))
    rows = sample.mapInArrow(count, "entry string, toxic long, clean long, contexts long").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_or("contexts").alias("contexts")).where(
        (F.col("toxic") >= enough) & (F.bit_count("contexts") >= min(enough, 6)) & (F.col("toxic") >= ratio * (F.col("clean") + 0.5)))
    found = sorted(r["entry"] for r in rows.select("entry").collect())
    terms = [e for e in found if not e.endswith("*")]
    # A stem of one term only repeats that term; keep stems that several terms share.
    begun = Counter(t[:k] for t in terms for k in _STEM_LENGTHS if len(t) >= k)
    shared = {e[:-1] for e in found if e.endswith("*") and begun[e[:-1]] > 1}
    stems = [s for s in sorted(shared) if not any(s[:k] in shared for k in _STEM_LENGTHS if k < len(s))]
    return [t for t in terms if not any(t[:k] in shared for k in _STEM_LENGTHS)], stems


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 50) -> np.ndarray:
    """Weights by Newton's method, intercept first; both classes weigh the same."""
    x = np.column_stack([np.ones(len(x)), x])
    share = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / max(len(y), 1)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (share * (p - y)) + ridge * w
        w -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), gradient)
    return w


def _damped(features: np.ndarray) -> np.ndarray:
    """What the regression sees: all plain hits, a misspelling as half a hit, then what sets the kinds apart."""
    exact, fuzzy, stem, in_quotes = features.T
    return np.log1p(np.column_stack([exact + 0.5 * fuzzy + stem, fuzzy, stem, in_quotes]))


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = 40_000, window: int = 60) -> ToxicityModel:
    """Lexicon and weights from the texts of at most about ``max_docs`` rows of ``labels`` (doc_id, toxic).

    The labels are sampled before they meet the texts, so they are few enough to
    be sent to every task and no text is shuffled. Rows with a null text or label
    teach nothing. Without both labels the model finds nothing toxic.
    """
    drawn = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    n = drawn.count()
    if n > max_docs:
        drawn = drawn.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * max_docs / n))
    known = stored(docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(
        F.broadcast(drawn), "doc_id").select("text", "toxic"), "labelled-texts")
    terms, stems = learn_terms(known)
    if not terms and not stems:
        return ToxicityModel([], [], np.array([-5.0, 0, 0, 0, 0]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(terms, stems, window)
        for b in batches:
            x = counter.features(b.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in x.T), b.column("toxic")], names=[*FEATURES, "toxic"])

    # One row per distinct combination, not per document.
    rows = known.mapInArrow(measure, ", ".join(f"{f} double" for f in FEATURES) + ", toxic int").groupBy(
        *FEATURES, "toxic").count().toPandas()
    rows = rows.loc[rows.index.repeat(rows["count"])]
    weights = _logistic(_damped(rows[list(FEATURES)].to_numpy()), rows["toxic"].to_numpy(dtype=float))
    return ToxicityModel(terms, stems, weights)


def _scores(model: ToxicityModel, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.weights[0] + _damped(features) @ model.weights[1:], -30, 30)))


def without_toxic(docs: DataFrame, model: ToxicityModel, window: int = 60) -> DataFrame:
    """The rows, with all their columns, whose text scores below 0.5; null and empty texts stay."""

    def wanted():
        counter = TermCounter(model.terms, model.stems, window)
        return lambda batch: _scores(model, counter.features(batch)) < 0.5

    return keep_texts(docs, wanted)


def score_toxicity(docs: DataFrame, model: ToxicityModel, window: int = 60) -> DataFrame:
    """Per document: score (0 to 1), predicted (1 from 0.5 on) and the distinct words found of each kind.

    Null and empty texts have no hits and get the score of a text without any.
    Repeated rows and null ids stay; an empty table gives an empty result. One
    pass over the scan, no shuffle.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(model.terms, model.stems, window)
        for b in batches:
            x = counter.features(b.column("text").to_pylist())
            score = _scores(model, x)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32)),
                 *(pa.array(c.astype(np.int64)) for c in x.T)],
                names=["doc_id", "score", "predicted", *(f"{f}_hits" for f in FEATURES)])

    return texts(docs).mapInArrow(scored, "doc_id long, score double, predicted int, "
                                  + ", ".join(f"{f}_hits long" for f in FEATURES))

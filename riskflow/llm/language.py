"""Language identification of mixed-language texts, word by word.

Scripts narrow the languages a word can be in; character n-gram scores rank
those; and a Viterbi pass with a penalty for switching turns the words' scores
into spans. The model is a table of n-gram log-probabilities, fitted on a
bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.frames import by_bytes, keep_texts, texts

UNDETERMINED = "und"
# Rows of the hashed n-gram table.
BUCKETS = 1 << 16
# Characters scored at a time.
_GROUP_CHARS = 1 << 19
# Bytes of text whose words are labelled together.
_LABELLED_BYTES = 12 << 20
# Languages these two sizes are meant for; with more, a group is smaller, as each word has a score per language.
_USUAL_LANGUAGES = 4

# First code points of script ranges, and the script from there on (0: letters shared by many scripts).
_SCRIPTS = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
            (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x1E00, "latin"),
            (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
            (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
            (0x20000, "han")]
_STARTS = np.array([s for s, _ in _SCRIPTS], dtype=np.uint32)
_NAMES = sorted({n for _, n in _SCRIPTS})
_SCRIPT_OF_RANGE = np.array([_NAMES.index(n) for _, n in _SCRIPTS], dtype=np.int64)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # (BUCKETS, languages) log-probability of an n-gram
    allowed: np.ndarray  # (scripts, languages) whether a language is written in a script


@dataclass(frozen=True)
class Words:
    """The words (runs of letters) of several texts, in order."""
    starts: np.ndarray  # of each word's n-grams
    grams: np.ndarray  # n-gram buckets, three for each letter and for the word's end
    scripts: np.ndarray  # of each word
    texts: np.ndarray  # index of each word's text


def read_words(batch: list[str]) -> Words:
    """Cuts lower-cased texts into words and hashes the n-grams of one to three characters."""
    lowered = [t.lower() for t in batch]
    code = np.frombuffer(" ".join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _letters()[code]
    c = np.where(letter, code, 0).astype(np.uint32)
    used = letter.copy()
    used[1:] |= letter[:-1]  # the place after a word carries its ending
    at = np.flatnonzero(used)
    if not len(at):
        return Words(*(np.zeros(0, dtype=np.int64) for _ in range(4)))
    one, two = c[at], c[at - 1]
    three = np.where(two > 0, c[np.maximum(at - 2, 0)], 0).astype(np.uint32)
    pair = two * np.uint32(0x9E3779B1) + one * np.uint32(0x85EBCA6B)
    triple = pair + three * np.uint32(0xC2B2AE35) + np.uint32(77)
    grams = np.stack([(h * np.uint32(0x27D4EB2F)) >> np.uint32(16) for h in (one + np.uint32(13), pair, triple)], axis=1)
    first = letter[at] & ~letter[at - 1]
    begins = at[first]
    ends = np.cumsum([1, *(len(t) + 1 for t in lowered)])
    scripts = _SCRIPT_OF_RANGE[np.searchsorted(_STARTS, code[begins], "right") - 1]
    return Words(np.flatnonzero(first), grams, scripts, np.searchsorted(ends, begins, "right") - 1)


def word_scores(model: LanguageModel, words: Words) -> np.ndarray:
    """(words, languages) log-probability; languages not written in the word's script are out."""
    if not len(words.starts):
        return np.zeros((0, len(model.languages)), dtype=np.float32)
    each = model.scores[words.grams[:, 0]] + model.scores[words.grams[:, 1]] + model.scores[words.grams[:, 2]]
    scores = np.add.reduceat(each, words.starts, axis=0)
    return np.where(model.allowed[words.scripts], scores, scores.min(initial=0.0) - 1e3).astype(np.float32)


def label_words(scores: np.ndarray, text_of: np.ndarray, n_texts: int, penalty: float) -> np.ndarray:
    """The best language of each word when every switch costs ``penalty``: Viterbi over all texts at once."""
    counts = np.bincount(text_of, minlength=n_texts)
    begins = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    counts, begins = counts[order], begins[order]
    longest = int(counts[0]) if n_texts else 0
    active = np.searchsorted(-counts, -np.arange(longest), "left")  # texts with more than t words
    labels = np.zeros(len(scores), dtype=np.int32)
    if not longest:
        return labels
    best = scores[begins[:active[0]]].copy()
    switched = np.zeros(scores.shape, dtype=bool)
    source = np.zeros(len(scores), dtype=np.int32)
    for t in range(1, longest):
        n = active[t]
        now = begins[:n] + t
        top = best[:n].argmax(axis=1)
        jump = best[np.arange(n), top][:, None] - penalty
        switched[now] = jump > best[:n]
        source[now] = top
        best[:n] = np.maximum(best[:n], jump) + scores[now]
    state = best.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        now = begins[:n] + t
        labels[now] = state[:n]
        state[:n] = np.where(switched[now, state[:n]], source[now], state[:n])
    return labels


def fit(labelled: DataFrame, max_docs: int = 20_000, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """N-gram log-probabilities per language from at most about ``max_docs`` labelled documents.

    Rows with a null text or language teach nothing. The sample is taken by a
    hash of the text, so it does not depend on the order of the rows.
    """
    known = labelled.select(labelled[text_col].alias("text"), labelled[lang_col].cast("string").alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull())
    n = labelled.where(labelled[lang_col].isNotNull()).count()
    if n > max_docs:
        known = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * max_docs / n))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, np.ndarray] = {}
        for b in batches:
            langs = np.array(b.column("lang").to_pylist(), dtype=object)
            rows = b.column("text").to_pylist()
            for lang in set(langs):
                own = [rows[i] for i in np.flatnonzero(langs == lang)]
                total = grams.setdefault(lang, np.zeros(BUCKETS + len(_NAMES), dtype=np.int64))
                for group in by_bytes(own, [len(t) for t in own], _GROUP_CHARS):
                    words = read_words(group)
                    total[:BUCKETS] += np.bincount(words.grams.ravel(), minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(words.scripts, minlength=len(_NAMES))
        for lang, total in grams.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])],
                                             names=["lang", "bucket", "n"])

    table = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((BUCKETS + len(_NAMES), len(languages)))
    counts[table["bucket"], np.searchsorted(languages, table["lang"])] = table["n"]
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    allowed = scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1)
    allowed[~allowed.any(axis=1)] = True  # a script no language was seen in rules none out
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), allowed)


def _for_languages(size: int, languages: int) -> int:
    return size * _USUAL_LANGUAGES // max(languages, _USUAL_LANGUAGES)


def label_texts(model: LanguageModel, rows: list[str], penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all words of the texts in order: each one's text and language; and each text's words per language."""
    k, scores, text_of, done = len(model.languages), [], [], 0
    for group in by_bytes(rows, [len(t) for t in rows], _for_languages(_GROUP_CHARS, k)) if k else ():
        words = read_words(group)
        scores.append(word_scores(model, words))
        text_of.append(words.texts + done)
        done += len(group)
    owner = np.concatenate([np.zeros(0, dtype=np.int64), *text_of])
    labels = label_words(np.concatenate([np.zeros((0, max(k, 1)), dtype=np.float32), *scores]), owner, len(rows), penalty)
    votes = np.bincount(owner * max(k, 1) + labels, minlength=len(rows) * max(k, 1)).reshape(len(rows), max(k, 1))
    return owner, labels, votes


def _parts(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices of bounded text, since a whole batch's word scores are labelled together."""
    for b in batches:
        at = 0
        for group in by_bytes(range(len(b)), b.column("n").to_pylist(), limit):
            yield b.slice(at, len(group))
            at += len(group)


def with_language(docs: DataFrame, model: LanguageModel, languages: Collection[str] | None = None,
                  least: float = 0.5, penalty: float = 12.0) -> DataFrame:
    """The rows, with all their columns, that are mostly in ``languages`` (all that the model knows, if None).

    At least the share ``least`` of a text's words must be in one or another of
    them, so a text that mixes wanted languages stays. Null texts and texts
    without a letter go.
    """
    wanted = np.array([languages is None or name in languages for name in model.languages] or [False], dtype=bool)

    def kept(batch: list[str]) -> np.ndarray:
        votes = label_texts(model, batch, penalty)[2]
        total = votes.sum(axis=1)
        return (total > 0) & (votes[:, wanted].sum(axis=1) >= least * total)

    return keep_texts(docs, lambda: kept)


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Per document: lang_pred, score and the spans of the text in one language.

    ``lang_pred`` is the language of most words and ``score`` its share of
    them; ``spans`` lists (lang, first_word, words) in order. Texts that are
    null or have no letter, and all texts under a model that knows no language,
    are ``und`` with score 0 and no spans. Repeated rows and null ids stay; an
    empty table gives an empty result.
    """
    spans = "spans array<struct<lang:string,first_word:int,words:int>>"
    span_type = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        k = len(model.languages)
        for b in _parts(batches, _for_languages(_LABELLED_BYTES, k)):
            rows = b.column("text").to_pylist()
            owner, labels, votes = label_texts(model, rows, penalty)
            total = votes.sum(axis=1)
            pred = np.where(total > 0, votes.argmax(axis=1), k)
            # Runs of equal (text, language).
            new = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(labels, prepend=-1).astype(bool))
            per_text = np.bincount(owner[new], minlength=len(rows))
            first = new - (np.cumsum(total) - total)[owner[new]]
            runs = pa.StructArray.from_arrays(
                [pa.array(names[labels[new]], pa.string()), pa.array(first.astype(np.int32)),
                 pa.array(np.diff(new, append=len(owner)).astype(np.int32))], fields=list(span_type.value_type))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32)), runs)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(names[pred], pa.string()),
                 pa.array(votes.max(axis=1) / np.maximum(total, 1)), lists],
                names=["doc_id", "lang_pred", "score", "spans"])

    return texts(docs).withColumn("n", F.octet_length("text")).mapInArrow(predict, f"doc_id long, lang_pred string, score double, {spans}")

"""Log-probabilities of whole texts under a language model of the corpus.

Word counts come from all training documents, overall and for each of a few
kinds of text, which a mixture model over subwords tells apart. A causal
self-attention model reads the words so far and weighs the counts'
distributions for the next word. Both models are fitted on all training
documents: the first begins with a few of them and is then adjusted to all, the
other learns in lessons whose models are averaged. Texts are handled in blocks,
and each block looks up only the counts of its own words.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.llm.attention import CONTEXT, AttentionModel, STRIDE, train, windows
from riskflow.llm.frames import by_bytes, packed, stored, texts, unpacked
from riskflow.llm.tokens import id_encoder

KINDS = 6
# Share of a kind's distribution that is left to the distribution over all text.
_SHARED = 0.1
_BLOCK_BYTES = 4 << 20
# Windows that the attention reads together, and the fewest steps of a lesson.
_STEP_WINDOWS, _STEPS = 512, 40
# Subwords that tell the kinds of text apart.
_FREQUENT = 2048
_END = 0  # stands for the end of a text among the words' hashes


@dataclass(frozen=True)
class Indexed:
    """Several texts as rows of their distinct words; row 0 is the end of a text."""
    words: list[bytes]
    rows: np.ndarray  # of all texts' words, each text with its end
    lengths: np.ndarray


def index(batch: list[str]) -> Indexed:
    row_of: defaultdict[bytes, int] = defaultdict()
    row_of.default_factory = row_of.__len__
    row_of[b""]
    rows, lengths = [], []
    for text in batch:
        words = text.encode().lower().split()  # of bytes: only A-Z change, only ASCII white space splits
        words.append(b"")
        rows.append(np.fromiter(map(row_of.__getitem__, words), dtype=np.int32, count=len(words)))
        lengths.append(len(words))
    return Indexed(list(row_of), np.concatenate([np.zeros(0, dtype=np.int32), *rows]), np.array(lengths, dtype=np.int64))


def subwords(tokenizer_json: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of the words one after another, and how many each has."""
    ids, begins = id_encoder(tokenizer_json).encode(words)
    return ids.astype(np.int64), np.diff(begins)


def hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.array([_END, *(xxh64_intdigest(w) for w in words[1:])], dtype=np.uint64).view(np.int64)


def _per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(lengths) - lengths, axis=0) if len(lengths) else values[:0]


def fit_kinds(sample: Indexed, ids: np.ndarray, counts: np.ndarray, vocabulary: int, rounds: int = 25) -> np.ndarray:
    """(vocabulary, KINDS) log-probability of each subword in each kind of text, by expectation maximisation."""
    frequent = np.argsort(-np.bincount(ids, minlength=vocabulary), kind="stable")[:_FREQUENT]
    column = np.full(vocabulary, -1)
    column[frequent] = np.arange(len(frequent))
    text = np.repeat(np.arange(len(sample.lengths)), sample.lengths)
    begins = np.cumsum(counts) - counts
    table = np.zeros((len(sample.lengths), len(frequent)), dtype=np.float32)
    for k in range(int(counts.max(initial=0))):  # the k-th subword of every word
        some = counts[sample.rows] > k
        at = column[ids[begins[sample.rows[some]] + k]]
        np.add.at(table, (text[some][at >= 0], at[at >= 0]), 1)
    smooth = table / np.maximum(table.sum(axis=1, keepdims=True), 1)
    centres = [int(table.sum(axis=1).argmax())]  # texts far from each other to begin with
    for _ in range(KINDS - 1):
        apart = np.min([np.abs(smooth - smooth[c]).sum(axis=1) for c in centres], axis=0)
        centres.append(int((apart * np.minimum(table.sum(axis=1), 200)).argmax()))
    background = table.sum(axis=0) + 0.1
    background /= background.sum()
    share = smooth[centres] * 0.5 + background * 0.5
    for _ in range(rounds):
        fit = table @ np.log(share).T
        member = np.exp(fit - fit.max(axis=1, keepdims=True))
        member /= member.sum(axis=1, keepdims=True)
        share = member.T @ table + 20 * background
        share /= share.sum(axis=1, keepdims=True)
    out = np.zeros((vocabulary, KINDS), dtype=np.float32)
    out[frequent] = np.log(share / background).T
    return out


def _fit_of_texts(kinds: np.ndarray, batch: Indexed, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """(texts, KINDS) log-probability of each text in each kind, but for a constant of the text."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.stack([_per_text(np.bincount(owner, c, minlength=len(counts))[batch.rows], batch.lengths) for c in kinds[ids].T], axis=1)


def kind_of_texts(kinds: np.ndarray, batch: Indexed, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return _fit_of_texts(kinds, batch, ids, counts).argmax(axis=1)


def kind_sums(kinds: np.ndarray, batch: Indexed, ids: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
    """The texts' log-likelihood, and (vocabulary, KINDS) their subwords counted by the kinds' shares in each text."""
    fit = _fit_of_texts(kinds, batch, ids, counts)
    highest = fit.max(axis=1, keepdims=True)
    member = np.exp(fit - highest)
    total = member.sum(axis=1, keepdims=True)
    by_word = [np.bincount(batch.rows, np.repeat(m, batch.lengths), minlength=len(counts)) for m in (member / total).T]
    return float((highest + np.log(total)).sum()), np.stack(
        [np.bincount(ids, np.repeat(w, counts), minlength=len(kinds)) for w in by_word], axis=1)


def adjust_kinds(blocks: DataFrame, kinds: np.ndarray, rounds: int = 25) -> np.ndarray:
    """The kinds after expectation maximisation over the training texts of all blocks, until these fit hardly better."""
    before = None
    for _ in range(rounds):
        def sums(r: dict, kinds: np.ndarray = kinds) -> Iterator[tuple]:
            block = _opened(r)
            yield len(block.texts.rows), *kind_sums(kinds, *block.of(block.training))

        words, fit, found = _summed(blocks.select("training", *_PACKED), sums)
        everywhere = found.sum(axis=1)
        frequent = np.argsort(-everywhere, kind="stable")[:_FREQUENT]
        background = everywhere[frequent] + 0.1
        background /= background.sum()
        share = found[frequent] + 20 * background[:, None]
        kinds = np.zeros_like(kinds)
        kinds[frequent] = np.log(share / share.sum(axis=0) / background[:, None])
        # The first round still has the sample's subwords.
        if before is not None and fit - before < 1e-3 * words:
            break
        before = fit
    return kinds


def probabilities(found: np.ndarray, totals: np.ndarray, distinct: int) -> np.ndarray:
    """(words, 1 + KINDS) probability under all text and under each kind, from the words' counts per kind."""
    n = totals.sum()
    everywhere = (found.sum(axis=1, keepdims=True) + 0.1) / (n + 0.1 * (distinct + 1))
    return np.hstack([everywhere, (1 - _SHARED) * found / np.maximum(totals, 1) + _SHARED * everywhere])


_PACKED = ("texts", "lengths", "subwords", "sizes")


@dataclass(frozen=True)
class Block:
    """Some texts, which of them are learned from, and the subwords of their distinct words."""
    texts: Indexed
    training: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray

    def of(self, some: np.ndarray) -> tuple[Indexed, np.ndarray, np.ndarray]:
        """Only some of the texts, as rows of the same words, with the words' subwords."""
        rows = self.texts.rows[np.repeat(some, self.texts.lengths)]
        return Indexed(self.texts.words, rows, self.texts.lengths[some]), self.ids, self.sizes


def _opened(row) -> Block:
    rows, lengths, ids, sizes = (unpacked(row[name]) for name in _PACKED)
    return Block(Indexed([], rows, lengths.astype(np.int64)), np.frombuffer(row["training"], dtype=bool), ids, sizes)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, as a block's texts are large."""
    for b in batches:
        for i in range(len(b)):
            yield b.slice(i, 1).to_pylist()[0]


def _added(a: tuple, b: tuple) -> tuple:
    return tuple(x + y for x, y in zip(a, b, strict=True))


def _summed(blocks: DataFrame, parts_of: Callable[[dict], Iterator[tuple]]) -> tuple | None:
    """The sums of what all blocks give, added up in each task first; None if they give nothing."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for r in _rows(batches):
            for part in parts_of(r):
                total = part if total is None else _added(total, part)
        yield pa.RecordBatch.from_pydict({"total": [pickle.dumps(total)]})

    def both(a: tuple | None, b: tuple | None) -> tuple | None:
        return _added(a, b) if a and b else a or b

    return blocks.mapInArrow(summed, "total binary").rdd.map(lambda r: pickle.loads(r["total"])).treeReduce(both)


def _coded(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Texts in blocks, a row each: the texts' ids, the texts as rows of the block's distinct words, and these words' hashes."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for b in batches:
            bytes_of = pc.binary_length(b.column("text")).to_pylist()
            at = 0
            for group in by_bytes(bytes_of, bytes_of, _BLOCK_BYTES):
                part, at = b.slice(at, len(group)), at + len(group)
                block = index(part.column("text").to_pylist())
                ids, sizes = subwords(tokenizer_json, block.words)
                training = part.column("training").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pydict({
                    "block": [number], "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "training": [training.tobytes()], "words": [hashes(block.words).tobytes()],
                    **{name: [packed(x)] for name, x in zip(_PACKED, (block.rows, block.lengths, ids, sizes), strict=True)}})
                number += 1
        id_encoder.cache_clear()  # the worker goes on to score texts and needs the memory

    return docs.mapInArrow(coded, "block long, doc_ids array<long>, training binary, words binary, "
                           + ", ".join(f"{name} binary" for name in _PACKED))


def _counted(blocks: DataFrame, kinds: np.ndarray) -> DataFrame:
    """(word, n0, n1, ...): how often each block's training texts of each kind have a word, by its hash."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in _rows(batches):
            block = _opened(r)
            texts_, ids, sizes = block.of(block.training)
            kind = np.repeat(kind_of_texts(kinds, texts_, ids, sizes), texts_.lengths)
            found = np.bincount(texts_.rows.astype(np.int64) * KINDS + kind, minlength=len(sizes) * KINDS).reshape(-1, KINDS)
            yield pa.RecordBatch.from_pydict({"word": np.frombuffer(r["words"], dtype=np.int64)} | {
                f"n{k}": found[:, k] for k in range(KINDS)})

    return blocks.select("training", "words", *_PACKED).mapInArrow(
        counted, "word long, " + ", ".join(f"n{k} long" for k in range(KINDS)))


def _with_counts(blocks: DataFrame, totals: DataFrame) -> DataFrame:
    """The blocks with ``found``, the counts by kind of each of their words, in place of the words' hashes."""

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in _rows(batches):
            words = np.frombuffer(r["words"], dtype=np.int64)
            yield pa.RecordBatch.from_pydict({
                "of": np.full(len(words), r["block"]), "row": np.arange(len(words), dtype=np.int32), "word": words})

    def joined(block: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts.column("row").to_numpy())
        found = np.stack([counts.column(f"n{k}").to_numpy() for k in range(KINDS)], axis=1)[order]
        return block.append_column("found", pa.array([found.astype("<i8").tobytes()], pa.binary()))

    words = blocks.select("block", "words").mapInArrow(wanted, "of long, row int, word long").join(totals, "word").drop("word")
    return blocks.drop("words").groupBy("block").cogroup(words.groupBy("of")).applyInArrow(
        joined, "block long, doc_ids array<long>, training binary, " + ", ".join(f"{name} binary" for name in (*_PACKED, "found")))


def _found(row) -> np.ndarray:
    return np.frombuffer(row["found"], dtype="<i8").reshape(-1, KINDS)


def _untrained(kinds: np.ndarray) -> AttentionModel:
    random = np.random.default_rng(1)
    small = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    lifted = np.hstack([np.zeros((KINDS, 1)), np.eye(KINDS)]).astype(np.float32)
    return AttentionModel(kinds.copy(), small(KINDS, KINDS), small(KINDS, KINDS), 2 * lifted, small(KINDS, KINDS + 1),
                          np.zeros(KINDS + 1, dtype=np.float32), np.zeros((STRIDE, CONTEXT), dtype=np.float32))


def _teach(model: AttentionModel, sample: Indexed, ids: np.ndarray, counts: np.ndarray, kinds: np.ndarray,
           found: np.ndarray, totals: np.ndarray, distinct: int) -> int:
    """Fits the model on the sample, each text's own words taken out of the counts; returns the number of windows."""
    kind = np.repeat(kind_of_texts(kinds, sample, ids, counts), sample.lengths)
    text = np.repeat(np.arange(len(sample.lengths)), sample.lengths)
    _, same, times = np.unique(text * len(found) + sample.rows, return_inverse=True, return_counts=True)
    others = found[sample.rows].astype(np.float64)
    at = np.arange(len(kind))
    others[at, kind] = np.maximum(others[at, kind] - times[same], 0)
    given = probabilities(others, totals, distinct).astype(np.float32)
    place, real = windows(sample.lengths)
    # One pass is enough for a long lesson; a short one is repeated until it had some steps.
    epochs = max(1, min(_STEPS, _STEPS * _STEP_WINDOWS // len(place)))
    train(model, ids, counts, _before(place, sample), real, given[place[:, -STRIDE:]], epochs, _STEP_WINDOWS)
    return len(place)


def _dealt(doc_ids: Sequence[int], rounds: int) -> list[np.ndarray]:
    """The places of these ids, dealt over the rounds by the ids alone, wherever they stand."""
    ids = np.array(doc_ids, dtype=np.int64).view(np.uint64)
    order = np.argsort(ids * np.uint64(0x9E3779B97F4A7C15), kind="stable")
    return [order[i::rounds] for i in range(rounds)]


def fit_attention(blocks: DataFrame, kinds: np.ndarray, sums: np.ndarray, distinct: int, lesson_docs: int,
                  share: float = 1.0, rounds: int = 3) -> AttentionModel:
    """The attention model of the blocks' training texts.

    In each round every block teaches copies of the model another part of its
    texts, and the copies are averaged, so blocks of one source each still lead
    to one model of them all.
    """
    model = _untrained(kinds)
    names = [f.name for f in fields(AttentionModel)]

    for number in range(rounds):
        def learn(r: dict, start: AttentionModel = model, number: int = number) -> Iterator[tuple]:
            block, found = _opened(r), _found(r)
            chosen = np.flatnonzero(block.training)
            part = chosen[_dealt([r["doc_ids"][i] for i in chosen], rounds)[number]]
            part = part[:math.ceil(share * len(part))]
            for lesson in np.array_split(part, -(-len(part) // lesson_docs)) if len(part) else ():
                own = AttentionModel(*(getattr(start, name).copy() for name in names))
                some = np.zeros(len(block.training), dtype=bool)
                some[lesson] = True
                n = _teach(own, *block.of(some), kinds, found, sums, distinct)
                yield n, *(n * getattr(own, name).astype(np.float64) for name in names)

        learned = _summed(blocks, learn)
        if learned:  # a few texts may leave a round without any
            n, *parts = learned
            model = AttentionModel(*((part / n).astype(np.float32) for part in parts))
    return model


def _before(place: np.ndarray, batch: Indexed) -> np.ndarray:
    """The word row before each place; before a text's first word stands the end of a text (row 0)."""
    previous = np.concatenate([[0], batch.rows[:-1]])
    return np.where(place < 0, -1, previous[place])


def score_texts(batch: Indexed, model: AttentionModel, ids: np.ndarray, counts: np.ndarray, given: np.ndarray) -> np.ndarray:
    """log10 probability of each text; ``given`` has each word row's probability under each distribution."""
    parts = model.parts(model.words(ids, counts))
    place, real = windows(batch.lengths)
    given = given.astype(np.float32)
    out = np.zeros(len(batch.rows))
    for at in range(0, len(place), _STEP_WINDOWS):
        now = slice(at, at + _STEP_WINDOWS)
        weights, *_ = model.weights(parts, _before(place[now], batch))
        scored = place[now, -STRIDE:]
        chance = (weights * given[batch.rows[scored]]).sum(axis=2)
        out[scored[real[now]]] = np.log10(chance[real[now]])
    return _per_text(out, batch.lengths)


def score_documents(docs: DataFrame, training: Column, tokenizer_json: str, sample_docs: int = 1500,
                    attention_docs: int = 2000, attention_share: float = 1.0) -> DataFrame:
    """Per document: n_tokens, n_known, train_tokens, base_score and score, both log10 probabilities.

    ``training`` is a condition on ``doc_id``: those documents are learned from,
    all are scored. Tokens are the words (A-Z lower-cased, split at ASCII white
    space) and one end. ``base_score`` is that of the word counts alone with 0.1
    added to each. Null and empty texts are an end alone; a null id is never
    learned from. Without training text every token is equally unknown.
    The search for kinds of text begins with about ``sample_docs`` documents and
    goes on with all training documents. The attention learns from all of them
    too, or from ``attention_share`` of them, in lessons of at most
    ``attention_docs``.
    """
    from tokenizers import Tokenizer

    known = texts(docs).withColumn("training", F.coalesce(training, F.lit(False)))
    n = known.where("training").count()
    drawn = [r["text"] for r in known.where(F.col("training") & (
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, sample_docs / max(n, 1))) + 1)).select(
        "doc_id", "text").orderBy("doc_id", "text").collect()]
    kinds = np.zeros((Tokenizer.from_str(tokenizer_json).get_vocab_size(), KINDS), dtype=np.float32)
    blocks = stored(_coded(known, tokenizer_json), "coded-texts")
    if drawn:
        sample = index(drawn)
        kinds = adjust_kinds(blocks, fit_kinds(sample, *subwords(tokenizer_json, sample.words), len(kinds)))
    columns = [f"n{k}" for k in range(KINDS)]
    totals = stored(_counted(blocks, kinds).groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]), "word-counts")
    seen = sum((F.col(c) for c in columns), F.lit(0)) > 0
    *sums, distinct = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in columns], F.count_if(seen)).first()
    sums = np.array(sums, dtype=np.float64)
    blocks = stored(_with_counts(blocks, totals), "counted-texts")
    model = fit_attention(blocks, kinds, sums, distinct, attention_docs, attention_share) if n else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in _rows(batches):
            block, own = _opened(r), _found(r)
            rows, lengths = block.texts.rows, block.texts.lengths
            given = probabilities(own, sums, distinct)
            base = _per_text(np.log10(given[:, 0])[rows], lengths)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(r["doc_ids"], pa.int64()), "n_tokens": lengths,
                "n_known": _per_text((own.sum(axis=1) > 0).astype(np.int64)[rows], lengths),
                "train_tokens": np.full(len(lengths), int(sums.sum())), "base_score": base,
                "score": base if model is None else score_texts(block.texts, model, block.ids, block.sizes, given)})

    return blocks.mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")

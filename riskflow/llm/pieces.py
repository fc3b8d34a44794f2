"""Encoding into the pieces of a SentencePiece vocabulary, and decoding them again.

A word starts as single characters; of all neighbours that together form a
piece, the pair with the highest score is merged, leftmost first, until none is
left. Distinct words of equal length take their merges together: hashes of the
joined neighbours are looked up among the sorted hashes of the pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskflow.llm.frames import by_bytes, texts

SPACE = "▁"  # stands for the space before a word
_WORD = re.compile(" +[^ ]*")  # no piece goes on from another character to a space
# A space sign that is part of the text itself must not decode to a space, so it becomes a character without a piece.
_SIGNS = {ord(SPACE): 0xFFFF, ord(" "): ord(SPACE)}
_BASE = 0xD1342543DE82EF95
_REMEMBERED, _GROUP_CHARS, _WORDS = 400_000, 2 << 20, 10_000
_LONG = 48  # longer words are rare and merged one by one
_LOW = np.uint64((1 << 20) - 1)
_INSIDE = -2  # marks a place within a piece


@dataclass(frozen=True)
class Vocabulary:
    pieces: tuple[str, ...]  # "" for control pieces
    scores: tuple[float, ...]
    bytes_: tuple[int, ...]  # ids of the pieces for the byte values 0 to 255


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces and scores of a SentencePiece model file with byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
    return Vocabulary(tuple("" if s else model.id_to_piece(i) for i, s in zip(ids, special, strict=True)),
                      tuple(model.get_score(i) for i in ids), tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)))


def _powers(base: int) -> np.ndarray:
    return np.array([pow(base, k, 1 << 64) for k in range(_LONG + 1)], dtype=np.uint64)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _sums(code: np.ndarray) -> np.ndarray:
    """Running sums over each row of code points; differences of two give the hash of what lies between."""
    mixed = (code + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    sums = np.zeros((len(code), code.shape[1] + 1), dtype=np.uint64)
    np.cumsum(mixed * _POWERS[:code.shape[1]], axis=1, out=sums[:, 1:])
    return sums


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, one word a row."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(
        len(words), -1).astype(np.uint64)


class PieceCoder:
    """Encodes words and decodes ids; remembers the ids of words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self._bytes = vocabulary.bytes_
        real = [(i, p) for i, p in enumerate(vocabulary.pieces) if p]
        self._by_text = {p: (vocabulary.scores[i], i) for i, p in real}
        hashes, ids = [], []
        for n in range(1, min(max(len(p) for _, p in real), _LONG) + 1):
            some = [(i, p) for i, p in real if len(p) == n]
            if some:
                hashes.append(_sums(_codes([p for _, p in some]))[:, -1])
                ids += [i for i, _ in some]
        keys = np.concatenate(hashes)
        order = np.argsort(keys)
        self._keys, self._ids = keys[order], np.array(ids)[order]
        self._scores = np.array(vocabulary.scores)[self._ids]
        self._maybe = np.zeros(int(_LOW) + 1, dtype=bool)  # spares most substrings the search among the keys
        self._maybe[self._keys & _LOW] = True
        self._plain = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
        for value, i in enumerate(vocabulary.bytes_):
            self._plain[i] = bytes([value])
        self._known: dict[str, bytes] = {}

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of the piece with each hash; minus infinity and -1 where there is none."""
        score, piece = np.full(len(hashes), -np.inf), np.full(len(hashes), -1, dtype=np.int32)
        row = np.flatnonzero(self._maybe[hashes & _LOW])
        at = np.minimum(np.searchsorted(self._keys, hashes[row]), len(self._keys) - 1)
        hit = self._keys[at] == hashes[row]
        score[row[hit]], piece[row[hit]] = self._scores[at[hit]], self._ids[at[hit]]
        return score, piece

    def _merge(self, words: list[str]) -> np.ndarray:
        """For words of one length, the piece that begins at each place; -1 for a character without one."""
        code = _codes(words)
        for sign, other in _SIGNS.items():
            code[code == sign] = other
        sums = _sums(code)
        n, length = len(words), sums.shape[1] - 1
        chosen = self._find(((sums[:, 1:] - sums[:, :-1]) * _INVERSE[:length]).ravel())[1].reshape(n, length)
        # What joining the symbol at each place with the next one gives; the last column is never joined.
        score, joined = np.full((n, length), -np.inf), np.full((n, length), -1, dtype=np.int32)
        if length > 1:
            found = self._find(((sums[:, 2:] - sums[:, :-2]) * _INVERSE[:length - 1]).ravel())
            score[:, :-1], joined[:, :-1] = (f.reshape(n, length - 1) for f in found)
        after = np.tile(np.arange(1, length + 2), (n, 1))  # where the next symbol begins
        before = np.tile(np.arange(-1, length), (n, 1))
        every = np.arange(n)
        while True:
            left = score.argmax(axis=1)  # the leftmost of equals
            row = np.flatnonzero(score[every, left] > -np.inf)
            if not len(row):
                return chosen
            left = left[row]
            right = after[row, left]
            end = after[row, right]
            chosen[row, left], chosen[row, right] = joined[row, left], _INSIDE
            score[row, right] = -np.inf
            after[row, left], before[row, end] = end, left
            # The new symbol with the one after it, and the one before it with the new symbol.
            last, first = end == length, before[row, left]
            score[row[last], left[last]] = -np.inf
            pairs = [(row[~last], left[~last], after[row, end][~last]), (row[first >= 0], first[first >= 0], end[first >= 0])]
            r, start, stop = (np.concatenate(x) for x in zip(*pairs, strict=True))
            score[r, start], joined[r, start] = self._find((sums[r, stop] - sums[r, start]) * _INVERSE[start])

    def _merge_long(self, word: str) -> np.ndarray:
        """The same for one word of any length, in time that hardly grows faster than the word."""
        word, length, piece = word.translate(_SIGNS), len(word), self._by_text.get
        chosen = [piece(c, (0, -1))[1] for c in word]
        after, before = list(range(1, length + 2)), list(range(-1, length))
        pairs = [(-found[0], i, i + 2, found[1]) for i in range(length - 1) if (found := piece(word[i:i + 2]))]
        heapify(pairs)
        while pairs:
            _, left, end, joined = heappop(pairs)
            right = after[left]
            if chosen[left] == _INSIDE or right >= length or after[right] != end:
                continue  # one of the two has been merged since
            chosen[left], chosen[right] = joined, _INSIDE
            after[left], before[end] = end, left
            for start, stop in ((before[left], end), (left, after[end])):
                if start >= 0 and stop <= length and (found := piece(word[start:stop])):
                    heappush(pairs, (-found[0], start, stop, found[1]))
        return np.array([chosen], dtype=np.int32)

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of words of one length, as little-endian 32-bit numbers."""
        chosen = self._merge(words) if len(words[0]) <= _LONG else np.concatenate([self._merge_long(w) for w in words])
        real = chosen >= 0
        ends = 4 * np.cumsum(real.sum(axis=1))
        flat = chosen[real].astype("<i4").tobytes()
        out = [flat[a:z] for a, z in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        for i in np.flatnonzero((chosen == -1).any(axis=1)).tolist():
            ids: list[int] = []
            for place, p in enumerate(chosen[i].tolist()):
                if p >= 0:
                    ids.append(p)
                elif p == -1:
                    ids += [self._bytes[b] for b in words[i][place].encode()]
            out[i] = np.array(ids, dtype="<i4").tobytes()
        return out

    def encode(self, batch: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers; a text is its words, each with the spaces before it."""
        split = [_WORD.findall(" " + t) if t else [] for t in batch]
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        new: dict[int, list[str]] = {}
        for word in {w for words in split for w in words}:
            if word not in self._known:
                new.setdefault(len(word), []).append(word)
        for words in new.values():
            for at in range(0, len(words), _WORDS):
                part = words[at:at + _WORDS]
                self._known.update(zip(part, self._ids_of(part), strict=True))
        return [b"".join(map(self._known.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self._plain.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=1)
def coder_of(vocabulary: Vocabulary) -> PieceCoder:
    """One coder for all tasks that a Python worker runs."""
    return PieceCoder(vocabulary)


def _lists(parts: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), dtype="<i4")))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document: n_pieces, piece_ids and whether they decode to the text (``restored``).

    Decoding gives the text back exactly, whatever it holds; characters without
    a piece are spelled in byte pieces. Null and empty texts have no ids.
    Repeated rows and null ids stay; an empty table gives an empty result.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(vocabulary)
        for b in batches:
            rows, at = b.column("text").to_pylist(), 0
            for group in by_bytes(rows, [len(t) for t in rows], _GROUP_CHARS):
                ids = coder.encode(group)
                restored = [coder.decode(np.frombuffer(i, dtype="<i4")) == t for i, t in zip(ids, group, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").slice(at, len(group)), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     _lists(ids), pa.array(restored)], names=["doc_id", "n_pieces", "piece_ids", "restored"])
                at += len(group)

    return texts(docs).mapInArrow(encoded, "doc_id long, n_pieces long, piece_ids array<int>, restored boolean")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, piece_ids, text): the texts that rows of piece ids stand for; null ids give the empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(vocabulary)
        for b in batches:
            ids = b.column("piece_ids")
            flat, ends = ids.flatten().to_numpy(), np.cumsum([0, *(len(x) if x is not None else 0 for x in ids)])
            plain = [coder.decode(flat[a:z]) for a, z in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), ids, pa.array(plain, pa.string())],
                                             names=["doc_id", "piece_ids", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(decoded, "doc_id long, piece_ids array<int>, text string")

"""Token counts and token ids of whole texts through a public tokenizer file.

Texts are cut only where the tokenizer itself always starts a new token, so a
text of any length is encoded in small pieces with the same result. A piece
that occurs again in the same task is looked up instead of encoded again.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.frames import by_bytes, texts

# Pieces a task remembers before it starts afresh; bounds a Python worker's memory.
REMEMBERED = 150_000
# Bytes of text handed to the tokenizer library in one call; each of its results is a large object.
BATCH_BYTES = 1 << 16
# Bytes of text cut into pieces at a time.
GROUP_BYTES = 2 << 20

# White space as the tokenizers' own split patterns know it.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the one white-space character before it, or the white space before that.
_SPACED_WORDS = re.compile(rf"[{_WHITE}]?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])")


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, read once by the driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class PieceEncoder:
    """Encodes pieces of text, each distinct piece once, and remembers ``keep`` of its token ids."""

    def __init__(self, tokenizer_json: str, keep: Callable):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._keep = keep
        self._known: dict = {}
        special = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens") or []]
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def spaced_words(self, text: str) -> list[str]:
        """The text cut before each word's leading space, and around special strings."""
        if self._special and self._special.search(text):
            return [w for part in self._special.split(text) for w in
                    ([part] if self._special.fullmatch(part) else _SPACED_WORDS.findall(part))]
        return _SPACED_WORDS.findall(text)

    def learn(self, pieces: Iterable) -> dict:
        """What is kept of each piece, by piece; holds all of ``pieces``."""
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        new = [p for p in set(pieces) if p not in known]
        for group in by_bytes(new, [len(p) for p in new], BATCH_BYTES):
            plain = [p.decode() if isinstance(p, bytes) else p for p in group]
            encoded = self._tokenizer.encode_batch_fast(plain, add_special_tokens=False)
            for piece, e in zip(group, encoded, strict=True):
                known[piece] = self._keep(e)
        return known


@lru_cache(maxsize=1)
def length_encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_json, len)


# What each byte of a lower-cased text is. Bytes from 0x80 on count as letters in the two-byte characters of Latin script.
_ODD, _WHITE_SPACE, _LETTER, _DIGIT, _SYMBOL = range(5)
_KIND_OF_BYTE = np.full(256, _ODD, dtype=np.uint8)
_KIND_OF_BYTE[33:127] = _SYMBOL
_KIND_OF_BYTE[[9, 10, 11, 12, 13, 32]] = _WHITE_SPACE
_KIND_OF_BYTE[48:58] = _DIGIT
_KIND_OF_BYTE[[*range(97, 123), *range(0x80, 0xC0), *range(0xC3, 0xCA)]] = _LETTER
# What else makes a word odd: special strings, the two symbols among those characters, and a letter that lower case lengthens.
_ODD_STRINGS = re.compile(rb"<\||\xc3[\x97\xb7]|\xc4\xb0")
_ODD_WORD = re.compile(_ODD_STRINGS.pattern + rb"|[\x00-\x08\x0e-\x1f\x7f\xc0-\xc2\xca-\xff]")


def cut_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The text with A-Z in lower case, and whether a part of it starts at each byte.

    Parts are runs of white space, letters or symbols, single digits, and the
    endings 's, 't, 're, 've, 'm, 'll and 'd. A word with odd characters is left
    as it is, in one part.
    """
    code = np.frombuffer(text.lower(), dtype=np.uint8)
    kind = _KIND_OF_BYTE[code]
    starts = np.ones(len(code), dtype=bool)
    starts[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    marks = np.flatnonzero(code == ord("'"))
    marks = marks[(marks > 0) & (marks < len(code) - 3)]
    marks = marks[kind[marks - 1] != _SYMBOL]
    first, second = code[marks + 1], code[marks + 2]
    short = np.isin(first, np.frombuffer(b"stmd", dtype=np.uint8))
    long = ((first == ord("r")) | (first == ord("v"))) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
    starts[marks[short | long] + 1] = False
    starts[marks[short] + 2] = True
    starts[marks[long] + 3] = True
    odd = [np.flatnonzero(kind == _ODD), np.array([m.start() for m in _ODD_STRINGS.finditer(text)], dtype=np.int64)]
    if len(odd[0]) or len(odd[1]):
        edge = np.ones(len(code), dtype=bool)
        edge[1:] = (kind[1:] == _WHITE_SPACE) != (kind[:-1] == _WHITE_SPACE)
        begins = np.flatnonzero(edge)
        whole = np.zeros(len(begins), dtype=bool)
        whole[np.searchsorted(begins, np.concatenate(odd), "right") - 1] = True
        within = np.repeat(whole, np.diff(begins, append=len(code)))
        starts = np.where(within, edge, starts)
        code = np.where(within, np.frombuffer(text, dtype=np.uint8), code)
    return code, starts


class WordEncoder:
    """Token ids of whole texts, for tokenizers that lower-case, cut texts into parts as above and mark their ends.

    Each distinct part is encoded once, many to a call, and the marks tell where
    a part's ids end. Odd words go to the tokenizer one by one.
    """

    remembered = 800_000

    def __init__(self, tokenizer_json: str):
        self._single = PieceEncoder(tokenizer_json, lambda e: np.asarray(e.ids, dtype="<u4").tobytes())
        self._tokenizer = self._single._tokenizer
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        if not suffix:
            raise ValueError("the tokenizer does not mark the ends of words")
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._known: dict[bytes, bytes] = {}

    def encode(self, batch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids begin and the last one's end."""
        code, starts = cut_words(b"\n".join([*batch, b""]))
        # A text's end starts a part of its own, so that white space around it is not one run with the next text's.
        ends = np.cumsum([len(t) + 1 for t in batch], dtype=np.int64) - 1
        starts[ends] = True
        starts = np.flatnonzero(starts).astype(np.int32)
        parts = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, np.int32(len(code)))), pa.py_buffer(np.ascontiguousarray(code))])
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn(distinct)
        ids = pa.array(list(map(self._known.__getitem__, distinct)), pa.binary()).take(coded.indices)
        _, offsets, values = ids.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int32)[:len(ids) + 1] // 4
        begins = np.concatenate([[0], offsets[np.searchsorted(starts, ends)]])
        return np.frombuffer(values or b"", dtype="<u4")[:offsets[-1]], begins

    def _learn(self, distinct: list[bytes]) -> None:
        if len(self._known) > self.remembered:
            self._known.clear()
        new = [p for p in distinct if p not in self._known]
        kinds = _KIND_OF_BYTE
        plain = []
        for p in new:
            if kinds[p[0]] == _WHITE_SPACE:
                self._known[p] = b""
            elif _ODD_WORD.search(p):
                self._known[p] = self._single.learn([p])[p]
            else:
                plain.append(p)
        for group in by_bytes(plain, [len(p) for p in plain], BATCH_BYTES):
            joined = b" ".join(group).decode()
            ids = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = 4 * (np.flatnonzero(self._ends[ids]) + 1)
            data, start = ids.tobytes(), 0
            for part, end in zip(group, ends.tolist(), strict=True):
                self._known[part] = data[start:end]
                start = end


@lru_cache(maxsize=1)
def id_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer_json)


def token_lengths(encoder: PieceEncoder, batch: list[str]) -> list[int]:
    """Number of tokens of each whole text."""
    out: list[int] = []
    for group in by_bytes(batch, [len(t) for t in batch], GROUP_BYTES):
        cut = [encoder.spaced_words(t) for t in group]
        known = encoder.learn(p for pieces in cut for p in pieces)
        out += [sum(map(known.__getitem__, pieces)) for pieces in cut]
    return out


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    Counts equal the tokenizer's own for the whole text, without begin or end
    tokens. A null or empty text has 0 bytes and 0 tokens; repeated rows and
    null ids are kept as they are; an empty table gives an empty result. One
    pass over the scan, no shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = length_encoder(tokenizer_json)
        for b in batches:
            n = token_lengths(encoder, b.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("n_bytes"), pa.array(n, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    sized = texts(docs, id_col, text_col).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)

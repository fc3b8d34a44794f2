"""A small causal self-attention model in numpy that weighs several word distributions.

Each word is the mean of its subwords' vectors. Attention over the words before
a position yields how likely the next word comes from each of a few
distributions, whose word probabilities are given. The model's probability of a
word is that weighted mean, so it adds up to one over all words.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

# A window holds CONTEXT words and scores the last STRIDE of them; the windows overlap by the rest.
STRIDE, CONTEXT = 16, 32
_NO_WORD = -1
# Which places of a window come after each scored one.
_LATER = np.arange(CONTEXT) > np.arange(CONTEXT - STRIDE, CONTEXT)[:, None]
_HIGHEST = np.float32(60)  # of attention's exponents, so that their sum stays finite


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of every window, (n, CONTEXT), and which scored places are real, (n, STRIDE).

    Texts lie one after another, ``lengths`` words each, and every word is
    scored in exactly one window. A window begins with padding (-1) where its
    text has no earlier words.
    """
    per_text = -(-lengths // STRIDE)
    text = np.repeat(np.arange(len(lengths)), per_text)
    begin = STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) - (CONTEXT - STRIDE)
    place = begin[:, None] + np.arange(CONTEXT)
    real = (place >= 0) & (place < lengths[text][:, None])
    start = (np.cumsum(lengths) - lengths)[text]
    return np.where(real, place + start[:, None], _NO_WORD), real[:, -STRIDE:]


def add_rows(at: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """(n, columns) sums of the rows that belong to each place."""
    return np.stack([np.bincount(at, column, minlength=n) for column in rows.T], axis=1).astype(np.float32)


@dataclass
class AttentionModel:
    subwords: np.ndarray  # (vocabulary, size)
    query: np.ndarray  # (size, size)
    key: np.ndarray  # (size, size)
    value: np.ndarray  # (size, distributions)
    direct: np.ndarray  # (size, distributions), of the last word itself
    bias: np.ndarray  # (distributions,)
    distance: np.ndarray  # (STRIDE, CONTEXT)

    def words(self, subword_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Mean subword vector of words whose subword ids stand one after another, ``counts`` for each."""
        owner = np.repeat(np.arange(len(counts)), counts)
        out = add_rows(owner, self.subwords[subword_ids], len(counts))
        return (out / np.maximum(counts, 1)[:, None]).astype(np.float32)

    def parts(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """Query, key, value and direct part of each word vector, with a row of zeros last, for padding.

        The value part ends with a one, so that attention adds up its own total; padding has none.
        """
        x = np.vstack([x, np.zeros((1, x.shape[1]), dtype=x.dtype)])
        there = np.ones((len(x), 1), dtype=x.dtype)
        there[-1] = 0
        return x @ self.query, x @ self.key, np.hstack([x @ self.value, there]), x @ self.direct

    def weights(self, parts: tuple[np.ndarray, ...], context: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each scored place's weights of the distributions; ``context`` has word rows, -1: none.

        Beside them, the attention before it is divided by its total, what it reads, and the total.
        """
        q, k, v, r = parts
        scored = context[:, -STRIDE:]
        attention = q[scored] @ k[context].transpose(0, 2, 1)
        attention += np.where(_LATER, np.float32(-np.inf), self.distance)
        np.exp(np.minimum(attention, _HIGHEST, out=attention), out=attention)
        heard = attention @ v[context]
        total = np.maximum(heard[..., -1:], np.float32(1e-30))
        heard = heard[..., :-1] / total
        out = heard + r[scored] + self.bias
        out = np.exp(out - out.max(axis=2, keepdims=True))
        return out / out.sum(axis=2, keepdims=True), attention, heard, total


def words_of(some: np.ndarray, subword_ids: np.ndarray, counts: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of some of the words one after another, and how many each has."""
    sizes = counts[some]
    at = np.repeat(begins[some] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return subword_ids[at], sizes


def train(model: AttentionModel, subword_ids: np.ndarray, counts: np.ndarray, context: np.ndarray, real: np.ndarray,
          probabilities: np.ndarray, epochs: int = 6, batch: int = 512, rate: float = 0.02) -> None:
    """Adjusts the model in place by gradient steps on the log-probability of the next words.

    ``context`` (n, CONTEXT) has word rows; ``probabilities`` (n, STRIDE,
    distributions) each distribution's probability of the word that follows.
    """
    random = np.random.default_rng(3)
    squares = {f.name: np.full_like(getattr(model, f.name), 1e-8) for f in fields(model)}
    begins = np.cumsum(counts) - counts
    row = np.full(len(counts) + 1, _NO_WORD)  # of each word among those of the step; the last one is for padding
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(context)), max(1, len(context) // batch)):
            seen, mask, given = context[rows], real[rows][..., None], probabilities[rows]
            used = np.zeros(len(row), dtype=bool)
            used[seen] = True
            some = np.flatnonzero(used[:-1])
            row[some] = np.arange(len(some))
            seen = row[seen]
            ids, sizes = words_of(some, subword_ids, counts, begins)
            x = model.words(ids, sizes)
            parts = model.parts(x)
            x = np.vstack([x, np.zeros((1, x.shape[1]), dtype=x.dtype)])
            q, k, v, _ = parts
            weights, attention, heard, total = model.weights(parts, seen)
            scored = seen[:, -STRIDE:]
            mixed = weights * given
            out = np.where(mask, weights - mixed / np.maximum(mixed.sum(axis=2, keepdims=True), 1e-30), 0).astype(np.float32)
            out /= mask.sum()
            to_heard = out / total
            to_scores = np.concatenate([to_heard, -(to_heard * heard).sum(axis=2, keepdims=True)], axis=2) @ v[seen].transpose(0, 2, 1)
            to_scores *= attention
            gradient = {"bias": out.sum(axis=(0, 1)), "distance": to_scores.sum(axis=0)}
            to_x = np.zeros_like(x)
            for at, values in ((scored, {"query": to_scores @ k[seen], "direct": out}),
                               (seen, {"key": to_scores.transpose(0, 2, 1) @ q[scored],
                                       "value": attention.transpose(0, 2, 1) @ to_heard})):
                here, to_here = x[at.ravel()], 0
                for name, part in values.items():
                    part = part.reshape(-1, part.shape[2])
                    gradient[name] = here.T @ part
                    to_here = to_here + part @ getattr(model, name).T
                to_x += add_rows(at.ravel() % len(x), to_here, len(x))
            touched, at = np.unique(ids, return_inverse=True)
            gradient["subwords"] = add_rows(at, np.repeat(to_x[:-1] / np.maximum(sizes, 1)[:, None], sizes, axis=0), len(touched))
            for name, step in gradient.items():
                some = touched if name == "subwords" else slice(None)
                squares[name][some] += step ** 2
                getattr(model, name)[some] -= rate * step / np.sqrt(squares[name][some])

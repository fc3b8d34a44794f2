"""The filter audit against applying every order of filters to every document."""

import random
import re
from itertools import permutations

import numpy as np

from riskflow.llm import filter_audit, term_matrix


def plain_audit(docs, labels):
    seen, failures = set(), []
    for i, text, lang in sorted(docs):
        text = text or ""
        words = [w for w in re.split(r"[ \t-\r]+", text) if w]
        failures.append((lang or "", i, {k for k, bad in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search(r"[#$%&*|]", text), text in seen), strict=True) if bad}))
        seen.add(text)
    out = {}
    for order in permutations("ABCDE"):
        for part in {p for p, _, _ in failures}:
            left = [(i, f) for p, i, f in failures if p == part]
            for step, k in enumerate(order, 1):
                gone = [i for i, f in left if k in f]
                left = [(i, f) for i, f in left if k not in f]
                every = [f for p, _, f in failures if p == part]
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(k in f for f in every) - len(gone), sum(f == {k} for f in every),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
    for (part, order, step), row in out.items():
        row.append(sum(r[1] for (p, o, s), r in out.items() if p == part and o[s - 1] == order[step - 1]))
    return {k: tuple(v) for k, v in out.items()}


def made_up_documents():
    random_ = random.Random(2)
    words = [a + b for a in "abcdefghijklmnop" for b in "aeiouAé"]
    texts = [" ".join(random_.choices(words, k=random_.choice([3, 99, 100, 130]))) for _ in range(20)]
    texts += [" ".join(f"w{i}" for i in range(n)) for n in (99, 100, 101)] + ["", None, " \n\t ", "A", "x\x1cy\x85z w", "a#b", texts[0], texts[3]]
    texts += [" ".join(f"{i}" for i in range(100)) + " |"] * 3 + ["ABC " + "d" * 26, "ABC " + "d" * 27]
    return [(i * 7 % 101, t, [None, "en", "de", ""][i % 4]) for i, t in enumerate(texts)]


def test_audit_equals_every_order_applied(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 700)
    monkeypatch.setattr(term_matrix, "_RANGE_BYTES", 300)
    docs = made_up_documents()
    labels = {i: (i % 2, [0, 1, None][i % 3]) for i, _, _ in docs[::2]}
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "'x' AS part", "1 AS n_words")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(table.repartition(3), marks).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == plain_audit(docs, labels)
    assert len(got) == 3 * 600
    assert filter_audit.audit_filters(table.where("false"), marks).count() == 0


def test_matrix_numbers_words_alike_in_all_shards(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 40)
    texts = ["b a a", None, "c b b" + (" " + "long" * 30) * 3, "a c  c\nc", "a"] * 3
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    number_of, seen = {}, 0
    for shard in term_matrix.document_terms(table).collect():
        ends = np.frombuffer(shard.row_ends, np.int32)
        terms, counts = np.frombuffer(shard.terms, np.int64), np.frombuffer(shard.counts, np.int32)
        for d, start, end in zip(shard.documents, [0, *ends], ends, strict=False):
            words = (texts[d.doc_id] or "").split()
            found = dict(zip(terms[start:end].tolist(), counts[start:end].tolist(), strict=True))
            assert sorted(found.values()) == sorted(words.count(w) for w in set(words))
            for w in set(words):  # words of different counts, or alone in a text, are told apart
                same = {t for t, n in found.items() if n == words.count(w)}
                number_of[w] = number_of.get(w, same) & same
            seen += 1
    assert seen == len(texts) and len(set.union(*number_of.values())) == 4 and all(len(s) == 1 for s in number_of.values())

"""Text operators against the tokenizer libraries and brute force, on small made-up rows."""

import hashlib
import os
import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskflow.llm import cutting_stock, language, packing, pieces, repeats, scoring, simhash, suffix_sort, tokens, toxicity
from riskflow.llm.term_automaton import EXACT, FUZZY, MISS, STEM, TermAutomaton

ODD = ["", None, "  \n\t ", "a", "don't  stop\n\n now <|endoftext|>  x", "é ñ ß 你好 🙂 ́", "word " * 30_000, "x" * 5000,
       "tab\tand\x0bfeed\x85line　wide  <|endoftext|>", "same text", "same text"]


def frame(spark, texts):
    """Rows with further columns whose names operators use themselves, a null id and a repeated row."""
    rows = [(i, t, "en", 7, "x") for i, t in enumerate(texts)] + [(None, "same text", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens int, fp string")
    return docs.union(docs.where("doc_id = 3")).repartition(3)


def empty(spark):
    return frame(spark, []).where("false")


def tokenizer(name):
    from tokenizers import Tokenizer

    content = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return content, Tokenizer.from_str(content)


def test_token_counts_equal_the_library(spark):
    content, library = tokenizer("byte_bpe_50k.json")
    got = tokens.count_tokens(frame(spark, ODD), content).collect()
    assert len(got) == len(ODD) + 2
    for r in got:
        text = "same text" if r.doc_id is None else ODD[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 1024)
    assert tokens.count_tokens(empty(spark), content).count() == 0


def test_packing_covers_every_id_once(spark):
    content, library = tokenizer("word_bpe_49k.json")
    got = packing.pack_documents(frame(spark, ODD).where("doc_id is not null").distinct(), content).collect()
    ids = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in enumerate(ODD)}
    covered, sequences = Counter(), {}
    for r in got:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert zlib.crc32(part.tobytes()) == r.ids_crc32 and len(part) == r.length and r.doc_tokens == len(ids[r.doc_id])
        covered[r.doc_id] += r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert covered == {i: len(x) for i, x in ids.items()}
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert packing.pack_documents(empty(spark), content).count() == 0


def test_bins_hold_the_demand_with_little_waste():
    random_ = np.random.default_rng(0)
    sizes, demand = np.unique(random_.integers(5, 100, 5000), return_counts=True)
    plan = cutting_stock.plan_bins(sizes, demand, 100)
    assert (sum(p * n for p, n in plan) == demand).all() and all(p @ sizes <= 100 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.02 * np.ceil(sizes @ demand / 100) + 5


def brute_repeats(docs):
    seen, out = set(), {}
    for i, text in sorted(docs):
        b = text.encode()
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 99):
            if b[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(b[k:k + 100])
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        out[i] = (len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_equal_brute_force(spark):
    random_ = random.Random(4)
    word = lambda: "".join(random_.choices("abcé", k=random_.randint(1, 6)))
    passages = [" ".join(word() for _ in range(n)) for n in (20, 24, 30, 60, 200)] + ["ab" * 90, "z" * 150]
    texts = ["".join(random_.choice([random_.choice(passages), random_.choice(passages)[7:-9], word() + " " + word()])
                     for _ in range(random_.randint(0, 9))) for _ in range(120)]
    texts += [texts[5], "q" * 99, "", "q" * 99]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in repeats.measure_repeats(docs).collect()}
    assert got == brute_repeats(enumerate(texts))
    left = repeats.remove_repeats(frame(spark, ODD))
    assert left.columns == frame(spark, ODD).columns and left.count() == len(ODD) + 2
    assert repeats.measure_repeats(empty(spark)).count() == 0 == repeats.remove_repeats(empty(spark)).count()


def test_a_passage_before_many_different_texts_is_divided(spark):
    random_ = random.Random(9)
    shared = "".join(random_.choices("abcdef ", k=400))
    own = lambda: "".join(random_.choices("uvwxyz ", k=random_.choice([3, 30, 150])))
    texts = [own() + shared + own() for _ in range(150)] + [shared[:250], shared[130:] + own()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    want = brute_repeats(enumerate(texts))
    for common in (20, 5000):
        assert {r[0]: tuple(r)[1:] for r in repeats.measure_repeats(docs, common).collect()} == want
    together = [repeats.repeated_anchors(docs, 3, anchors).where("open").count()
                for anchors in (np.zeros(0, dtype=np.int64), repeats.common_anchors(docs, 20))]
    assert together[0] > 150 and together[1] < 20


def test_strings_sort_within_groups():
    random_ = np.random.default_rng(2)
    strings = random_.integers(0, 2, (3000, 38), dtype=np.uint8)
    strings[:, :20] = 1  # long common prefixes
    group = random_.integers(0, 5, 3000)
    order, common = suffix_sort.sort_strings(group, strings)
    keys = [(int(group[i]), strings[i].tobytes()) for i in order]
    assert keys == sorted(keys)
    for a, b, n in zip(keys, keys[1:], common[1:], strict=False):
        assert n == (-1 if a[0] != b[0] else len(os.path.commonprefix([a[1], b[1]])))


def test_simhash_groups_equal_all_pairs(spark):
    from xxhash import xxh64_intdigest

    random_ = random.Random(1)
    base = [" ".join(random_.choices("red Blue green one two three four".split(), k=60)) for _ in range(40)]
    texts = base + [t + " tail" for t in base] + [t.replace("one", "ONE", 1) for t in base] + ["", " ", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    fps = []
    for t in texts:
        w = t.encode().lower().split()
        shingles = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        fps.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(fps)) if (fps[i] ^ fps[j]).bit_count() <= 3) for i in range(len(fps))]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{f:016x}", root[i]) for i, f in enumerate(fps)}
    assert simhash.one_of_each(frame(spark, ODD)).where("doc_id in (9, 10)").count() == 1
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_languages_of_mixed_texts(spark):
    english = "the house and the river were quiet when they walked home together through that old town "
    german = "das haus und der fluss waren still als sie zusammen durch die alte stadt nach hause gingen "
    russian = "дом и река были тихими когда они шли домой "
    rows = [(t * 3, lang) for t, lang in ((english, "en"), (german, "de"), (russian, "ru"))] + [(None, "en"), ("x", None)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    texts = [english, german, russian, english + german, "123 !?", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 4, 5, 6)] == ["en", "de", "ru", "und", "und", "und"]
    assert [(s.lang, s.first_word) for s in got[3].spans] == [("en", 0), ("de", len(english.split()))]
    assert language.with_language(docs, model).count() == 4
    nothing = language.fit(empty(spark))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_terms_misspellings_and_stems():
    found = TermAutomaton(["stupid", "bad"], ["lowei"]).match(
        ["stupid", "stupd", "stuupid", "stopid", "stpd", "bad", "bd", "loweihr", "lowei", "low", "", "astupid"])
    assert found == [EXACT, FUZZY, FUZZY, FUZZY, MISS, EXACT, MISS, STEM, STEM, MISS, MISS, FUZZY]


def test_misspellings_equal_all_single_edits(monkeypatch):
    letters = "abcé"

    def edited(term):
        cuts = [(term[:i], term[i:]) for i in range(len(term) + 1)]
        return ({a + b[1:] for a, b in cuts} | {a + x + b for a, b in cuts for x in letters}
                | {a + x + b[1:] for a, b in cuts if b for x in letters}
                | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1})

    random_ = random.Random(11)
    for forget in (500_000, 40):  # making the states anew changes nothing
        monkeypatch.setattr("riskflow.llm.term_automaton._KEPT_WAYS", forget)
        for _ in range(15):
            terms = {"".join(random_.choices(letters, k=random_.randint(5, 8))) for _ in range(10)}
            near = set().union(*map(edited, terms))
            words = sorted(near | {"".join(random_.choices(letters, k=random_.randint(0, 9))) for _ in range(2000)})
            assert TermAutomaton(terms, []).match(words) == [
                EXACT if w in terms else FUZZY if w in near else MISS for w in words]


def test_many_terms_in_several_scripts():
    random_ = random.Random(12)
    scripts = [[chr(c) for c in range(first, first + n)] for first, n in ((97, 26), (0x430, 32), (0x4E00, 900), (0x5D0, 22))]
    terms = {"".join(random_.choices(random_.choice(scripts), k=random_.randint(6, 10))) for _ in range(5000)}
    swapped = [t[:2] + t[3] + t[2] + t[4:] for t in terms if t[2] != t[3]]
    automaton = TermAutomaton(terms, [])
    assert set(automaton.match(sorted(terms))) == {EXACT}
    assert set(automaton.match(swapped)) == {FUZZY}


def test_toxic_texts_score_high_unless_quoted(spark):
    random_ = random.Random(3)  # made-up texts; the insults are the learned terms
    filler = lambda: " ".join(random_.choices("some plain words about rivers stones birds and quiet towns".split(), k=12))
    texts = [f"{filler()} {random_.choice(['moron', 'idiot'])} {filler()}" if i % 4 == 0 else filler() for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.fit(docs, docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0).alias("toxic")))
    assert set(model.terms) == {"moron", "idiot"}
    tests = ["you moron", "you moronn idiiot", 'they wrote "a moron" here', "quiet towns", None]
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string"), model)
    got = {r.doc_id: r for r in scored.collect()}
    assert [got[i].predicted for i in range(5)] == [1, 1, 0, 0, 0] and got[2].quoted_hits == 1
    untaught = toxicity.fit(docs, docs.where("false").select("doc_id", F.lit(1).alias("toxic")))
    assert toxicity.score_toxicity(docs, untaught).where("predicted = 1").count() == 0
    assert toxicity.without_toxic(frame(spark, ODD), model).count() == len(ODD) + 2


def test_every_term_with_evidence_is_learned(spark):
    random_ = random.Random(8)  # made-up words stand for the toxic terms
    terms = [a + b + c + "o" for a in "bcdfghjk" for b in "bcdfghjk" for c in "bcdfghjk"] + ["zuvwxa", "zuvwxb"]
    toxic = [[t for k, t in enumerate(terms) if (k + i) % 12 == 0] for i in range(480)]
    plain = ["e" * n for n in range(1, 13)]
    texts = [(" ".join(f"{random_.choice(plain)} {t}" for t in words), 1) for words in toxic] + [(" ".join(plain), 0)] * 480
    learned, stems = toxicity.learn_terms(spark.createDataFrame(texts, "text string, toxic int"))
    assert learned == sorted(terms[:-2]) and stems == ["zuvw"]


def test_pieces_restore_every_text(spark):
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [*ODD, "literal ▁ sign ▁▁", " leading and trailing ", "\x00"]
    encoded = pieces.encode(frame(spark, texts), vocabulary)
    assert encoded.where(~F.col("restored")).count() == 0
    for r in pieces.decode(encoded.where("doc_id is not null"), vocabulary).collect():
        assert r.text == (texts[r.doc_id] or "")


def test_piece_ids_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, coder = SentencePieceProcessor(model_file=path), pieces.PieceCoder(pieces.read_vocabulary(path))
    random_ = random.Random(3)
    made_up = ["".join(random_.choices("aehinorst  ", k=n)) for n in range(1, 300)]
    long_words = ["".join(random_.choices("aehinorst=你好", k=n)) for n in range(40, 60)]
    texts = [t or "" for t in ODD] + ["the weather over there", "a  b     c ", *made_up, *long_words]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<i4").tolist() == library.encode(text)


def test_pieces_merge_in_order_of_score():
    vocabulary = pieces.Vocabulary([*[""] * 256, "▁", "a", "b", "ab", "▁a", "ba", "aba"],
                                   [0.0] * 256 + [-3, -2, -2.5, -3, -4, -3.5, -6], list(range(256)))
    score = dict(zip(vocabulary.pieces, vocabulary.scores, strict=True))

    def merged(symbols):
        pairs = [(-score[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)) if a + b in score]
        if not pairs:
            return symbols
        i = min(pairs)[1]
        return merged([*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2:]])

    coder = pieces.PieceCoder(vocabulary)
    for word in ("ab", "abab", "babaa", "aabba", "abaab" * 12):
        ids = np.frombuffer(coder.encode([word])[0], "<i4")
        assert [vocabulary.pieces[i] for i in ids] == merged(list("▁" + word))
        assert coder.decode(ids) == word


def test_language_model_beats_word_counts(spark):
    random_ = random.Random(5)
    kinds = [[a + b for a in "kmptr" for b in v] for v in (["a", "an", "at"], ["o", "ost", "ox"])]
    texts = [" ".join(random_.choices(random_.choice(kinds), k=40)) for _ in range(400)] + ["", None, "Unseen wörd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    content, _ = tokenizer("word_bpe_49k.json")
    got = {r.doc_id: r for r in scoring.score_documents(docs, F.col("doc_id") % 10 != 0, content).collect()}
    words = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in words.items() if i % 10 for w in ws)
    n, distinct = sum(counts.values()), len(counts)
    for i, ws in words.items():
        base = sum(log10((counts[w] + 0.1) / (n + 0.1 * (distinct + 1))) for w in ws)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in counts for w in ws), n)
    held = [got[i] for i in range(0, 400, 10)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)
    assert scoring.score_documents(empty(spark), F.lit(True), content).count() == 0


def test_attention_learns_from_documents_wherever_they_stand(spark):
    random_ = random.Random(6)
    kinds = [[a + b for a in "kmptr" for b in v] for v in (["a", "an", "at"], ["o", "ost", "ox"])]
    texts = [" ".join(random_.choices(kinds[i >= 300], k=40)) for i in range(600)]  # the second kind stands last
    content, _ = tokenizer("word_bpe_49k.json")

    def scores(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        got = scoring.score_documents(docs, F.col("doc_id") % 10 != 0, content, 1500, 50, 0.5)
        return {r.doc_id: r.score for r in got.collect()}

    rows = list(enumerate(texts))
    forwards, backwards = scores(rows), scores(rows[::-1])
    apart = [abs(forwards[i] - backwards[i]) / 41 for i in range(600)]
    assert max(apart) < 0.01


def test_attention_learns_from_every_training_document(spark):
    random_ = random.Random(7)
    words = [a + b for a in "kmptr" for b in ("a", "an", "at", "o", "ost", "ox")]
    texts = [random_.choices(words, k=40) for _ in range(600)]
    content, _ = tokenizer("word_bpe_49k.json")

    def held_out(ordered):
        rows = [(i, " ".join(sorted(t) if i in ordered else t)) for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        got = scoring.score_documents(docs, F.col("doc_id") % 10 != 0, content, 1500, 50).where("doc_id % 10 = 0")
        return {r.doc_id: (r.base_score, r.score) for r in got.collect()}

    # Another order of their words leaves all counts as they are: only the attention can notice.
    before, after = held_out(()), held_out((3, 4, 5))
    assert [b for b, _ in before.values()] == pytest.approx([after[i][0] for i in before])
    assert max(abs(s - after[i][1]) for i, (_, s) in before.items()) > 1e-3

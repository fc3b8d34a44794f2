"""Word labels against every possible labelling, word ids against the tokenizer library, and plans of short texts."""

import itertools
import os

import numpy as np

from riskflow.llm import language, packing, tokens


def test_labels_equal_the_best_of_all_labellings():
    random_ = np.random.default_rng(5)
    lengths = [1, 6, 0, 4, 5]
    owner = np.repeat(np.arange(len(lengths)), lengths)
    scores = random_.normal(size=(len(owner), 3)).astype(np.float32)
    labels = language.label_words(scores, owner, len(lengths), penalty=0.8)

    def value(rows, path):
        return sum(rows[i, k] for i, k in enumerate(path)) - 0.8 * sum(a != b for a, b in itertools.pairwise(path))

    for text, n in enumerate(lengths):
        rows = scores[owner == text]
        best = max(value(rows, p) for p in itertools.product(range(3), repeat=n))
        assert abs(value(rows, labels[owner == text]) - best) < 1e-5


def test_two_hundred_languages(spark):
    # Made-up languages, each with words of its own.
    syllables = [a + b for a in "bdfgklmnprstvz" for b in "aeiou"] * 3
    texts = {f"l{i:03}": " ".join(syllables[i % 70] + syllables[(i * 7 + k) % 70 + i // 70] * 2 for k in range(6)) for i in range(200)}
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts.items())], "doc_id long, text string, lang string")
    docs = docs.union(docs.where("doc_id = 150")).withColumn("spans", docs["lang"]).withColumn("n", docs["doc_id"])
    model = language.fit(docs)
    got = language.identify(docs, model).collect()
    assert len(got) == 201 and sum(r.lang_pred == f"l{r.doc_id:03}" for r in got) >= 190
    chosen = {"l150", "l003"}
    share = {r.doc_id: sum(x.words for x in r.spans if x.lang in chosen) / sum(x.words for x in r.spans) for r in got}
    kept = {r.doc_id for r in language.with_language(docs, model, chosen).collect()}
    assert kept == {i for i, s in share.items() if s >= 0.5} and {3, 150} <= kept
    assert language.with_language(docs, model).count() == 201


def test_word_ids_equal_the_library():
    from tokenizers import Tokenizer

    content = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library, encoder = Tokenizer.from_str(content), tokens.WordEncoder(content)
    characters = [chr(c) for c in range(0x3400)]
    texts = [t for c in characters for t in (f"Ab{c}b", f"1{c}'s{c} {c}")] + [
        "DON'T_stop", "x'll!!'re it'sn't 's", "a <|endoftext|>b", "<|ENDOFTEXT|>", "日本語です", "", " ", "\n x \n", "'s", "'", "y'l", "12 3"]
    expected = library.encode_batch(texts, add_special_tokens=False)
    for limit in (300_000, 50):  # forgetting changes nothing
        encoder.remembered = limit
        for at in range(0, len(texts), 5000):
            ids, begins = encoder.encode([t.encode() for t in texts[at:at + 5000]])
            for k, (t, e) in enumerate(zip(texts[at:at + 5000], expected[at:at + 5000], strict=True)):
                assert ids[begins[k]:begins[k + 1]].tolist() == e.ids, t


def test_short_texts_fill_their_sequences(spark):
    content = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.range(9000).selectExpr("id AS doc_id", "repeat('cat ', CAST(id % 3 AS INT) + 8) AS text")
    packed = packing.pack_documents(docs, content).groupBy("sequence_id").sum("length").collect()
    assert max(r[1] for r in packed) <= 4096
    assert sum(r[1] for r in packed) >= 0.97 * 4096 * (len(packed) - 1)

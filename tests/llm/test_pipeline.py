"""The corpus pipeline on a small made-up corpus: what each stage must remove is gone, and all clean text is packed."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

SYLLABLES = {"en": "the ing wh th ow ea ch".split(), "de": "sch ung ein der ück ge zu".split()}


def text_of(random_, lang, n):
    return " ".join("".join(random_.choices(SYLLABLES[lang], k=random_.randint(1, 4))) for _ in range(n))


def test_each_stage_removes_what_it_should(spark, tmp_path):
    random_ = random.Random(1)  # made-up words; the insults are the terms to learn
    docs, labels = [], []
    for i in range(300):
        lang = "en" if i % 2 else "de"
        words = text_of(random_, lang, 60).split()
        toxic = i % 5 == 0
        if toxic:
            words.insert(random_.randrange(60), random_.choice(["moron", "idiot"]))
        docs.append((i, " ".join(words), lang))
        labels.append((i, 1, int(toxic)))
    passage = text_of(random_, "en", 40)
    long = text_of(random_, "en", 300)
    special = {1000: long, 1001: long, 1002: long + " end", 1003: "1234 !? 5678", 1004: None, 1005: text_of(random_, "en", 30) + passage,
               1006: text_of(random_, "en", 30) + passage + text_of(random_, "en", 30), 1007: "you are a moron " + text_of(random_, "en", 50)}
    docs += [(i, t, "en") for i, t in special.items()]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").select(
        "*", F.lit("made up").alias("source"), F.length("text").cast("long").alias("n_chars"))
    table.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept, stage_docs = {}, spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_docs = stage(spark, stage_docs, str(tmp_path)).cache()
        kept[name] = {r.doc_id for r in stage_docs.collect()}
        assert stage_docs.columns == table.columns
    toxic = {i for i, _, t in labels if t} | {1007}
    everything = {i for i, _, _ in docs}
    assert kept["toxicity"] == everything - toxic
    assert kept["language"] == kept["toxicity"] - {1003, 1004}
    assert kept["near duplicates"] == kept["language"] - {1001, 1002}
    texts = {r.doc_id: r.text for r in stage_docs.collect()}
    assert passage in texts[1005] and passage not in texts[1006] and set(texts) == kept["near duplicates"]
    packed = corpus_pipeline.STAGES[-1][1](spark, stage_docs, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(texts)

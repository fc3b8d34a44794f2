"""The corpus jobs: each applies one operator to its whole table under ``sf_dir``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm import (
    centroids, embedding_groups, filter_audit, language, neighbours, packing, pieces, repeats, scoring, simhash, tokens, toxicity,
    warc,
)
from riskflow.session import work_root


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The content of a public tokenizer file in the folder that TOKENIZER_DIR names."""
    return tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def fold(parts: int) -> Column:
    """A document's fold, from 0 to ``parts - 1``, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens each document has, and which exceed a context of 1,024."""
    return tokens.count_tokens(_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def fitted_language_model(docs: DataFrame) -> language.LanguageModel:
    """The language model of two folds in three; the third stays unseen for evaluation."""
    return language.fit(docs.where(fold(3) != 1))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's main language and the spans of its languages."""
    docs = _table(spark, sf_dir, "documents")
    found = language.identify(docs, fitted_language_model(docs))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "spans")


def fitted_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled documents in four folds of five."""
    return toxicity.fit(docs, labels.where(fold(5) != 0))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic each document is, with the terms it was judged by counted."""
    docs = _table(spark, sf_dir, "documents")
    scored = toxicity.score_toxicity(docs, fitted_toxicity_model(docs, _table(spark, sf_dir, "labels")))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted", "exact_hits", "fuzzy_hits",
                         "stem_hits", "quoted_hits")


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats passages of 100 bytes seen earlier, and a digest of the rest."""
    return repeats.measure_repeats(_table(spark, sf_dir, "documents"))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return embedding_groups.linked_vectors(_table(spark, sf_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one, by inner product."""
    return neighbours.nearest(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's piece ids, and whether decoding them gives back its text (it always should)."""
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(_table(spark, sf_dir, "documents"), vocabulary)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's log-probability under a model of nine folds in ten, beside that of plain word counts."""
    scores = scoring.score_documents(_table(spark, sf_dir, "documents"), fold(10) != 0, tokenizer_file("word_bpe_49k.json"))
    return scores.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to web archives and read back: what each record holds, or which earlier page it repeats."""
    path = f"{work_root(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, sf_dir, "pages"), path)
    records = warc.read_archives(spark, path, with_payload=False).where("record_type IS NOT NULL")
    return records.select(warc.page_id_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          warc.page_id_of("refers_to").alias("refers_to"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings of 64 components in eight clusters, after ten rounds."""
    return centroids.cluster(_table(spark, sf_dir, "embeddings"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in every order."""
    return filter_audit.audit_filters(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))

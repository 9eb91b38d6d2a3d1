"""Jobs over the tables of a folder: each takes (spark, tables_dir) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import embeddings, langid, mixing, packing, passages, pii, quality, scoring, simhash, toxicity, urls

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of at most 2,048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_path())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document, as counts and spans."""
    return pii.personal_data_report(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept."""
    found = quality.quality_report(_table(spark, tables_dir, "documents"))
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return found.select(*names)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the URL rules."""
    return urls.filter_urls(_table(spark, tables_dir, "pages"), urls.rules_table(spark, urls.RULES))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents repeated to tempered source weights and shuffled."""
    return mixing.mixed(_table(spark, tables_dir, "documents"))


def _fold(parts: int):
    """Fold of a document: the CRC-32 of its id as text, modulo ``parts``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = _table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text", "lang", (_fold(3) == 1).alias("held_out"))
    return langid.predict(docs.select("doc_id", "held_out", "text"), langid.fit(docs.where("not held_out")))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct links and near-duplicate group of every embedding."""
    return embeddings.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and attention-model scores of every document, learned from six sevenths of them."""
    docs = _table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text", (_fold(7) == 2).alias("held_out"))
    return scoring.score_texts(docs.select("doc_id", "held_out", "text"), docs.where("not held_out"), tokenizer_path())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that repeat in the documents, with the document that keeps the original."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents")).drop("row_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them, with the nearest labelled examples."""
    docs = _table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text", (_fold(3) == 1).alias("held_out"))
    labels = _table(spark, tables_dir, "labels").select(F.col("doc_id").cast("long"), "toxic")
    found = toxicity.toxicity(docs.select("doc_id", "held_out", "text"), docs.where("not held_out").join(labels.hint("merge"), "doc_id"))
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")

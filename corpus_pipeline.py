"""From raw documents to packed training sequences, in stages.

``run(spark, tables_dir)`` applies the stages of ``STAGES`` to the documents table. Each stage
works on all rows that the one before kept, and its rows are written before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import mixing, packing, pii, quality, simhash
from marquee.llm.queries import tokenizer_path
from marquee.llm.tables import saved


def reject_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return pii.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents to the target weights of their sources and shuffle them."""
    return mixing.mixed(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document, as token ids, in a training sequence."""
    return packing.pack_documents(docs, tokenizer_path(), keep_ids=True)


STAGES = [
    ("quality rules", reject_poor_documents),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids and places; ``packing.sequences`` joins them to whole sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

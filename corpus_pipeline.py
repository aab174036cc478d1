"""Corpus preparation from raw documents to packed training sequences.

Low-quality texts go, one document of each group of near copies stays, personal
data is masked, and what remains is packed. Each stage's result is written as
Parquet and read again as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import near_duplicates, packing, personal_data, quality
from vitrine.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.good_texts(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits or fewer."""
    return near_duplicates.one_of_each(docs).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their personal data replaced by the name of its kind."""
    return personal_data.masked(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 2,048 tokens."""
    return packing.packed(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs

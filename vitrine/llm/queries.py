"""The operators applied to the tables of a corpus folder.

Every function takes a session and the folder that holds ``documents.parquet``
and ``pages.parquet``, works on whole tables and whole texts, and returns one
row for each document, page or piece, with digests in place of long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    byte_pairs, fingerprints, language_model, lexical_search, main_text, near_duplicates, packing, personal_data, quality, sharding,
    shingle_join, token_counts, whitening,
)

SHARDS = 24
MOST_TOKENS = 1024


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def _body() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Documents dealt over 24 shards by their id, with the shard each would have among 25."""
    docs = _table(spark, source, "documents").select(
        "doc_id",
        (F.octet_length(_body()) + 8).cast("long").alias("size"),
        F.crc32(_body()).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
    return sharding.sharded(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = _table(spark, source, "documents").select("doc_id", "text", "lang", "source")
    return quality.judged(docs, keep_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds 1,024 tokens."""
    tokens = token_counts.token_count(F.col("text"), _vocabulary("byte_bpe_50k.json"))
    return _table(spark, source, "documents").select(
        "doc_id", F.octet_length(_body()).cast("long").alias("n_bytes"), tokens.alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's pieces in training sequences of 2,048 tokens."""
    docs = _table(spark, source, "documents").select("doc_id", "text")
    return packing.packed(docs, _vocabulary("word_bpe_49k.json")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near copies."""
    groups = near_duplicates.grouped_by_fingerprint(_table(spark, source, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, source, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's byte-level BPE ids, and what they decode to, as digests."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    ids = _table(spark, source, "documents").select("doc_id", byte_pairs.encode(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Every document's log10 probability by a model learnt from six sevenths of the documents."""
    docs = _table(spark, source, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return language_model.scored(docs, held_out)


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited version and with the next document."""
    return fingerprints.compared_with_next(_table(spark, source, "documents").select("doc_id", "text"))


def document_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the patterns' spans, and all spans."""
    docs = _table(spark, source, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data.found_spans(F.col("text"), personal_data.train(docs)).alias("f"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("f.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("f.base").cast("binary"), 256).alias("base_sha256"),
                        joined("f.spans").alias("spans"))


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Every embedding's whitened coordinates on the eight strongest components, one row for each.

    ``deviation`` is null where it exceeds 64 bits; ``exact_deviation`` holds it in any case.
    """
    found = whitening.whitened(_table(spark, source, "embeddings").select("vec_id", "embedding"))
    return found.select(
        "row.vec_id", "component", "n", F.col("deviation").try_cast("bigint").alias("deviation"), "whitened", "explained",
        "identity_error", F.col("deviation").alias("exact_deviation"))


def ranked_documents(spark: SparkSession, source: str) -> DataFrame:
    """The ten best documents for every benchmark item, searched by the item's terms."""
    return lexical_search.ranked(
        _table(spark, source, "documents").select("doc_id", "text"), _table(spark, source, "benchmark"))


def documents_with_common_shingles(spark: SparkSession, source: str) -> DataFrame:
    """Every document's number of four-word shingles, and the smallest id among those it is linked with."""
    return shingle_join.joined(_table(spark, source, "documents").select("doc_id", "text"))

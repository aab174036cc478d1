"""Packing tokenised documents into sequences of one length.

A document is cut into full sequences and one rest. The rests' length histogram
is all the driver sees: a cutting-stock plan says which mixes of lengths fill a
sequence, and rests, ranked within their length class, take their places in it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.cutting_stock import cut
from vitrine.llm.storage import numbered
from vitrine.llm.word_pieces import text_ids

SEQUENCE = 2048
# Lengths are planned in units of this many tokens; a piece wastes less than one unit.
UNIT = 8


def _pieces(docs: DataFrame, vocabulary: str, end_id: int, length: int, with_ids: bool) -> DataFrame:
    """One row per piece of ``text``: the document's other columns, start, length and checksum, and the ids if wanted."""
    kind = "struct<doc_tokens:bigint,crcs:array<bigint>,ids:array<binary>>"

    @F.pandas_udf(kind)
    def tokenised(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, end, step = text_ids(vocabulary), end_id.to_bytes(4, "little"), 4 * length
        for texts in batches:
            rows = []
            for body in texts:
                ids = known.of(body) + end
                cuts = [ids[i:i + step] for i in range(0, len(ids), step)]
                rows.append((len(ids) // 4, [zlib.crc32(c) for c in cuts], cuts if with_ids else None))
            yield pd.DataFrame(rows, columns=["doc_tokens", "crcs", "ids"])

    rows = docs.withColumn("_t", tokenised("text")).drop("text")
    kept = [c for c in rows.columns if c != "_t"]
    start = F.col("_i").cast("long") * length
    # The plain explode would make Spark test the array in a filter of its own, and so encode every text twice.
    pieces = rows.select(*kept, "_t", F.posexplode_outer("_t.crcs").alias("_i", "ids_crc32")).select(
        *kept, start.alias("start"), F.least(F.lit(length), F.col("_t.doc_tokens") - start).alias("length"),
        "ids_crc32", F.col("_t.doc_tokens").alias("doc_tokens"),
        *([F.get("_t.ids", F.col("_i")).alias("ids")] if with_ids else []))
    return pieces


def _places(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int]]:
    """For each size of each pattern: the ranks it takes, how many a sequence holds, and the first sequence."""
    rows, taken, first = [], {}, 0
    for bins, mix in plan:
        for size, each in mix.items():
            start = taken.get(size, 0)
            taken[size] = start + bins * each
            rows.append((size, start, taken[size], each, first))
        first += bins
    return rows


def packed(docs: DataFrame, vocabulary: str, end_id: int = 1, text: str = "text", length: int = SEQUENCE,
           with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``, gap-free from 0 in each sequence.

    Each text's ids are followed by ``end_id``, so a null or empty text is one piece of one token.
    Repeated rows are packed as often as they come. Sequences hold at most ``length`` tokens. With
    ``with_ids`` each piece carries its ids as little-endian unsigned 32-bit integers. Columns of
    ``docs`` named like the added ones are replaced.
    """
    unit = max(1, min(UNIT, length))
    capacity = length // unit
    added = ["start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else []), "sequence_id", "offset"]
    docs = docs.drop(*[c for c in docs.columns if c.lower() in added and c != text])
    # Under names of their own, the given columns can't clash with those that follow.
    plain = {c: "text" if c == text else f"c{i}" for i, c in enumerate(docs.columns)}
    pieces = _pieces(docs.toDF(*plain.values()), vocabulary, end_id, capacity * unit, with_ids)
    ranked = numbered(pieces.withColumn("_size", F.ceil(F.col("length") / unit).cast("int")), "_size", "_rank")
    histogram = {r["_size"]: r["n"] for r in ranked.groupBy("_size").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        _places(cut(histogram, capacity)) or [(0, 0, 0, 1, 0)],
        "_of int, _from long, _to long, _each long, _first long")
    # The plan has at most one row for each size of each pattern, whatever the number of documents.
    placed = ranked.join(
        F.broadcast(places),
        (F.col("_size") == F.col("_of")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    nth = F.col("_rank") - F.col("_from")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return (
        placed.withColumn("sequence_id", (F.col("_first") + F.floor(nth / F.col("_each"))).cast("long"))
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
        .select(*[F.col(p).alias(c) for c, p in plain.items() if c != text], *added)
    )

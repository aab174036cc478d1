"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Two differing bits lie in at most two of a fingerprint's four blocks, so near
fingerprints agree on some pair of blocks, 32 bits in all. The values of each of
the six pairs deal them into groups, which stay small for billions of different
fingerprints. A group is searched by an index: its fingerprints are sorted by
Gray rank, which puts similar ones side by side, and runs of them share a node
that holds the bits they have in common. Two nodes whose common bits already differ too much are
dropped with everything below them.

A group too large for one task takes another exact way: fingerprints at two
bits or fewer have a neighbour at one bit or none in common, so they meet under
that neighbour's value, where at most 65 different fingerprints can come together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.components import connected
from vitrine.llm.storage import stored

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
# Different fingerprints that one index holds; groups beyond go by shared neighbours.
INDEX_SIZE = 2000
FAN_OUT = 8


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Signed 64-bit SimHash of a whole text's word shingles, A-Z lower-cased, repeats included.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes
    (seed 42). A text with fewer words has one shingle; null and blank texts give 0.
    """

    @F.pandas_udf(T.LongType())
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from xxhash import xxh64_intdigest

        for texts in batches:
            out = np.zeros(len(texts), np.uint64)
            for i, text in enumerate(texts):
                tokens = (text or "").encode().lower().split()
                if not tokens:
                    continue
                ranges = [tokens[k:] for k in range(words)] if len(tokens) >= words else [[b" ".join(tokens)]]
                hashes = np.array([xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*ranges))], ">u8")
                total = np.zeros(BITS, np.int64)
                for start in range(0, len(hashes), 65536):
                    part = hashes[start:start + 65536]
                    total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
                out[i] = np.packbits(2 * total > len(hashes)).view(">u8")[0]
            yield pd.Series(out.view(np.int64))

    return fingerprint(text)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in Gray order, where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of different ``values`` (unsigned 64-bit, distinct) within ``max_bits`` bits, in blocks."""
    values = values[np.argsort(gray_rank(values))]
    # Bottom-up: a node keeps which bits all values below it share, and what they are.
    levels = [(values, np.full(len(values), ~np.uint64(0)))]
    while len(levels[-1][0]) > 1:
        pattern, shared = levels[-1]
        starts = np.arange(0, len(pattern), FAN_OUT)
        ones = np.bitwise_and.reduceat(pattern & shared, starts)
        zeros = np.bitwise_and.reduceat(~pattern & shared, starts)
        levels.append((ones, ones | zeros))

    def search(level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        pattern, shared = levels[level]
        near = np.bitwise_count((pattern[a] ^ pattern[b]) & shared[a] & shared[b]) <= max_bits
        a, b = a[near], b[near]
        if level == 0:
            apart = a < b
            yield pattern[a[apart]], pattern[b[apart]]
            return
        size, child = len(levels[level - 1][0]), np.arange(FAN_OUT)
        for start in range(0, len(a), 4096):
            left = (a[start:start + 4096, None, None] * FAN_OUT + child[None, :, None])
            right = (b[start:start + 4096, None, None] * FAN_OUT + child[None, None, :])
            left, right = (x.ravel() for x in np.broadcast_arrays(left, right))
            valid = (left <= right) & (right < size)
            yield from search(level - 1, left[valid], right[valid])

    root = np.zeros(1, np.int64)
    yield from search(len(levels) - 1, root, root)


def _shared_masks() -> list[int]:
    """Signed masks of the bits that near fingerprints may share: all but ``MAX_BITS`` of ``MAX_BITS + 2`` blocks."""
    size = BITS // (MAX_BITS + 2)
    blocks = [((1 << size) - 1) << (size * i) for i in range(MAX_BITS + 2)]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def _links(fingerprints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the distinct ``fingerprint`` values within ``MAX_BITS`` bits of each other."""
    keys = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value"))
                     for i, mask in enumerate(_shared_masks())])
    dealt = fingerprints.select("fingerprint", F.inline(keys))
    sizes = dealt.groupBy("pair", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    grouped = dealt.join(sizes, ["pair", "value"])

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def searched(groups: pd.Series) -> pd.Series:
        out = []
        for group in groups:
            found = [pair for pair in close_pairs(np.asarray(group, np.int64).view(np.uint64), MAX_BITS) if len(pair[0])]
            a, b = (np.concatenate([p[k] for p in found]).view(np.int64) if found else np.zeros(0, np.int64)
                    for k in (0, 1))
            out.append([{"a": int(x), "b": int(y)} for x, y in zip(a, b)])
        return pd.Series(out)

    by_index = (
        grouped.where(F.col("n") <= INDEX_SIZE).groupBy("pair", "value")
        .agg(F.collect_list("fingerprint").alias("group")).select(F.inline(searched("group")))
    )
    flips = [0, *(1 << i for i in range(BITS - 1)), -(1 << (BITS - 1))]
    near = grouped.where(F.col("n") > INDEX_SIZE).select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(f).cast("long")) for f in flips])).alias("via"))
    by_neighbour = near.join(near.groupBy("via").agg(F.min("fingerprint").alias("b"), F.count(F.lit(1)).alias("n"))
                             .where("n > 1"), "via").select(F.col("fingerprint").alias("a"), "b")
    return by_index.unionByName(by_neighbour).where(F.col("a") != F.col("b")).distinct()


def grouped_by_fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most two bits are linked; the component is named by its
    smallest key. Texts without words have fingerprint 0 and are linked like any others. Rows that
    repeat a key keep their own fingerprints and share a component only if linked.
    """
    prints = stored(docs.select(key, simhash(F.col(text)).alias("fingerprint")), "fingerprints")
    return prints.join(_named(prints, F.col(key)), "fingerprint").select(key, "fingerprint", F.col("name").alias("component_id"))


def _named(prints: DataFrame, label: Column) -> DataFrame:
    """Rows (fingerprint, name): the smallest ``label`` in each fingerprint's component."""
    # Copies collapse here: what follows handles different fingerprints only.
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(label).alias("_least")), "distinct")
    roots = connected(_links(distinct.select("fingerprint")))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "_least", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("_least").alias("name"))
    return rooted.join(named, "root").select("fingerprint", "name")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of every group of near copies: the one with the smallest key, and of rows that repeat it the first.

    A row without a key stays only where no row of its group has one. Rows that repeat a key but not
    its text are judged by their texts, so none is lost.
    """
    rows = stored(docs.select(F.struct(*docs.columns).alias("doc"), simhash(F.col(text)).alias("fingerprint"),
                              F.monotonically_increasing_id().alias("row")), "rows")
    order = F.struct(F.col("doc")[key].isNull().alias("keyless"), F.col("doc")[key].alias("key"), F.col("row"))
    kept = _named(rows, order).select("name.row").distinct()
    return rows.join(kept, "row", "left_semi").select("doc.*")

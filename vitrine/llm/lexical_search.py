"""Exact top-k search of whole texts by weighted terms, with geometric blocking of posting lists.

A first pass turns every document into counts of the queries' terms and adds up
the corpus statistics. A second pass searches the documents shard by shard: the
posting list of each term is cut into blocks of similar documents, and each long
list keeps, for every block, the greatest impact of each term in any document of
it. A query walks its terms' lists from the one that can add most. It skips a
block only if these maxima show that no document in it can enter the query's
results, and stops when the lists left can't lift a document there either.
Only each task's best documents for each query leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.storage import stored

TOP = 10
# Queries answered in one pass over the documents; more take further passes.
QUERIES_AT_ONCE = 5000
SHARD_DOCUMENTS = 2048
BLOCK_DOCUMENTS = 64
SKETCH = 32

# UTF-8 bytes: A-Z in lower case, digits, a-z and all bytes of non-ASCII characters stay, others separate terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in their order, repeats included."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def weight(n_documents: int, with_term: int) -> int:
    """How much a term counts: the rarer, the more."""
    return floor(1000 * log((2 * n_documents + 2) / (2 * with_term + 1)))


class Shard:
    """Some documents' impacts by term, with blocked posting lists."""

    def __init__(self, impacts: np.ndarray):
        """``impacts`` has a row for each document, in the order that breaks ties, and a column for each term."""
        self.impacts = impacts
        self.most = impacts.max(axis=0, initial=0).astype(np.int64)
        signs = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (impacts.shape[1], SKETCH))
        sketch = impacts.astype(np.float32) @ signs
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray | None]] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Documents with the term, block by block; the blocks' sizes; their maxima (none for a list of one block)."""
        if term not in self.lists:
            docs = np.flatnonzero(self.impacts[:, term])
            sizes, summaries = np.array([len(docs)]), None
            if len(docs) > BLOCK_DOCUMENTS:
                pivots = docs[::BLOCK_DOCUMENTS]
                nearest = (self.sketch[docs] @ self.sketch[pivots].T).argmax(axis=1)
                docs = docs[np.argsort(nearest, kind="stable")]
                sizes = np.bincount(nearest)
                sizes = sizes[sizes > 0]
                summaries = np.maximum.reduceat(self.impacts[docs], np.cumsum(sizes) - sizes, axis=0)
            self.lists[term] = docs, sizes, summaries
        return self.lists[term]

    def search(self, query: np.ndarray, weights: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``top`` documents and their scores, of those that score ``least`` or more and above 0."""
        limits = self.most[query] * weights
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        left, seen = int(limits.sum()), np.zeros(len(self.impacts), bool)
        for i in np.argsort(-limits, kind="stable"):
            if left < max(least, 1):
                break
            left -= int(limits[i])
            docs, sizes, summaries = self.postings(int(query[i]))
            if summaries is not None:
                docs = docs[np.repeat(summaries[:, query].astype(np.int64) @ weights >= least, sizes)]
            docs = docs[~seen[docs]]
            seen[docs] = True
            found = np.concatenate([found, docs])
            scores = np.concatenate([scores, self.impacts[np.ix_(docs, query)].astype(np.int64) @ weights])
            best = np.lexsort((found, -scores))[:top]
            found, scores = found[best], scores[best]
            if len(scores) == top:
                least = max(least, int(scores[-1]))
        good = scores >= max(least, 1)
        return found[good], scores[good]


def _counted(docs: DataFrame, key: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """Every document's terms ``n``, and those with a number: ``terms`` and how often each occurs (``counts``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, held, counts = [], [], []
            for value in batch.column(1):
                words = terms(value.as_py())
                ids, times = np.unique(np.array([numbers[w] for w in words if w in numbers], np.int32), return_counts=True)
                lengths.append(len(words))
                held.append(ids)
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["key", "n", "terms", "counts"])

    kinds = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("n", T.LongType()),
                          T.StructField("terms", T.ArrayType(T.IntegerType())),
                          T.StructField("counts", T.ArrayType(T.LongType()))])
    return docs.select(F.col(key).alias("key"), text).mapInArrow(count, kinds).where("n > 0")


def _searched(docs: DataFrame, key: str, text: str, queries: list[tuple[int, str | None]], top: int) -> DataFrame:
    """Rows (query, key, score): for each numbered query the best documents of every task."""
    words = {number: set(terms(body)) for number, body in queries}
    numbers = {word: i for i, word in enumerate(sorted(set().union(*words.values())))}
    index = stored(_counted(docs, key, text, numbers), "terms")
    n_documents, length = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    with_term = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([weight(n_documents, with_term.get(i, 0)) for i in range(len(numbers))], np.int64)
    wanted = {number: np.array(sorted(numbers[w] for w in held), np.int64) for number, held in words.items() if held}

    def shard_of(batch: pa.RecordBatch) -> tuple[np.ndarray, Shard]:
        """The terms that occur in the documents of ``batch``, and their impacts."""
        held = batch.column(2)
        term = held.flatten().to_numpy(zero_copy_only=False)
        times = batch.column(3).flatten().to_numpy(zero_copy_only=False)
        sizes = pc.list_value_length(held).to_numpy(zero_copy_only=False)
        share = 10 + 90 * batch.column(1).to_numpy(zero_copy_only=False) * n_documents // length
        present, column = np.unique(term, return_inverse=True)
        impacts = np.zeros((batch.num_rows, len(present)), np.int32)
        row = np.repeat(np.arange(batch.num_rows), sizes)
        impacts[row, column] = 1_000_000_000 * times // (1000 * times + 8 * share[row])
        return present, Shard(impacts)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = {number: [] for number in wanted}
        kind = None
        for batch in batches:
            kind = batch.column(0).type
            batch = batch.take(pc.sort_indices(batch.column(0)))
            for start in range(0, batch.num_rows, SHARD_DOCUMENTS):
                part = batch.slice(start, SHARD_DOCUMENTS)
                keys, (present, shard) = part.column(0), shard_of(part)
                for number, query in wanted.items():
                    at = np.searchsorted(present, query)
                    held = at < len(present)
                    held[held] = present[at[held]] == query[held]
                    so_far = best[number]
                    least = -so_far[-1][0] if len(so_far) == top else 1
                    found, scores = shard.search(at[held], weights[query[held]], top, least)
                    so_far += [(-int(s), (key := keys[int(d)].as_py()) is None, key) for d, s in zip(found, scores)]
                    best[number] = sorted(so_far)[:top]
        rows = [(number, key, -score) for number, found in best.items() for score, _, key in found]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], kind),
                 pa.array([r[2] for r in rows], pa.int64())], ["query", "key", "score"])

    kinds = T.StructType([T.StructField("query", T.LongType()), index.schema["key"], T.StructField("score", T.LongType())])
    return index.where(F.size("terms") > 0).mapInArrow(search, kinds)


def ranked(docs: DataFrame, queries: DataFrame, top: int = TOP, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """Rows (query_key, rank, key, score): the ``top`` best documents for every query, ranked from 1.

    Only scores above 0 count; equal scores go by ascending key. A query without terms, or whose terms occur
    nowhere, has no rows, and neither has any query when ``docs`` is empty. Documents without terms are never
    found. Rows that repeat a key, of documents or of queries, are ranked each for itself. Queries pass through
    the driver in bounded blocks, documents never do.
    """
    spark = docs.sparkSession
    names = T.StructType([T.StructField("query", T.LongType()), queries.schema[query_key]])
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), F.col("key").asc_nulls_last())
    asked = enumerate(queries.select(query_key, query_text).toLocalIterator())
    parts = []
    for block in batched(asked, QUERIES_AT_ONCE):
        found = _searched(docs, key, text, [(i, row[1]) for i, row in block], top)
        best = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
        labels = spark.createDataFrame([(i, row[0]) for i, row in block], names)
        parts.append(best.join(F.broadcast(labels), "query"))
    if not parts:
        kinds = T.StructType([queries.schema[query_key], T.StructField("rank", T.IntegerType()), docs.schema[key],
                              T.StructField("score", T.LongType())])
        return spark.createDataFrame([], kinds)
    return reduce(DataFrame.unionByName, parts).select(
        F.col(query_key), "rank", F.col("key").alias(key), "score")

"""Documents linked by the Jaccard similarity of their word shingles, found with signature trees.

Similar sets first meet in families, without losing a link:

* A shingle that no other set holds lies outside every overlap. A set with more
  such shingles than its allowance can't link. A quarter of all shingles, the
  same ones for every set, is enough to rule out nearly all unrelated texts.
* What is left is dealt by hash into more parts than two similar sets can differ
  in shingles, so that one part at least is equal. The sets that have an equal
  part join a family. A part holds several shingles, so a passage or a phrase
  that texts have in common doesn't join them.

Each family is then searched by a signature tree: its nodes hold the OR-combined
token bitmaps and the range of sizes of the sets below them, and the tree is
traversed against itself. A pair of nodes is dropped with everything below it
when even its greatest possible overlap is too small, or when all its sets are
already connected. What remains is compared exactly. A family too large for one
task is dealt into chunks, and every two chunks share a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected
from vitrine.llm.storage import stored

SHINGLE_WORDS = 4
PERCENT = 85
# One in so many shingles is looked at when sets are ruled out.
SAMPLED = 4
# Shingles in one chunk of a family.
CHUNK_SHINGLES = 2_000_000
# So many keys, some 30 MB, go to every executor; more meet the texts in a shuffle.
BROADCAST_KEYS = 2_000_000
FAN_OUT = 8
BITMAP_BYTES = 64_000_000
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[0]
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text, A-Z in lower case.

    With fewer words the whole sequence is one shingle; a text without words has none.
    """
    from xxhash import xxh64_intdigest

    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(xxh64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(values))
    # Each place in a shingle has a factor of its own, so that order matters, and so does the number of words.
    total = np.full(len(values) - width + 1, width, np.uint64)
    for k in range(width):
        total = _mixed(total + values[k:len(values) - width + 1 + k] * _ODD[k % 4])
    return np.unique(total)


def digest(held: np.ndarray) -> int | None:
    """A signed 64-bit number that equal sets share; none for an empty one."""
    return int(_mixed(held).sum(dtype=np.uint64).astype(np.int64)) if len(held) else None


def _difference(most: int, percent: int) -> int:
    """In how many shingles two similar sets of at most ``most`` each can differ."""
    return 2 * most * (100 - percent) // (100 + percent)


def equal_parts(held: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of parts of a set. Any two similar sets have one of them in common.

    Sizes fall into classes so wide that similar sets are in the same one or in neighbours. A set is dealt into parts
    once with its own class and the smaller one, and once with the larger one. A quarter more parts than needed are
    made, so at least so many more are equal, and those with the fewest shingles, which say the least, are left out.
    """
    if not len(held):
        return held
    low, above = 1, 2
    while above <= len(held):
        low, above = above, max(above + 1, -(-above * 100 // percent))
    found = []
    for limit in (above, max(above + 1, -(-above * 100 // percent))):
        needed = _difference(limit - 1, percent) + 1
        parts = needed + needed // 4
        at = (held % np.uint64(parts)).astype(np.intp)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, at, _mixed(held))
        counts = np.bincount(at, minlength=parts)
        names = _mixed(_mixed(sums + np.uint64(limit)) + np.arange(parts, dtype=np.uint64) * _ODD[2])
        found.append(names[np.lexsort((names, counts))[parts - needed:]])
    return np.concatenate(found)


def _in_short(text: Column, words: int, percent: int) -> Column:
    """A text's set in short: size, digest, and all its sampled shingles.

    ``first`` is one more than the number of shingles that the set may have outside its overlap with a similar one.
    """

    @F.arrow_udf("struct<size:bigint,digest:bigint,first:bigint,sample:array<bigint>>")
    def short(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, digests, firsts, samples = [], [], [], []
            for text in texts:
                held = shingle_set(text.as_py(), words)
                sizes.append(len(held))
                digests.append(digest(held))
                firsts.append(len(held) * (100 - percent) // 100 + 1)
                samples.append(held[held % np.uint64(SAMPLED) == 0].view(np.int64))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(firsts, pa.int64()),
                 pa.array(samples, pa.list_(pa.int64()))], ["size", "digest", "first", "sample"])

    return short(text)


class SignatureTree:
    """Sets of shingle hashes under nodes that bound the overlap of everything below them."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        largest = max(map(len, sets))
        bits = 64
        while bits < 4 * largest and len(sets) * bits < 4 * BITMAP_BYTES:
            bits *= 2
        bitmaps = np.zeros((len(sets), bits // 64), np.uint64)
        for i, held in enumerate(sets):
            at = held % np.uint64(bits)
            np.bitwise_or.at(bitmaps[i], (at >> np.uint64(6)).astype(np.intp), np.uint64(1) << (at & np.uint64(63)))
        sizes = np.array([len(s) for s in sets], np.int64)
        # Shingles that fall on a bit already taken: a common bit may stand for that many more in common.
        hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            bitmaps, least, most, hidden = self.levels[-1]
            starts = np.arange(0, len(bitmaps), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bitmaps, starts), np.minimum.reduceat(least, starts),
                                np.maximum.reduceat(most, starts), np.maximum.reduceat(hidden, starts)))
        self.component = np.arange(len(sets))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether any two sets below each pair of nodes could overlap enough."""
        bitmaps, least, most, hidden = self.levels[level]
        common = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(common + np.minimum(hidden[a], hidden[b]), np.minimum(most[a], most[b]))
        return (100 + self.percent) * overlap >= self.percent * (least[a] + least[b])

    def _one_component(self, level: int, a: int, b: int) -> bool:
        width = FAN_OUT**level
        label = self.component[a * width]
        return bool((self.component[a * width:(a + 1) * width] == label).all()
                    and (self.component[b * width:(b + 1) * width] == label).all())

    def links(self) -> Iterator[tuple[int, int]]:
        """Pairs of similar sets that connect all similar sets: one for each step, never a pair already connected."""
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, a, b = stack.pop()
            if (a != b or level == 0) and self._one_component(level, a, b):
                continue
            if level == 0:
                x, y = self.sets[a], self.sets[b]
                common = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * common >= self.percent * (len(x) + len(y) - common):
                    self.component[self.component == self.component[b]] = self.component[a]
                    yield a, b
                continue
            below = len(self.levels[level - 1][0])
            left, right = (np.arange(n * FAN_OUT, min((n + 1) * FAN_OUT, below)) for n in (a, b))
            pairs = np.array([(i, j) for i in left for j in right if i < j or i == j and level > 1], np.intp).reshape(-1, 2)
            pairs = pairs[self._possible(level - 1, pairs[:, 0], pairs[:, 1])]
            # Nodes against themselves come first, so that copies are connected before others meet them.
            pairs = pairs[np.argsort(pairs[:, 0] == pairs[:, 1], kind="stable")]
            stack += [(level - 1, int(i), int(j)) for i, j in pairs]


def similar(sets: list[np.ndarray], percent: int = PERCENT) -> Iterator[tuple[int, int]]:
    """Positions of linked sets, enough to connect all that are similar. Sets without shingles link with nothing."""
    order = sorted((i for i, s in enumerate(sets) if len(s)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    if len(order) > 1:
        for a, b in SignatureTree([sets[i] for i in order], percent).links():
            yield order[a], order[b]


def _sent(keys: DataFrame) -> DataFrame:
    """A stored table of keys, marked to go to every executor if it is small enough."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _open(sets: DataFrame) -> DataFrame:
    """Rows (digest, size, least) of the distinct sets that sampled shingles don't rule out.

    ``sets`` has a row for each document with shingles; ``least`` is the smallest key of those with the set.
    """
    tokens = sets.select("digest", F.explode("sample").alias("token"))
    seen = tokens.groupBy("token").agg(F.min("digest").alias("digest"), F.max("digest").alias("other"))
    own = seen.where("digest = other").groupBy("digest").agg(F.count(F.lit(1)).alias("own"))
    return sets.groupBy("digest").agg(
        F.first("size").alias("size"), F.first("first").alias("first"), F.min("key").alias("least")).join(
        own, "digest", "left").fillna(0, ["own"]).where(
        # All its own shingles lie outside any overlap, which leaves room for fewer than ``first`` of them.
        "own < first").select("digest", "size", "least")


def _whole(docs: DataFrame, open_sets: DataFrame, words: int) -> DataFrame:
    """Rows (digest, tokens) with all shingles of the open sets; one text of each is read again for them."""

    @F.arrow_udf("struct<digest:bigint,tokens:array<bigint>>")
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            held = [shingle_set(text.as_py(), words) for text in texts]
            yield pa.StructArray.from_arrays(
                [pa.array(map(digest, held), pa.int64()), pa.array([h.view(np.int64) for h in held], pa.list_(pa.int64()))],
                ["digest", "tokens"])

    keys = stored(open_sets.select(F.col("least").alias("key")).distinct(), "keys")
    found = docs.join(_sent(keys), "key", "left_semi")
    return found.select(whole("text").alias("set")).select("set.*")


def _families(open_sets: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Rows (digest, family, size) of the open sets that may link; sets of two families never do."""

    @F.arrow_udf("array<bigint>")
    def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in batches:
            yield pa.array([equal_parts(np.array(held.values, np.int64).view(np.uint64), percent).view(np.int64)
                            for held in sets], pa.list_(pa.int64()))

    keys = stored(whole.select("digest", F.explode(parts("tokens")).alias("part")), "parts")
    meeting = keys.join(keys.groupBy("part").agg(F.min("digest").alias("b"), F.max("digest").alias("other")).where(
        "b != other").drop("other"), "part").where("digest != b")
    roots = connected(meeting.select(F.col("digest").alias("a"), "b"))
    return open_sets.join(roots, open_sets["digest"] == roots["node"]).select("digest", F.col("root").alias("family"), "size")


def _links(families: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) between the digests of similar sets, enough to connect all that are similar."""
    sizes = families.groupBy("family").agg(F.ceil(F.sum("size") / CHUNK_SHINGLES).cast("int").alias("chunks"))
    members = families.join(sizes, "family").withColumn("chunk", F.pmod(F.xxhash64("digest"), "chunks").cast("int"))
    # A family of one chunk has one tree; of more, every two chunks have one.
    others = F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("chunks") - 1), F.col("chunk")))
    trees = members.select("digest", "family", "chunk", F.explode(others).alias("other")).select(
        "digest", "family", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            pairs = [(names[a], names[b]) for a, b in similar(sets, percent)]
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        tree, names, sets = None, [], []
        for batch in batches:
            groups = zip(*(batch.column(k).to_pylist() for k in range(3)))
            for row, group in enumerate(groups):
                if group != tree:
                    if len(sets) > 1:
                        yield found()
                    tree, names, sets = group, [], []
                names.append(batch.column(3)[row].as_py())
                sets.append(np.array(batch.column(4)[row].values, np.int64).view(np.uint64))
        if len(sets) > 1:
            yield found()

    dealt = trees.join(whole, "digest").select("family", "i", "j", "digest", "tokens")
    return dealt.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j").mapInArrow(searched, "a bigint, b bigint")


def joined(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
           percent: int = PERCENT) -> DataFrame:
    """Rows (key, n_shingles, component_id) for every document.

    Documents link when their sets of ``words``-word shingles overlap in ``percent`` hundredths of their union or
    more; the component is named by the smallest key that links reach. A text with fewer words has its whole
    sequence as one shingle. A null, empty or blank text has none, and links with nothing, not even its like.
    Repeated rows are documents like others. A row without a key has no part in naming its component.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sets = stored(rows.select("key", _in_short(F.col("text"), words, percent).alias("set")).select("key", "set.*"), "sets")
    filled = sets.where("digest IS NOT NULL")
    open_sets = stored(_open(filled), "open")
    whole = stored(_whole(rows, open_sets, words), "whole")
    families = stored(_families(open_sets, whole, percent), "families")
    roots = connected(stored(_links(families, whole, percent), "links"))
    least = filled.groupBy("digest").agg(F.min("key").alias("least"))
    rooted = least.join(roots, least["digest"] == roots["node"], "left").select(
        "digest", "least", F.coalesce("root", "digest").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("name")), "root").select("digest", "name")
    return sets.select("key", "size", "digest").join(named, "digest", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("name", "key").alias("component_id"))

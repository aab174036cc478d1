"""Document fingerprints by one-permutation MinHash.

Each five-word shingle is hashed once. Part of the hash names a bin, the rest
competes for the bin's minimum. An empty bin borrows from a full one that a hash
of both bins picks, the same for every document (optimal densification). Four
low-order bits of each minimum are kept, one hex digit a bin, and likeness is
corrected for the digits that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import stored

SHINGLE_WORDS = 5
BINS = 128
VALUE_BITS = 56
DIGITS = 16
BLANK = r"[\x20\x09-\x0D]+"


def fingerprinted(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: 128 hex digits that tell how alike two texts are.

    A text of fewer than five words is one shingle; null and blank texts share the fingerprint of no words.
    """
    shingle = F.transform("_w", lambda w, i: F.xxhash64(w, *[F.get("_w", i + k) for k in range(1, SHINGLE_WORDS)]))
    # The bin stands above the value, so one sort of plain numbers brings each bin's minimum to its front.
    placed = F.transform("_h", lambda h: F.shiftleft(h.bitwiseAND(BINS - 1), VALUE_BITS).bitwiseOR(
        F.shiftrightunsigned(h, 64 - VALUE_BITS)))
    first = F.filter("_s", lambda x, i: (i == 0) | (
        F.shiftright(x, VALUE_BITS) != F.shiftright(F.get("_s", i - 1), VALUE_BITS)))

    def lender(b: Column) -> Column:
        return F.array_min(F.transform("_m", lambda x: F.struct(
            F.xxhash64(b, F.shiftright(x, VALUE_BITS)).alias("order"), x.alias("x"))))["x"]

    full = F.transform("_m", lambda x: F.shiftright(x, VALUE_BITS).cast("int"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.coalesce(
        F.get("_m", F.array_position("_full", b).cast("int") - 1), lender(b)))
    digit = F.transform("_d", lambda x: F.substring(F.lit("0123456789abcdef"), x.bitwiseAND(DIGITS - 1).cast("int") + 1,
                                                    F.lit(1)))
    return (
        df.withColumn("_w", F.filter(F.split(F.coalesce(F.col(text), F.lit("")), BLANK), lambda w: w != ""))
        .withColumn("_h", F.slice(shingle, F.lit(1), F.greatest(F.size("_w") - (SHINGLE_WORDS - 1), F.lit(1))))
        .withColumn("_h", F.when(F.size("_h") > 0, F.col("_h")).otherwise(F.array(F.xxhash64(F.lit("")))))
        .withColumn("_s", F.sort_array(placed))
        .withColumn("_m", first)
        .withColumn("_full", full)
        .withColumn("_d", F.when(F.size("_m") == BINS, F.col("_m")).otherwise(dense))
        .withColumn(out, F.array_join(digit, ""))
        .drop("_w", "_h", "_s", "_m", "_full", "_d")
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, 0 to 1."""
    agree = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, F.lit(1)) == F.substring(
        b, i, F.lit(1)))) / BINS
    return F.greatest(F.lit(0.0), (agree - 1 / DIGITS) / (1 - 1 / DIGITS))


def _range_ends(df: DataFrame, key: str) -> list:
    """Keys that cut ``df`` into ranges of about equal numbers of rows, one fewer than there are shuffle partitions.

    Keys alone are dealt out by their order; the driver sees the greatest of each range.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.select(key).where(F.col(key).isNotNull()).repartitionByRange(ranges, key)
    ends = dealt.groupBy(F.spark_partition_id().alias("range")).agg(F.max(key).alias("end"))
    return sorted(row["end"] for row in ends.collect())[:-1]


def compared_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's fingerprint beside those of its edited text and of the next document.

    The edited text has its last third replaced by as many characters from the start of the next
    document, by descending key of any type; after the last comes the first. Rows that repeat a key have the same
    next document; where that one's key repeats, its greatest text counts. Rows without a key come last, as one
    document.

    Texts move once, into ranges of keys. Within a range a document finds the next one beside it, and
    only the last document of each range travels on to the range above.
    """
    ends = _range_ends(docs, key)
    below = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end < F.col("_key"))) if ends else F.lit(0)
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text")).withColumn(
        "_range", F.when(F.col("_key").isNull(), F.lit(-1)).otherwise(below))
    # Ascending, so that the next document, by descending key, is the last row of the key before.
    ascending = Window.partitionBy("_range").orderBy("_key", "_text")
    follower = F.lead(F.struct("_key")).over(ascending)
    placed = fingerprinted(rows, "_text", "fingerprint").withColumn("_follower", follower).withColumn(
        "_last", F.when(follower.isNull() | ~F.col("_key").eqNullSafe(F.col("_follower._key")), F.struct("_text", "fingerprint")))
    before = F.last("_last", ignorenulls=True).over(ascending.rowsBetween(Window.unboundedPreceding, -1))
    # One document for each range: the greatest, which is next to the lowest of the range above.
    greatest = rows.groupBy("_range").agg(F.max(F.struct("_key", "_text")).alias("_top")).select("_range", "_top._text")
    edges = stored(fingerprinted(greatest, "_text", "fingerprint"), "edges")
    top = F.struct("_text", "fingerprint")
    in_order = Window.partitionBy().orderBy("_range")
    edges = edges.select("_range", F.coalesce(
        F.lag(top).over(in_order), F.last(top).over(in_order.rowsBetween(0, Window.unboundedFollowing))).alias("_edge"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.col("_text").substr(F.lit(1), (F.col("n_chars") - third).cast("int")),
                      F.col("_next._text").substr(F.lit(1), third))
    both = (
        placed.withColumn("_before", before).join(edges, "_range")
        .select("_key", "_text", "fingerprint", F.length("_text").cast("long").alias("n_chars"),
                F.coalesce("_before", "_edge").alias("_next"))
        .select("_key", "n_chars", "fingerprint", F.col("_next.fingerprint").alias("_next_print"), edited.alias("_edited"))
        .withColumn("edited_sha256", F.sha2(F.col("_edited").cast("binary"), 256)))
    both = stored(fingerprinted(both, "_edited", "edited_fingerprint").drop("_edited"), "fingerprints")
    return both.select(
        F.col("_key").alias(key), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next_print")).alias("near_next"))

"""Quality rules whose thresholds come from the corpus itself.

Five measures describe a text: symbols per word, mean word length, the share of
words in repeated three-word windows and the share of repeated lines. Their
usual range depends on language and source, so the limits are fences around the
quartiles of each (language, source), taken from mergeable quantile sketches.
They lean towards the quartiles of the language, the more so the fewer texts a
source has, at every size by one formula. A language is judged by its own texts
alone: what is usual in one says nothing about another. The fewer texts there
are, the farther out the fences stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import stored

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_PCT = 50

# Measure -> the least width of the range between its quartiles, so that a measure which is nearly
# constant in a source doesn't reject texts for a trifle.
MIN_SPREAD = {"symbols_per_word": 0.05, "mean_word_chars": 0.5, "repeated_share": 0.1, "dup_line_share": 0.15}
# Fences lie this many quartile ranges beyond the quartiles.
FENCE = 3.0
# Twice the standard error of such a fence for normally distributed values, in quartile ranges; it
# shrinks with the root of the number of texts.
FENCE_ERROR = 8.4
# The language's quartiles weigh as much as so many texts of the source's own.
LANGUAGE_WEIGHT = 5


def _count(array: Column) -> Column:
    return F.size(array).cast("long")


def _repeated_words(words: Column, windows: Column) -> Column:
    """Words inside three-word windows that occur twice or more; ``windows`` holds the windows' 64-bit hashes."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(sorted_windows: Column) -> Column:
        again = F.filter(sorted_windows, lambda x, j: (
            F.coalesce(F.get(sorted_windows, j + 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(sorted_windows, j - 1)["h"] == x["h"], F.lit(False))))
        return F.sort_array(again["i"])

    # A window covers three words, or fewer when the next repeated one starts inside it.
    covered = F.transform(F.array(placed), lambda s: F.transform(F.array(starts(s)), lambda p: F.aggregate(
        F.transform(p, lambda at, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n))[0])[0]
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(F.lit(0).cast("long"))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts the rules rest on: words, their characters, symbols, repeated lines and words.

    Null and blank texts have no words and zero counts.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    window = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    return (
        docs.withColumn("_words", F.filter(F.split(body, BLANK), lambda w: w != ""))
        .withColumn("_lines", lines)
        .withColumn("_windows", F.slice(window, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))))
        .withColumn("n_words", _count(F.col("_words")))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace(body, SYMBOLS, "")).cast("long"))
        .withColumn("n_lines", _count(F.col("_lines")))
        .withColumn("n_dup_lines", F.col("n_lines") - _count(F.array_distinct("_lines")))
        .withColumn("n_repeat_words", _repeated_words(F.col("_words"), F.col("_windows")))
        .drop("_words", "_lines", "_windows")
    )


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "mean_word_chars": F.col("word_chars") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


def _quartiles(name: str) -> Column:
    return F.kll_sketch_get_quantile_double(name, F.array(F.lit(0.25), F.lit(0.75)))


def thresholds(measured_docs: DataFrame, language: str, source: str) -> DataFrame:
    """Limits for every (language, source), null included, learnt from the texts that pass the fixed rules.

    ``_limits`` is an array of (low, high) in the order of the measures.
    """
    keys = [F.col(language).alias("_language"), F.col(source).alias("_source")]
    normal = measured_docs.where(~base_failed())
    per_source = stored(
        normal.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"),
            *[F.kll_sketch_agg_double(c.cast("double")).alias(name) for name, c in _measures().items()]),
        "sketches")
    per_language = per_source.groupBy("_language").agg(
        *[F.kll_merge_agg_double(name).alias(name) for name in MIN_SPREAD]).select(
        F.col("_language").alias("_l"), *[_quartiles(name).alias(f"_{name}") for name in MIN_SPREAD])
    own = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    fences, reach = [], FENCE + FENCE_ERROR / F.sqrt("n")
    for name, least in MIN_SPREAD.items():
        low, high = (own * _quartiles(name)[k] + (1 - own) * F.col(f"_{name}")[k] for k in (0, 1))
        spread = reach * F.greatest(high - low, F.lit(least))
        fences.append(F.struct((low - spread).alias("low"), (high + spread).alias("high")))
    return per_source.join(per_language, F.col("_language").eqNullSafe(F.col("_l"))).select(
        "_language", "_source", F.array(*fences).alias("_limits"))


def base_failed() -> Column:
    """The fixed rules: too few words, or more than half of them in repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words")))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _verdicts(docs: DataFrame, text: str, language: str, source: str, keep_text: bool) -> DataFrame:
    """The caller's columns in the struct ``doc``, beside the counts, ``base_failed`` and ``kept``."""
    held = [c for c in docs.columns if keep_text or c != text]
    rows = measured(docs.select(
        F.struct(*held).alias("doc"), F.col(text).alias("text"), F.col(language).alias("language"),
        F.col(source).alias("source"))).drop("text")
    rows = stored(rows, "measured")
    inside = F.lit(True)
    for i, value in enumerate(_measures().values()):
        fence = F.col("_limits")[i]
        inside = inside & value.between(fence["low"], fence["high"])
    # Stored, the limits show their size: Spark then sends them to the texts instead of the texts to them.
    limits = stored(thresholds(rows, "language", "source"), "limits")
    return (
        rows.join(limits, F.col("language").eqNullSafe(F.col("_language")) & F.col("source").eqNullSafe(F.col("_source")),
                  "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
        .select("doc", *COUNTS, "base_failed", "kept")
    )


def judged(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
           keep_text: bool = True) -> DataFrame:
    """Every row of ``docs`` with its counts, ``base_failed`` and ``kept``.

    ``kept`` is false for texts that fail the fixed rules or leave the fences of
    their language and source. Null languages and sources are groups like others.
    The counts are computed once and stored; leave the text out of that table
    with ``keep_text=False`` when only the verdicts are wanted. Columns of ``docs`` named like the
    added ones are replaced; ``good_texts`` leaves all columns as they are.
    """
    found = _verdicts(docs, text, language, source, keep_text)
    added = {*COUNTS, "base_failed", "kept"}
    return found.select(*[F.col("doc")[f.name].alias(f.name) for f in found.schema["doc"].dataType
                          if f.name.lower() not in added], *COUNTS, "base_failed", "kept")


def good_texts(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` whose texts are kept, with their columns as they are."""
    return _verdicts(docs, text, language, source, keep_text=True).where("kept").select("doc.*")

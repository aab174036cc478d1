"""Scores of whole texts by a hidden Markov language model learnt from a corpus.

Every word's count is taken over all training texts. The most frequent words are
symbols of their own and the others share classes, so the latent states are
trained over a bounded alphabet: tasks compute expected counts for their texts,
Spark adds them up. A word of a class is weighed by its own count within it,
which makes the score an exact probability over all words. Counts of frequent
words travel with the tasks; rarer ones are joined.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm import hidden_markov
from vitrine.llm.hidden_markov import Model
from vitrine.llm.storage import some_of, stored

STATES = 8
# Words with a symbol of their own, and classes for all others.
SYMBOLS = 8192
CLASSES = 64
# Words whose counts every task holds.
FREQUENT = 1 << 16
# The states start from a few rounds over this many texts, then learn from all.
FIRST_TEXTS, FIRST_ROUNDS, ROUNDS = 400, 8, 2
TOGETHER = 300_000
HELD = 200_000
# Texts are kept as arrays of symbols.
SYMBOL = np.dtype("<u2")
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, then the end mark."""
    words = (text or "").encode().lower().split()
    words.append(END)
    return words


@dataclass
class Words:
    """What tasks know of the corpus's words. ``frequent``: word -> (symbol, log10(count + 1))."""

    frequent: dict[bytes, tuple[int, float]]
    class_weight: np.ndarray

    def symbol(self, word: bytes) -> int:
        found = self.frequent.get(word)
        return found[0] if found else SYMBOLS + zlib.crc32(word) % CLASSES


def _runs(texts: pd.Series) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Row numbers and symbols of texts of like length, a bounded number of tokens at a time."""
    rows, some, size = [], [], 0
    for row in np.argsort(texts.map(len).to_numpy(), kind="stable"):
        rows.append(row)
        some.append(np.frombuffer(texts.iat[row], SYMBOL))
        size += len(some[-1])
        if size >= TOGETHER:
            yield rows, some
            rows, some, size = [], [], 0
    if some:
        yield rows, some


def word_counts(texts: DataFrame) -> DataFrame:
    """Rows (word, n) over a one-column table of texts, the end mark included."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.iloc[:, 0]:
                seen.update(tokens(text))
                if len(seen) > HELD:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> list[tuple[bytes, int]]:
    """The most frequent words and their counts, at most ``FREQUENT``, in descending order.

    A histogram over levels of counts tells how far down to go, so no more than those words are fetched.
    """
    level = F.floor(4 * F.log2("n"))
    words, lowest = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        words += row["count"]
        if words > FREQUENT:
            break
        lowest = row["level"]
    found = [] if lowest is None else counts.where(level >= lowest).collect()
    return sorted(((bytes(r["word"]), r["n"]) for r in found), key=lambda w: (-w[1], w[0]))


def _alphabet(counts: DataFrame) -> tuple[Words, np.ndarray]:
    """The words' symbols, and each symbol's share of all tokens."""
    top = _frequent(counts)
    shared = np.zeros((CLASSES, 2))
    for r in counts.groupBy((F.crc32("word") % CLASSES).alias("c")).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        shared[r["c"]] = r["n"], r["v"]
    for word, n in top[:SYMBOLS]:
        shared[zlib.crc32(word) % CLASSES] -= n, 1
    frequent = {word: (i if i < SYMBOLS else SYMBOLS + zlib.crc32(word) % CLASSES, log10(n + 1))
                for i, (word, n) in enumerate(top)}
    own = np.zeros(SYMBOLS)
    own[:min(len(top), SYMBOLS)] = [n for _, n in top[:SYMBOLS]]
    shares = np.concatenate([own, shared[:, 0]]) + 0.1
    return Words(frequent, np.log10(shared.sum(axis=1) + 1)), shares / shares.sum()


def _expected(texts: DataFrame, model: Model) -> np.ndarray:
    """Expected counts of starts, moves and emissions, added up over all texts' symbols."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for _, symbols in _runs(batch.iloc[:, 0]):
                _, found = hidden_markov.walk(model, symbols, learn=True)
                total = found if total is None else total + found
        if total is not None:
            held = np.flatnonzero(total)
            yield pd.DataFrame({"i": held, "n": total[held]})

    sums = texts.mapInPandas(count, "i long, n double").groupBy("i").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(STATES * (1 + STATES + SYMBOLS + CLASSES))
    counts[sums["i"].to_numpy()] = sums["n"]
    return counts


def _learnt(training: DataFrame, shares: np.ndarray) -> Model:
    """The model after Baum-Welch rounds over a few texts' symbols, then over all."""
    model = hidden_markov.guess(shares, STATES, seed=1)
    first = stored(some_of(training, "symbols", FIRST_TEXTS), "first-texts")
    for texts, rounds in ((first, FIRST_ROUNDS), (training, ROUNDS)):
        for _ in range(rounds):
            model = hidden_markov.improved(_expected(texts, model), shares, STATES)
    return model


def scored(docs: DataFrame, held_out: Column, text: str = "text") -> DataFrame:
    """Every row of ``docs``, without its text, with token counts and two scores.

    The model learns from the rows where ``held_out`` is false. ``score`` is its log10 probability of
    the whole text, ``base_score`` that of single words by their counts alone, both with the end mark.
    Null and empty texts consist of the end mark. Repeated rows count as often as they come. Columns of
    ``docs`` named like the added ones are replaced.
    """
    counts = stored(word_counts(docs.where(~held_out).select(text)), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    words, shares = _alphabet(counts)
    whole = log10(totals["n"] + totals["v"] + 1)

    @F.pandas_udf("struct<n_tokens:bigint,known:bigint,base:double,within:double,"
                  "rare:array<struct<word:binary,times:int>>,symbols:binary>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        frequent = words.frequent
        for texts in batches:
            rows = []
            for text in texts:
                here = tokens(text)
                symbols = np.fromiter(map(words.symbol, here), SYMBOL, len(here))
                rare, known, base, within = [], 0, 0.0, 0.0
                for word, times in Counter(here).items():
                    if held := frequent.get(word):
                        known += times
                        base += times * held[1]
                        within += times * held[1] if held[0] >= SYMBOLS else 0
                    else:
                        rare.append({"word": word, "times": times})
                within -= float(words.class_weight[symbols[symbols >= SYMBOLS] - SYMBOLS].sum())
                rows.append((len(here), known, base, within, rare, symbols.tobytes()))
            yield pd.DataFrame(rows, columns=["n_tokens", "known", "base", "within", "rare", "symbols"])

    added = {text.lower(), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"}
    own = F.struct(*[c for c in docs.columns if c.lower() not in added]).alias("doc")
    rows = stored(docs.select(own, held_out.alias("held_out"), F.monotonically_increasing_id().alias("row"),
                              read(F.col(text)).alias("w")).select("doc", "held_out", "row", "w.*"), "symbols")
    model = _learnt(rows.where(~F.col("held_out")).select("symbols"), shares)

    @F.pandas_udf("double")
    def likelihood(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.zeros(len(texts))
            for some, symbols in _runs(texts):
                found[some] = hidden_markov.walk(model, symbols)[0]
            yield pd.Series(found)

    # Words that no training text has stay without a count: log10(0 + 1) = 0.
    rare = (
        rows.select("row", F.inline("rare")).join(counts, "word").groupBy("row")
        .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more"))
    )
    more = F.coalesce("more", F.lit(0.0))
    walked = rows.withColumn("chance", likelihood("symbols")).drop("symbols", "rare")
    return walked.join(rare, "row", "left").select(
        "doc.*", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(totals["n"]).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("chance") + F.col("within") + more).alias("score"))

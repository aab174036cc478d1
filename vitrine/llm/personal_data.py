"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Fixed patterns find the usual forms. A character tagger finds others, such as
spelled-out addresses and numbers without a country code. It is trained on spans
that the patterns label in a bounded sample of the corpus, half of them rewritten
in other forms. Every such form has a digit, an @ sign, a spelled-out sign or the
word "at" before a host name, so overlapping windows are laid over the surroundings
of all of those in the whole text. What a window's edge cuts is looked at again in a
wider one, and what the windows find is reconciled over the text.
"""

from __future__ import annotations

import pickle
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm import sequence_tagger
from vitrine.llm.sequence_tagger import Weights
from vitrine.llm.storage import some_of

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind, end

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = (
    (1, re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")),
    (2, re.compile(r"[0-9](?:[ -]?[0-9])+")),
    (3, re.compile(r"\+[0-9][ ().0-9-]+[0-9]")),
)
# Texts that most likely hold a span of the patterns.
LIKELY = r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|(?:[0-9][ -]?){14}|\+[0-9][ ().0-9-]{9}"
ANCHOR = re.compile(
    r"[0-9@]|\((?:at|dot)\)|\[(?:at|dot)\]| dot |\sat\s+[a-z0-9-]+(?:\.|\s+\.\s+)[a-z0-9-]", re.I)
# A whole address with its signs spelled out or set apart.
_DOT = r"(?:\s+\.\s+|\s*[\[(]dot[\])]\s*|\s+dot\s+)"
SPELLED = re.compile(
    rf"(?<![a-z0-9._%+-])(?:[a-z0-9._%+-]++{_DOT})*[a-z0-9._%+-]++(?:\s*(?:@|[\[(]at[\])])\s*|\s+at\s+)"
    rf"[a-z0-9-]++(?:(?:\.|{_DOT})[a-z0-9-]++)+", re.I | re.A)

# Words that stand before "at" and a host in running text, where they are no one's name.
BEFORE_AT = frozenset(
    "and are arrive available be book bought buy find found free here hosted is it join live located look looked looking"
    " more now online order out page published read register see seen shop sign site sold start store them there this up"
    " us visit was watch website work works".split())
BOOK_NUMBER = re.compile(r"\bISBN(?:-1[03])?[^\w\n]*[0-9 -]*\Z", re.I)

# Windows of this many characters, each half over the one before.
WINDOW = 80
REACH = 40
# An e-mail address has at most 254 characters, and fewer than this many with every dot spelled out.
LONGEST = 1280
# Different texts that the tagger learns from, and windows made of them.
SAMPLE, EXAMPLES = 600, 4000
LETTERS = {c: i + 1 for i, c in enumerate("abcdefghijklmnopqrstuvwxyz @.-+()[]_%/:,\n=\"")}
DIGIT, UPPER, OTHER = len(LETTERS) + 1, len(LETTERS) + 2, len(LETTERS) + 3
CODE = np.full(0x250, OTHER, np.int64)
for _c, _i in LETTERS.items():
    CODE[ord(_c)] = _i
CODE[ord("0"):ord("9") + 1] = DIGIT
CODE[ord("A"):ord("Z") + 1] = UPPER


def _valid(kind: int, text: str) -> bool:
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == 1:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in parts)
    if kind == 2:
        doubled = [2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    if kind == 3:
        return 10 <= len(digits) <= 15
    return bool(re.search(r"[^@]@[^@]|\bat\b", text, re.I)) and bool(re.search(r"\.|\bdot\b", text, re.I))


def _ordinary(kind: int, value: str, before: str) -> bool:
    """Whether a find is running text, such as "look at example.com", or a book's number."""
    if kind == 0:
        word = re.match(r"\s*([a-z]+)\s+at\s", value, re.I)
        return word is not None and word[1].lower() in BEFORE_AT
    digits = [int(c) for c in value if c in "0123456789"]
    book = len(digits) == 13 and digits[:2] == [9, 7] and digits[2] > 7 and (
        sum(digits[::2]) + 3 * sum(digits[1::2])) % 10 == 0
    return kind == 3 and (book or BOOK_NUMBER.search(before) is not None)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and kind. Matches that fail their check are dropped, not retried."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for kind, pattern in NUMBERS:
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return sorted(found)


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return CODE[np.minimum(points, len(CODE) - 1)]


def _varied(words: list[str], rng: np.random.Generator) -> str:
    """An e-mail address made of words of the texts, so that the tagger learns the form and not a corpus' few hosts."""
    def some(least: int, most: int) -> list[str]:
        return [words[rng.integers(len(words))] for _ in range(rng.integers(least, most + 1))]

    name = (".", "_", "-", "")[rng.integers(4)].join(some(1, 2)) + ("", "", str(rng.integers(100)))[rng.integers(3)]
    host = [("-".join(some(1, 2))), *some(0, 1), ("com", "org", "net", "edu", "de", "fr", "es", "io")[rng.integers(8)]]
    return name + "@" + ".".join(host).lower()


def _rewritten(kind: int, value: str, rng: np.random.Generator) -> str:
    """The same address or number in a form that the patterns don't know."""
    digits = re.sub("[^0-9]", "", value)
    if kind == 0:
        name, _, host = value.partition("@")
        at = (" at ", " (at) ", " [at] ", "(at)", " @ ")[rng.integers(5)]
        return name + at + host.replace(".", (" dot ", ".", " [dot] ", " . ")[rng.integers(4)])
    if kind == 1:
        return value.replace(".", (" . ", "[.]", " dot ")[rng.integers(3)])
    if kind == 2:
        return (".", "/", "_")[rng.integers(3)].join(re.findall(".{1,4}", digits))
    area, middle, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "00 1 {} {} {}", "1-{}-{}-{}")[rng.integers(5)].format(area, middle, last)


def _examples(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Labelled windows: around spans, as found or rewritten, and around other digits."""
    rng, windows, tags = np.random.default_rng(7), [], []
    sources = []
    words = [w for text in texts for w in re.findall("[A-Za-z]{2,12}", text[:2000])] or ["name"]
    for text in texts:
        spans = pattern_spans(text)
        covered = _covered(spans, len(text))
        sources.append((text, spans, [
            m.start() for m in re.finditer(r"(?<![0-9])[0-9]", text) if not covered[m.start()]]))
    while len(windows) < EXAMPLES:
        text, spans, others = sources[rng.integers(len(sources))]
        shift = int(rng.integers(8, WINDOW - 8))
        if spans and (not others or rng.random() < 0.7):
            at = spans[rng.integers(len(spans))][0]
        elif others:
            at = others[rng.integers(len(others))]
        else:
            at = int(rng.integers(len(text) + 1))
        parts, labels, here = [], [], max(0, at - shift)
        for start, kind, end in [*(s for s in spans if s[0] >= here), (len(text), 0, len(text))]:
            if start < here:
                continue
            parts.append(text[here:start])
            labels.append(np.zeros(start - here, np.int64))
            value = text[start:end]
            if value:
                value = _varied(words, rng) if kind == 0 and rng.random() < 0.6 else value
                value = _rewritten(kind, value, rng) if rng.random() < 0.5 else value
                parts.append(value)
                labels.append(np.full(len(value), 2 * kind + 2))
                labels[-1][0] = 2 * kind + 1
            here = end
            if sum(map(len, parts)) > WINDOW:
                break
        codes, label = _codes("".join(parts))[:WINDOW], np.concatenate(labels)[:WINDOW]
        room = WINDOW - len(codes)
        windows.append(np.pad(codes, (0, room)))
        tags.append(np.pad(label, (0, room)))
    return np.array(windows), np.array(tags)


def train(docs: DataFrame, text: str = "text") -> Weights | None:
    """Weights learnt from at most 600 texts that likely hold personal data; None if the patterns find none there."""
    sample = some_of(docs.select(F.col(text).alias("text")).where(F.col("text").rlike(LIKELY)), "text", SAMPLE)

    def fit(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = [t for g in groups for t in g["text"]]
        if any(map(pattern_spans, texts)):
            windows, tags = _examples(sorted(texts))
            yield pd.DataFrame({"w": [pickle.dumps(
                sequence_tagger.trained(windows, tags, OTHER + 1, 2 * len(KINDS) + 1))]})

    found = sample.coalesce(1).mapInPandas(fit, "w binary").collect()
    return pickle.loads(found[0]["w"]) if found else None


def _windows(text: str) -> Iterator[int]:
    """Starts of windows that cover the surroundings of every anchor, each half over the next."""
    covered = 0
    for m in ANCHOR.finditer(text):
        start = max(covered - WINDOW // 2, m.start() - REACH, 0)
        while covered < min(m.end() + REACH, len(text)):
            yield start
            covered = start + WINDOW
            start = covered - WINDOW // 2


def _fitted(text: str, start: int, end: int) -> tuple[int, int]:
    """The bounds of the written-out e-mail address that a find touches, or the find's own."""
    first = max(0, start - LONGEST)
    for m in SPELLED.finditer(text[first:end + LONGEST]):
        if first + m.start() < end and start < first + m.end():
            return first + m.start(), first + m.end()
    return start, end


def _wider(cut: list[tuple[int, int]], whole: list[tuple[int, int]], width: int) -> Iterator[tuple[int, tuple[int, int]]]:
    """Starts of windows of ``width`` around the cut finds that lie in no whole one, with those finds."""
    whole = sorted(whole)
    starts, ends = [s for s, _ in whole], list(accumulate((e for _, e in whole), max))
    for start, end in cut:
        before = bisect_right(starts, start)
        if not before or ends[before - 1] < end:
            step = width // 4  # finds close together share a window
            yield max(0, round(((start + end) / 2 - width / 2) / step)) * step, (start, end)


def tagged_spans(texts: list[str], weights: Weights) -> list[list[Span]]:
    """What the tagger finds in each text.

    Finds cut by their window's edge are decoded again in windows twice as wide, until they lie whole in one.
    Of overlapping finds those stay first, then the one farthest from its window's edges.
    """
    found: list[list[tuple[int, Span]]] = [[] for _ in texts]
    # (text, start) -> the cut finds that the window is laid around
    places: dict[tuple[int, int], list[tuple[int, int]]] = {
        (i, start): [] for i, text in enumerate(texts) for start in _windows(text)}
    width = WINDOW
    while places:
        whole: dict[int, list[tuple[int, int]]] = {}
        cut: dict[int, list[tuple[int, int]]] = {}
        order, most = list(places), 2048 * WINDOW // width
        for k in range(0, len(order), most):
            some = order[k:k + most]
            codes = np.zeros((len(some), width), np.int64)
            for row, (i, start) in enumerate(some):
                part = _codes(texts[i][start:start + width])
                codes[row, :len(part)] = part
            tags = sequence_tagger.decoded(weights, codes)
            for row in np.flatnonzero(tags.any(axis=1)):
                i, start = some[row]
                line = tags[row].tolist() + [0]
                at = 0
                while at < width:
                    if not line[at]:
                        at += 1
                        continue
                    kind, end = (line[at] - 1) // 2, at + 1
                    while line[end] == 2 * kind + 2:
                        end += 1
                    here, there = start + at, start + end
                    # The text's own ends cut nothing.
                    room = min(at if start else width, width - end if start + width < len(texts[i]) else width)
                    (whole if room else cut).setdefault(i, []).append((here, there))
                    if room and any(here < e and s < there for s, e in places[i, start]):
                        room += 2 * LONGEST
                    if kind == 0:
                        here, there = _fitted(texts[i], here, there)
                    value = texts[i][here:there]
                    left, right = len(value) - len(value.lstrip()), len(value) - len(value.rstrip())
                    if _valid(kind, value) and not _ordinary(kind, value, texts[i][max(0, here - 30):here]):
                        found[i].append((room, (here + left, kind, there - right)))
                    at = end
        width *= 2
        places = {}
        if width <= 2 * LONGEST:
            for i, finds in cut.items():
                for start, find in _wider(finds, whole.get(i, []), width):
                    places.setdefault((i, start), []).append(find)
    return [_apart(sorted(f, key=lambda x: (-x[0], x[1])), []) for f in found]


def _covered(spans: list[Span], length: int) -> bytearray:
    """One byte per character, set where a span lies."""
    covered = bytearray(length)
    for start, _, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return covered


def _apart(ranked: list[tuple[int, Span]], taken: list[Span]) -> list[Span]:
    """The spans, best first, that overlap neither ``taken`` nor a better one."""
    kept: list[Span] = []
    if ranked:
        covered = _covered(taken, max(end for _, _, end in [*taken, *(s for _, s in ranked)]))
        for _, span in ranked:
            if covered.find(1, span[0], span[2]) < 0:
                kept.append(span)
                covered[span[0]:span[2]] = b"\1" * (span[2] - span[0])
    return kept


def found_spans(text: Column, weights: Weights | None) -> Column:
    """Struct of ``base`` and ``spans``: arrays of (start, kind, end) by start, in code points, end exclusive.

    ``base`` has the patterns' finds, ``spans`` the tagger's as well where they don't overlap those. Null
    and empty texts have none.
    """
    spans = "array<struct<start:int,kind:string,end:int>>"

    @F.pandas_udf(f"struct<base:{spans},spans:{spans}>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def named(some: list[Span]) -> list[dict]:
            return [{"start": s, "kind": KINDS[k], "end": e} for s, k, e in some]

        for texts in batches:
            texts = [t if t and ANCHOR.search(t) else "" for t in texts]
            base = [pattern_spans(t) if t else [] for t in texts]
            more = tagged_spans(texts, weights) if weights else [[] for _ in texts]
            both = [sorted(b + _apart([(0, s) for s in m], b)) for b, m in zip(base, more)]
            yield pd.DataFrame({"base": [named(b) for b in base], "spans": [named(b) for b in both]})

    return find(text)


def masked(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """All rows with each span in ``text`` replaced by its kind, such as [EMAIL]; a ``length`` column follows suit."""
    weights, columns = train(docs, text), docs.columns
    # Under names of their own, the other columns can't clash with what is found.
    own = {text: "text", length: "length"}
    docs = docs.toDF(*[own.get(c, f"c{i}") for i, c in enumerate(columns)])
    text, length = "text", "length"
    spans = F.col("found.spans")
    # Text between one span's end and the next one's start, after the name of the first.
    parts = F.transform(spans, lambda s, i: F.concat(
        F.lit("["), F.upper(s["kind"]), F.lit("]"),
        F.substring(F.col(text), s["end"] + 1, F.coalesce(F.get(spans, i + 1)["start"], F.length(text)) - s["end"])))
    clean = F.concat(F.substring(F.col(text), F.lit(1), F.get(spans, F.lit(0))["start"]), F.array_join(parts, ""))
    out = docs.withColumn("found", found_spans(F.col(text), weights)).withColumn(
        text, F.when(F.size(spans) > 0, clean).otherwise(F.col(text))).drop("found")
    if length in docs.columns:
        kind = docs.schema[length].dataType
        out = out.withColumn(length, F.when(F.col(length).isNotNull(), F.length(text)).cast(kind))
    return out.toDF(*columns)

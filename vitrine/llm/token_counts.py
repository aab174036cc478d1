"""Token counts of whole texts for a byte-level BPE vocabulary.

Texts arrive in Arrow batches. They are cut at places where the vocabulary's
split pattern always cuts, and encoded piece by piece; only lengths leave the
function.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode's white space. Python's \s has four control characters more.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Runs of white space that the split pattern's search would be too deep for.
LONG_BLANK = re.compile(f"[{SPACE}]{{5000,}}")
PIECE_CHARS = 50_000
BATCH_CHARS = 1_000_000
# One space between visible ASCII characters: a token may start with it, but none reaches across it.
SAFE = re.compile(r"(?<=[!-~]) (?=[!-~])")


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable Latin-1 as is, the rest from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def encoder(vocabulary: str):
    """An encoder for a byte-level BPE ``tokenizer.json``; it knows the file's special strings."""
    import tiktoken

    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(vocabulary, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def whole(vocabulary: str):
    """Like ``encoder``, but for texts that the split pattern takes as one match."""
    import tiktoken

    ranks = encoder(vocabulary)._mergeable_ranks
    return tiktoken.Encoding(f"{vocabulary} whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


def n_tokens(text: str, vocabulary: str) -> int:
    """Tokens of a text, with its special strings counted as one each."""
    known, count, start = encoder(vocabulary), 0, 0
    for run in LONG_BLANK.finditer(text):
        # A run is one match, but for its last character where text other than a special string follows.
        end = run.end()
        if end < len(text) and not text.startswith(tuple(known.special_tokens_set), end):
            end -= 1
        count += len(known.encode(text[start:run.start()], allowed_special="all"))
        count += len(whole(vocabulary).encode_ordinary(text[run.start():end]))
        start = end
    return count + len(known.encode(text[start:], allowed_special="all"))


def pieces(text: str, most: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at safe places, each at least ``most`` characters after the last one."""
    start = 0
    while len(text) - start > most and (cut := SAFE.search(text, start + most)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def balanced(texts: Iterable[str], most: int = BATCH_CHARS) -> Iterator[list[tuple[int, str]]]:
    """Runs of (text number, piece) with about ``most`` characters each."""
    run, size = [], 0
    for i, text in enumerate(texts):
        for piece in pieces(text or ""):
            run.append((i, piece))
            size += len(piece)
            if size >= most:
                yield run
                run, size = [], 0
    if run:
        yield run


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of each whole text, special strings inside it counted as one each. A null or empty text has none.

    ``vocabulary`` is the path of a byte-level BPE ``tokenizer.json`` that executors can open.
    """

    @F.pandas_udf(T.LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            lengths = [0] * len(texts)
            for run in balanced(texts):
                for i, piece in run:
                    lengths[i] += n_tokens(piece, vocabulary)
            yield pd.Series(lengths, dtype="int64")

    return count(text)

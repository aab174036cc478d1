"""Byte-level BPE encoding and decoding from a file of ranks.

A text is cut where the vocabulary's split pattern always cuts, and each distinct
part is encoded once: its bytes are merged by rank, and a worker keeps the ids of
the parts it has met, up to a fixed number. Decoding looks the ids' bytes up and
joins them with Spark's own functions.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.llm.token_counts import LONG_BLANK, SPACE, SPLIT

REMEMBERED = 150_000
# Texts encoded at once. A batch from Spark holds thousands, whose strings and ids together would fill the memory.
AT_ONCE = 100
# Parts that the split pattern never reaches across: visible text with the space before it, or white space.
PARTS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are the ids too."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class PartIds(dict):
    """Part of a text -> its ids as packed 32-bit integers."""

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        self.merged = tiktoken.Encoding(
            path, pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={}).encode_ordinary

    @cached_property
    def whole(self):
        """Encodes long white space: one match of the split pattern, whose search can't go as deep as it needs."""
        import tiktoken

        return tiktoken.Encoding(
            f"{self.path} whole", pat_str=r"[\s\S]+", mergeable_ranks=read_ranks(self.path), special_tokens={}).encode_ordinary

    def __missing__(self, part: str) -> bytes:
        ids = self.whole(part) if LONG_BLANK.fullmatch(part) else self.merged(part)
        if len(self) >= REMEMBERED:
            self.clear()
        self[part] = packed = np.array(ids, np.int32).tobytes()
        return packed


@lru_cache(maxsize=2)
def part_ids(path: str) -> PartIds:
    """One memory per worker and rank file."""
    return PartIds(path)


def in_slices(texts: pa.Array, known: PartIds) -> Iterator[pa.Array]:
    """The ids of the texts as lists, in arrays of at most ``AT_ONCE`` texts."""
    for start in range(0, len(texts), AT_ONCE):
        found = [b"".join(map(known.__getitem__, PARTS.findall(t or ""))) for t in texts.slice(start, AT_ONCE).to_pylist()]
        ends = np.cumsum([0, *map(len, found)]) // 4
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def encode(text: Column, path: str) -> Column:
    """Ids of each whole text by the ranks in ``path``, which executors can open.

    Special strings are ordinary text. A null or empty text has no ids.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = part_ids(path)
        for texts in batches:
            yield from in_slices(texts, known)

    return encoded(text)


def decode(ids: Column, path: str) -> Column:
    """The bytes that an array of ids stands for: each id's bytes, looked up in one literal array and joined."""
    tokens = {rank: token.hex() for token, rank in read_ranks(path).items()}
    # Hex digits, since Spark joins arrays of strings only.
    table = F.split(F.lit(",".join(tokens.get(i, "") for i in range(max(tokens) + 1))), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))

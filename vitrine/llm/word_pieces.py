"""Token ids of whole texts for a lower-casing BPE vocabulary with word ends, as packed bytes.

White space separates tokens in such a vocabulary, and so do the borders between
letters, digits and other signs. A text of plain characters is cut into these
words and merged by the vocabulary's ranks in one call. Any other text goes
through the vocabulary's own library, which is several times as slow.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

from vitrine.llm.token_counts import byte_letters

# Visible ASCII and precomposed Latin letters, where lower-casing and normalisation act letter by letter.
LATIN = "A-Za-zÀ-ÖØ-öø-įĴ-ž"
OTHER = re.compile(f"[^!-~{LATIN}\\t-\\r ]|<\\|")
WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN}]+|[0-9]|[^0-9{LATIN}\\t-\\r ]+")
WORD_END = "</w>"


class TextIds:
    """Encodes texts by one vocabulary file."""

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        known = self.tokenizer.get_vocab(with_added_tokens=False)
        # Ids follow the order of merges, so they are ranks. A word's end is written as a space, which no word
        # holds; on its own it is no token and gets a number beyond all ids.
        letters = byte_letters()
        ranks = {b" ": len(self.tokenizer.get_vocab())}
        for token, i in known.items():
            body = token.removesuffix(WORD_END)
            if all(c in letters for c in body):
                ranks[bytes(letters[c] for c in body) + b" " * token.endswith(WORD_END)] = i
        self.merged = tiktoken.Encoding(vocabulary, pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def of(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; none for null."""
        text = text or ""
        if OTHER.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.merged(" ".join([*WORDS.findall(text.lower()), ""]))
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def text_ids(vocabulary: str) -> TextIds:
    """One encoder per worker and vocabulary file."""
    return TextIds(vocabulary)

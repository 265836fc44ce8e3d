"""Byte-pair token ids of texts from a vocabulary file of token ranks."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import tiktoken

#: How texts are split before pairs of bytes are merged: the split of the byte-level vocabularies these files hold.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The one special token; written out in a text, it is read as that token.
END_OF_TEXT = "<|endoftext|>"


class Vocabulary:
    """A rank file, loaded once in each Python process."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        special = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: special})
        #: By id: whether the token ends a sentence or line, and whether it starts with white space.
        self.closes, self.spaced = np.zeros(special + 1, bool), np.zeros(special + 1, bool)
        for token, rank in ranks.items():
            self.closes[rank] = token.endswith((b".", b"!", b"?", b"\n"))
            self.spaced[rank] = token[:1].isspace()

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; none for a null one."""
        return self._encoding.encode_to_numpy(text or "", allowed_special="all")


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)

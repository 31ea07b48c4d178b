"""Byte-level BPE vocabularies: ids of whole texts and the bytes that each id stands for."""

from __future__ import annotations

import functools
import json
from collections.abc import Sequence

import numpy as np

# How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 500_000  # characters; the fast encoder's splitter has a depth limit


def byte_vocabulary(vocabulary: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Plain tokens and special tokens with their ids, from the JSON text of a tokenizer file."""
    spec = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # The file spells bytes as characters: printable ones as themselves, the others from 256 upwards.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))
    }
    return {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}, special


class ByteEncoder:
    """Encodes texts in which ``marks`` are the only special tokens; the file's own are plain text.

    ``tokens[i]`` holds the bytes of id ``i``. Marks get the ids after the file's last one.
    """

    def __init__(self, vocabulary: str, marks: Sequence[str] = ()):
        import tiktoken

        ranks, special = byte_vocabulary(vocabulary)
        first = max([*ranks.values(), *special.values()]) + 1
        self.vocabulary, self.marks = vocabulary, {m: first + i for i, m in enumerate(marks)}
        self.fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.marks)
        self.tokens = [b""] * (first + len(marks))
        for token, i in [*ranks.items(), *((m.encode(), i) for m, i in self.marks.items())]:
            self.tokens[i] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= LONG_TEXT:
            return np.array(self.fast.encode(text, allowed_special="all"), np.int64)
        return np.array(self._slow.encode(text, add_special_tokens=False).ids, np.int64)

    @functools.cached_property
    def _slow(self):
        from tokenizers import Tokenizer

        slow = Tokenizer.from_str(self.vocabulary)
        slow.add_special_tokens(list(self.marks))
        slow.encode_special_tokens = not self.marks
        return slow


@functools.lru_cache(maxsize=4)
def byte_encoder(vocabulary: str, marks: tuple[str, ...] = ()) -> ByteEncoder:
    return ByteEncoder(vocabulary, marks)

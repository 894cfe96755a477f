"""Token ids of many texts with a byte-level BPE tokenizer, remembering words already seen."""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from collections.abc import Iterable
from functools import lru_cache

import tiktoken

#: How byte-level BPE of this family splits a text before merging: a word owns the space before it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class Encoder:
    """Encodes texts to the tokenizer's ids, packed as little-endian unsigned 32-bit numbers.

    `ranks` is the content of a rank file: a line for each token with its bytes in
    base64 and its id. The string of the end-of-text token stands for the id after the
    last. A text is cut at each single space after a visible character, where no token
    can reach across, and the parts are encoded on their own; most were seen before.
    """

    def __init__(self, ranks: bytes, remember: int = 300_000):
        merges = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        special = {END_OF_TEXT: len(merges)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=special)
        self._known: dict[str, bytes] = {}
        self._remember = remember
        self._space_after_space = re.compile(r"\s ")
        self._cut = re.compile(r"(?<=\S) ")
        self._white = re.compile(r"\s")
        (self._line_end,) = self._ids("\n")

    def _ids(self, text: str) -> list[int]:
        return self._encoding.encode(text, allowed_special="all", disallowed_special=())

    def _learn(self, words: list[str]) -> None:
        """Encode new words, each with its space: plain ones as lines of one text, which saves most of the calls."""
        plain = [w for w in words if not self._white.search(w)]
        for i in range(0, len(plain), 1000):
            lines = plain[i : i + 1000]
            ids = array("I", self._ids("\n".join([" " + w for w in lines]) + "\n"))
            content, start = ids.tobytes(), 0
            for word in lines:
                end = ids.index(self._line_end, start)
                self._known[word] = content[4 * start : 4 * end]
                start = end + 1
        for word in set(words).difference(plain):
            self._known[word] = array("I", self._ids(" " + word)).tobytes()

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, packed."""
        parts = [self._cut.split(t) if self._space_after_space.search(t) else t.split(" ") for t in texts]
        new = {w for words in parts for w in words[1:]}
        if len(self._known) + len(new) > self._remember:
            self._known.clear()
        self._learn(list(new.difference(self._known)))
        known = self._known.__getitem__
        return [array("I", self._ids(words[0])).tobytes() + b"".join(map(known, words[1:])) for words in parts]


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(ranks)

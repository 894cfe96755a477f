"""Token ids of many texts with a word-level BPE tokenizer, remembering words already seen.

The tokenizer drops white space, lower-cases letters and never joins letters with anything
else, so a text's ids are those of its words one after the other.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

WORD_END = "</w>"
#: Latin words, with the signs that follow them.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")


class LetterPieces:
    """Ids of many lower-cased Latin words at once, merged by rank; a zero byte stands for the end of a word."""

    def __init__(self, vocabulary: dict[str, int]):
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        printable = [c for c in alphabet if ord(c) < 256]
        shifted = [b for b in range(256) if chr(b) not in printable]
        byte_of = {ord(c): ord(c) for c in printable} | {256 + i: b for i, b in enumerate(shifted)}
        ranks = {}
        for token, rank in vocabulary.items():
            letters = token.removesuffix(WORD_END)
            if letters and all(ord(c) in byte_of for c in letters):
                content = bytes(byte_of[ord(c)] for c in letters)
                if 0 not in content or content == b"\0" and letters == token:
                    ranks[content + b"\0" * (letters != token)] = rank
        self._encoding = tiktoken.Encoding("letters", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[rank for content, rank in ranks.items() if len(content) > 1 and content[-1] == 0]] = True

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, packed."""
        ids = np.array(self._encoding.encode_ordinary("\0".join([*words, ""])), "<u4")
        ends = (4 * (np.flatnonzero(self._ends[ids]) + 1)).tolist()
        content = ids.tobytes()
        return [content[a:b] for a, b in zip([0, *ends], ends)]


class WordPieces:
    """Encodes texts to ids, packed as little-endian unsigned 32-bit numbers.

    `definition` is the content of the tokenizer's JSON file. Strings of its special
    tokens stand for their ids.
    """

    def __init__(self, definition: str, remember: int = 500_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._letters = LetterPieces(json.loads(definition)["model"]["vocab"])
        self._remember = remember
        self._known: dict[str, bytes] = {"": b""}

    def _add(self, words: list[str], found: Iterable[bytes]) -> None:
        self._known.update(zip(words, found))

    def _learn(self, words: set[str]) -> None:
        """Encode new words: Latin letters by merging, all others and signs by the tokenizer itself."""
        known = self._known
        # Most words are bare ASCII letters; telling them apart this way costs far less than the pattern.
        bare = [word for word in words if word.isascii() and word.isalpha()]
        lower = [word.lower() for word in bare]
        rest = words.difference(bare)
        plain = [m.groups() for m in map(_PLAIN.fullmatch, rest) if m]
        other = list((rest.difference(map("".join, plain)) | {signs for _, signs in plain}).difference(known))
        self._add(other, (np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(other, add_special_tokens=False)))
        letters = list({*lower, *(word.lower() for word, _ in plain)}.difference(known))
        if letters:
            self._add(letters, self._letters.encode(letters))
        self._add(bare, map(known.__getitem__, lower))
        for word, signs in plain:
            known[word + signs] = known[word.lower()] + known[signs]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, packed."""
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        new = {word for words in parts for word in words}.difference(self._known)
        if len(self._known) + len(new) > self._remember:
            self._known = {"": b""}
            new = {word for words in parts for word in words if word}
        self._learn(new)
        known = self._known.__getitem__
        return [b"".join(map(known, words)) for words in parts]


@lru_cache(maxsize=1)
def word_pieces(definition: str) -> WordPieces:
    """One encoder for all tasks of a worker process."""
    return WordPieces(definition)

"""Words of whole Arrow columns of text: places, 64-bit hashes and hashes of runs of words.

A column is worked through in slices of about a megabyte, so memory follows the
longest single text and not the batch. Hashes of words and of runs come from
prefix sums of a polynomial modulo 2**64, so their cost does not depend on the
length of the run; two different runs share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
SLICE_BYTES = 1 << 20
_BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


NOT_WHITE = np.ones(256, bool)
NOT_WHITE[list(WHITE_SPACE)] = False
AS_WRITTEN = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_CASED = AS_WRITTEN.copy()
LOWER_CASED[ord("A") : ord("Z") + 1] = AS_WRITTEN[ord("a") : ord("z") + 1]

_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first `n` powers of an odd base modulo 2**64, kept for the next call."""
    known = _tables.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, _BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        _tables[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each start and end, the polynomial of the values between them, wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), dtype=np.uint64, out=sums[1:])
    return (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), len(values) + 1)[starts]


class Words(NamedTuple):
    """Words of consecutive rows: those of row i are `rows[i]` up to `rows[i + 1]`."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self, values: np.ndarray = AS_WRITTEN) -> np.ndarray:
        """One hash a word; `values` says which bytes count as equal."""
        out, i = np.empty(len(self.starts), np.uint64), 0
        while i < len(out):
            j = max(i + 1, int(np.searchsorted(self.starts, self.starts[i] + _BLOCK_BYTES)))
            low, high = self.starts[i], self.ends[j - 1]
            out[i:j] = _runs(values[self.data[low:high]], self.starts[i:j] - low, self.ends[i:j] - low)
            i = j
        return mix(out ^ (self.ends - self.starts).astype(np.uint64))


def find_words(texts: pa.Array, of_word: np.ndarray = NOT_WHITE) -> Iterator[Words]:
    """Slices of the column with their words: longest runs of bytes for which `of_word` is true.

    A null text counts as empty. A word never reaches over the end of its row.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        own = offsets[row : end + 1] - offsets[row]
        data = content[offsets[row] : offsets[end]]
        inside = of_word[data]
        full = own[:-1] < own[1:]
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        before[own[:-1][full]] = False
        after = np.zeros_like(inside)
        after[:-1] = inside[1:]
        after[own[1:][full] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        yield Words(row, data, own, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, own))
        row = end


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of `length` consecutive word hashes."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(words) - length + 1)
    return mix(_runs(words, starts, starts + length) ^ np.uint64(length))

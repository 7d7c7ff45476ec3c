"""Word and word-sequence hashes of Arrow text columns, computed in bulk.

A word is a run of bytes other than the ASCII blanks 0x20 and 0x09-0x0D; UTF-8
never uses those bytes inside a longer character, so byte positions suffice.
Hashes are polynomials modulo 2**64, which turns "hash of any run of bytes or
words" into the difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text is hashed in pieces of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20
#: Runs of words are hashed for so many words at a time.
SLICE_WORDS = 1 << 18

#: Text that is looked at document by document goes in batches of this many bytes.
BATCH_BYTES = 2 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
#: For plain words, all ASCII other than letters and digits separates.
_MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_ODD = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = 1 << (n - 1).bit_length()
            self.up = self._table(self.base, n)
            self.down = self._table(pow(self.base, -1, 1 << 64), n)
        return self.up, self.down

    @staticmethod
    def _table(base: int, n: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


_BYTE_POWERS, _WORD_POWERS = _Powers(_ODD[0]), [_Powers(_ODD[1]), _Powers(_ODD[2])]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array without nulls, and where each text begins."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    n = len(texts)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterable[pa.RecordBatch], column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or one row."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1]
        i = 0
        while i < len(batch):
            j = max(i + 1, int(np.searchsorted(ends, ends[i] + most, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


@dataclass
class Words:
    """``hashes`` of all words in text order; text i has those from
    ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))

    def runs(self, length: int, at: np.ndarray, family: int = 0) -> np.ndarray:
        """Hashes of the ``length`` words from each position in ``at``, which ascends."""
        up, down = _WORD_POWERS[family](SLICE_WORDS + length + 1)
        out = np.empty(len(at), np.uint64)
        for low in range(0, len(self.hashes), SLICE_WORDS):
            some = slice(*np.searchsorted(at, (low, low + SLICE_WORDS)))
            words = self.hashes[low:low + SLICE_WORDS + length]
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(words * up[:len(words)], out=sums[1:])
            start = at[some] - low
            out[some] = mix((sums[start + length] - sums[start]) * down[start])
        return out


def hash_words(texts: pa.Array, lower: bool = False, plain: bool = False) -> Words:
    """Hash every word of every text.  With ``lower``, A-Z count as a-z; with
    ``plain``, ASCII punctuation separates words as blanks do."""
    raw, offsets = text_bytes(texts)
    hashes, counts = [], []
    i, n = 0, len(texts)
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        h, c = _hash_slice(raw[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], lower, _MARKS if plain else _BLANK)
        hashes.append(h)
        counts.append(c)
        i = j
    first = np.zeros(n + 1, np.int64)
    if n:
        np.cumsum(np.concatenate(counts), out=first[1:])
    return Words(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), first)


def word_bounds(raw: np.ndarray, offsets: np.ndarray, between: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words begin and end; no word spans two texts."""
    blank = np.ones(len(raw) + 2, bool)
    blank[1:-1] = between[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~blank[1:-1] & (blank[:-2] | edge[:-1]))
    ends = np.flatnonzero(~blank[1:-1] & (blank[2:] | edge[1:])) + 1
    return starts, ends


def _hash_slice(raw: np.ndarray, offsets: np.ndarray, lower: bool, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = word_bounds(raw, offsets, between)
    up, down = _BYTE_POWERS(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[_LOWER[raw] if lower else raw] * up[:len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))

"""Sets of word shingles, and signatures that estimate how similar they are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gavel.llm.words import BATCH_BYTES, hash_words, mix, small_batches

#: A signature has CHUNKS x CHUNK positions of 16 bits.
CHUNKS, CHUNK = 12, 5
POSITIONS = CHUNKS * CHUNK

_rng = np.random.default_rng(77)
_FLIP = _rng.integers(0, 2**64, POSITIONS, dtype=np.uint64)
_TIMES = _rng.integers(0, 2**63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TAG = _rng.integers(0, 2**64, (CHUNKS, CHUNK), dtype=np.uint64)


def shingle_sets(texts: pa.Array, words_each: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words_each``
    lower-cased words; of all its words, if it has fewer; none without words."""
    words = hash_words(texts, lower=True)
    at = np.flatnonzero(words.room() >= words_each)
    runs = words.runs(words_each, at)
    cut = np.searchsorted(at, words.first)
    for i, n in enumerate(words.counts):
        if n >= words_each or n == 0:
            yield np.unique(runs[cut[i]:cut[i + 1]])
        else:
            yield words.runs(int(n), words.first[i:i + 1], 1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """At each position, 16 bits of the least of all shingles under one random order."""
    least = np.full(POSITIONS, ~np.uint64(0))
    for low in range(0, len(shingles), 1 << 14):
        ranks = (shingles[low:low + (1 << 14)] ^ _FLIP[:, None]) * _TIMES[:, None]
        np.minimum(least, ranks.min(axis=1), out=least)
    return mix(least) & np.uint64(0xFFFF)


def chunk_keys(sign: np.ndarray) -> np.ndarray:
    """The keys of a signature: each chunk with one of its positions left out.

    Two signatures that differ in fewer than 2 x CHUNKS positions have a chunk
    that differs in at most one, and so share a key.
    """
    chunks = sign.reshape(CHUNKS, CHUNK)
    keys = np.empty((CHUNKS, CHUNK), np.uint64)
    for out in range(CHUNK):
        rest = np.delete(chunks, out, axis=1)
        joined = rest[:, 0] | rest[:, 1] << np.uint64(16) | rest[:, 2] << np.uint64(32) | rest[:, 3] << np.uint64(48)
        keys[:, out] = mix(joined ^ _TAG[:, out])
    return keys.ravel()


def sketches(docs: DataFrame, words_each: int) -> DataFrame:
    """Return (doc_id, n_shingles, set_a, set_b, sign, keys) for (doc_id, text).

    ``set_a`` and ``set_b`` together identify the set; ``sign`` holds four
    positions of the signature in each number.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            sets = list(shingle_sets(batch.column("text"), words_each))
            signs = np.stack([signature(s) for s in sets])
            packed = np.ascontiguousarray(signs.astype("<u2")).view("<i8")
            keys = np.stack([chunk_keys(s) for s in signs]).view(np.int64)
            total = lambda f: pa.array(np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64))
            fixed = lambda m: pa.ListArray.from_arrays(np.arange(0, m.size + 1, m.shape[1], dtype=np.int32), m.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), total(lambda s: s), total(lambda s: mix(~s)),
                 fixed(packed), fixed(keys)], ["doc_id", "n_shingles", "set_a", "set_b", "sign", "keys"])
    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, sign array<long>, keys array<long>")


def sets_of(docs: DataFrame, words_each: int) -> DataFrame:
    """Return (doc_id, shingles): the whole set of each text of (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            sets = list(shingle_sets(batch.column("text"), words_each))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(
                ends, np.concatenate(sets).view(np.int64))], ["doc_id", "shingles"])
    return docs.mapInArrow(run, "doc_id long, shingles array<long>")

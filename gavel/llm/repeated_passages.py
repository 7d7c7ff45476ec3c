"""Remove passages that already occur earlier in the corpus.

A word goes if it lies in a window of ``WINDOW`` consecutive words whose word
sequence also starts earlier, in a document with a smaller id or earlier in
the same one.

Two equal windows can begin anywhere.  The positions ``COVER`` modulo
``PERIOD`` form a difference cover: for any two starts there is a shift below
``PERIOD`` that brings both onto covered positions.  So it is enough to hash the
``ANCHOR`` words at covered positions, 4 in 13.  Only windows over a repeated
anchor are hashed whole and compared, which finds every repeated window.

Hashes travel in packed rows, by hash to find repeats and by document to mark
them.  Within a task each hash is sent once, so a passage that a third of all
documents share costs one entry per task, not one per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.packed import pack, prime_from, unpack
from gavel.llm.words import hash_words, small_batches
from gavel.llm.tables import read_table

WINDOW, PERIOD, COVER = 20, 13, (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1

_HITS = "to int, known int, hash binary, doc binary, at binary"
_MARKS = "to int, doc binary, at binary"


def _first_of_each(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, whether it is the first with its hash; and how many have it."""
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    first = np.zeros(len(order), bool)
    first[order[new]] = True
    group = np.cumsum(new) - 1
    count = np.empty(len(order), np.int64)
    count[order] = np.bincount(group)[group] if len(order) else 0
    return first, count


def _hits(hashes: np.ndarray, by: np.ndarray, doc: np.ndarray, at: np.ndarray, repeated: np.ndarray,
          parts: int) -> Iterator[pa.RecordBatch]:
    """Rows with hashes to compare, and rows (known = 1) that are repeated already."""
    for rows, known in ((~repeated, 0), (repeated, 1)):
        if rows.any():
            to = (by if not known else doc.astype(np.uint64))[rows] % np.uint64(parts)
            yield pack(to.astype(np.int32), {"hash": hashes[rows], "doc": doc[rows], "at": at[rows]}, known=known)


def _anchors(parts: int):
    covered = np.isin(np.arange(PERIOD), COVER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = hash_words(batch.column("text"))
            place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
            at = np.flatnonzero(covered[place % PERIOD] & (words.room() >= ANCHOR)
                                & np.repeat(words.counts >= WINDOW, words.counts))
            hashes = words.runs(ANCHOR, at)
            doc = np.repeat(batch.column("doc_id").to_numpy(), words.counts)[at]
            first, count = _first_of_each(hashes)
            # One entry for each hash goes out twice if it has been seen twice: then it counts as repeated anywhere.
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            yield from _hits(short, hashes & np.uint64(0xFFFFFFFF), doc, place[at].astype(np.uint32), ~first | (count > 1), parts)
            twice = first & (count > 1)
            if twice.any():
                yield from _hits(short[twice], hashes[twice] & np.uint64(0xFFFFFFFF), doc[twice],
                                 place[at][twice].astype(np.uint32), np.zeros(twice.sum(), bool), parts)
    return run


def _repeats(kind: type, keep_first: bool, chunks: int):
    """Of equal hashes, mark all but the first row, or all."""
    def run(table: pa.Table) -> pa.Table:
        known = np.array(table.column("known").to_pylist()) == 1
        done, new = table.filter(pa.array(known)), table.filter(pa.array(~known))
        hashes, doc, at = unpack(new, "hash", kind), unpack(new, "doc", np.int64), unpack(new, "at", np.uint32)
        order = np.lexsort((at, doc, hashes))
        same = hashes[order[1:]] == hashes[order[:-1]]
        marked = np.zeros(len(order), bool)
        marked[1:] = same
        if not keep_first:
            marked[:-1] |= same
        rows = order[marked]
        doc = np.concatenate([doc[rows], unpack(done, "doc", np.int64)])
        at = np.concatenate([at[rows], unpack(done, "at", np.uint32)])
        return pa.Table.from_batches([pack((doc % chunks).astype(np.int32), {"doc": doc, "at": at})])
    return run


def _chunk(docs: pa.Table, marks: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The documents in order of id, and the row and position of each mark.

    Of rows that repeat an id, the one with the greatest text counts; marks beyond its end came from another one."""
    ids = docs.column("doc_id").to_numpy()
    if len(np.unique(ids)) < len(ids):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "descending")])
        ids = docs.column("doc_id").to_numpy()
    docs = docs.take(pa.array(np.unique(ids, return_index=True)[1])).combine_chunks()
    doc, at = unpack(marks, "doc", np.int64), unpack(marks, "at", np.uint32).astype(np.int64)
    row = np.searchsorted(docs.column("doc_id").to_numpy(), doc)
    if len(docs) < len(ids) and len(row):
        inside = at < hash_words(_texts(docs)).counts[row]
        row, at = row[inside], at[inside]
    return docs, row, at


def _texts(docs: pa.Table) -> pa.Array:
    column = docs.column("text").combine_chunks()
    return column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks or [pa.array([], pa.string())])


def _windows(parts: int):
    def run(docs: pa.Table, marks: pa.Table) -> pa.Table:
        docs, row, at = _chunk(docs, marks)
        out: list[pa.RecordBatch] = []
        if len(docs) and len(row):
            words = hash_words(_texts(docs))
            anchors = np.zeros(len(words.hashes) + WINDOW, np.int64)
            anchors[words.first[row] + at] = 1
            before = np.r_[0, np.cumsum(anchors)]
            start = np.arange(len(words.hashes))
            start = start[(before[start + PERIOD] > before[start]) & (words.room() >= WINDOW)]
            hashes = words.runs(WINDOW, start)
            doc = np.repeat(docs.column("doc_id").to_numpy(), words.counts)[start]
            place = (start - np.repeat(words.first[:-1], words.counts)[start]).astype(np.uint32)
            out += _hits(hashes, words.runs(WINDOW, start, 1), doc, place, ~_first_of_each(hashes)[0], parts)
        return pa.Table.from_batches(out, _arrow_schema(_HITS))
    return run


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def _without(docs: pa.Table, marks: pa.Table) -> pa.Table:
    docs, row, at = _chunk(docs, marks)
    order = np.argsort(row, kind="stable")
    row, at = row[order], at[order]
    cut = np.searchsorted(row, np.arange(len(docs) + 1))
    texts, n_words, n_removed = [], [], []
    for i, text in enumerate(_texts(docs)):
        kept = text.as_buffer().to_pybytes().split()
        n_words.append(len(kept))
        if cut[i] < cut[i + 1]:
            starts = at[cut[i]:cut[i + 1]]
            depth = np.bincount(starts, minlength=len(kept) + 1) - np.bincount(starts + WINDOW, minlength=len(kept) + 1)
            kept = list(compress(kept, np.cumsum(depth)[:len(kept)] == 0))
        n_removed.append(n_words[-1] - len(kept))
        texts.append(b" ".join(kept))
    return pa.table({"doc_id": docs.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                     "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Return (doc_id, n_words, n_removed, text): each text without the words
    that an earlier copy of their window covers; kept words are joined by
    single spaces.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty, texts under 20 words lose nothing, rows without
    ``doc_id`` are left out, and of rows that repeat a ``doc_id`` one counts.
    An empty table gives an empty result.
    ``parts`` is the number of groups texts and hashes are dealt to (default:
    the session's shuffle partitions); it never changes the result.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = prime_from(parts)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                   F.coalesce("text", F.lit("")).alias("text"))
    by_chunk = docs.select("*", F.pmod("doc_id", F.lit(chunks)).cast("int").alias("to")).groupBy("to")
    anchors = (docs.mapInArrow(_anchors(parts), _HITS).groupBy("to")
               .applyInArrow(_repeats(np.uint32, False, chunks), _MARKS))
    windows = (by_chunk.cogroup(anchors.groupBy("to")).applyInArrow(_windows(parts), _HITS).groupBy("to")
               .applyInArrow(_repeats(np.uint64, True, chunks), _MARKS))
    return by_chunk.cogroup(windows.groupBy("to")).applyInArrow(
        _without, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without repeated passages: word counts and the SHA-256 of each kept text."""
    out = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

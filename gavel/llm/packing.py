"""Pack documents into as few fixed-length training sequences as possible.

Best fit, in rounds.  First each task packs its own pieces, longest first, each
into the fullest sequence that still has room.  Full sequences are finished.
Those with room left become items themselves: they are dealt to fewer and
fewer groups, which pack them by the same rule, until one group holds them all
or hardly any still fit together.  A group never holds more than
``GROUP_ITEMS`` items, whatever the size of the corpus.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.llm.tables import read_table
from gavel.session import materialize

SEQUENCE_TOKENS = 2048
#: Items that one task packs at a time.
GROUP_ITEMS = 50_000
#: Id that ends every document.
END_ID = 0

#: How byte_bpe_50k splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's special tokens.
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def tokenizer(folder: str | None = None) -> tiktoken.Encoding:
    """The vocabulary ``byte_bpe_50k`` in ``folder`` (default: ``$TOKENIZER_DIR``).
    ``<|endoftext|>`` in a text is that token, as in the vocabulary's own library."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_pieces(docs: DataFrame, length: int = SEQUENCE_TOKENS, folder: str | None = None) -> DataFrame:
    """Return (doc_id, piece, start, length, ids) for each document: its token
    ids and an end id, as little-endian unsigned 32-bit numbers.

    Documents of up to ``length`` ids are one piece.  Longer ones are cut into
    pieces of exactly ``length``, only the first of which may be shorter.  A null
    text counts as empty (the end id alone); every row is a document of its own,
    also one without ``doc_id`` or with a repeated one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(tokenizer(folder).encode, allowed_special="all")
        for batch in batches:
            for low in range(0, len(batch), 500):
                some = batch.slice(low, 500)
                rows = []
                for doc_id, text in zip(some.column("doc_id").to_pylist(), some.column("text").to_pylist()):
                    ids = np.array([*encode(text), END_ID], "<u4")
                    cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                    rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "piece", "start", "length", "ids"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items, largest first, each where the least room remains.  Return the bin and the offset of each."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    rooms: list[int] = []  # the different amounts of room left, ascending
    with_room: dict[int, list[int]] = {}
    made = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        k = bisect_left(rooms, size)
        if k < len(rooms):
            room = rooms[k]
            place = with_room[room].pop()
            if not with_room[room]:
                del rooms[k]
        else:
            room, place, made = capacity, made, made + 1
        bins[i], offsets[i] = place, capacity - room
        if room > size:
            if not with_room.setdefault(room - size, []):
                insort(rooms, room - size)
            with_room[room - size].append(place)
    return bins, offsets


def _first_round(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 36
        held: list[pa.RecordBatch] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal base
            if held:
                bins, offsets = best_fit(np.concatenate([b.column("length").to_numpy() for b in held]), capacity)
                low = 0
                for b in held:
                    some = slice(low, low := low + len(b))
                    yield pa.RecordBatch.from_arrays([*b.columns, pa.array(bins[some] + base), pa.array(offsets[some])],
                                                     [*b.schema.names, "sequence_id", "offset"])
                base += int(bins.max(initial=-1)) + 1
                held.clear()

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= GROUP_ITEMS or sum(b.nbytes for b in held) > 128 << 20:
                yield from packed()
        yield from packed()
    return run


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    The pieces of a sequence follow each other without gaps from offset 0.
    Columns with those two names are replaced; all others pass through.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    placed = materialize(pieces.mapInArrow(_first_round(capacity), schema))
    is_open = F.col("size") < capacity
    items = placed.groupBy(F.col("sequence_id").alias("bin")).agg(F.sum("length").alias("size")).where(is_open)
    # Where each sequence of the first round has gone: into "bin", from "shift" on.
    moved = materialize(items.select(F.col("bin").alias("was"), "bin", F.lit(0).cast("long").alias("shift"), "size"))

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("bin", ignore_index=True)
        bins, offsets = best_fit(group["size"].to_numpy(), capacity)
        into = group["bin"].to_numpy()[np.unique(bins, return_index=True)[1]]
        return pd.DataFrame({"bin": group["bin"], "into": into[bins], "by": offsets})

    step, n = 0, moved.count()
    while n > 1:
        groups = -(-n // GROUP_ITEMS)
        items = moved.groupBy("bin").agg(F.sum("size").alias("size")).where(is_open)
        merged = (items.withColumn("group", F.pmod(F.xxhash64("bin", F.lit(step)), F.lit(groups)))
                  .groupBy("group").applyInPandas(merge, "bin long, into long, by long"))
        moved = materialize(moved.join(merged, "bin", "left").select(
            "was", F.coalesce("into", "bin").alias("bin"), (F.col("shift") + F.coalesce("by", F.lit(0))).alias("shift"), "size"))
        step, before = step + 1, n
        n = moved.groupBy("bin").agg(F.sum("size").alias("size")).where(is_open).count()
        if groups == 1 or n > 0.99 * before:
            break
    moved = moved.where("was <> bin OR shift > 0").select(F.col("was").alias("sequence_id"), "bin", "shift")
    return placed.join(moved, "sequence_id", "left").select(
        *pieces.columns, F.coalesce("bin", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` in sequences of 2048 tokens: where each piece lies, and a checksum of its ids."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"))
    return pack_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))

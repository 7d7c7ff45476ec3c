"""A join of signatures that differ in few positions.

Signatures that differ in fewer than ``LIMIT`` positions share a key (see
``shingles.chunk_keys``), so all such pairs meet in the bucket of some key.  In
a bucket every document is first compared with the least one.  If all are close to
it, as in a group of copies, that already connects them.  Otherwise the bucket's
signatures are compared with each other, large buckets block by block.  Buckets
of the same documents count once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.shingles import CHUNKS
from gavel.llm.tables import with_known_size
from gavel.session import materialize

#: Signatures closer than this always share a key.
LIMIT = 2 * CHUNKS
#: Documents of a bucket that are compared in one task; two blocks meet at a time.
BLOCK = 1000


def forest(ids: np.ndarray, alike: Iterable[tuple[int, np.ndarray]]) -> Iterator[tuple[int, int]]:
    """Connect rows that are alike: a link from each connected row to the first of those it is connected with.

    ``alike`` names a row and earlier ones that are alike to it."""
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, others in alike:
        for j in others.tolist():
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    yield from ((int(ids[i]), int(ids[first])) for i in range(len(ids)) if (first := find(i)) != i)


def cells(rows: DataFrame, group: str, size: str, block: int) -> DataFrame:
    """Add ``cell``: each row once for every pair of blocks of its group that includes its own."""
    blocks = F.ceil(F.col(size) / block)
    return (rows.withColumn("_own", F.pmod(F.xxhash64("doc_id"), blocks))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("cell", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop("_own", "_other"))


def _differences(a: str, b: str) -> Column:
    """Positions in which two signatures differ; each number holds four of 16 bits."""
    places = lambda x: sum((F.shiftrightunsigned(x, 16 * i).bitwiseAND(0xFFFF) != 0).cast("int") for i in range(4))
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), lambda total, x: total + places(x))


def _close_in_cells(table: pa.Table) -> pa.Table:
    table = table.sort_by([("cell", "ascending"), ("doc_id", "ascending")])
    cell, ids = table.column("cell").to_numpy(), table.column("doc_id").to_numpy()
    signs = table.column("sign").combine_chunks().flatten().to_numpy().view(np.uint16).reshape(len(ids), -1)
    cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(ids)]
    links = set()
    for low, high in zip(cuts, cuts[1:]):
        own = signs[low:high]
        links.update(forest(ids[low:high], ((i, np.flatnonzero((own[:i] != own[i]).sum(axis=1) < LIMIT)) for i in range(1, len(own)))))
    a, b = zip(*sorted(links)) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def close_signatures(sketches: DataFrame) -> DataFrame:
    """Return links (a, b) between close signatures that connect all close ones.

    ``sketches`` has a unique doc_id, sign and keys.  Every link joins two documents
    whose signatures differ in fewer than ``LIMIT`` positions, and any two such
    documents are connected over links."""
    parts = int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    signs = sketches.select("doc_id", "sign")
    keys = sketches.select("doc_id", F.explode("keys").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"),
                                      F.bit_xor(F.xxhash64("doc_id")).alias("who")).where("n > 1")
    buckets = buckets.groupBy("least", "n", "who").agg(F.min("key").alias("key")).drop("who")
    members = with_known_size(keys.join(buckets, "key"), "signature_buckets")

    ties = members.where("doc_id <> least").select("doc_id", "least").distinct()
    ties = ties.join(signs, "doc_id").join(signs.select(F.col("doc_id").alias("least"), F.col("sign").alias("least_sign")), "least")
    ties = materialize(ties.select("doc_id", "least", (_differences("sign", "least_sign") < LIMIT).alias("close")))

    mixed = members.where("n > 2").join(ties.where("NOT close"), ["doc_id", "least"], "left_semi").select("key").distinct()
    placed = with_known_size(cells(members.join(mixed, "key"), "key", "n", BLOCK).select("doc_id", "cell"), "signature_cells")
    tasks = max(parts, -(-placed.count() // (20 * BLOCK)))
    close = (placed.join(signs, "doc_id").groupBy(F.pmod("cell", F.lit(tasks)).alias("task"))
             .applyInArrow(_close_in_cells, "a long, b long"))
    return ties.where("close").select(F.col("doc_id").alias("a"), F.col("least").alias("b")).union(close)

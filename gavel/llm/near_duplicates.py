"""Group documents whose sets of word shingles are alike, and keep one of each group.

A signature of 60 positions estimates similarity.  It is split into 12 chunks
of 5, and every chunk is looked up with each single position left out.  By the
pigeonhole principle this brings together all documents whose signatures
differ in fewer than 24 positions (documents 0.8 alike differ in 12, give or
take 3).  Whole shingle sets then decide.

Documents with equal sets are one from the start.  The others are grouped by
signatures that really are that close (see ``close_signatures``), so texts that
only share some boilerplate don't meet.  Groups go to tasks that count common
shingles through an index of the group and return at most one link per document;
groups beyond ``BLOCK`` documents are cut into blocks, each compared with every other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.close_signatures import cells, close_signatures, forest
from gavel.llm.components import connected_components
from gavel.llm.shingles import sets_of, sketches
from gavel.llm.tables import read_table, with_known_size
from gavel.session import materialize

#: Documents of a group that are compared in one task; two blocks meet at a time.
BLOCK = 1000


def _links_in(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Connect whatever is alike among these sets: a link from each that is alike to another to the least of those it is connected with."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[shingle] > 1  # the others can't be common
    owner, shingle = owner[shared], shingle[shared]
    order = np.argsort(shingle, kind="stable")
    holders = owner[order]
    first = np.searchsorted(shingle[order], np.arange(len(count) + 1))
    mine = np.searchsorted(owner, np.arange(len(sets) + 1))

    def alike() -> Iterator[tuple[int, np.ndarray]]:
        for i in range(len(sets)):
            own = shingle[mine[i]:mine[i + 1]]
            if len(own):
                starts, lengths = first[own], first[own + 1] - first[own]
                at = np.repeat(starts - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
                common = np.bincount(holders[at], minlength=i)[:i]
                yield i, np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[:i] - common))

    return forest(ids, alike())


def _compare(percent: int):
    def run(group: pa.Table) -> pa.Table:
        ids, rows = np.unique(group.column("doc_id").to_numpy(), return_index=True)
        column = group.column("shingles")
        sets = [column[int(r)].values.to_numpy() for r in rows]
        links = list(_links_in(ids, sets, percent))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return run


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every ``doc_id``.

    Two documents are linked if the sets of their runs of ``words_each`` words
    (A-Z as a-z) have at least ``percent`` per cent of their union in common.
    ``component_id`` is the least ``doc_id`` reachable over links, and ``kept``
    marks that document.  Texts with fewer words are one shingle; null texts
    and those without words have none and are linked with nothing.  Rows without
    ``doc_id`` are left out, and of rows that repeat one a single row is returned.
    Other columns are ignored; an empty table gives an empty result.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                   F.coalesce("text", F.lit("")).alias("text"))
    every = materialize(sketches(docs, words_each))
    same = ["set_a", "set_b", "n_shingles"]
    distinct = materialize(every.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id")))
    sketched = every.join(distinct.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    groups = materialize(connected_components(close_signatures(sketched)))
    sized = groups.groupBy("component").agg(F.count("*").alias("n")).join(groups.withColumnRenamed("node", "doc_id"), "component")
    blocks = with_known_size(cells(sized, "component", "n", BLOCK).select("doc_id", "cell"), "duplicate_blocks")
    # Small groups share a task; a cell of a large one has at most about two blocks.
    tasks = max(parts, -(-blocks.count() // BLOCK))
    suspects = docs.join(blocks, "doc_id", "left_semi")
    links = (sets_of(suspects, words_each).join(blocks, "doc_id").groupBy(F.pmod("cell", F.lit(tasks)).alias("task"))
             .applyInArrow(_compare(percent), "a long, b long"))

    found = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("root"))
    roots = distinct.join(found, "doc_id", "left").select(*same, F.coalesce("root", "doc_id").alias("root"))
    return (every.join(roots, same, "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
            .dropDuplicates(["doc_id"]).withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by runs of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words_each=4)

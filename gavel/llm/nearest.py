"""Find nearest neighbours of vectors with a tree of k-means clusters.

The tree is fitted to a bounded sample; then every vector is put into a leaf.
A query visits leaves in order of promise: a priority queue holds the branches
not yet taken, nearest centre first.  How many leaves it takes is measured on
the sample: visits widen until the true neighbours found there reach the wanted
recall.  Where leaves hold few vectors, a query takes more of them.  Large leaves are cut into blocks, so equal vectors, however many,
never meet in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.tables import in_share, read_table
from gavel.session import materialize

#: Vectors that the tree is fitted to, at most.
SAMPLE = 20_000
BRANCHES, LEAF = 8, 100
#: Vectors of a leaf that one task compares at a time.
BLOCK = 5_000
#: Share of true neighbours that queries from the sample must find.
RECALL = 0.98


@dataclass
class Node:
    leaf: int = -1
    centres: np.ndarray | None = None
    below: list[Node] = field(default_factory=list)


def _cluster(vectors: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = np.unique(vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)], axis=0)
    for _ in range(12):
        own = _nearest(vectors, centres)
        centres = np.stack([vectors[own == i].mean(axis=0) for i in np.unique(own)])
    return centres, _nearest(vectors, centres)


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


class ClusterTree:
    def __init__(self, vectors: np.ndarray) -> None:
        self.leaves, self._rng = 0, np.random.default_rng(3)
        self.root = self._grow(vectors)

    def _grow(self, vectors: np.ndarray) -> Node:
        if len(vectors) > LEAF:
            centres, own = _cluster(vectors, BRANCHES, self._rng)
            if len(centres) > 1 and np.bincount(own).max() < len(vectors):
                return Node(centres=centres, below=[self._grow(vectors[own == i]) for i in range(len(centres))])
        self.leaves += 1
        return Node(leaf=self.leaves - 1)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, down the nearest centres."""
        out = np.zeros(len(vectors), np.int64)
        todo = [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if node.centres is None:
                out[rows] = node.leaf
            elif len(rows):
                own = _nearest(vectors[rows], node.centres)
                todo += [(child, rows[own == i]) for i, child in enumerate(node.below)]
        return out

    def visits(self, vector: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first."""
        queue, made = [(0.0, 0, self.root)], 1
        while queue:
            _, _, node = heapq.heappop(queue)
            if node.centres is None:
                yield node.leaf
            else:
                for far, child in zip(((node.centres - vector)**2).sum(axis=1).tolist(), node.below):
                    heapq.heappush(queue, (far, made, child))
                    made += 1


def leaves_for(tree: ClusterTree, vector: np.ndarray, wanted: int, held: dict[int, int], least: int) -> list[int]:
    """The ``wanted`` most promising leaves, and more until they hold ``least`` vectors or none is left."""
    leaves: list[int] = []
    found = 0
    for leaf in tree.visits(vector):
        if len(leaves) >= wanted and found >= least:
            break
        leaves.append(leaf)
        found += held.get(leaf, 0)
    return leaves


def calibrate(tree: ClusterTree, vectors: np.ndarray, k: int) -> int:
    """Leaves to visit so that queries among ``vectors`` find ``RECALL`` of their ``k`` nearest."""
    leaf = tree.place(vectors)
    needed = []
    for i in np.random.default_rng(5).choice(len(vectors), min(300, len(vectors)), replace=False).tolist():
        far = ((vectors - vectors[i])**2).sum(axis=1)
        far[i] = np.inf
        rank = {x: n for n, x in enumerate(tree.visits(vectors[i]), 1)}
        needed += [rank[x] for x in leaf[np.argsort(far, kind="stable")[:min(k, len(vectors) - 1)]].tolist()]
    return int(np.quantile(needed, RECALL, method="higher")) if needed else 1


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return (query_id, rank, vec_id, score): for each query the ``k`` nearest
    vectors found, by Euclidean distance in double precision, then smaller id.

    Both tables have vec_id and embedding; a vector is no neighbour of the query
    with its own id.  Null and zero vectors, those with null or non-finite
    components and those of another length than most take no part, nor do rows
    without an id; rows that repeat an id count once.  Other columns are ignored.
    """
    def usable(rows: DataFrame) -> DataFrame:
        good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
        return rows.where("vec_id IS NOT NULL").where(F.coalesce(good, F.lit(False))).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))

    every, queries = usable(vectors), usable(queries)
    schema = "query_id long, vec_id long, score double"
    sizes = every.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return every.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total = sizes
    every, queries = every.where(F.size("embedding") == size), queries.where(F.size("embedding") == size)
    sample = np.array([r[0] for r in every.where(in_share("vec_id", SAMPLE / total)).select("embedding").collect()], float).reshape(-1, size)
    tree = ClusterTree(sample)
    wanted = calibrate(tree, sample, k)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.place(_matrix(batch.column("embedding")))))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [leaves_for(tree, v, wanted, held, k + 1) for v in _matrix(batch.column("embedding"))]
            yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    def compare(own: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(own) and len(rows):
            ids, at = np.unique(rows.column("vec_id").to_numpy(), return_index=True)
            matrix = _matrix(rows.column("embedding"))[at]
            for query, vector in zip(own.column("vec_id").to_pylist(), _matrix(own.column("embedding"))):
                far = np.sqrt(((matrix - vector)**2).sum(axis=1))
                far[ids == query] = np.inf
                best = np.argsort(far, kind="stable")[:k]
                best = best[far[best] < np.inf]
                found.append((np.full(len(best), query), ids[best], far[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    kept = "vec_id long, embedding array<double>"
    placed = materialize(every.mapInArrow(place, f"{kept}, leaf long"))
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.countDistinct("vec_id").alias("ids")).collect()
    held = {r.leaf: r.ids for r in sizes}
    blocks = F.broadcast(every.sparkSession.createDataFrame([(r.leaf, r.blocks) for r in sizes], "leaf long, blocks long"))
    asked = (queries.dropDuplicates(["vec_id"]).mapInArrow(visit, f"{kept}, leaves array<long>")
             .select("vec_id", "embedding", F.explode("leaves").alias("leaf")).join(blocks, "leaf")
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    rows = placed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    near = (asked.select("leaf", "block", "vec_id", "embedding").groupBy("leaf", "block")
            .cogroup(rows.select("leaf", "block", "vec_id", "embedding").groupBy("leaf", "block")).applyInArrow(compare, schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` to each whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))

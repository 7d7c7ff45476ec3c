"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.session import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def _rewire(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or smaller) neighbours of each node to the least node among it and those neighbours."""
    near = _both_ways(links)
    if not larger:
        near = near.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    tied = near.where("b > a") if larger else near.union(least.select("a", F.col("a").alias("b")))
    return tied.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node either is the least of its component or has one link, to that node."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 0 AND up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node that ``links`` (a, b) name: the least node it can reach.

    Alternately ties larger and smaller neighbours to the least one until all
    links point at the least node of their component, in about as many rounds
    as the logarithm of the longest path; none if they do so from the start.
    Hot nodes are only ever aggregated and joined, never gathered.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while not _all_stars(links):
        links = materialize(_rewire(_rewire(links, True), False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())

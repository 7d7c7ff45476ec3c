"""Warm-up filter and chronological train/validation/test split by auction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.ordering import dense_index

SPLITS = ["train", "validation", "test"]
WARMUP_HOURS = 97


def warmup_filter(auctions: DataFrame, hours: int = WARMUP_HOURS) -> DataFrame:
    """Keep auctions starting strictly more than ``hours`` after the earliest
    start, so every kept auction has bidder history behind it.

    The earliest start is a one-row global aggregate joined back by broadcast.
    """
    t0 = auctions.agg(F.min("start_time").alias("_t0"))
    cutoff = F.col("_t0") + F.make_dt_interval(hours=F.lit(hours))
    return (auctions.crossJoin(F.broadcast(t0)).where(F.col("start_time") > cutoff).drop("_t0"))


def chronological_split(auctions: DataFrame, train: int = 6, validation: int = 8,
                        parts: int = 10) -> DataFrame:
    """Number auctions 0..n-1 by (start_time, auction_id) and assign
    ``split``: train while ``idx <= n*train div parts``, then validation while
    ``idx <= n*validation div parts``, then test.  n = 10 gives 7/2/1.
    """
    numbered = dense_index(auctions, ["start_time", "auction_id"], name="idx")
    n = auctions.agg(F.count(F.lit(1)).alias("_n"))
    cut_train = F.floor(F.col("_n") * train / parts)
    cut_val = F.floor(F.col("_n") * validation / parts)
    split = (F.when(F.col("idx") <= cut_train, "train")
             .when(F.col("idx") <= cut_val, "validation").otherwise("test"))
    return numbered.crossJoin(F.broadcast(n)).withColumn("split", split).drop("_n")


def split_summary(split_auctions: DataFrame, features: DataFrame) -> DataFrame:
    """Auctions, bids and final bids per split; all three splits present."""
    names = features.sparkSession.createDataFrame([(s, i) for i, s in enumerate(SPLITS)],
                                                  "split string, _ord int")
    auctions = split_auctions.groupBy("split").agg(F.count(F.lit(1)).alias("auctions"))
    per_auction = features.groupBy("auction_id").agg(
        F.count(F.lit(1)).alias("_b"), F.count_if("final_bid").alias("_p"))
    bids = (split_auctions.select("auction_id", "split").join(per_auction, "auction_id")
            .groupBy("split").agg(F.sum("_b").alias("bids"), F.sum("_p").alias("positives")))
    return (F.broadcast(names).join(auctions, "split", "left").join(bids, "split", "left")
            .orderBy("_ord")
            .select("split",
                    F.coalesce("auctions", F.lit(0)).cast("long").alias("auctions"),
                    F.coalesce("bids", F.lit(0)).cast("long").alias("bids"),
                    F.coalesce("positives", F.lit(0)).cast("long").alias("positives")))

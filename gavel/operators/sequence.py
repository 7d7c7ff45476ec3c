"""Per-auction bid sequence features.

Within an auction, bids are ordered by price, then timestamp, then username.
An exact repeat of a row is treated as a separate bid at the same instant
right after its original.  ``bid_seq`` (1-based position in that order)
identifies each row, so every later window orders repeats the same way.

An auction is cut into blocks of prices, and everything here works per
(auction, block): joins to the auction's columns as well as windows.  What a
block's first bids look back to is carried in from earlier blocks.  Most auctions
are one block; a very long one never meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.timecols import MICROS_PER_SECOND, micros_between
from gavel.operators.blocked import DEFAULT_BLOCK_ROWS, dealt, lags_in_blocks

BID_ORDER = ["price", "timestamp", "username"]

# The per-step features of the model's input sequence, in model order.
SEQUENCE_FEATURES = [
    "prior_bid_dist", "delta", "avg_delta", "std_delta",
    "total_spend", "avg_bid_price", "std_bid_price", "wins",
]
SEQUENCE_STEPS = 9


def price_block(block_rows: int = DEFAULT_BLOCK_ROWS) -> Column:
    """The block of prices that a bid belongs to.  Every bid of a complete
    auction adds a cent, so a block has about ``block_rows`` rows."""
    return F.floor(F.greatest(F.col("price"), F.lit(0)) / F.lit(block_rows))


def auction_blocks(bids: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per auction_id and ``_block`` that has bids: the auction's bid
    rows (``entries``) and greatest price (``max_price``), and ``_before``, its
    rows in earlier blocks."""
    blocks = bids.groupBy("auction_id", price_block(block_rows).alias("_block")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("price").alias("_top"))
    whole = Window.partitionBy("auction_id")
    earlier = whole.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("auction_id", "_block", F.sum("_rows").over(whole).alias("entries"), F.max("_top").over(whole).alias("max_price"),
                         F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))


def carried_bids(keyed: DataFrame, blocks: DataFrame) -> DataFrame:
    """Bids that a later block looks back to, placed in that block: each
    bidder's last one before their next block, and the last one of all.

    Only auctions of several blocks have any.  Where none is that long, Spark
    finds the list of their ids empty and skips the rest."""
    long = blocks.where(F.col("_before") > 0).select("auction_id").distinct()
    last = (keyed.join(long, "auction_id", "left_semi").groupBy("auction_id", "username", "_block")
            .agg(F.max(F.struct("price", "timestamp")).alias("_bid")))
    later = F.lead("_block").over(Window.partitionBy("auction_id", "username").orderBy("_block"))
    own = last.select("auction_id", later.alias("_block"), "username", "_bid.price", "_bid.timestamp")
    ends = last.groupBy("auction_id", "_block").agg(F.max(F.struct("_bid.price", "_bid.timestamp", "username")).alias("_bid"))
    later = F.lead("_block").over(Window.partitionBy("auction_id").orderBy("_block"))
    end = ends.select("auction_id", later.alias("_block"), "_bid.username", "_bid.price", "_bid.timestamp")
    return own.unionByName(end).where(F.col("_block").isNotNull())


def _delta_expr(prev_ts: Column, start_col: str, unit_micros: int) -> Column:
    micros = F.when(F.col("price") == 1, micros_between("timestamp", start_col)) \
              .otherwise(micros_between(prev_ts, "timestamp"))
    return (micros.cast("decimal(24,0)") / F.lit(unit_micros)).cast("long")


def with_final_bid(bids: DataFrame, max_price_col: str | None = "max_price") -> DataFrame:
    """Add ``final_bid``: the price equals the auction's greatest price.

    With a ``max_price`` column already joined from the auction totals this
    is a plain comparison; otherwise the maximum comes from a window.
    """
    if max_price_col and max_price_col in bids.columns:
        top = F.col(max_price_col)
    else:
        top = F.max("price").over(Window.partitionBy("auction_id"))
    return bids.withColumn("final_bid", F.col("price") == top)


def sequence_features(bids: DataFrame, blocks: DataFrame, start_col: str = "start_time",
                      unit_micros: int = MICROS_PER_SECOND, block_rows: int = DEFAULT_BLOCK_ROWS,
                      total_rows: int | None = None) -> DataFrame:
    """Join bids to ``blocks``, rows of :func:`auction_blocks` with columns of
    their auctions, and add:

    * ``bid_seq``: 1-based position in the auction's bid order.
    * ``delta``: time since the auction's previous bid, in whole units truncated
      toward zero.  For price 1 it is ``start_col - timestamp``, which is
      negative when the first bid came after the start.
    * ``prior_bid_dist``: price minus the same bidder's previous price in this
      auction, -1 for their first bid there.  Bidders match by exact username.

    ``total_rows``, the number of bids in ``blocks``, lets large tables take more tasks.
    """
    place = ["auction_id", "_block"]
    keyed = bids.withColumn("_block", price_block(block_rows))
    rows = keyed.withColumn("_carried", F.lit(0)).unionByName(carried_bids(keyed, blocks).withColumn("_carried", F.lit(1)))
    # The windows sort bare bids.  The columns of their auctions join them
    # afterwards, in the partitions and order that the windows leave.
    rows = dealt(rows, place, total_rows).join(blocks.select(*place).distinct(), place)
    w = Window.partitionBy(*place).orderBy(*BID_ORDER)
    s = rows.withColumns({
        "_so_far": F.sum(1 - F.col("_carried")).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_previous_at": F.lag("timestamp").over(w)})
    own = Window.partitionBy(*place, "username").orderBy("_so_far", "price")
    s = s.withColumn("prior_bid_dist", F.coalesce(F.col("price") - F.lag("price").over(own), F.lit(-1)).cast("long"))
    return s.where(F.col("_carried") == 0).join(blocks, place).withColumns({
        "bid_seq": (F.col("_before") + F.col("_so_far")).cast("long"),
        "delta": _delta_expr(F.col("_previous_at"), start_col, unit_micros)}).drop(
        "_carried", "_block", "_before", "_so_far", "_previous_at")


def with_earlier_steps(placed: DataFrame, step: Column, steps: int = SEQUENCE_STEPS) -> DataFrame:
    """Add ``_step_<k>`` for k = 0..steps-1: the value ``step`` of the bid k places
    earlier in the same auction (k = 0 is the bid itself), null before the first.

    ``placed`` comes from :func:`gavel.operators.blocked.with_carried_rows` over
    ``bid_seq``.  ``step`` holds all features of a bid, so that a row takes one lag
    a step and not one a feature.  One window spec for all lags, so one sort."""
    return lags_in_blocks(placed.withColumn("_step_0", step), ["auction_id"], "bid_seq",
                          {f"_step_{k}": ("_step_0", k) for k in range(1, steps)})


def with_lag_matrix(placed: DataFrame, feature_cols: Sequence[str] = SEQUENCE_FEATURES,
                    steps: int = SEQUENCE_STEPS) -> DataFrame:
    """Add ``<feature>_<k>`` for k = 0..steps-1: the feature of the bid k
    places earlier in the same auction (k = 0 is the bid itself).  Missing
    history is null.  Columns are grouped by k.  ``placed`` as in :func:`with_earlier_steps`."""
    lagged = with_earlier_steps(placed, F.struct(*feature_cols), steps)
    before = [c for c in placed.columns if c in lagged.columns]
    return lagged.select(*before, *[F.col(f"_step_{k}.{c}").alias(f"{c}_{k}") for k in range(steps) for c in feature_cols])


def lag_matrix_columns(feature_cols: Sequence[str] = SEQUENCE_FEATURES,
                       steps: int = SEQUENCE_STEPS) -> list[str]:
    return [f"{c}_{k}" for k in range(steps) for c in feature_cols]


def sequence_tensor(lagged: DataFrame, feature_cols: Sequence[str] = SEQUENCE_FEATURES,
                    steps: int = SEQUENCE_STEPS) -> Column:
    """Nested array ``seq[k][j]`` = feature j at step k, as doubles."""
    return F.array(*[F.array(*[F.col(f"{c}_{k}").cast("double") for c in feature_cols])
                     for k in range(steps)])

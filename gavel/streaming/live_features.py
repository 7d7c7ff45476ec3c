"""Sequence features of bids, kept up to date while bids arrive.

State is held per auction and block of ``BLOCK_PRICES`` prices, so a new bid touches
one small block, however long its auction is.  A batch changes the features of a
few bids of that block: the new ones, and neighbours that a late bid comes
between.  Only those go to the change log.  What a block can't know, the last bid
and each bidder's last price before it, is looked up when the table is read, from one
row per block and one per bidder and block.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.functions.timecols import floor_div, micros_between, whole_seconds
from gavel.session import job_dir
from gavel.sources import schemas
from gavel.sources.readers import read_raw_auctions, table_path
from gavel.streaming.bids import bid_stream, start_keyed
from gavel.streaming.changelog import read_latest, run_to_completion

BLOCK_PRICES = 4096
BID_COLUMNS = ["price", "timestamp", "username"]
KNOWN_SCHEMA = ("auction_id long, price long, timestamp timestamp_ntz, username string, "
                "previous_at timestamp_ntz, own_before long")


def _packed(bids: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(bids, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_pandas()


def _with_neighbours(bids: pd.DataFrame) -> pd.DataFrame:
    """Add the time of the bid before, and the same bidder's price before, to bids in price order."""
    return bids.assign(previous_at=bids["timestamp"].shift(),
                       own_before=bids.groupby("username", dropna=False)["price"].shift().astype("Int64"))


def _update_block(key: tuple, arrived: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Merge bids into a block and return those whose row changed."""
    before = _unpacked(bytes(state.get[0])) if state.exists else None
    rows = pd.concat([*([] if before is None else [before]), *(part[BID_COLUMNS] for part in arrived)], ignore_index=True)
    bids = rows.sort_values(BID_COLUMNS, na_position="first").drop_duplicates("price", keep="last").reset_index(drop=True)
    state.update((_packed(bids),))
    changed = _with_neighbours(bids)
    if before is not None:
        seen = changed.merge(_with_neighbours(before), how="left", indicator=True)
        changed = changed[(seen["_merge"] == "left_only").to_numpy()]
    yield changed.assign(auction_id=key[0])[["auction_id", *BID_COLUMNS, "previous_at", "own_before"]]


def _block(price: str, block_prices: int) -> Column:
    return floor_div(F.col(price) - 1, block_prices)


def bid_neighbours(stream: DataFrame, block_prices: int = BLOCK_PRICES) -> DataFrame:
    """Per (auction_id, price), the latest bid (then the greatest username) with its neighbours in the block."""
    return stream.withColumn("_block", _block("price", block_prices)).groupBy("auction_id", "_block").applyInPandasWithState(
        _update_block, KNOWN_SCHEMA, "bids binary", "update", "NoTimeout")


def current_features(known: DataFrame, auctions: DataFrame, block_prices: int = BLOCK_PRICES) -> DataFrame:
    """The features of all bids so far, from the table that :func:`bid_neighbours` keeps.

    ``delta`` is the time since the bid before in whole seconds; at price 1 it is the
    start less the time of the bid.  ``prior_bid_dist`` is the rise since the same
    bidder's bid before, or -1; ``leading`` marks the auction's greatest price.
    ``auctions`` has one row per auction_id; auctions without one count too."""
    known = known.withColumn("_block", _block("price", block_prices))
    in_auction = Window.partitionBy("auction_id")
    blocks = known.groupBy("auction_id", "_block").agg(F.max(F.struct("price", "timestamp")).alias("_last"))
    blocks = blocks.select("auction_id", "_block", F.max("_last.price").over(in_auction).alias("_top"),
                           F.lag("_last.timestamp").over(in_auction.orderBy("_block")).alias("_at_before"))
    blocks = blocks.join(auctions.select("auction_id", "start_time"), "auction_id", "left")
    own = known.groupBy("auction_id", "username", "_block").agg(F.max("price").alias("_own_last"))
    own = own.select("auction_id", F.col("username").alias("_bidder"), "_block", F.lag("_own_last").over(
        Window.partitionBy("auction_id", "username").orderBy("_block")).alias("_own_earlier")).where("_own_earlier IS NOT NULL")

    rows = known.join(blocks, ["auction_id", "_block"]).alias("b")
    same = [F.col(f"b.{c}") == F.col(f"o.{c}") for c in ("auction_id", "_block")] + [F.col("username").eqNullSafe(F.col("_bidder"))]
    rows = rows.join(own.alias("o"), same, "left")
    waited = micros_between(F.coalesce("previous_at", "_at_before"), F.col("timestamp"))
    delta = F.when(F.col("price") == 1, micros_between("timestamp", "start_time")).otherwise(waited)
    return rows.select("b.auction_id", "price", "timestamp", "username", whole_seconds(delta).alias("delta"),
                       F.coalesce(F.col("price") - F.coalesce("own_before", "_own_earlier"), F.lit(-1)).cast("long").alias("prior_bid_dist"),
                       (F.col("price") == F.col("_top")).alias("leading"))


def live_bid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence features of the later export's bids, read as a stream."""
    out = job_dir(spark, "live_bid_features")
    table = os.path.join(out, "table")
    stream = bid_stream(spark, table_path(data_dir, "later_raw_bid"), schema=schemas.RAW_BID)
    run_to_completion(start_keyed(bid_neighbours(stream), table, os.path.join(out, "checkpoint")))
    return current_features(read_latest(spark, table, ["auction_id", "price"], KNOWN_SCHEMA),
                            read_raw_auctions(spark, data_dir, "later_raw_auction"))

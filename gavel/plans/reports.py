"""Descriptive reports over complete auctions and bidders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.money import discounted, dollars_to_cents
from gavel.functions.timecols import micros_between, whole_seconds
from gavel.operators import quality, survival
from gavel.operators.bidder_stats import bidder_stats
from gavel.plans.features import raw_inputs, sequenced_bids
from gavel.sources.readers import read_auction_table, read_bid_table


def bidder_summary_frame(features: DataFrame) -> DataFrame:
    """Whole-history activity per exact username over complete bids."""
    return features.groupBy("username").agg(
        F.count(F.lit(1)).alias("bids"),
        F.countDistinct("auction_id").alias("auctions"),
        F.count_if("final_bid").alias("wins"),
        F.min("timestamp").alias("first_bid_at"),
        F.max("timestamp").alias("last_bid_at"),
        F.avg("delta").alias("avg_delta"))


def bidder_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids, auctions, wins, first and last bid and mean wait per bidder."""
    return bidder_summary_frame(sequenced_bids(*raw_inputs(spark, data_dir), auction_cols=[]))


def auction_outcomes_frame(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Final price, winner, bid and bidder counts, duration and price paid
    of each complete auction.  Grouped aggregates only: the winner is the
    greatest (price, timestamp, username) of the auction."""
    comp = quality.complete_auctions(auctions, bids)
    cb = bids.join(comp.select("auction_id"), "auction_id", "left_semi")
    agg = cb.groupBy("auction_id").agg(
        F.max("price").alias("final_price"),
        F.max(F.struct("price", "timestamp", "username")).getField("username").alias("winner"),
        F.count(F.lit(1)).alias("bids"),
        F.countDistinct("username").alias("bidders"))
    return comp.join(agg, "auction_id").select(
        "auction_id", "final_price", "winner", "bids", "bidders",
        whole_seconds(micros_between("start_time", "end_time")).alias("duration_s"),
        "bin_price", discounted("final_price", "percent_off").alias("paid"))


def auction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome row per complete auction."""
    return auction_outcomes_frame(*raw_inputs(spark, data_dir))


def label_leak_frame(sequenced: DataFrame) -> DataFrame:
    """Share of bids with wins > 0 by final_bid, for forward and trailing
    statistics: forward windows include the bid's own outcome."""
    spark = sequenced.sparkSession
    parts = [bidder_stats(sequenced, d).select(F.lit(d).alias("direction"), "final_bid", "wins")
             for d in ("forward", "trailing")]
    both = parts[0].unionByName(parts[1])
    agg = both.groupBy("direction", "final_bid").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("wins") > 0).alias("with_wins"))
    grid = spark.createDataFrame([(d, f) for d in ("forward", "trailing") for f in (False, True)],
                                 "direction string, final_bid boolean")
    return (F.broadcast(grid).join(agg, ["direction", "final_bid"], "left").fillna(0)
            .select("direction", "final_bid", F.col("rows").cast("long").alias("rows"),
                    F.col("with_wins").cast("long").alias("with_wins"),
                    F.when(F.col("rows") > 0, F.col("with_wins") / F.col("rows")).alias("share")))


def label_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often bids have wins > 0, final against other bids, per direction."""
    return label_leak_frame(sequenced_bids(*raw_inputs(spark, data_dir), auction_cols=[]))


def recording_claim_frame(auction: DataFrame, bid: DataFrame) -> DataFrame:
    """Per auction id of the collector table: whether the collector claimed
    a full recording, whether the bid table really is complete (ended, bid
    rows equal the final price in cents), and the site-reported bid count of
    the winner against the winner's counted bids.

    Repeated captures of an auction are merged: the claim and the end hold
    if any capture has them; the reported count is the greatest parseable
    one (text such as " 57" parses, "N/A" and "" do not)."""
    reported = F.expr("try_cast(trim(bids_placed_by_winner) AS INT)")
    auctions = auction.groupBy(F.col("id").alias("auction_id")).agg(
        F.coalesce(F.bool_or("penny_recorded_full"), F.lit(False)).alias("claimed_full"),
        F.bool_or(F.col("auction_end").isNotNull()).alias("ended"),
        F.max(reported).alias("reported_winner_bids"))
    cents = bid.select("auction_id", dollars_to_cents("price").alias("price"), "timestamp", "username")
    per = cents.groupBy("auction_id").agg(
        F.count(F.lit(1)).alias("bid_rows"), F.max("price").alias("max_price"),
        F.max(F.struct("price", "timestamp", "username")).getField("username").alias("winner"))
    # Keyed on (auction, bidder), so a long auction does not meet in one task.
    winner_bids = (cents.join(per.select("auction_id", F.col("winner").alias("username")),
                              ["auction_id", "username"])
                   .groupBy("auction_id").agg(F.count(F.lit(1)).alias("counted_winner_bids")))
    out = (auctions.join(per, "auction_id", "left").join(winner_bids, "auction_id", "left")
           .withColumn("bid_rows", F.coalesce("bid_rows", F.lit(0)).cast("long")))
    complete = (F.col("ended") & (F.col("bid_rows") >= 1)
                & (F.col("bid_rows") == F.coalesce(F.col("max_price"), F.lit(-1))))
    return out.select(
        "auction_id", "claimed_full", complete.alias("complete"), "bid_rows", "max_price",
        "reported_winner_bids",
        F.when(F.col("winner").isNotNull(), F.coalesce("counted_winner_bids", F.lit(0)))
         .cast("long").alias("counted_winner_bids"),
        (F.col("claimed_full") == complete).alias("claim_holds"))


def recording_claim_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the collector's "recorded full" flag match what the bid table
    holds, and does the site's winner bid count match the counted bids?"""
    return recording_claim_frame(read_auction_table(spark, data_dir), read_bid_table(spark, data_dir))


def product_bargains_frame(auction: DataFrame, bid: DataFrame) -> DataFrame:
    """Per product, what winners of complete auctions paid against the
    buy-it-now price, in dollars.  The rows with an auction's latest end
    describe it; auctions that these describe differently are left out."""
    facts = ["product_id", "buy_it_now_price", "percent_off"]
    described = (auction.where("auction_end IS NOT NULL").select("id", "auction_end", *facts).distinct()
                 .groupBy("id", "auction_end").agg(F.count(F.lit(1)).alias("n"), *[F.max(c).alias(c) for c in facts])
                 .groupBy("id").agg(F.max(F.struct("auction_end", "n", *facts)).alias("last")).where("last.n = 1")
                 .select(F.col("id").alias("auction_id"), *[f"last.{c}" for c in facts]))
    won = (bid.where("price > 0").groupBy("auction_id")
           .agg(F.countDistinct("price").alias("prices"), F.max("price").alias("price"))
           .where(F.col("prices") == dollars_to_cents("price")))
    full = F.col("buy_it_now_price").cast("double")
    paid = F.col("price").cast("double") * (1 - F.coalesce("percent_off", F.lit(0)) / 100)
    rows = described.join(won, "auction_id").select("product_id", full.alias("full"), paid.alias("paid"))
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("auctions"), F.avg("paid").alias("avg_paid"), F.min("paid").alias("min_paid"),
        F.max("paid").alias("max_paid"), F.avg("full").alias("avg_buy_it_now"),
        F.when(F.sum("full") != 0, F.sum("paid") / F.sum("full")).alias("paid_share"))


def product_bargains(spark: SparkSession, data_dir: str) -> DataFrame:
    """What winners paid for each product against its buy-it-now price."""
    return product_bargains_frame(read_auction_table(spark, data_dir), read_bid_table(spark, data_dir))


def ending_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that an auction ends at each price, counting auctions without
    an end time for as far as they got."""
    auctions, bids = raw_inputs(spark, data_dir)
    totals = quality.auction_bid_totals(bids).where("entries = max_price")
    return survival.ending_odds(totals.join(auctions, "auction_id").select("max_price", F.col("end_time").isNotNull().alias("ended")))

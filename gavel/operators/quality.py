"""Completeness filter, defaults for unknown rule values, constraint report.

An auction's bid record is complete when it has ended and its number of bid
rows equals its greatest price: every bid raises the price by one cent, so a
gap-free record of n bids ends at price n.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.sources import schemas

AUCTION_COLUMNS = [f.name for f in schemas.RAW_AUCTION.fields]
BID_COLUMNS = [f.name for f in schemas.RAW_BID.fields]


def auction_bid_totals(bids: DataFrame) -> DataFrame:
    """Bid rows (repeats counted) and greatest price per auction_id.

    A grouped aggregate with map-side partial aggregation, so a hot auction
    costs one partial row per input partition, not one task.
    """
    return bids.groupBy("auction_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.max("price").alias("max_price"))


def with_complete_totals(auctions: DataFrame, totals: DataFrame) -> DataFrame:
    """Complete auctions joined to ``totals``: rows with auction_id, ``entries``
    and ``max_price``, one or more per auction."""
    return (auctions.where(F.col("end_time").isNotNull())
            .join(totals, "auction_id")
            .where((F.col("entries") >= 1) & (F.col("entries") == F.col("max_price"))))


def _complete_totals(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    return with_complete_totals(auctions, auction_bid_totals(bids))


def complete_auctions_with_totals(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Complete auctions with their ten columns plus ``entries``, ``max_price``."""
    return _complete_totals(auctions, bids).select(*AUCTION_COLUMNS, "entries", "max_price")


def complete_auctions(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Auctions that have ended and whose bid count equals their greatest price."""
    return _complete_totals(auctions, bids).select(*AUCTION_COLUMNS)


def complete_bids(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Bids of complete auctions, repeats kept (a semi-join on the auction id)."""
    ids = _complete_totals(auctions, bids).select("auction_id")
    return bids.join(ids, "auction_id", "left_semi").select(*BID_COLUMNS)


def incomplete_auctions(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Every auction id of either table that fails the completeness test,
    with the facts that decide it."""
    totals = auction_bid_totals(bids)
    known = auctions.select("auction_id", F.col("end_time").isNotNull().alias("ended"),
                            F.lit(True).alias("in_auctions"))
    both = known.join(totals, "auction_id", "full_outer")
    out = both.select(
        "auction_id",
        F.coalesce("in_auctions", F.lit(False)).alias("in_auctions"),
        F.coalesce("entries", F.lit(0)).cast("long").alias("bid_rows"),
        F.col("max_price").cast("long").alias("max_price"),
        F.coalesce("ended", F.lit(False)).alias("ended"))
    complete = (F.col("in_auctions") & F.col("ended") & (F.col("bid_rows") >= 1)
                & (F.col("bid_rows") == F.coalesce(F.col("max_price"), F.lit(-1))))
    return out.where(~complete)


def fill_defaults(auctions: DataFrame) -> DataFrame:
    """Unknown ``is_bindolence`` becomes false and unknown ``percent_off`` 0."""
    return auctions.fillna({"is_bindolence": False, "percent_off": 0})


def constraint_violations(auction: DataFrame, bid: DataFrame) -> DataFrame:
    """One row per database constraint (not-null, primary key, foreign key)
    and per money column that must not be negative, with its violation count.

    Not-null and negative checks share one scan per table; key checks are
    grouped aggregates; the foreign-key check is an anti-join.
    """
    def null_and_negative(df: DataFrame, table: str, not_null: list[str],
                          amounts: list[str]) -> DataFrame:
        checks = ([("not_null", c, F.col(c).isNull()) for c in not_null]
                  + [("negative", c, F.col(c) < 0) for c in amounts])
        wide = df.agg(*[F.count_if(cond).alias(f"v{i}") for i, (_, _, cond) in enumerate(checks)])
        rows = [F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                         F.lit(column).alias("column_name"), F.col(f"v{i}").cast("long").alias("violations"))
                for i, (check, column, _) in enumerate(checks)]
        return wide.select(F.inline(F.array(*rows)))

    def duplicate_keys(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
        dup = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("v")))
        return dup.select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("check_name"),
                          F.lit(",".join(keys)).alias("column_name"), F.col("v").alias("violations"))

    orphans = (bid.join(auction.select(F.col("id").alias("auction_id")), "auction_id", "left_anti")
               .agg(F.count(F.lit(1)).cast("long").alias("violations"))
               .select(F.lit("bid").alias("table_name"), F.lit("foreign_key").alias("check_name"),
                       F.lit("auction_id").alias("column_name"), "violations"))
    parts = [
        null_and_negative(auction, "auction", schemas.AUCTION_NOT_NULL, schemas.AUCTION_AMOUNTS),
        null_and_negative(bid, "bid", schemas.BID_NOT_NULL, schemas.BID_AMOUNTS),
        duplicate_keys(auction, "auction", ["id"]),
        duplicate_keys(bid, "bid", ["auction_id", "price"]),
        orphans,
    ]
    return reduce(DataFrame.unionByName, parts)

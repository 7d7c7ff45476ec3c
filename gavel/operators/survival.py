"""How far auctions go: a survival estimate that also learns from unfinished ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.ordering import running_product, running_sums


def ending_odds(totals: DataFrame) -> DataFrame:
    """The chance to end at each price, and to go beyond it.

    ``totals`` has one row per auction with a whole record: ``max_price``, and
    ``ended``, or else the auction is known to have reached every price below
    ``max_price`` only.  Returns a row per price at which an auction ended: price,
    ended, reached, ``chance`` = ended / reached, and ``beyond``, the product of
    1 - chance up to there (the Kaplan-Meier estimate).

    Auctions are first counted by price.  Running totals over the prices, highest
    first for the auctions still going, need no task that sees all prices."""
    by_price = totals.groupBy(F.col("max_price").alias("price")).agg(
        F.count_if("ended").alias("ended"), F.count_if(~F.col("ended")).alias("open"))
    going = running_sums(by_price, "price", ["ended", "open"], descending=True)
    odds = going.where("ended > 0").select("price", "ended", (F.col("cum_ended") + F.col("cum_open") - F.col("open")).alias("reached"))
    return running_product(odds.withColumn("chance", F.col("ended") / F.col("reached")), "price", 1 - F.col("chance"), "beyond")

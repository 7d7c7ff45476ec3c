"""Sliding-window bidder statistics.

Time is cut into 30-minute buckets aligned to 1970-01-01 00:00.  A 4-day
window is 192 buckets.  Rather than copying each bid into all 192 windows
that hold it, bids are first reduced to one row per (bidder, bucket) holding
the count, wins and exact sums and sums of squares; windows are then range
frames over those bucket rows.  A bidder's bucket rows are bounded by the
time span covered, not by how many bids they place, so a bidder who places a
third of all bids costs no more per window than any other.

Statistics: ``total_spend`` (bids), ``wins`` (final bids), ``avg_delta``,
``std_delta``, ``avg_bid_price``, ``std_bid_price`` (sample deviation, null
for a single value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.timecols import BUCKET_MICROS, bucket_index
from gavel.operators.blocked import dealt

STAT_COLUMNS = ["avg_delta", "std_delta", "total_spend", "avg_bid_price", "std_bid_price", "wins"]
WINDOW_BUCKETS = 192  # 4 days of 30-minute buckets

_SUMS = ["n", "n_wins", "n_delta", "s_delta", "q_delta", "s_price", "q_price"]
_EXACT = "decimal(38,0)"


def bucket_sums(bids: DataFrame, bucket_micros: int = BUCKET_MICROS,
                idx_col: str | None = None) -> DataFrame:
    """One row per (username, bucket) with count, wins and exact sums.

    A grouped aggregate with map-side partial aggregation.  ``idx_col``
    additionally keeps the smallest value of that column per bucket.
    """
    d = F.col("delta").cast(_EXACT)
    p = F.col("price").cast(_EXACT)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("final_bid")).alias("n_wins"),
        F.count("delta").alias("n_delta"),
        F.sum(d).alias("s_delta"), F.sum(d * d).alias("q_delta"),
        F.sum(p).alias("s_price"), F.sum(p * p).alias("q_price"),
    ]
    if idx_col:
        aggs.append(F.min(idx_col).alias("min_idx"))
    return (bids.withColumn("bucket", bucket_index("timestamp", bucket_micros))
            .groupBy("username", "bucket").agg(*aggs))


def _mean(s: Column, n: Column) -> Column:
    return F.when(n > 0, s.cast("double") / n.cast("double"))


def _sample_std(s: Column, q: Column, n: Column) -> Column:
    # n*q - s^2 is exact in decimal; one double division follows.
    num = (n.cast(_EXACT) * q - s * s).cast("double")
    var = num / (n.cast("double") * (n - 1).cast("double"))
    return F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0))))


def stats_from_sums(n: Column, wins: Column, n_d: Column, s_d: Column, q_d: Column,
                    s_p: Column, q_p: Column) -> list[Column]:
    """The six statistics, unnamed, in :data:`STAT_COLUMNS` order.  Delta
    statistics cover the ``n_d`` bids whose delta is known."""
    return [
        _mean(s_d, n_d),
        _sample_std(s_d, q_d, n_d),
        n.cast("long"),
        _mean(s_p, n),
        _sample_std(s_p, q_p, n),
        wins.cast("long"),
    ]


def named(stats: list[Column]) -> list[Column]:
    return [c.alias(name) for c, name in zip(stats, STAT_COLUMNS)]


def _framed(sums: DataFrame, lo: int, hi: int) -> DataFrame:
    w = Window.partitionBy("username").orderBy("bucket").rangeBetween(lo, hi)
    return sums.select("username", "bucket", *[
        F.sum(c).over(w).alias(f"w_{c}") for c in _SUMS
    ], F.min("bucket").over(Window.partitionBy("username")).alias("first_bucket"))


def forward_bucket_stats(sums: DataFrame, window_buckets: int = WINDOW_BUCKETS) -> DataFrame:
    """Per (username, bucket b): statistics over buckets b .. b+191, the
    window that starts at the bid's own bucket.  All null in the bidder's
    earliest bucket."""
    f = _framed(sums, 0, window_buckets - 1)
    later = F.col("bucket") != F.col("first_bucket")
    stats = stats_from_sums(*[F.col(f"w_{c}") for c in _SUMS])
    return f.select("username", "bucket", *named([F.when(later, c) for c in stats]))


def trailing_bucket_stats(sums: DataFrame, window_buckets: int = WINDOW_BUCKETS) -> DataFrame:
    """Per (username, bucket b): statistics over buckets b-192 .. b-1, the 4
    days before the bid's bucket.  No history gives counts 0, the rest null."""
    f = _framed(sums, -window_buckets, -1)
    n = F.coalesce(F.col("w_n"), F.lit(0))
    wins = F.coalesce(F.col("w_n_wins"), F.lit(0))
    n_d = F.coalesce(F.col("w_n_delta"), F.lit(0))
    stats = stats_from_sums(n, wins, n_d, *[F.col(f"w_{c}") for c in _SUMS[3:]])
    return f.select("username", "bucket", *named(stats))


def attach_bucket_stats(bids: DataFrame, bucket_stats: DataFrame,
                        bucket_micros: int = BUCKET_MICROS, total_rows: int | None = None) -> DataFrame:
    """Join each bid to its (username, bucket) statistics row."""
    keyed = dealt(bids.withColumn("bucket", bucket_index("timestamp", bucket_micros)), ["username", "bucket"], total_rows)
    return keyed.join(bucket_stats, ["username", "bucket"], "left").drop("bucket")


def bidder_stats(bids: DataFrame, direction: str = "forward",
                 window_buckets: int = WINDOW_BUCKETS,
                 bucket_micros: int = BUCKET_MICROS, total_rows: int | None = None) -> DataFrame:
    """Attach the six bidder statistics to every bid.  ``total_rows``, the
    number of bids, lets large tables take more tasks.

    ``direction="forward"`` covers the 4 days from the start of the bid's own
    bucket (it includes the bid itself and later bids, so ``wins`` can count
    the bid's own win); ``"trailing"`` covers the 4 days before the bid's
    bucket and never looks ahead.
    """
    sums = dealt(bucket_sums(bids, bucket_micros), ["username"], total_rows)
    if direction == "forward":
        stats = forward_bucket_stats(sums, window_buckets)
    elif direction == "trailing":
        stats = trailing_bucket_stats(sums, window_buckets)
    else:
        raise ValueError(f"direction must be 'forward' or 'trailing', not {direction!r}")
    return attach_bucket_stats(bids, stats, bucket_micros, total_rows)


def stats_from_history(bids: DataFrame, history: DataFrame, window_buckets: int = WINDOW_BUCKETS,
                       bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """Attach to every bid its bidder's statistics over ``history``, other bids,
    during the 4 days before the bid's bucket.  Empty bucket rows mark the
    times asked for, where the bidder may have no bids in ``history``."""
    sums = bucket_sums(history, bucket_micros)
    asked = bids.select("username", bucket_index("timestamp", bucket_micros).alias("bucket"),
                        *[F.lit(0).cast(sums.schema[c].dataType).alias(c) for c in _SUMS]).distinct()
    both = sums.unionByName(asked).groupBy("username", "bucket").agg(*[F.sum(c).alias(c) for c in _SUMS])
    return attach_bucket_stats(bids, trailing_bucket_stats(both, window_buckets), bucket_micros)


def window_stats_table(bids_with_idx: DataFrame, window_buckets: int = WINDOW_BUCKETS,
                       bucket_micros: int = BUCKET_MICROS, keep_window_end: bool = False,
                       total_rows: int | None = None) -> DataFrame:
    """Statistics of each bidder's bids in every window [w, w + 4 days), w on
    the 30-minute grid strictly after the bidder's earliest bucket, for the
    windows holding at least one bid; the window start is dropped and
    distinct rows kept.  ``idx`` is the smallest global bid index in the
    window.

    A window's content only changes where a bucket with bids enters (w =
    b - 191) or leaves (w = b + 1), so the statistics are computed at those
    change points only: at most three per bucket row instead of 192.

    With ``keep_window_end`` the result instead has one row per (username,
    idx) with ``w_last``, the latest window start giving that row, and no
    distinct step.  ``total_rows``, the number of bids, lets large tables take more tasks.
    """
    sums = bucket_sums(bids_with_idx, bucket_micros, idx_col="idx")
    first = sums.groupBy("username").agg(F.min("bucket").alias("first_bucket"))
    data = sums.withColumn("cand", F.lit(False))
    zero = [F.lit(0).cast(sums.schema[c].dataType).alias(c) for c in _SUMS]
    starts = (sums.join(first, "username")
              .select("username", "first_bucket",
                      F.explode(F.array(F.col("bucket") - (window_buckets - 1),
                                        F.col("bucket") + 1,
                                        F.col("first_bucket") + 1)).alias("pos"))
              .where(F.col("pos") > F.col("first_bucket"))
              .select("username", F.col("pos").alias("bucket"), *zero,
                      F.lit(None).cast("long").alias("min_idx"), F.lit(True).alias("cand")))
    allpos = (dealt(data.unionByName(starts), ["username"], total_rows)
              .groupBy("username", "bucket")
              .agg(*[F.sum(c).alias(c) for c in _SUMS], F.min("min_idx").alias("min_idx"),
                   F.max("cand").alias("cand")))
    w = Window.partitionBy("username").orderBy("bucket")
    frame = w.rangeBetween(0, window_buckets - 1)
    framed = allpos.select(
        "username", "bucket", "cand",
        *[F.sum(c).over(frame).alias(f"w_{c}") for c in _SUMS],
        F.min("min_idx").over(frame).alias("idx"))
    stats = named(stats_from_sums(*[F.col(f"w_{c}") for c in _SUMS]))
    if not keep_window_end:
        rows = framed.where(F.col("cand") & (F.col("w_n") > 0))
        return rows.select("username", F.col("idx").cast("long").alias("idx"), *stats).distinct()
    # Candidate positions are all the change points, so each one's statistics
    # hold until the next candidate; the latest start giving them is the one
    # just before it.  The candidate after a bidder's last bucket has an empty
    # window, so every non-empty one has a successor.
    cands = framed.where("cand").withColumn("next_pos", F.lead("bucket").over(w))
    seg = (cands.where(F.col("w_n") > 0)
           .select("username", F.col("idx").cast("long").alias("idx"),
                   (F.col("next_pos") - 1).alias("w_last"), *stats))
    best = Window.partitionBy("username", "idx").orderBy(F.col("w_last").desc())
    return seg.withColumn("_r", F.row_number().over(best)).where("_r = 1").drop("_r")

"""Streaming jobs over the bid tables.

Every job reads its table as a file stream, one file per micro-batch in
arrival (file) order, and keeps its progress and state in a checkpoint
folder, so a stopped job resumes where it left off.  No watermark is set:
bids may arrive days late and must still count, so state is kept per key for
as long as the key exists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.functions.timecols import bucket_index, bucket_start
from gavel.operators.bidder_stats import WINDOW_BUCKETS
from gavel.plans.export_job import export_bid_rows
from gavel.session import job_dir
from gavel.sources import schemas
from gavel.sources.readers import table_path
from gavel.streaming.changelog import changelog_writer, read_latest, run_to_completion


def bid_stream(spark: SparkSession, path: str, schema=schemas.BID, files_per_batch: int = 16) -> DataFrame:
    """The Parquet files under ``path`` (a folder, or a single file) as a
    stream, ``files_per_batch`` files per micro-batch in arrival order."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        # The file source needs a folder or a glob; a one-character class
        # turns the file name into a glob matching only that file.
        folder, name = os.path.split(path)
        path = os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return reader.parquet(path)


# --- incremental export ----------------------------------------------------

def start_bid_export(stream: DataFrame, out_path: str, checkpoint: str):
    """Append exported bids (cutoff applied, cents) to ``out_path``.  The
    file sink commits each batch once through its own log, so replays after
    a restart never duplicate rows."""
    return (export_bid_rows(stream).writeStream.format("parquet").outputMode("append")
            .option("path", out_path).option("checkpointLocation", checkpoint))


def incremental_bid_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bid table as a stream; returns the exported rows."""
    out = job_dir(spark, "incremental_bid_export")
    run_to_completion(start_bid_export(bid_stream(spark, table_path(data_dir, "bid")),
                                       os.path.join(out, "raw_bid"), os.path.join(out, "checkpoint")))
    return spark.read.parquet(os.path.join(out, "raw_bid"))


# --- keyed upsert ----------------------------------------------------------

def bid_upserts(stream: DataFrame) -> DataFrame:
    """Per (auction_id, price), the row with the latest timestamp, then the
    greatest username (null lowest): a struct maximum, so repeats and arrival
    order do not matter."""
    best = F.max(F.struct("timestamp", "username")).alias("_best")
    return (stream.groupBy("auction_id", "price").agg(best)
            .select("auction_id", "price", "_best.timestamp", "_best.username"))


def start_keyed(agg: DataFrame, table_path_: str, checkpoint: str):
    return (agg.writeStream.outputMode("update").foreachBatch(changelog_writer(table_path_))
            .option("checkpointLocation", checkpoint))


def streaming_bid_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bid table merged by (auction_id, price) from a stream."""
    out = job_dir(spark, "streaming_bid_upsert")
    table = os.path.join(out, "table")
    run_to_completion(start_keyed(bid_upserts(bid_stream(spark, table_path(data_dir, "bid"))),
                                  table, os.path.join(out, "checkpoint")))
    return read_latest(spark, table, ["auction_id", "price"],
                       "auction_id long, price decimal(38,18), timestamp timestamp_ntz, username string")


# --- live auction state ------------------------------------------------------

def auction_state(stream: DataFrame) -> DataFrame:
    """Per auction: bid rows, top price, leader (latest, then greatest
    username among rows at the top price) and the last bid time."""
    return stream.groupBy("auction_id").agg(
        F.count(F.lit(1)).alias("bid_rows"),
        F.max("price").alias("top_price"),
        F.max(F.struct("price", "timestamp", "username")).getField("username").alias("leader"),
        F.max("timestamp").alias("last_bid_at"))


def live_auction_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each auction's current price, leader and activity, kept as streaming
    state over the bid table."""
    out = job_dir(spark, "live_auction_state")
    table = os.path.join(out, "table")
    run_to_completion(start_keyed(auction_state(bid_stream(spark, table_path(data_dir, "bid"))),
                                  table, os.path.join(out, "checkpoint")))
    return read_latest(spark, table, ["auction_id"],
                       "auction_id long, bid_rows long, top_price decimal(38,18), leader string, "
                       "last_bid_at timestamp_ntz")


# --- sliding bidder windows --------------------------------------------------

def bucket_counts(stream: DataFrame) -> DataFrame:
    """Per (username, 30-minute bucket): bids and the greatest price.  The
    state is per bucket, 192 times smaller than per sliding window."""
    return (stream.withColumn("bucket", bucket_index("timestamp"))
            .groupBy("username", "bucket")
            .agg(F.count(F.lit(1)).alias("bids"), F.max("price").alias("max_price")))


def sliding_windows(buckets: DataFrame, window_buckets: int = WINDOW_BUCKETS) -> DataFrame:
    """4-day windows every 30 minutes from bucket rows.

    What a window holds only changes where a bucket enters it, 191 places before
    the bucket, or leaves it, one place after.  Counts are taken at those places,
    and each holds until the next one.  Only the bucket rows are shuffled; the
    windows, up to 192 times as many, are made last."""
    held = buckets.where(F.col("bucket").isNotNull()).repartition("username")
    moves = held.select("username", F.posexplode(F.array(
        F.col("bucket"), F.col("bucket") - (window_buckets - 1), F.col("bucket") + 1)).alias("_move", "w"), "bids", "max_price")
    own = F.col("_move") == 0
    places = moves.groupBy("username", "w").agg(F.sum(F.when(own, F.col("bids")).otherwise(0)).alias("bids"),
                                                F.max(F.when(own, F.col("max_price"))).alias("max_price"))
    by_start = Window.partitionBy("username").orderBy("w")
    frame = by_start.rangeBetween(0, window_buckets - 1)
    counted = places.select("username", "w", F.lead("w").over(by_start).alias("_next"),
                            F.sum("bids").over(frame).alias("bids"), F.max("max_price").over(frame).alias("max_price"))
    starts = counted.where(F.col("bids") > 0).select(
        "username", F.explode(F.sequence(F.col("w"), F.col("_next") - 1)).alias("w"), "bids", "max_price")
    return starts.select("username", bucket_start("w").alias("window_start"),
                         bucket_start(F.col("w") + window_buckets).alias("window_end"),
                         F.col("bids").cast("long").alias("bids"), "max_price")


def streaming_bidder_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running 4-day bid counts per bidder from the raw bid file as a stream."""
    out = job_dir(spark, "streaming_bidder_windows")
    table = os.path.join(out, "buckets")
    stream = bid_stream(spark, table_path(data_dir, "raw_bid"), schema=schemas.RAW_BID)
    run_to_completion(start_keyed(bucket_counts(stream), table, os.path.join(out, "checkpoint")))
    return sliding_windows(read_latest(spark, table, ["username", "bucket"],
                                       "username string, bucket long, bids long, max_price long"))

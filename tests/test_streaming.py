"""Streaming jobs survive a stop and restart: input arrives in two waves of
files, the job is stopped after the first, restarted on the same checkpoint,
and the final result equals the batch computation over all rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from gavel.sources.readers import read_bid_table, read_raw_bids
from gavel.streaming import bids as S
from gavel.streaming.changelog import read_latest, run_to_completion
from tests.compare import rows_of


def _wave_files(df, folder, parts, start):
    """Write ``parts`` slices of ``df`` as separate files, in row order."""
    n = df.count()
    step = -(-n // parts)
    indexed = df.withColumn("_i", F.monotonically_increasing_id()).orderBy("_i")
    pdf = indexed.toPandas().drop(columns="_i")
    spark = df.sparkSession
    for k in range(parts):
        chunk = pdf.iloc[k * step:(k + 1) * step]
        if len(chunk):
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(
                os.path.join(folder, f"part-{start + k:03d}"))


@pytest.fixture
def source(spark, small_dir):
    bid = read_bid_table(spark, small_dir)
    work = tempfile.mkdtemp(prefix="gavel-stream-")
    staged = os.path.join(work, "staged")
    _wave_files(bid, staged, 4, 0)
    live = os.path.join(work, "live")
    os.makedirs(live)
    return bid, work, staged, live


def _release(staged, live, names):
    for name in names:
        os.rename(os.path.join(staged, name), os.path.join(live, name))


def _files(live):
    return os.path.join(live, "*", "*.parquet")


def _sorted(df):
    return sorted(rows_of(df.toPandas(), df.columns, 6), key=str)


def test_upsert_restart(spark, source):
    bid, work, staged, live = source
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    parts = sorted(os.listdir(staged))
    for wave in (parts[:1], parts[1:]):
        _release(staged, live, wave)
        run_to_completion(S.start_keyed(S.bid_upserts(S.bid_stream(spark, _files(live), files_per_batch=1)), table, ckpt))
    got = read_latest(spark, table, ["auction_id", "price"])
    want = S.bid_upserts(bid)
    assert _sorted(got.select(*want.columns)) == _sorted(want)
    assert got.count() == bid.select("auction_id", "price").distinct().count()


def test_live_state_restart(spark, source):
    bid, work, staged, live = source
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    parts = sorted(os.listdir(staged))
    for wave in (parts[:3], parts[3:]):
        _release(staged, live, wave)
        run_to_completion(S.start_keyed(S.auction_state(S.bid_stream(spark, _files(live), files_per_batch=1)), table, ckpt))
    got = read_latest(spark, table, ["auction_id"])
    want = S.auction_state(bid)
    assert _sorted(got.select(*want.columns)) == _sorted(want)


def test_bidder_windows_restart(spark, small_dir):
    raw = read_raw_bids(spark, small_dir)
    work = tempfile.mkdtemp(prefix="gavel-stream-")
    staged, live = os.path.join(work, "staged"), os.path.join(work, "live")
    _wave_files(raw, staged, 3, 0)
    os.makedirs(live)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    parts = sorted(os.listdir(staged))
    for wave in (parts[:2], parts[2:]):
        _release(staged, live, wave)
        stream = S.bid_stream(spark, _files(live), schema=raw.schema, files_per_batch=1)
        run_to_completion(S.start_keyed(S.bucket_counts(stream), table, ckpt))
    got = S.sliding_windows(read_latest(spark, table, ["username", "bucket"]))
    # Brute force: every bid counted in each of the 192 windows holding it.
    w = F.window("timestamp", "4 days", "30 minutes")
    brute = (raw.withColumn("timestamp", F.col("timestamp").cast("timestamp"))
             .groupBy("username", w.alias("w")).agg(F.count("*").alias("bids"), F.max("price").alias("max_price"))
             .select("username", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                     F.col("w.end").cast("timestamp_ntz").alias("window_end"), "bids", "max_price"))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert _sorted(got) == _sorted(brute)


def test_bidder_windows_are_made_after_the_last_shuffle(spark):
    """300 buckets of one bid lie in 57,600 windows; only the buckets may be shuffled."""
    buckets = spark.range(300).selectExpr("concat('u', id) AS username", "20000 + id AS bucket", "1L AS bids", "id AS max_price")
    windows = S.sliding_windows(buckets)
    assert windows.count() == 300 * 192
    plan = windows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange") == 1 and plan.rindex("Exchange") > plan.rindex("Generate")


def test_replayed_batch_is_read_once(spark):
    """A batch delivered twice (a restart before the checkpoint recorded it)
    leaves two committed attempts; the table still holds each key once.  An
    attempt without a commit marker (a crash mid-write) is ignored."""
    from gavel.streaming.changelog import COMMITS, changelog_writer
    path = os.path.join(tempfile.mkdtemp(prefix="gavel-log-"), "table")
    write = changelog_writer(path)
    b0 = spark.createDataFrame([(1, 5), (2, 7)], "k long, v long")
    b1 = spark.createDataFrame([(1, 6)], "k long, v long")
    write(b0, 0)
    write(b1, 1)
    write(b1, 1)
    # Made-up partial attempt: data folder with no commit marker.
    spark.createDataFrame([(1, 99)], "k long, v long").write.parquet(
        os.path.join(path, "batch_id=2", "attempt=apartial"))
    assert len(os.listdir(os.path.join(path, COMMITS))) == 3
    got = sorted((r.k, r.v) for r in read_latest(spark, path, ["k"]).collect())
    assert got == [(1, 6), (2, 7)]


def test_read_latest_raises_what_it_cannot_read(spark, tmp_path):
    """Only a log that does not exist yet is an empty table; a broken file is an error."""
    import pytest
    from gavel.streaming.changelog import read_latest
    schema = "k long, v long"
    assert read_latest(spark, str(tmp_path / "none"), ["k"], schema).count() == 0
    broken = tmp_path / "log" / "batch_id=0" / "attempt=a"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        read_latest(spark, str(tmp_path / "log"), ["k"], schema).count()

"""Properties that hold on any input: independence from row order and
partitioning, one final bid per auction, disjoint ordered splits, constant
confusion totals, no look-ahead in trailing statistics, and the numbering
and as-of operators against brute force."""

import os
import random

from pyspark.sql import functions as F

from gavel.operators import metrics, quality
from gavel.operators.asof import asof_join
from gavel.operators.bidder_stats import bidder_stats
from gavel.operators.blocked import with_carried_rows
from gavel.operators.ordering import dense_index, running_sums
from gavel.operators.sequence import SEQUENCE_FEATURES, SEQUENCE_STEPS, with_lag_matrix
from gavel.plans.evaluation import scored_frame
from gavel.plans.features import (feature_table, lagged_split_features, model_frame, raw_inputs, sequenced_bids, split_assignments,
                                  split_model_frame)
from gavel.sources import schemas
from tests.compare import rows_of


def _rows(df):
    return sorted(rows_of(df.toPandas(), sorted(df.columns), 6), key=str)


def test_order_and_partitioning_do_not_matter(spark, small_dir):
    auctions, bids = raw_inputs(spark, small_dir)
    base = feature_table(auctions, bids)
    shuffled = bids.orderBy(F.rand(3)).repartition(7)
    again = feature_table(auctions.repartition(3), shuffled)
    assert _rows(base) == _rows(again)


def test_one_final_bid_value_per_auction(spark, small_dir):
    s = sequenced_bids(*raw_inputs(spark, small_dir), auction_cols=[])
    per = s.groupBy("auction_id").agg(F.countDistinct(F.when(F.col("final_bid"), F.col("price"))).alias("n"))
    assert per.where("n <> 1").count() == 0


def test_splits_are_disjoint_and_ordered(spark, small_dir):
    sp = split_assignments(*raw_inputs(spark, small_dir))
    assert sp.count() == sp.select("auction_id").distinct().count()
    bounds = {r.split: (r.lo, r.hi) for r in sp.groupBy("split").agg(
        F.min("start_time").alias("lo"), F.max("start_time").alias("hi")).collect()}
    assert bounds["train"][1] <= bounds["validation"][0] <= bounds["validation"][1] <= bounds["test"][0]


def test_confusion_total_is_constant(spark, small_dir):
    val = scored_frame(*raw_inputs(spark, small_dir)).where("split = 'validation'")
    n = val.count()
    rows = metrics.threshold_sweep(val).collect()
    assert len(rows) == 100
    assert all(r.tn + r.fp + r.fn + r.tp == n for r in rows)
    assert all(a.tp >= b.tp and a.fp >= b.fp for a, b in zip(rows, rows[1:]))


def test_trailing_statistics_ignore_later_bids(spark, small_dir):
    auctions, bids = raw_inputs(spark, small_dir)
    s = sequenced_bids(auctions, bids, auction_cols=[])
    cut = s.agg(F.expr("percentile_approx(timestamp, 0.5)").alias("t")).first().t
    early = s.where(F.col("timestamp") < F.lit(cut))
    full = bidder_stats(s, "trailing").where(F.col("timestamp") < F.lit(cut))
    part = bidder_stats(early, "trailing")
    assert _rows(full) == _rows(part)


def test_dense_index_matches_sort(spark):
    random.seed(5)
    vals = [(random.randint(0, 50), random.randint(0, 3)) for _ in range(500)]
    df = spark.createDataFrame(vals, "a long, b long")
    got = sorted((r.idx, r.a, r.b) for r in dense_index(df, ["a", "b"], num_ranges=6).collect())
    assert [g[0] for g in got] == list(range(500))
    assert [(g[1], g[2]) for g in got] == sorted(vals)


def test_running_sums_match_cumsum(spark):
    random.seed(6)
    vals = [(float(i) / 7, random.randint(0, 9)) for i in range(300)]
    random.shuffle(vals)
    df = spark.createDataFrame(vals, "s double, v long")
    got = {r.s: r.cum_v for r in running_sums(df, "s", ["v"], descending=True, num_ranges=5).collect()}
    acc = 0
    for s, v in sorted(vals, reverse=True):
        acc += v
        assert got[s] == acc


def test_asof_join_matches_brute_force(spark):
    random.seed(1)
    left = [(f"u{random.randint(0, 3)}", random.randint(0, 300)) for _ in range(400)]
    right = {}
    for _ in range(80):
        u, i = f"u{random.randint(0, 3)}", random.randint(0, 300)
        right[(u, i)] = (u, i, random.random())
    ldf = spark.createDataFrame(left, "u string, i long")
    rdf = spark.createDataFrame(list(right.values()), "u string, i long, v double")
    for block in (9, 64, 1 << 20):
        got = sorted(((r.u, r.i, r.v) for r in asof_join(ldf, rdf, ["u"], "i", ["v"], block).collect()), key=str)
        want = []
        for u, i in left:
            c = [x for x in right.values() if x[0] == u and x[1] <= i]
            want.append((u, i, max(c, key=lambda x: x[1])[2] if c else None))
        assert got == sorted(want, key=str)


def test_blocks_of_any_size_give_the_same_features(spark, small_dir):
    """Auctions cut into many blocks give the same feature rows and lag matrix as whole ones."""
    auctions, bids = raw_inputs(spark, small_dir)
    whole = feature_table(auctions, bids, keep_seq=True, block_rows=1 << 30)
    splits = split_assignments(auctions, bids)
    lagged = _rows(lagged_split_features(whole, splits, block_rows=1 << 30))
    for size in (3, 17):
        assert _rows(whole) == _rows(feature_table(auctions, bids, keep_seq=True, block_rows=size))
        assert lagged == _rows(lagged_split_features(whole, splits, block_rows=max(8, size)))


def test_model_inputs_equal_the_lag_columns(spark, small_dir):
    """The inputs put together from steps are those of the lag matrix, bid for bid."""
    auctions, bids = raw_inputs(spark, small_dir)
    whole, splits = feature_table(auctions, bids, keep_seq=True), split_assignments(auctions, bids)
    want = model_frame(lagged_split_features(whole, splits), "bin_price")
    got = split_model_frame(whole, splits, "bin_price", block_rows=17)
    assert got.columns == want.columns and got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_lag_matrix_takes_one_lag_a_step(spark):
    rows = spark.range(1, 4).select(F.lit(1).alias("auction_id"), F.col("id").alias("bid_seq"), *[F.col("id").alias(c) for c in SEQUENCE_FEATURES])
    lagged = with_lag_matrix(with_carried_rows(rows, "bid_seq", SEQUENCE_STEPS - 1))
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        plan = lagged._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("lag(") == SEQUENCE_STEPS - 1
    assert [(r.bid_seq, r.delta_0, r.delta_1, r.wins_2, r.wins_3) for r in lagged.orderBy("bid_seq").collect()] == [
        (1, 1, None, None, None), (2, 2, 1, None, None), (3, 3, 2, 1, None)]


def test_no_task_gets_all_bids_of_a_long_auction(spark):
    """One auction holds nearly all bids; every join and window deals them out by block."""
    n = 4000
    start = F.lit("2023-01-02 10:00:00").cast("timestamp_ntz")
    auctions = spark.createDataFrame([(1,), (2,)], "auction_id long").select(
        "auction_id", start.alias("start_time"), *[F.lit(0).cast(f.dataType).alias(f.name) for f in schemas.RAW_AUCTION.fields[2:-1]], start.alias("end_time"))
    bids = spark.range(1, n + 1).select(F.lit(1).cast("long").alias("auction_id"), F.col("id").alias("price"), start.alias("timestamp"),
                                        F.concat(F.lit("bidder"), F.col("id") % 7).alias("username"))
    rows = sequenced_bids(auctions, bids, [], block_rows=100)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == n and max(sizes) < n / 2
    assert rows.where("bid_seq <> price OR delta <> 0 OR prior_bid_dist <> IF(price <= 7, -1, 7)").count() == 0


def test_sequence_windows_sort_bare_bids(spark, small_dir):
    """The columns of an auction would multiply what the sorts hold in memory."""
    rows = sequenced_bids(*raw_inputs(spark, small_dir))
    assert "bin_price" in rows.columns
    node, windows = rows._jdf.queryExecution().optimizedPlan(), []
    pending = [node]
    while pending:
        node = pending.pop()
        if node.nodeName() == "Window":
            windows.append(node.output().mkString(","))
        pending += [node.children().apply(i) for i in range(node.children().size())]
    assert windows and not any("bin_price" in w or "start_hour_sin" in w for w in windows)


def test_dense_index_spreads_a_heavy_value(spark):
    """One value of the first sort column holds 60% of the rows; numbering
    stays exact and that value is spread over several ranges."""
    from gavel.operators.ordering import sorted_ranges
    random.seed(8)
    vals = [(5 if i % 5 < 3 else random.randint(0, 100), random.randint(0, 10_000)) for i in range(2000)]
    df = spark.createDataFrame(vals, "a long, b long")
    got = sorted((r.idx, r.a, r.b) for r in dense_index(df, ["a", "b"], num_ranges=8).collect())
    assert [g[0] for g in got] == list(range(2000))
    assert [(g[1], g[2]) for g in got] == sorted(vals)
    sizes = sorted_ranges(df, ["a", "b"], 8).groupBy("_range").count().collect()
    assert max(r["count"] for r in sizes) < 1200 / 2


def test_user_stats_table_is_written_sorted(spark, small_dir):
    """Part files read in name order give rows sorted by (username, idx)."""
    import pyarrow.parquet as pq
    from gavel.plans.features import user_stats_table
    df = user_stats_table(spark, small_dir)
    keys = []
    for path in sorted(df.inputFiles()):
        t = pq.read_table(path.replace("file://", ""), columns=["username", "idx"])
        keys += list(zip(t.column("username").to_pylist(), t.column("idx").to_pylist()))
    assert len(keys) == df.count() > 0
    assert keys == sorted(keys)


def test_complete_and_incomplete_cover_every_id_once(spark, data_root):
    auctions, bids = raw_inputs(spark, os.path.join(data_root, "odd"))
    complete = [r.auction_id for r in quality.complete_auctions(auctions, bids).select("auction_id").collect()]
    incomplete = [r.auction_id for r in quality.incomplete_auctions(auctions, bids).select("auction_id").collect()]
    ids = {r.auction_id for r in auctions.select("auction_id").union(bids.select("auction_id")).distinct().collect()}
    assert len(complete) + len(incomplete) == len(ids)
    assert set(complete) | set(incomplete) == ids

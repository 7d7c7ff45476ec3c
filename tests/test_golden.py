"""Golden cases on small hand-built tables."""

import math

import pytest
from pyspark.sql import functions as F

from gavel.functions.money import dollars_to_cents
from gavel.operators import metrics, quality
from gavel.operators.bidder_stats import bidder_stats
from gavel.operators.split import chronological_split, warmup_filter
from gavel.plans.features import sequenced_bids, with_cyclic_start_time
from tests.fixtures import golden_auctions, golden_bids, scored_golden, ts


@pytest.fixture(scope="module")
def seq(spark):
    return sequenced_bids(golden_auctions(spark), golden_bids(spark), auction_cols=[])


def test_completeness(spark):
    kept = quality.complete_auctions(golden_auctions(spark), golden_bids(spark))
    assert sorted(r.auction_id for r in kept.collect()) == [1, 5]
    dropped = {r.auction_id: r for r in quality.incomplete_auctions(golden_auctions(spark), golden_bids(spark)).collect()}
    assert set(dropped) == {2, 3, 4, 9}
    assert dropped[4].bid_rows == 0 and dropped[4].max_price is None
    assert dropped[9].in_auctions is False and dropped[9].ended is False
    assert dropped[3].ended is False


def test_sequence_features(seq):
    got = {(r.auction_id, r.price): (r.delta, r.prior_bid_dist, r.final_bid) for r in seq.collect()}
    assert got == {
        (1, 1): (-5, -1, False), (1, 2): (6, -1, False), (1, 3): (2388, 2, False), (1, 4): (9, 2, True),
        (5, 1): (2, -1, False), (5, 2): (10, -1, True),
    }


def test_forward_and_trailing_statistics(seq):
    fwd = {(r.auction_id, r.price): (r.total_spend, r.wins, r.avg_delta)
           for r in bidder_stats(seq, "forward").collect()}
    assert fwd[(1, 1)] == (None, None, None) and fwd[(1, 2)] == (None, None, None)
    assert fwd[(1, 3)] == (2, 1, 1199.0)
    assert fwd[(1, 4)] == (2, 1, 5.5)
    assert fwd[(5, 1)] == (1, 0, 2.0) and fwd[(5, 2)] == (1, 1, 10.0)
    trl = {(r.auction_id, r.price): (r.total_spend, r.wins, r.avg_delta)
           for r in bidder_stats(seq, "trailing").collect()}
    assert trl[(1, 1)] == (0, 0, None) and trl[(1, 2)] == (0, 0, None)
    assert trl[(1, 3)] == (1, 0, -5.0) and trl[(1, 4)] == (1, 0, 6.0)
    assert trl[(5, 1)] == (2, 1, 7.5) and trl[(5, 2)] == (2, 0, 1191.5)


def test_cents_half_to_even(spark):
    df = spark.createDataFrame([("1.005",), ("1.015",), ("-0.015",)], "d string") \
        .select(F.col("d").cast("decimal(38,18)").alias("d"))
    assert [r.c for r in df.select(dollars_to_cents("d").alias("c")).collect()] == [100, 102, -2]


def test_cyclic_period_23(spark):
    df = spark.createDataFrame([(ts("2023-01-01 10:00:00"),), (ts("2023-01-01 23:46:00"),),
                                (ts("2023-01-01 00:23:00"),)], "start_time timestamp_ntz")
    rows = with_cyclic_start_time(df).collect()
    assert round(rows[0].start_hour_sin, 6) == 0.398401 and round(rows[0].start_hour_cos, 6) == -0.917211
    for r in rows[1:]:
        for v in (r.start_minute_sin,):
            assert abs(v) < 1e-9
        assert abs(r.start_minute_cos - 1) < 1e-9


def test_warmup_is_strict(spark):
    df = spark.createDataFrame([(1, ts("2023-01-01 00:00:00")), (2, ts("2023-01-05 01:00:00")),
                                (3, ts("2023-01-05 01:00:01"))], "auction_id long, start_time timestamp_ntz")
    assert [r.auction_id for r in warmup_filter(df).collect()] == [3]


@pytest.mark.parametrize("n,sizes", [(0, (0, 0, 0)), (1, (1, 0, 0)), (5, (4, 1, 0)), (10, (7, 2, 1)),
                                     (100, (61, 20, 19))])
def test_split_sizes(spark, n, sizes):
    df = spark.createDataFrame([(i, ts("2023-01-01 00:00:00")) for i in range(n)],
                               "auction_id long, start_time timestamp_ntz")
    got = {r.split: r.c for r in chronological_split(df).groupBy("split").agg(F.count("*").alias("c")).collect()}
    assert tuple(got.get(s, 0) for s in ("train", "validation", "test")) == sizes


def test_sweep_money_and_report(spark):
    scored = scored_golden(spark)
    val = scored.where("split = 'validation'")
    sweep = {round(r.threshold, 2): r for r in metrics.threshold_sweep(val).collect()}
    money = {round(r.threshold, 2): r for r in metrics.money_sweep(val).collect()}
    expect = {0.0: (1, 4, 0, 3, 0.6, 17000, 425, 0, 0), 0.1: (2, 3, 0, 3, 0.666667, 17000, 425, 0, 0),
              0.3: (3, 2, 1, 2, 0.571429, 15000, 200, 2000, 225), 0.5: (4, 1, 2, 1, 0.4, 5000, 100, 12000, 325),
              0.9: (5, 0, 3, 0, 0.0, 0, 0, 17000, 425)}
    for t, e in expect.items():
        s, m = sweep[t], money[t]
        assert (s.tn, s.fp, s.fn, s.tp) == e[:4]
        assert round(s.f1, 6) == e[4]
        assert (m.total_won, round(m.total_paid, 6), m.total_missed, round(m.total_missed_paid, 6)) == e[5:]
    best = metrics.best_threshold(metrics.threshold_sweep(val)).first()
    assert best.threshold == 0.1
    assert metrics.roc_auc(val).first().auc == pytest.approx(0.7)
    assert metrics.approx_roc_auc(val).first().auc == pytest.approx(0.7, rel=0.01)
    chosen = metrics.best_threshold(metrics.threshold_sweep(val))
    test = scored.where("split = 'test'")
    assert metrics.geometric_mean(test, chosen).first().g_mean == pytest.approx(0.632456, abs=1e-6)
    rep = {r["class"]: r for r in metrics.imbalanced_report(test, chosen).collect()}
    assert rep["1"].iba == pytest.approx(0.424) and rep["0"].iba == pytest.approx(0.376)
    assert rep["avg / total"].sup == 8


def test_roc_curve_points(spark):
    val = scored_golden(spark).where("split = 'validation'")
    pts = metrics.roc_curve(val).collect()
    assert len(pts) == 1 + 7  # origin plus every distinct score
    by_t = {r.threshold: (r.fpr, r.tpr) for r in pts}
    assert by_t[None] == (0.0, 0.0) and by_t[0.0] == (1.0, 1.0)
    assert by_t[0.5] == (pytest.approx(0.4), pytest.approx(2 / 3))


def test_log_loss_and_accuracy(spark):
    val = scored_golden(spark).where("split = 'validation'")
    r = metrics.log_loss_accuracy(val).first()
    rows = [(1, 0.9), (0, 0.8), (1, 0.5), (0, 0.5), (0, 0.3), (1, 0.2), (0, 0.1), (0, 0.0)]
    eps = 1e-7
    want = sum(-(y * math.log(min(max(p, eps), 1 - eps)) + (1 - y) * math.log(1 - min(max(p, eps), 1 - eps)))
               for y, p in rows) / len(rows)
    assert r.log_loss == pytest.approx(want)
    assert r.accuracy == pytest.approx(sum(int(p > 0.5) == y for y, p in rows) / len(rows))


def test_thresholds_below_exact_boundaries(spark):
    scores = [i / 100 for i in range(100)] + [0.995, 1.0, -0.5, 0.07]
    df = spark.createDataFrame([(s,) for s in scores], "score double")
    got = [r.k for r in df.select(metrics.thresholds_below(F.col("score")).alias("k")).collect()]
    want = [sum(1 for i in range(100) if i / 100 < s) for s in scores]
    assert got == want

"""Draws of whole auctions: exact totals, and intervals against a plain loop."""

import numpy as np
import pandas as pd
import pytest

from gavel.operators.resampling import resampled_sums, times_drawn
from gavel.plans.evaluation import scored_rows
from gavel.plans.intervals import quality_intervals

SCHEMA = "auction_id long, price long, split string, label int, score double, bin_price long, percent_off int"


@pytest.mark.parametrize("units", [1, 7, 8, 61])
def test_a_draw_takes_as_many_units_as_there_are(units):
    drawn = np.hstack([times_drawn(b, units, 3000, 5, block_units=8) for b in range(-(-units // 8))])
    assert drawn.shape == (3000, units) and (drawn.sum(axis=1) == units).all()
    assert np.allclose(drawn.mean(axis=0), 1, atol=0.1)
    if units > 1:
        assert np.allclose(drawn.var(axis=0), 1 - 1 / units, atol=0.15)


def test_sums_do_not_depend_on_partitions(spark):
    rows = [(u, u % 3, float(u)) for u in range(40)] + [(u, 2, 0.5) for u in range(0, 40, 2)]
    cells = spark.createDataFrame(rows, "unit long, place int, value double")
    want = np.zeros((50, 3))
    drawn = np.hstack([times_drawn(b, 40, 50, 3, block_units=8) for b in range(5)])
    for unit, place, value in rows:
        want[:, place] += drawn[:, unit] * value
    for parts in (1, 7):
        got = resampled_sums(cells.repartition(parts), "unit", 3, 50, 3, block_units=8).orderBy("draw").toPandas()
        assert np.allclose(np.stack(got["sums"]), want)


def _plain(rows: pd.DataFrame, metric, draws: int) -> np.ndarray:
    """The metric of each draw, with every drawn auction's rows copied out."""
    rng = np.random.default_rng(1)
    groups = [g for _, g in rows.groupby("auction_id")]
    found = [metric(pd.concat([groups[i] for i in rng.integers(0, len(groups), len(groups))])) for _ in range(draws)]
    return np.array([v for v in found if v is not None])


def _auc(rows):
    one, zero = rows.score[rows.label == 1].to_numpy(), rows.score[rows.label == 0].to_numpy()
    if not len(one) or not len(zero):
        return None
    return float(((one[:, None] > zero).mean() + (one[:, None] >= zero).mean()) / 2)


def test_intervals_match_a_plain_loop(spark, mid_dir):
    scored = scored_rows(spark, mid_dir)
    got = quality_intervals(scored).toPandas().set_index("metric")
    rows = scored.toPandas()
    sweep = {t: ((rows.score > t / 100) & (rows.label == 1) & (rows.split == "validation")).sum() * 2
             / max(1, ((rows.score > t / 100) & (rows.split == "validation")).sum() + ((rows.label == 1) & (rows.split == "validation")).sum())
             for t in range(100)}
    t = max(sweep, key=lambda k: (sweep[k], -k)) / 100

    def gain(r):
        won = r[(r.label == 1) & (r.score > t)]
        return float((won.bin_price - won.price * (1 - won.percent_off / 100)).sum())

    def g_mean(r):
        hit = r.score > t
        one, zero = r.label == 1, r.label == 0
        return float(np.sqrt((hit & one).sum() / max(1, one.sum()) * (~hit & zero).sum() / max(1, zero.sum())))

    for name, metric, split in (("auc", _auc, "validation"), ("gain", gain, "validation"), ("g_mean", g_mean, "test")):
        own = rows[rows.split == split]
        assert np.isclose(got.value[name], metric(own))
        draws = _plain(own, metric, 400)
        assert np.percentile(draws, 0.8) <= got.low[name] <= np.percentile(draws, 5.5)
        assert np.percentile(draws, 94.5) <= got.high[name] <= np.percentile(draws, 99.2)


def test_undefined_metrics(spark):
    one_class = spark.createDataFrame([(a, 1, "validation", 0, 0.4, 100, 0) for a in range(5)], SCHEMA)
    got = {r.metric: r for r in quality_intervals(one_class, draws=50).collect()}
    assert got["auc"].value is None and got["auc"].low is None and got["gain"].low == 0.0
    assert {r.metric for r in quality_intervals(one_class.limit(0), draws=50).collect()} == {"auc", "gain", "g_mean"}

"""Large tables take more tasks, so that the memory of one does not grow with the table."""

import pytest

from gavel.operators import blocked, ordering, sequence
from gavel.operators.asof import asof_join
from gavel.operators.bidder_stats import STAT_COLUMNS, bidder_stats, window_stats_table
from gavel.plans import features
from tests.compare import assert_same_rows

ROWS = 10 * blocked.TASK_ROWS


def _partitions(df):
    return df.rdd.getNumPartitions()


@pytest.fixture(scope="module")
def indexed(spark, small_dir):
    return features.indexed_bids(*features.raw_inputs(spark, small_dir))[0].localCheckpoint()


def test_sequences_take_a_task_for_so_many_bids(spark, small_dir):
    auctions, bids = features.raw_inputs(spark, small_dir)
    blocks = features.complete_blocks(auctions, bids, [])
    few, many = (sequence.sequence_features(bids, blocks, total_rows=n) for n in (None, ROWS))
    assert _partitions(few) <= 8 and _partitions(many) == 10
    assert few.exceptAll(many).count() == many.exceptAll(few).count() == 0


def test_statistics_take_a_task_for_so_many_bids(indexed):
    for make in (lambda n: bidder_stats(indexed, "forward", total_rows=n), lambda n: window_stats_table(indexed, keep_window_end=True, total_rows=n)):
        few, many = make(None), make(ROWS)
        assert _partitions(many) == 10
        assert few.exceptAll(many).count() == many.exceptAll(few).count() == 0


def test_numbering_and_asof_join_take_a_task_for_so_many_bids(indexed):
    again = ordering.dense_index(indexed.drop("idx"), ["timestamp", "auction_id", "price"], total_rows=ROWS)
    assert _partitions(again) == 10 and again.count() == indexed.count()
    right = window_stats_table(indexed, keep_window_end=True)
    few, many = (asof_join(indexed, right, ["username"], "idx", STAT_COLUMNS, total_rows=n) for n in (None, ROWS))
    assert _partitions(many) == 10
    assert few.exceptAll(many).count() == many.exceptAll(few).count() == 0


def test_lags_take_a_task_for_so_many_bids(spark, small_dir, monkeypatch):
    few = features.model_inputs(spark, small_dir)
    monkeypatch.setattr(features, "dealt", lambda df, keys, rows: blocked.dealt(df, keys, rows, task_rows=100))
    many = features.model_inputs(spark, small_dir)
    assert _partitions(many) > 8 >= _partitions(few)
    assert few.exceptAll(many).count() == many.exceptAll(few).count() == 0

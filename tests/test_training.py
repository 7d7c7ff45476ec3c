"""Training jobs: inputs that know only the past, the choice among candidates,
saved models, and the statistics table in file order."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from gavel.operators.bidder_stats import STAT_COLUMNS
from gavel.plans import evaluation, features, features_sql, training
from tests.compare import assert_same_rows


def _stored_bytes(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)


def test_training_stores_no_scaled_copies(spark):
    inputs = spark.range(5000).select("id", F.lit("train").alias("split"), (F.col("id") % 2).cast("int").alias("label"),
                                      F.array(*[F.rand(j) for j in range(84)]).alias("features"))
    before = _stored_bytes(spark)
    assert training.weighted_frame(training.standardized_frame(inputs)).count() == 5000
    assert _stored_bytes(spark) - before < 100_000


def test_value_weights_multiply_class_weights(spark):
    rows = spark.createDataFrame([(1, 3.0, 100), (2, 3.0, 50), (3, 1.0, 0)], "id int, weight double, bin_price long")
    assert {r.id: r.weight for r in training.value_weighted(rows).collect()} == {1: 6.0, 2: 3.0, 3: 0.0}


def test_leak_free_report_counts_every_held_out_bid(spark, data_root):
    odd = os.path.join(data_root, "odd")
    got, want = training.leak_free_training(spark, odd).first(), evaluation.holdout_report(spark, odd).first()
    for c in ("val_rows", "test_rows", "val_positives", "test_positives"):
        assert got[c] == want[c]


def test_later_bidders_do_not_change_earlier_inputs(spark, small_dir):
    auctions, bids = features.raw_inputs(spark, small_dir)
    cut = bids.agg(F.percentile_approx(F.col("timestamp").cast("timestamp").cast("long"), 0.5)).first()[0]
    late = F.col("timestamp").cast("timestamp").cast("long") > cut
    changed = bids.withColumn("username", F.when(late, "someone else").otherwise(F.col("username")))

    def early(direction, rows):
        table = features.feature_table(auctions, rows, direction)
        return table.where(~late).select("auction_id", "price", *STAT_COLUMNS)
    assert early("trailing", bids).exceptAll(early("trailing", changed)).count() == 0
    assert early("forward", bids).exceptAll(early("forward", changed)).count() > 0


def test_statistics_files_are_sorted_by_username(spark, small_dir):
    table = features.user_stats_table_sorted(spark, small_dir)
    rows = sorted(table.select("position", "username").collect())
    assert [r.position for r in rows] == list(range(len(rows)))
    names = [r.username.encode() for r in rows]
    assert names == sorted(names)
    assert_same_rows(table.drop("position"), features_sql.USER_STATS_TABLE_SQL, small_dir)


def test_fits_read_and_scale_inputs_without_python(spark, small_dir):
    inputs = features.stored_inputs(*features.raw_inputs(spark, small_dir), "trailing")
    plan = training.weighted_frame(training.standardized_frame(inputs))._jdf.queryExecution().executedPlan().toString()
    assert "scaled" in plan and "EvalPython" not in plan

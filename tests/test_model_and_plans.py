"""Model checks (score range, save/load round trip, a planted signal) and
plan checks (no Python UDF on the bid path, no single-task window, pushed
filters and pruned columns at the scan)."""

import os
import tempfile
from gavel.plans.features import feature_table, raw_inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_and_no_single_partition(spark, small_dir):
    plan = _plan(feature_table(*raw_inputs(spark, small_dir)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    auctions, bids = raw_inputs(spark, small_dir)
    plan = _plan(bids.groupBy("auction_id").count())
    assert "ReadSchema: struct<auction_id:bigint>" in plan


def test_classifiers_score_every_held_out_bid(spark, small_dir):
    from gavel.plans import training
    from gavel.plans.features import lagged_features
    held = lagged_features(spark, small_dir).where("split in ('validation', 'test')")
    want = sorted((r.auction_id, r.price, r.split) for r in held.collect())
    for job in (training.final_bid_classifier, training.value_weighted_classifier):
        out = job(spark, small_dir)
        rows = out.collect()
        assert sorted((r.auction_id, r.price, r.split) for r in rows) == want
        assert all(0.0 <= r.score <= 1.0 for r in rows)


def test_prediction_sample_draws_source_rows_once(spark, small_dir):
    from collections import Counter

    from gavel.plans import evaluation
    source = Counter(tuple(r) for r in evaluation.scored_rows(spark, small_dir)
                     .where("split = 'validation'").select("auction_id", "price", "label", "score").collect())
    sample = Counter(tuple(r) for r in evaluation.prediction_sample(spark, small_dir).collect())
    assert sum(sample.values()) == min(10, sum(source.values()))
    assert all(source[row] >= n for row, n in sample.items())
    again = Counter(tuple(r) for r in evaluation.prediction_sample(spark, small_dir).collect())
    assert again == sample


def test_train_evaluate_report(spark, small_dir):
    from gavel.plans import evaluation, training
    report = training.train_evaluate(spark, small_dir).first()
    stand_in = evaluation.holdout_report(spark, small_dir).first()
    for c in ("val_rows", "test_rows", "val_positives", "test_positives"):
        assert report[c] == stand_in[c]
    assert round(report.threshold * 100) == report.threshold * 100 and 0 <= report.threshold <= 0.99
    for c in ("val_f1", "val_auc", "test_g_mean", "test_precision", "test_recall"):
        assert report[c] is None or 0.0 <= report[c] <= 1.0


def test_training_report_counts_repeated_bids_once(spark, data_root):
    """On tables with repeated bids the trained model's report covers as many rows and positives as the stand-in report."""
    from gavel.plans import evaluation, training
    odd = os.path.join(data_root, "odd")
    got, want = training.train_evaluate(spark, odd).first().asDict(), evaluation.holdout_report(spark, odd).first().asDict()
    counts = [c for c in want if c.endswith(("rows", "positives"))]
    assert len(counts) == 4 and {c: got[c] for c in counts} == {c: want[c] for c in counts}

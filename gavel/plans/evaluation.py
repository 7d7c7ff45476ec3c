"""Evaluation jobs over scored split bids.

``scored_rows`` gives every split bid a fixed stand-in score, so each
evaluation job has a known answer before any model exists; the training job
runs the same operators on the model's scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import metrics
from gavel.plans.features import block_splits, complete_blocks, raw_inputs, sequenced_bids, split_features
from gavel.session import job_dir, materialize
from gavel.sources.writers import write_csv

SCORED_COLUMNS = ["auction_id", "price", "split", "label", "score", "bin_price", "percent_off"]


def stand_in_score(auction_id="auction_id", price="price", final_bid="final_bid"):
    """((auction_id*31 + price*17) mod 70 + 30 if final) / 100: multiples of
    0.01 in [0, 0.99] that land exactly on thresholds, with some signal."""
    base = F.pmod(F.col(auction_id) * 31 + F.col(price) * 17, F.lit(70))
    return ((base + F.when(F.col(final_bid), 30).otherwise(0)).cast("double") / F.lit(100.0))


def scored_frame(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Split bids with label, stand-in score, bin_price and percent_off.

    The row set equals the feature table's, so the bidder statistics, which
    the score does not use, are not computed."""
    blocks = complete_blocks(auctions, bids, ["bin_price", "percent_off"])
    rows = split_features(sequenced_bids(auctions, bids, blocks=blocks), block_splits(blocks))
    return rows.select("auction_id", "price", "split",
                       F.col("final_bid").cast("int").alias("label"),
                       stand_in_score().alias("score"), "bin_price", "percent_off")


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split bid with a fixed stand-in score."""
    return scored_frame(*raw_inputs(spark, data_dir))


def _validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_rows(spark, data_dir).where(F.col("split") == "validation")


def _stored_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For metrics that read the scores more than once."""
    return materialize(_validation(spark, data_dir).select("label", "score"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and F1 at thresholds 0.00 .. 0.99 on validation."""
    return metrics.threshold_sweep(_validation(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation threshold with the best F1 (lowest on ties)."""
    return metrics.best_threshold(metrics.threshold_sweep(_validation(spark, data_dir)))


def money_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money won, paid and missed per threshold on validation."""
    return metrics.money_sweep(_validation(spark, data_dir))


def _with_threshold(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    scored = materialize(scored_rows(spark, data_dir))
    chosen = metrics.best_threshold(metrics.threshold_sweep(scored.where(F.col("split") == "validation")))
    return scored, chosen


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix at the validation-chosen threshold for validation
    (shares by prediction) and test (shares by truth)."""
    return metrics.confusion_matrix(*_with_threshold(spark, data_dir))


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall for validation and test at the chosen threshold."""
    return metrics.precision_recall(*_with_threshold(spark, data_dir))


def geometric_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test geometric mean of recall and specificity at the chosen threshold."""
    scored, chosen = _with_threshold(spark, data_dir)
    return metrics.geometric_mean(scored.where(F.col("split") == "test"), chosen)


def imbalanced_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class test report at the chosen threshold."""
    scored, chosen = _with_threshold(spark, data_dir)
    return metrics.imbalanced_report(scored.where(F.col("split") == "test"), chosen)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation ROC points at every distinct score, plus the origin."""
    return metrics.roc_curve(_stored_validation(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact validation ROC area."""
    return metrics.roc_auc(_stored_validation(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation ROC area from a fixed score histogram (no sort)."""
    return metrics.approx_roc_auc(_validation(spark, data_dir))


def log_loss_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation cross-entropy and accuracy at 0.5."""
    return metrics.log_loss_accuracy(_validation(spark, data_dir))


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten validation predictions drawn without replacement (repeatable)."""
    v = _validation(spark, data_dir).select("auction_id", "price", "label", "score")
    return metrics.sample_rows(v, 10)


def confusion_counts_csv(scored_validation: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write TN, FP, FN, TP at thresholds 0.01 .. 0.99 to one CSV file with a
    header row, and return the rows read back from it.  ``replace`` lets a
    rerun replace an earlier file at ``path``."""
    sweep = metrics.threshold_sweep(scored_validation).where(F.col("threshold") > 0)
    table = sweep.select("threshold", F.col("tn").alias("TN"), F.col("fp").alias("FP"),
                         F.col("fn").alias("FN"), F.col("tp").alias("TP"))
    write_csv(table, path, single_file=True, replace=replace)
    spark = scored_validation.sparkSession
    return spark.read.schema("threshold double, TN long, FP long, FN long, TP long") \
        .option("header", True).csv(path)


def confusion_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation confusion counts at thresholds 0.01 .. 0.99, written as CSV."""
    return confusion_counts_csv(_validation(spark, data_dir), job_dir(spark, "confusion_csv"))


def holdout_summary(scored: DataFrame) -> DataFrame:
    """One row: validation-chosen threshold and F1, validation AUC, test
    geometric mean, precision and recall, and row/positive counts."""
    val = scored.where(F.col("split") == "validation")
    test = scored.where(F.col("split") == "test")
    chosen = metrics.best_threshold(metrics.threshold_sweep(val))
    pr = metrics.precision_recall(scored, chosen, splits=("test",))
    auc = metrics.roc_auc(val)
    gm = metrics.geometric_mean(test, chosen)
    counts = scored.agg(
        F.count_if(F.col("split") == "validation").alias("val_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_if((F.col("split") == "validation") & (F.col("label") == 1)).alias("val_positives"),
        F.count_if((F.col("split") == "test") & (F.col("label") == 1)).alias("test_positives"))
    return (chosen.select("threshold", F.col("f1").alias("val_f1"))
            .crossJoin(auc.select(F.col("auc").alias("val_auc")))
            .crossJoin(gm.select(F.col("g_mean").alias("test_g_mean")))
            .crossJoin(pr.select(F.col("precision").alias("test_precision"),
                                 F.col("recall").alias("test_recall")))
            .crossJoin(counts)
            .select("threshold", "val_f1", "val_auc", "test_g_mean", "test_precision", "test_recall",
                    *[F.col(c).cast("long").alias(c) for c in
                      ["val_rows", "test_rows", "val_positives", "test_positives"]]))


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line evaluation of the stand-in scores."""
    return holdout_summary(materialize(scored_rows(spark, data_dir)))

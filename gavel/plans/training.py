"""Training jobs: weights, scaling, a class-weighted final-bid classifier,
best-model selection with a save/load round trip, scoring and the whole
train-and-evaluate job.

The model is a weighted logistic regression fitted by Spark ML on the 84
standardized inputs.  The feature rows are stored once, as compact vectors,
under the session's checkpoint folder, so a lost executor does not reach back
to the raw files.  They are scaled as they are read.  While models are fitted,
the executors keep the scaled train rows on their own disks, as every fit reads
them several times.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import metrics
from gavel.operators import model as M
from gavel.plans.evaluation import confusion_counts_csv, holdout_summary
from gavel.plans.feature_job import build_features, read_split_files
from gavel.plans.features import lagged_features, model_frame, raw_inputs, stored_inputs, stored_model_frame
from gavel.session import job_dir, materialize
from gavel.sources.writers import write_parquet

OUT_COLUMNS = ["auction_id", "price", "split", "label", "score"]
# Model family and settings of each candidate, by name.
CANDIDATES = {
    "boosted_trees depth=4 rounds=8": ("boosted_trees", {"max_depth": 4, "max_iter": 8}),
    "logistic l2=0": ("logistic", {"reg_param": 0.0}),
    "logistic l2=0.1": ("logistic", {"reg_param": 0.1}),
}


def standardized_frame(inputs: DataFrame) -> DataFrame:
    """All splits scaled with the train split's mean and deviation, as vectors."""
    vectors = inputs.withColumn("features", M.vector_of(inputs, "features"))
    return M.fit_scaler(vectors.where(F.col("split") == "train")).transform(vectors)


def weighted_frame(scaled: DataFrame) -> DataFrame:
    """Scaled rows, read from stored ones, with the train split's class weight.
    Only the two weights are stored here."""
    return M.with_class_weight(scaled, materialize(M.class_weights(scaled.where(F.col("split") == "train"))))


def value_weighted(train: DataFrame) -> DataFrame:
    """Train rows whose ``weight`` also counts the value of their item, ``bin_price``."""
    value = F.coalesce(F.col("value_weight"), F.lit(0.0))
    return M.value_weights(train).withColumn("weight", F.col("weight") * value).drop("value_weight")


def _fit(train: DataFrame, family: str, settings: dict):
    if family == "logistic":
        return M.fit_logistic(train, **settings)
    if family == "boosted_trees":
        return M.fit_boosted_trees(train, **settings)
    raise ValueError(f"unknown model family {family!r}")


def fit_models(train: DataFrame, candidates: dict) -> dict:
    """Fit every candidate to ``train``; return the models by name.

    Every fit reads its rows several times before it keeps them in its own form.
    So they are scaled and weighted once, and held on disk until all models are
    there; memory is left to the fits."""
    held = train.select(*[c for c in train.columns if c != "features"]).persist(StorageLevel.DISK_ONLY)
    try:
        return {name: _fit(held, family, settings) for name, (family, settings) in candidates.items()}
    finally:
        held.unpersist()


def fit_model(train: DataFrame, family: str = "logistic", **settings):
    """Fit the final-bid classifier: ``"logistic"`` (weighted logistic
    regression) or ``"boosted_trees"`` (weighted gradient-boosted trees)."""
    return fit_models(train, {family: (family, settings)})[family]


def candidate_losses(weighted: DataFrame, split: str, models: dict) -> dict[str, float]:
    """Weighted log loss of each named model on one split."""
    return dict(zip(models, M.weighted_log_losses(list(models.values()), weighted.where(F.col("split") == split))))


def fit_candidates(weighted: DataFrame, candidates=None) -> dict:
    """Fit every candidate on the train split; return the models by name."""
    return fit_models(weighted.where(F.col("split") == "train"), candidates or CANDIDATES)


def least_loss(losses: dict[str, float]) -> str:
    """The name with the lowest loss, on ties the least name."""
    return min(losses, key=lambda name: (losses[name], name))


def save_and_load(model, path: str, replace: bool = False):
    """Save ``model`` to ``path`` and return the saved copy."""
    writer = model.write()
    (writer.overwrite() if replace else writer).save(path)
    return type(model).load(path)


def keep_best(weighted: DataFrame, path: str, candidates=None, replace: bool = False):
    """Keep the candidate with the lowest training loss, save it to ``path`` and load it back."""
    models = fit_candidates(weighted, candidates)
    return save_and_load(models[least_loss(candidate_losses(weighted, "train", models))], path, replace)


def _holdout_scores(model, weighted: DataFrame) -> DataFrame:
    held = weighted.where(F.col("split").isin("validation", "test"))
    return M.score(model, held).select(*OUT_COLUMNS)


# --------------------------------------------------------------------------
# Jobs: (spark, data_dir) -> DataFrame
# --------------------------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    """Stored: scaling, class weights and the fit each read them."""
    return stored_inputs(*raw_inputs(spark, data_dir), also=also)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the train split."""
    return M.class_weights(_inputs(spark, data_dir).where(F.col("split") == "train"))


def value_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per train bid, twice its buy-it-now price over the largest one."""
    train = lagged_features(spark, data_dir).where(F.col("split") == "train")
    return M.value_weights(train.select("auction_id", "price", "bin_price")).select("auction_id", "price", "value_weight")


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 84 inputs of every split bid scaled by train statistics."""
    inputs = _inputs(spark, data_dir)
    means, sds = M.scaling_stats(inputs.where(F.col("split") == "train"))
    arrays = inputs.withColumn("features", vector_to_array("features"))
    return M.standardize(arrays, means, sds).select("auction_id", "price", "split", "scaled", "label")


def final_bid_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test scores of a class-weighted logistic regression."""
    weighted = weighted_frame(standardized_frame(_inputs(spark, data_dir)))
    model = fit_model(weighted.where(F.col("split") == "train"))
    return _holdout_scores(model, weighted)


def value_weighted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the classifier, with train rows also weighted by item value."""
    weighted = weighted_frame(standardized_frame(_inputs(spark, data_dir, "bin_price")))
    model = fit_model(value_weighted(weighted.where(F.col("split") == "train")))
    return _holdout_scores(model, weighted)


def best_model_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation scores of the lowest-training-loss model, after a save and
    load round trip."""
    weighted = weighted_frame(standardized_frame(_inputs(spark, data_dir)))
    model = keep_best(weighted, job_dir(spark, "final_bid_model"))
    return M.score(model, weighted.where(F.col("split") == "validation")).select(*OUT_COLUMNS)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test scores of the kept model."""
    weighted = weighted_frame(standardized_frame(_inputs(spark, data_dir)))
    model = keep_best(weighted, job_dir(spark, "final_bid_model"))
    return _holdout_scores(model, weighted)


def train_and_evaluate(split_files: DataFrame, out_dir: str, replace: bool = False) -> DataFrame:
    """Fit, keep and reload the model, score validation and test, write the
    evaluation tables under ``out_dir`` and return the one-row report."""
    inputs = stored_model_frame(model_frame(split_files, "bin_price", "percent_off"))
    weighted = weighted_frame(standardized_frame(inputs))
    model = keep_best(weighted, os.path.join(out_dir, "model"), replace=replace)

    def save(df: DataFrame, name: str) -> None:
        write_parquet(df, os.path.join(out_dir, name), replace=replace)

    kept = weighted.select("auction_id", "price", "split", "label", "bin_price", "percent_off", "scaled")
    scored = M.score(model, kept.where(F.col("split").isin("validation", "test")))
    save(scored.drop("scaled"), "scores")
    scored = scored.sparkSession.read.parquet(os.path.join(out_dir, "scores"))
    val = scored.where(F.col("split") == "validation")
    test = scored.where(F.col("split") == "test")
    chosen = metrics.best_threshold(metrics.threshold_sweep(val))
    save(metrics.roc_curve(val), "roc_curve")
    save(metrics.threshold_sweep(val), "threshold_sweep")
    save(metrics.money_sweep(val), "money_sweep")
    confusion_counts_csv(val, os.path.join(out_dir, "confusion_csv"), replace=replace)
    save(metrics.confusion_matrix(scored, chosen), "confusion_matrix")
    save(metrics.imbalanced_report(test, chosen), "imbalanced_report")
    return holdout_summary(scored)


def train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature job, then training and evaluation on its split files."""
    out = job_dir(spark, "train_evaluate")
    paths = build_features(*raw_inputs(spark, data_dir), os.path.join(out, "features"))
    return train_and_evaluate(read_split_files(spark, paths["splits"]), os.path.join(out, "evaluation"))


def past_only_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled, weighted inputs whose bidder statistics come only from the days before each bid."""
    return weighted_frame(standardized_frame(stored_inputs(*raw_inputs(spark, data_dir), "trailing")))


def leak_free_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on inputs that know only the past, pick the threshold on
    validation and report on test.  Forward-looking statistics count a bid's
    own win, which no live bid can know."""
    out = job_dir(spark, "leak_free_training")
    weighted = past_only_inputs(spark, data_dir)
    model = keep_best(weighted, os.path.join(out, "model"))
    write_parquet(_holdout_scores(model, weighted), os.path.join(out, "scores"))
    return holdout_summary(spark.read.parquet(os.path.join(out, "scores")))


def select_on_validation(weighted: DataFrame, path: str, candidates=None) -> DataFrame:
    """Fit the candidates, save to ``path`` the one that does best on
    validation, and return the losses of all.  Training loss would always
    favour the least restrained model."""
    models = fit_candidates(weighted, candidates)
    train, val = (candidate_losses(weighted, split, models) for split in ("train", "validation"))
    best = least_loss(val)
    saved = save_and_load(models[best], path)
    val[best] = candidate_losses(weighted, "validation", {best: saved})[best]
    return weighted.sparkSession.createDataFrame(
        [(name, train[name], val[name], name == best) for name in models],
        "candidate string, train_loss double, val_loss double, chosen boolean")


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation loss of each candidate model, and which one is kept."""
    return select_on_validation(past_only_inputs(spark, data_dir), os.path.join(job_dir(spark, "model_selection"), "model"))

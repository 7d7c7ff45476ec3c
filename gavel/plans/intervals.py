"""How far the model's reported quality and winnings can be trusted.

Bids of one auction belong together, so the intervals come from drawing whole
auctions.  Each auction is first reduced to counts: label-0 and label-1 bids at
or between the scores of final bids, which is all that the ROC area depends on,
its gain, and its right and wrong predictions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.money import discounted
from gavel.operators import metrics
from gavel.operators.resampling import resampled_sums
from gavel.plans.evaluation import scored_rows
from gavel.session import materialize

DRAWS = 4000
#: Scores of final bids that the ROC area of a draw tells apart, at most.
SCORE_STEPS = 100


def score_steps(scored: DataFrame, steps: int = SCORE_STEPS) -> list[float]:
    """Scores that cut the final bids into about ``steps`` equal parts, in ascending order."""
    found = scored.where("label = 1").agg(
        F.percentile_approx("score", [i / steps for i in range(steps + 1)], 100 * steps)).first()[0]
    return sorted(set(found or []))


def _step_of(score: Column, steps: list[float]) -> Column:
    """2 i + 1 for a score equal to step i, 2 i for one between the steps before and after."""
    cuts = F.array(*[F.lit(s) for s in steps]) if steps else F.array().cast("array<double>")
    return F.size(F.filter(cuts, lambda s: s < score)) + F.size(F.filter(cuts, lambda s: s <= score))


def _areas(sums: np.ndarray) -> np.ndarray:
    """ROC area of each row of sums: label-0 counts by step, then label-1 counts."""
    zeros, ones = np.split(sums, 2, axis=1)
    wins = ((np.cumsum(zeros, axis=1) - zeros / 2) * ones).sum(axis=1)
    pairs = zeros.sum(axis=1) * ones.sum(axis=1)
    return np.where(pairs > 0, wins / np.where(pairs > 0, pairs, 1), np.nan)


def _draw_metrics(steps: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = np.stack(batch["sums"])
            yield pd.DataFrame({"auc": _areas(sums[:, :2 * steps]), "gain": sums[:, 2 * steps]})
    return run


def _interval(draws: DataFrame, metric: str) -> DataFrame:
    value = F.when(~F.isnan(metric), F.col(metric))
    return draws.agg(F.percentile(value, F.lit(0.025)).alias("low"), F.percentile(value, F.lit(0.975)).alias("high")) \
        .select(F.lit(metric).alias("metric"), "low", "high")


def quality_intervals(scored: DataFrame, draws: int = DRAWS, seed: int = 11) -> DataFrame:
    """Return metric, value, and the 2.5% and 97.5% points ``low`` and ``high``.

    ``auc`` and ``gain`` (won minus paid, in cents) are those of validation, ``g_mean``
    that of test, at the threshold that is best on validation and stays fixed.  Draws
    in which a metric is undefined don't count; without any, its points are null."""
    scored = materialize(scored)
    val, test = (scored.where(F.col("split") == s) for s in ("validation", "test"))
    chosen = materialize(metrics.best_threshold(metrics.threshold_sweep(val)))
    predicted = F.col("score") > F.lit(chosen.first().threshold)

    cuts = score_steps(val)
    width = 2 * len(cuts) + 1
    gain = F.when(predicted & (F.col("label") == 1), F.col("bin_price") - discounted("price", "percent_off"))
    counts = val.groupBy("auction_id", (_step_of(F.col("score"), cuts) + F.col("label") * width).alias("place")).agg(
        F.count(F.lit(1)).cast("double").alias("value"))
    gains = val.groupBy("auction_id").agg(F.lit(2 * width).alias("place"), F.coalesce(F.sum(gain).cast("double"), F.lit(0.0)).alias("value"))
    areas = resampled_sums(counts.union(gains), "auction_id", 2 * width + 1, draws, seed)
    areas = materialize(areas.mapInPandas(_draw_metrics(width), "auc double, gain double"))

    outcomes = test.groupBy("auction_id", (F.col("label") * 2 + predicted.cast("int")).alias("place")).agg(F.count(F.lit(1)).alias("value"))
    tn, fp, fn, tp = (F.col("sums")[i] for i in range(4))
    share = lambda right, wrong: F.when(right + wrong > 0, right / (right + wrong)).otherwise(0.0)
    means = resampled_sums(outcomes, "auction_id", 4, draws, seed + 1).select(F.sqrt(share(tp, fn) * share(tn, fp)).alias("g_mean"))

    money = metrics.money_sweep(val).join(F.broadcast(chosen.select("threshold")), "threshold")
    values = (metrics.roc_auc(val).select(F.lit("auc").alias("metric"), F.col("auc").alias("value"))
              .union(money.select(F.lit("gain"), F.col("total_won") - F.col("total_paid")))
              .union(metrics.geometric_mean(test, chosen).select(F.lit("g_mean"), "g_mean")))
    points = _interval(areas, "auc").union(_interval(areas, "gain")).union(_interval(means, "g_mean"))
    return values.join(points, "metric").select("metric", "value", "low", "high")


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals of ROC area, gain and geometric mean of the stand-in scores."""
    return quality_intervals(scored_rows(spark, data_dir))

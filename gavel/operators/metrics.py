"""Evaluation of scored rows as distributed aggregations.

Input rows carry ``label`` (0/1), ``score`` (double) and, for the money
measures, ``price``, ``bin_price`` and ``percent_off``.  Threshold sweeps
reduce the rows to at most 101 bins in one grouped aggregate (one bin per
number of thresholds below the score) and accumulate over that tiny table,
instead of one pass per threshold.  The ROC curve needs one row per distinct
score; its running totals use value ranges, not a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.money import discounted
from gavel.operators.ordering import running_sums

N_THRESHOLDS = 100  # thresholds i / 100 for i = 0 .. 99


def thresholds_below(score: Column, n: int = N_THRESHOLDS) -> Column:
    """Number of thresholds ``i / n`` (i = 0 .. n-1, as doubles) strictly
    below ``score``.  A row is predicted positive at threshold j exactly when
    this count exceeds j.  Candidates near ``score * n`` are compared as
    doubles, so a score equal to a threshold is not above it."""
    k0 = F.floor(score * F.lit(float(n))).cast("long")
    base = F.least(F.greatest(k0 - 1, F.lit(0)), F.lit(n))
    extra = F.lit(0)
    for d in (-1, 0, 1, 2):
        i = k0 + F.lit(d)
        hit = (i >= 0) & (i < n) & (i.cast("double") / F.lit(float(n)) < score)
        extra = extra + F.when(hit, 1).otherwise(0)
    return F.when(score.isNull(), F.lit(0)).otherwise(base + extra)


def _threshold_grid(spark, n: int) -> DataFrame:
    return spark.range(n).select(F.col("id").cast("long").alias("j"),
                                 (F.col("id").cast("double") / F.lit(float(n))).alias("threshold"))


def sweep_counts(scored: DataFrame, n: int = N_THRESHOLDS, money: bool = False) -> DataFrame:
    """One row per threshold with tn, fp, fn, tp (and money sums when
    ``money``): won/paid over predicted label-1 rows, missed over the rest."""
    paid = discounted("price", "percent_off")
    aggs = [F.count_if(F.col("label") == 0).alias("c0"), F.count_if(F.col("label") == 1).alias("c1")]
    if money:
        pos = F.col("label") == 1
        aggs += [F.sum(F.when(pos, F.col("bin_price"))).alias("won"),
                 F.sum(F.when(pos, paid)).alias("paid")]
    bins = scored.groupBy(thresholds_below(F.col("score"), n).alias("k")).agg(*aggs)
    # Totals over bins above j: a suffix sum over at most n + 1 rows.
    grid = scored.sparkSession.range(n + 1).select(F.col("id").alias("k"))
    full = grid.join(bins, "k", "left").fillna(0)
    w_above = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(F.lit(1))
    cols = ["c0", "c1"] + (["won", "paid"] if money else [])
    acc = full.select(F.col("k").alias("j"),
                      *[F.coalesce(F.sum(c).over(w_above), F.lit(0)).alias(f"a_{c}") for c in cols],
                      *[F.sum(c).over(w_all).alias(f"t_{c}") for c in cols])
    out = _threshold_grid(scored.sparkSession, n).join(acc, "j").orderBy("j")
    res = [
        "threshold",
        (F.col("t_c0") - F.col("a_c0")).cast("long").alias("tn"),
        F.col("a_c0").cast("long").alias("fp"),
        (F.col("t_c1") - F.col("a_c1")).cast("long").alias("fn"),
        F.col("a_c1").cast("long").alias("tp"),
    ]
    if money:
        res += [F.col("a_won").cast("long").alias("total_won"),
                F.col("a_paid").cast("double").alias("total_paid"),
                (F.col("t_won") - F.col("a_won")).cast("long").alias("total_missed"),
                (F.col("t_paid") - F.col("a_paid")).cast("double").alias("total_missed_paid")]
    return out.select(*res)


def f1_expr(tp: Column, fp: Column, fn: Column) -> Column:
    den = 2 * tp + fp + fn
    return F.when(den > 0, (2 * tp).cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def threshold_sweep(scored: DataFrame, n: int = N_THRESHOLDS) -> DataFrame:
    """tn, fp, fn, tp and F1 at thresholds i / n; predicted = score > t."""
    s = sweep_counts(scored, n)
    return s.withColumn("f1", f1_expr(F.col("tp"), F.col("fp"), F.col("fn")))


def best_threshold(sweep: DataFrame) -> DataFrame:
    """The threshold with the greatest F1, the lowest one on ties."""
    return sweep.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1).select("threshold", "f1")


def money_sweep(scored: DataFrame, n: int = N_THRESHOLDS) -> DataFrame:
    """Money won, paid and missed at each threshold, in cents."""
    return sweep_counts(scored, n, money=True).select(
        "threshold", "total_won", "total_paid", "total_missed", "total_missed_paid")


def with_prediction(scored: DataFrame, threshold: DataFrame) -> DataFrame:
    """Add ``threshold`` (from a one-row frame) and ``predicted`` = score > t."""
    t = threshold.select(F.col("threshold").alias("threshold"))
    return (scored.crossJoin(F.broadcast(t))
            .withColumn("predicted", (F.col("score") > F.col("threshold")).cast("int")))


def confusion_matrix(scored: DataFrame, threshold: DataFrame,
                     splits=("validation", "test")) -> DataFrame:
    """2 x 2 counts per split at ``threshold``; ``share`` divides validation
    cells by their predicted-class total and test cells by their label total
    (0 when that total is 0)."""
    spark = scored.sparkSession
    pred = with_prediction(scored.where(F.col("split").isin(*splits)), threshold)
    cells = pred.groupBy("split", "label", "predicted").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame([(s, a, b) for s in splits for a in (0, 1) for b in (0, 1)],
                                 "split string, label int, predicted int")
    full = F.broadcast(grid).join(cells, ["split", "label", "predicted"], "left").fillna({"count": 0})
    by_pred = F.sum("count").over(Window.partitionBy("split", "predicted"))
    by_label = F.sum("count").over(Window.partitionBy("split", "label"))
    den = F.when(F.col("split") == "validation", by_pred).otherwise(by_label)
    t = threshold.select("threshold")
    return (full.crossJoin(F.broadcast(t))
            .select("split", "label", "predicted", F.col("count").cast("long").alias("count"),
                    F.when(den > 0, F.col("count") / den).otherwise(F.lit(0.0)).alias("share"),
                    "threshold"))


def _rates(df: DataFrame) -> DataFrame:
    """tp, fp, fn, tn per split from rows with ``label`` and ``predicted``."""
    return df.groupBy("split").agg(
        F.count_if((F.col("label") == 1) & (F.col("predicted") == 1)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("predicted") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("predicted") == 0)).alias("fn"),
        F.count_if((F.col("label") == 0) & (F.col("predicted") == 0)).alias("tn"))


def _ratio(a: Column, b: Column, empty=None) -> Column:
    return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(
        F.lit(empty).cast("double") if empty is not None else F.lit(None).cast("double"))


def precision_recall(scored: DataFrame, threshold: DataFrame,
                     splits=("validation", "test")) -> DataFrame:
    """Precision and recall per split at ``threshold``; null on a zero
    denominator."""
    spark = scored.sparkSession
    pred = with_prediction(scored.where(F.col("split").isin(*splits)), threshold)
    names = spark.createDataFrame([(s,) for s in splits], "split string")
    r = F.broadcast(names).join(_rates(pred), "split", "left").fillna(0)
    t = threshold.select("threshold")
    return r.crossJoin(F.broadcast(t)).select(
        "split", "threshold",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def geometric_mean(scored: DataFrame, threshold: DataFrame) -> DataFrame:
    """sqrt(recall * specificity) at ``threshold``, ratios 0 on a zero
    denominator."""
    pred = with_prediction(scored, threshold)
    r = pred.agg(
        F.count_if((F.col("label") == 1) & (F.col("predicted") == 1)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("predicted") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("predicted") == 0)).alias("fn"),
        F.count_if((F.col("label") == 0) & (F.col("predicted") == 0)).alias("tn"))
    rec = _ratio(F.col("tp"), F.col("tp") + F.col("fn"), 0.0)
    spe = _ratio(F.col("tn"), F.col("tn") + F.col("fp"), 0.0)
    return r.crossJoin(F.broadcast(threshold.select("threshold"))).select(
        "threshold", F.sqrt(rec * spe).alias("g_mean"))


def imbalanced_report(scored: DataFrame, threshold: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Per class (taking it as the positive class): precision, recall,
    specificity, F1, geometric mean, index of balanced accuracy and support,
    then a support-weighted 'avg / total' row."""
    pred = with_prediction(scored, threshold)
    c = pred.agg(
        F.count_if((F.col("label") == 1) & (F.col("predicted") == 1)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("predicted") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("predicted") == 0)).alias("fn"),
        F.count_if((F.col("label") == 0) & (F.col("predicted") == 0)).alias("tn"))

    def cls(name: str, tp: str, fp: str, fn: str, tn: str) -> DataFrame:
        pre = _ratio(F.col(tp), F.col(tp) + F.col(fp), 0.0)
        rec = _ratio(F.col(tp), F.col(tp) + F.col(fn), 0.0)
        spe = _ratio(F.col(tn), F.col(tn) + F.col(fp), 0.0)
        return c.select(F.lit(name).alias("class"), pre.alias("pre"), rec.alias("rec"),
                        spe.alias("spe"), (F.col(tp) + F.col(fn)).cast("long").alias("sup"))

    per = cls("0", "tn", "fn", "fp", "tp").unionByName(cls("1", "tp", "fp", "fn", "tn"))
    per = per.select(
        "class", "pre", "rec", "spe",
        F.when(F.col("pre") + F.col("rec") > 0,
               2 * F.col("pre") * F.col("rec") / (F.col("pre") + F.col("rec"))).otherwise(0.0).alias("f1"),
        F.sqrt(F.col("rec") * F.col("spe")).alias("geo"),
        ((1 + alpha * (F.col("rec") - F.col("spe"))) * F.col("rec") * F.col("spe")).alias("iba"),
        "sup")
    metrics = ["pre", "rec", "spe", "f1", "geo", "iba"]
    total = per.agg(*[_ratio(F.sum(F.col(m) * F.col("sup")), F.sum("sup"), 0.0).alias(m) for m in metrics],
                    F.sum("sup").cast("long").alias("sup"))
    return per.unionByName(total.withColumn("class", F.lit("avg / total")))


def log_loss_accuracy(scored: DataFrame, eps: float = 1e-7) -> DataFrame:
    """Mean binary cross-entropy on scores clipped to [eps, 1 - eps] and the
    share of rows where (score > 0.5) agrees with the label."""
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("label").cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    hit = ((F.col("score") > 0.5).cast("int") == F.col("label")).cast("double")
    return scored.agg(F.avg(loss).alias("log_loss"), F.avg(hit).alias("accuracy"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, plus the origin
    (null threshold, 0, 0).  Rates are null when a class is absent."""
    per_score = scored.groupBy("score").agg(
        F.count_if(F.col("label") == 0).alias("c0"), F.count_if(F.col("label") == 1).alias("c1"))
    acc = running_sums(per_score, "score", ["c0", "c1"], descending=True)
    tot = scored.agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1"))
    pts = acc.crossJoin(F.broadcast(tot)).select(
        F.col("score").alias("threshold"),
        _ratio(F.col("cum_c0"), F.col("n0")).alias("fpr"),
        _ratio(F.col("cum_c1"), F.col("n1")).alias("tpr"))
    origin = tot.select(F.lit(None).cast("double").alias("threshold"),
                        F.when(F.col("n0") > 0, F.lit(0.0)).alias("fpr"),
                        F.when(F.col("n1") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(pts)


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact ROC area: the chance a label-1 row outscores a label-0 row, ties
    counting one half (equal to the trapezoid area under :func:`roc_curve`)."""
    per_score = scored.groupBy("score").agg(
        F.count_if(F.col("label") == 0).alias("c0"), F.count_if(F.col("label") == 1).alias("c1"))
    acc = running_sums(per_score, "score", ["c0"], descending=False)
    # cum_c0 counts label-0 rows with score <= s; those strictly below are cum_c0 - c0.
    pairs = acc.agg(F.sum((F.col("cum_c0") - F.col("c0") + F.col("c0") * 0.5) * F.col("c1")).alias("wins"),
                    F.sum("c0").alias("n0"), F.sum("c1").alias("n1"))
    return pairs.select(F.when((F.col("n0") > 0) & (F.col("n1") > 0),
                               F.col("wins") / (F.col("n0").cast("double") * F.col("n1"))).alias("auc"))


def approx_roc_auc(scored: DataFrame, bins: int = 100_000) -> DataFrame:
    """ROC area from a fixed histogram of scores in [0, 1]: no sort, one
    grouped aggregate into at most ``bins`` rows.  Rows sharing a bin count
    as ties, so the error is bounded by the share of label pairs that share a
    bin."""
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("long")
    hist = scored.groupBy(b.alias("bin")).agg(
        F.count_if(F.col("label") == 0).alias("c0"), F.count_if(F.col("label") == 1).alias("c1"))
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    below = hist.select("c0", "c1", F.coalesce(F.sum("c0").over(w), F.lit(0)).alias("b0"))
    pairs = below.agg(F.sum((F.col("b0") + F.col("c0") * 0.5) * F.col("c1")).alias("wins"),
                      F.sum("c0").alias("n0"), F.sum("c1").alias("n1"))
    return pairs.select(F.when((F.col("n0") > 0) & (F.col("n1") > 0),
                               F.col("wins") / (F.col("n0").cast("double") * F.col("n1"))).alias("auc"))


def sample_rows(df: DataFrame, n: int, seed: int = 7, key_cols: list[str] | None = None) -> DataFrame:
    """``min(n, rows)`` rows without replacement, chosen by a seeded hash of
    the row, so the choice is repeatable.  Runs as a per-partition top-n and
    a merge of those, never a full sort."""
    cols = key_cols or df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return df.withColumn("_h", h).orderBy("_h").limit(n).drop("_h")

"""Score documents by a small set of rules over statistics of their text.

Shallow trees are fitted to labelled documents.  Each path from a root, whole or
cut short, is a rule: a conjunction of limits on statistics.  A logistic model
with a lasso penalty weighs the rules and drops most of them.  The rest become
one Spark column expression, so scoring needs no model at run time.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import bounded_sample, read_table
from gavel.llm.trees import Condition, tree_paths
from gavel.session import materialize

#: Labelled rows that the rules are fitted to, at most.
TRAINING_ROWS = 20_000
#: Tasks that each pass of a fit takes; so few rows need no more, however many files they come from.
FIT_TASKS = 4
TREES, DEPTH, PENALTY = 20, 3, 0.002


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text, all finite, also for empty ones."""
    chars = F.greatest(F.length(text), F.lit(1))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    words = F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ")
    share = lambda pattern: (F.length(text) - without(pattern)) / chars
    lines = F.split(text, "\n")
    return {
        "log_chars": F.log(F.lit(1.0) + F.length(text)),
        "word_length": F.length(text) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "upper": share(r"\p{Lu}+"),
        "digits": share(r"[0-9]+"),
        "stops": share(r"[.,]+"),
        "symbols": share(r"[^\p{L}\p{N}\s.,]+"),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


def compile_rule(conditions: list[Condition], statistics: list[Column]) -> Column:
    """1.0 where all conditions hold, else 0.0."""
    limits = [statistics[i] <= limit if at_most else statistics[i] > limit for i, at_most, limit in conditions]
    return F.when(reduce(Column.__and__, limits), 1.0).otherwise(0.0)


def fit_rules(rows: DataFrame, names: list[str]) -> tuple[float, list[tuple[float, list[Condition]]]]:
    """Fit to columns ``names`` and ``label``; return the intercept and each rule that kept a weight."""
    mean = rows.agg(F.avg("label")).first()[0] or 0.0
    if mean in (0.0, 1.0):
        return 20 * mean - 10, []
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, subsamplingRate=0.7).fit(vectors)
    paths = [conditions for tree in forest.trees for conditions, _ in tree_paths(tree)]
    rules = list({tuple(p[:n]): list(p[:n]) for p in paths for n in range(1, len(p) + 1)}.values())
    if not rules:  # no statistic tells the labels apart
        return log(mean / (1 - mean)), []
    columns = [F.col(n) for n in names]
    held = rows.select("label", *(compile_rule(r, columns).alias(f"rule{i}") for i, r in enumerate(rules)))
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features")
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(held)
    weights = [(float(w), r) for w, r in zip(model.coefficients, rules) if w]
    return float(model.intercept), weights


def score_quality(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return (doc_id, score) for every row of ``docs`` (doc_id, text), the
    score from 0 to 1 being the likelihood of label 1.

    ``labelled`` has doc_id, text and label (0 or 1); rows that lack the label are left
    out, and without any labels all scores are near 0.  Null texts count as
    empty and get a score like any other; repeated rows are scored each.
    """
    text = F.coalesce("text", F.lit(""))
    statistics = text_statistics(F.col("text"))
    rows = (bounded_sample(labelled.where("label IS NOT NULL"), TRAINING_ROWS)
            .select(text.alias("text"), F.col("label").cast("double").alias("label")).select("label", *(c.alias(n) for n, c in statistics.items())))
    intercept, rules = fit_rules(materialize(rows).coalesce(FIT_TASKS), list(statistics))
    measured = docs.select("doc_id", text.alias("text")).select("doc_id", *(c.alias(n) for n, c in statistics.items()))
    columns = [F.col(n) for n in statistics]
    total = sum((F.lit(w) * compile_rule(r, columns) for w, r in rules), F.lit(intercept))
    return measured.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of ``documents``, learned from ``labels`` outside a held-out fifth."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = docs.select("doc_id", "text").join(labels.where(~held_out).select("doc_id", F.col("quality").alias("label")), "doc_id")
    return score_quality(docs, labelled).select("doc_id", held_out.alias("held_out"), "score",
                                                (F.col("score") >= 0.3).cast("int").alias("predicted"))

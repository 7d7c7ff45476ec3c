"""Score documents for toxicity by matching clauses, not isolated words.

Insults are learned from labelled documents: words found in far more different
contexts of toxic documents than chance allows.  A context is the word with its
neighbours, so copies of a text count once.  Sentences with an insult or a threat
then pass through composed transducers for insult, threat, target, negation and
reported speech (see ``clauses``).  Each hit counts as plain, aimed at someone,
negated or reported, with its weight.  A
logistic model fitted to the same documents decides what each kind of clause is
worth and turns their sums into a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.clauses import meanings
from gavel.llm.tables import bounded_sample, read_table
from gavel.llm.words import BATCH_BYTES, Words, hash_words, mix, small_batches
from gavel.session import materialize

#: Labelled rows that insults and clause weights are learned from, at most.
TRAINING_ROWS = 12_000
#: Tasks that each pass of the fit takes; so few rows need no more, however many files they come from.
FIT_TASKS = 4
#: A word with fewer contexts in toxic documents is no evidence.
LEAST_CONTEXTS = 4
#: Stands for the end of a sentence among the words.
SENTENCE_END = "\u00b6"

# Word classes in English, German, French and Spanish.
WORD_CLASSES = {
    "T": "you your he she they him her them du dich dein ihr euch sie er tu toi ton vous votre il elle ils tú ti tu usted ustedes él ella",
    "N": "not no never isn't aren't wasn't don't nicht kein keine nie niemals ne pas jamais aucun nunca jamás ningún",
    "R": "said says wrote called reported quoted sagte schrieb nannte berichtete dit écrit appelé dijo escribió llamó",
    "H": "kill killing hurt hurting destroy shoot stab burn beat töten umbringen schlagen tuer frapper brûler matar golpear quemar",
    "|": SENTENCE_END,
}
# What a hit can be, by the symbol that the transducers write.
MEANINGS = {"Q": "reported", "D": "negated", "A": "aimed", "X": "plain"}
THREAT_WEIGHT = 5.0
FEATURES = ["hit", *MEANINGS.values()]


def _words(batch: pa.RecordBatch) -> Words:
    return hash_words(batch.column("text"), plain=True)


def _class_codes() -> tuple[np.ndarray, np.ndarray]:
    pairs = {}
    for code, words in WORD_CLASSES.items():
        for word in words.split():
            pairs.setdefault(int(hash_words(pa.array([word.split("'")[0]]), plain=True).hashes[0]), ord(code))
    hashes = np.array(sorted(pairs), np.uint64)
    return hashes, np.array([pairs[int(h)] for h in hashes], np.uint8)


def _look_up(words: np.ndarray, hashes: np.ndarray, values: np.ndarray, default: float) -> np.ndarray:
    if not len(hashes):
        return np.full(len(words), default, values.dtype)
    place = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
    return np.where(hashes[place] == words, values[place], default).astype(values.dtype)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with the hash of its context and the label, once per batch."""
    for batch in small_batches(batches, "text"):
        words = _words(batch)
        own = words.hashes
        context = mix(np.r_[np.zeros(1, np.uint64), own[:-1]]) + own * np.uint64(3) ^ mix(np.r_[own[1:], np.zeros(1, np.uint64)] + np.uint64(1))
        _, at = np.unique(context, return_index=True)
        label = np.repeat(batch.column("label").to_numpy(), words.counts)
        yield pa.RecordBatch.from_arrays([pa.array(own[at].view(np.int64)), pa.array(context[at].view(np.int64)),
                                          pa.array(label[at].astype(np.int32))], ["word", "context", "label"])


def learn_insults(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of insults in ascending order, and the weight of each, from (text, label).

    Words of the classes are never insults, however often only toxic texts say "you"."""
    seen = labelled.mapInArrow(_contexts, "word long, context long, label int")
    counts = materialize(seen.groupBy("word", "context").agg(F.max("label").alias("label"))
                         .groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")))
    total = counts.agg(F.sum("n"), F.sum("toxic"), F.count("*")).first()
    if not total[0] or not total[1] or total[0] == total[1]:
        return np.zeros(0, np.uint64), np.zeros(0)
    base = total[1] / total[0]
    n, toxic = F.col("n"), F.col("toxic")
    share = toxic / n
    # Log-likelihood gained over the base rate; it must outweigh the number of words tried.
    gain = toxic * F.log(share / base) + F.when(n > toxic, (n - toxic) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    weight = F.log((toxic + 0.5) / (n - toxic + 0.5)) - float(np.log(base / (1 - base)))
    found = (counts.where(~F.col("word").isin(_class_codes()[0].view(np.int64).tolist())).where((toxic >= LEAST_CONTEXTS) & (share > 0.5) & (share > base)).withColumn("gain", gain)
             .where(F.col("gain") > float(np.log(total[2]))).withColumn("weight", weight)
             .select("word", "weight").collect())
    hashes = np.array([r.word for r in found], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.array([r.weight for r in found])[order]


def _hits(symbols: np.ndarray, weights: np.ndarray) -> dict[str, float]:
    """Sum the weights of the hits of one text by what they mean, looking only at sentences with a hit."""
    total = dict.fromkeys(MEANINGS.values(), 0.0)
    ends = np.r_[-1, np.flatnonzero(symbols == ord("|")), len(symbols)]
    for i in np.unique(np.searchsorted(ends, np.flatnonzero((symbols == ord("X")) | (symbols == ord("H"))))).tolist():
        low, high = ends[i - 1] + 1, ends[i]
        for at, symbol in enumerate(meanings(symbols[low:high].tobytes().decode("latin-1")), low):
            if symbol in MEANINGS:
                total[MEANINGS[symbol]] += float(weights[at]) or THREAT_WEIGHT
    return total


def _features(insults: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _class_codes()
        for batch in small_batches(batches, "text", BATCH_BYTES):
            words = _words(batch)
            weights = _look_up(words.hashes, *insults, 0.0)
            classes = _look_up(words.hashes, *codes, ord("."))
            columns = {name: np.zeros(len(batch)) for name in FEATURES}
            suspect = np.add.reduceat(np.r_[(weights > 0) | (classes == ord("H")), False], words.first[:-1]) * (words.counts > 0)
            for i in np.flatnonzero(suspect).tolist():
                own = slice(words.first[i], words.first[i + 1])
                found = _hits(np.where(weights[own] > 0, ord("X"), classes[own]).astype(np.uint8), weights[own])
                for name, value in found.items():
                    columns[name][i] = np.log1p(value)
                columns["hit"][i] = float(found["plain"] + found["aimed"] > 0)
            yield pa.RecordBatch.from_arrays([*batch.select([c for c in batch.schema.names if c != "text"]).columns,
                                              *map(pa.array, columns.values())], [*(c for c in batch.schema.names if c != "text"), *FEATURES])
    return run


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return (doc_id, score) for every row of ``docs`` (doc_id, text), the
    score from 0 to 1 being the likelihood of label 1.

    ``labelled`` has doc_id, text and label (0 or 1); rows without a label are
    left out.  Without examples of both labels no insult is known, so threats
    score about one half and all else near 0.  Null
    texts count as empty, and repeated rows are scored each.
    """
    text = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[.!?\n]+", f" {SENTENCE_END} ").alias("text")
    rows = materialize(bounded_sample(labelled.where("label IS NOT NULL"), TRAINING_ROWS).select(text, F.col("label").cast("int").alias("label")))
    insults = learn_insults(rows)
    kinds = ", ".join(f"{name} double" for name in FEATURES)
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(_features(insults), f"doc_id long, {kinds}")
    if not len(insults[0]):
        return scored.select("doc_id", (F.col("hit") * 0.5 + 0.01).alias("score"))
    known = rows.coalesce(FIT_TASKS).mapInArrow(_features(insults), f"label int, {kinds}")
    known = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
    model = LogisticRegression(regParam=1e-4, standardization=False).fit(known)
    total = sum((F.lit(float(w)) * F.col(n) for n, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return scored.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of ``documents``, learned from ``labels`` outside a held-out third."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labelled = docs.select("doc_id", "text").join(labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")), "doc_id")
    return score_toxicity(docs, labelled).select("doc_id", held_out.alias("held_out"), "score",
                                                 (F.col("score") >= 0.7).cast("int").alias("predicted"))

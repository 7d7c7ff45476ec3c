"""Find phrases whose words occur together more often than apart.

The occurrences of all phrases of one length form a relation, stored sorted by
piece of text and position.  Two phrases at neighbouring positions of a piece
overlap in all but their first and last word, so merging the relation with
itself, one position on, gives the phrases that are a word longer.  They are counted
by group, and only occurrences of frequent ones enter the next relation.

The relation is cut into blocks of whole pieces.  A block holds one number per
position, the phrase that begins there, and a gap where none does or a piece ends.
Blocks count their own phrases first, so a word that makes up a tenth of all text
costs one row a block, not one per occurrence.  A task holds one block at a time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.tables import read_table, with_known_size
from gavel.llm.words import BATCH_BYTES, small_batches
from gavel.session import job_dir

#: Positions in a block, about.  Blocks hold whole pieces, so one long piece may make a larger block.
BLOCK = 1 << 20
#: Bytes of text that are taken apart at a time, about.
SLICE = 1 << 20

_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\n\x0b\x0c\r\t", bytes(range(97, 123)) + b"\n" * 10 + b" ")
_TOKEN = re.compile(rb"[^ \n]+|\n")
_SLICES = re.compile(rb"(?s).{1,%d}[^\n]*" % SLICE)


class _Block:
    """Positions of one language, and the number of each of its words."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.parts: list[np.ndarray] = []
        self.size = 0
        self.numbers[b"\n"]  # the end of a piece is number 0

    def add(self, text: bytes) -> None:
        part = np.fromiter(map(self.numbers.__getitem__, _TOKEN.findall(text)), np.int32)
        self.parts.append(part)
        self.size += len(part)


def _block_rows(block: int, at: np.ndarray, groups: dict[str, pa.Array | np.ndarray]) -> list[pa.Array]:
    """A row for each phrase of a block; the first one also carries the block's positions."""
    n = len(next(iter(groups.values())))
    positions = pa.array([at.tobytes(), *[None] * (n - 1)][:n], pa.binary())
    return [pa.repeat(pa.scalar(block, pa.int64()), n), pa.array(np.arange(n, dtype=np.int32)), *map(pa.array, groups.values()), positions]


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks: dict[str, _Block] = defaultdict(_Block)
    numbers = count(TaskContext.get().partitionId() << 32)

    def finished(lang: str) -> pa.RecordBatch:
        block = blocks.pop(lang)
        at = np.concatenate(block.parts) - 1
        n = np.bincount(at + 1, minlength=len(block.numbers))[1:]
        words = pa.array([w.decode("utf-8", "replace") for w in list(block.numbers)[1:]], pa.string())
        rows = _block_rows(next(numbers), at, {"lang": pa.repeat(pa.scalar(lang), len(words)), "words": words, "n": n})
        return pa.RecordBatch.from_arrays(rows, ["block", "number", "lang", "words", "n", "at"])

    for batch in small_batches(batches, "text", BATCH_BYTES):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for part in _SLICES.finditer(text.as_buffer().to_pybytes().translate(_PLAIN)):
                blocks[lang].add(part.group())
                if blocks[lang].size >= BLOCK:
                    yield finished(lang)
            blocks[lang].add(b"\n")
    for lang in list(blocks):
        yield finished(lang)


def _longer(key: tuple[pa.Scalar, ...], block: pa.Table, kept: pa.Table) -> pa.Table:
    """Merge the positions of a block with themselves, one on, where ``kept`` has both phrases: rows (number, phrase)."""
    at = np.frombuffer(block.column("at")[0].as_buffer(), np.int32) if len(kept) else np.zeros(1, np.int32)
    number, phrase = kept.column("number").to_numpy(), kept.column("phrase").to_numpy()
    place = np.full(max(int(at.max()), int(number.max(initial=0))) + 2, -1, np.int64)
    place[number] = np.arange(len(number))
    now = place[at]  # gaps are -1, the last of ``place``
    both = np.flatnonzero((now[:-1] >= 0) & (now[1:] >= 0))
    pairs, code, n = np.unique(now[both] * len(number) + now[both + 1], return_inverse=True, return_counts=True)
    found = np.full(len(at), -1, np.int32)
    found[both] = code
    head, tail = np.divmod(pairs, max(1, len(number)))
    return pa.Table.from_arrays(_block_rows(key[0].as_py(), found, {"head": phrase[head], "tail": phrase[tail], "n": n}),
                                ["block", "number", "head", "tail", "n", "at"])


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each job as it ends: every job here writes its result, and no later one reads them."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _write_positions(rows: DataFrame) -> tuple[DataFrame, str]:
    """Store a relation and read it back; also return its folder, a new one."""
    folder = job_dir(rows.sparkSession, "phrase_positions")
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder), folder


def _remove(spark: SparkSession, folder: str) -> None:
    """Remove a relation written above, once the next one is stored: together they would take several times the corpus."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _frequent(groups: DataFrame, keys: list[str], least: int) -> DataFrame:
    return groups.groupBy(*keys).agg(F.sum("n").alias("a")).where(F.col("a") >= least)


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Count words and phrases of ``docs`` (lang, text) by language.

    Returns all phrases of up to ``longest`` words that occur ``least`` times or
    more: phrase id, lang, ``words`` in it, its ``text``, its count ``a``, the ids of the
    phrases without its last and first word (head, tail), and the counts of its
    first 1, 2, ... words (heads) and last 1, 2, ... words (tails), itself included.
    Also returns (lang, n), the number of words.
    """
    blocks, folder = _write_positions(docs.mapInArrow(_word_blocks, "block long, number int, lang string, words string, n long, at binary"))
    totals = with_known_size(blocks.groupBy("lang").agg(F.sum("n").alias("n")), "word_totals")
    found = _frequent(blocks, ["lang", "words"], least)
    level = with_known_size(found.select(
        F.monotonically_increasing_id().alias("phrase"), "lang", F.lit(1).alias("words"), F.col("words").alias("text"), F.col("words").alias("last"), "a",
        F.lit(None).cast("long").alias("head"), F.lit(None).cast("long").alias("tail"), F.array("a").alias("heads"), F.array("a").alias("tails")), "frequent_phrases")
    levels = [level]
    keys, joined = ["lang", "words"], level.select("lang", F.col("text").alias("words"), "phrase")
    for length in range(2, longest + 1):
        kept = blocks.select("block", "number", *keys).join(joined, keys).select("block", "number", "phrase")
        merged = blocks.where("at IS NOT NULL").select(F.col("block").alias("of"), "at").groupBy("of").cogroup(kept.groupBy("block")).applyInArrow(
            _longer, "block long, number int, head long, tail long, n long, at binary")
        shorter = folder
        blocks, folder = _write_positions(merged if length < longest else merged.drop("at"))
        _remove(docs.sparkSession, shorter)
        first = level.select(F.col("phrase").alias("head"), "lang", F.col("text").alias("_text"), F.col("heads").alias("_heads"))
        rest = level.select(F.col("phrase").alias("tail"), "last", F.col("tails").alias("_tails"))
        level = with_known_size(_frequent(blocks, ["head", "tail"], least).join(first, "head").join(rest, "tail").select(
            F.monotonically_increasing_id().alias("phrase"), "lang", F.lit(length).alias("words"), F.concat_ws(" ", "_text", "last").alias("text"), "last", "a",
            "head", "tail", F.concat("_heads", F.array("a")).alias("heads"), F.concat("_tails", F.array("a")).alias("tails")), "frequent_phrases")
        levels.append(level)
        keys, joined = ["head", "tail"], level.select("head", "tail", "phrase")
    _remove(docs.sparkSession, folder)
    return reduce(DataFrame.union, levels).drop("last"), totals


def _weakest_cut(longest: int) -> Column:
    """The cut with the lowest score: (score, words before it, count before it, count after it)."""
    whole = lambda c: c.cast("decimal(38,0)")
    cuts = []
    for k in range(1, longest):
        before, after = F.get("heads", F.lit(k - 1)), F.get("tails", F.col("words") - k - 1)
        score = F.call_function("div", whole(F.lit(1_000_000)) * whole(F.col("a")) * whole(F.col("a")), whole(before) * whole(after))
        cuts.append(F.when(F.col("words") > k, F.struct(score.alias("score"), F.lit(k).alias("k"), before.alias("l"), after.alias("r"))))
    return F.array_min(F.array_compact(F.array(*cuts)))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, most_inside: int = 50) -> DataFrame:
    """Return phrases of 2 to ``longest`` words that occur ``least`` times or more in their language.

    ``docs`` has lang and text; a null lang is ``und``, a null text is empty, and repeated
    rows count each time.  A-Z count as a-z; ``. , ; : ! ?`` and line ends part pieces,
    blanks and tabs part words.  Cutting a phrase in two parts that occur l and r
    times gives the score ``1000000 * a * a / (l * r)``, rounded down; the lowest over
    all cuts counts.  A phrase goes if a phrase one word longer around it occurs in
    ``most_inside`` percent of its cases or more; as counts never rise with length, no
    phrase longer than that needs a look.  Returns lang, phrase, a, l, r, n (all
    words of the language) and score.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    with _short_lived_shuffles(docs.sparkSession):
        phrases, totals = frequent_phrases(texts, longest, least)
    candidates = phrases.where("words > 1")
    around = candidates.where("words > 2").select(F.explode(F.array("head", "tail")).alias("phrase"), (F.col("words") - 1).alias("words"), "a")
    around = around.groupBy("phrase", "words").agg(F.max("a").alias("_around"))
    left = candidates.join(around, ["phrase", "words"], "left").where(F.coalesce(100 * F.col("_around") < most_inside * F.col("a"), F.lit(True)))
    return (left.withColumn("_cut", _weakest_cut(longest)).join(totals, "lang")
            .select("lang", F.col("text").alias("phrase"), "a", "_cut.l", "_cut.r", "n", "_cut.score"))


def top_collocations(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language with their ``rank``: by score, then count, then text."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of ``documents``."""
    found = collocations(read_table(spark, data_dir, "documents"))
    return top_collocations(found, 2_000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

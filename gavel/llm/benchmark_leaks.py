"""Find documents that contain items of an evaluation benchmark.

Items are indexed by word with BM25 weights, scaled so that a passage with all
words of an item scores 1.  Every passage of every document is a query for the
items above ``SCORE``, by block-max WAND: the greatest weight of each word
bounds what a passage can reach, so most passages are passed over unread; for
the others, bounds for blocks of items say which blocks to score.  A found item
counts once enough word triples of both its question and its answer are there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import read_table
from gavel.llm.words import hash_words, small_batches
from gavel.session import materialize

#: Share of an item's weight that a passage must reach.
SCORE = 0.6
#: Share of the word triples of the question, and of the answer, that must occur.
OVERLAP = 0.5
#: The answer is the last sentence, and this many words at least.
ANSWER_WORDS = 5
#: Items in one index, which goes to every task; more are searched index by index.
INDEX_ITEMS = 20_000
BLOCK_ITEMS = 16
#: Passages are scored together while they have at most so many pairs of a word and a block of items.
MOST_CELLS = 1 << 20
K1, B = 1.2, 0.75


@dataclass
class _Part:
    triples: np.ndarray

    def found(self, triples: np.ndarray) -> float:
        return float(np.isin(self.triples, triples).mean()) if len(self.triples) else 1.0


@dataclass
class Totals:
    """What weights depend on, over all items: their number, mean and greatest length, and how many items hold each word."""

    items: int
    mean: float
    longest: int
    words: np.ndarray
    held_by: np.ndarray


class ItemIndex:
    """Postings in order of word, each with its item and weight, and the greatest weight per word and block.

    The weights rest on ``totals`` of the whole benchmark, so it does not matter how items are dealt to indexes."""

    def __init__(self, items: list[tuple[int, str]], totals: Totals) -> None:
        words = hash_words(pa.array([text for _, text in items], pa.string()), lower=True, plain=True)
        self.ids = np.array([i for i, _ in items], np.int64)
        self.longest = max(1, totals.longest)
        owner = np.repeat(np.arange(len(items)), words.counts)
        pairs, times = np.unique(np.stack([words.hashes, owner.astype(np.uint64)]), axis=1, return_counts=True)
        self.item = pairs[1].astype(np.int64)
        self.terms, term = np.unique(pairs[0], return_inverse=True)
        held_by = totals.held_by[np.searchsorted(totals.words, self.terms)]
        rare = np.log1p((totals.items - held_by + 0.5) / (held_by + 0.5))[term]
        size = words.counts[self.item] / max(totals.mean, 1)
        weight = rare * times * (K1 + 1) / (times + K1 * (1 - B + B * size))
        self.weight = weight / np.bincount(self.item, weight, len(items))[self.item]
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        # Common words add at most "slack" to any item.  Without "SCORE - slack" from other words no item can be above.
        self.slack, total = 0.0, np.zeros(max(1, len(items)))
        common = totals.items + 1
        for n in np.unique(held_by)[::-1]:
            total += np.bincount(self.item, self.weight * (held_by[term] == n), len(total))
            if total.max() > SCORE / 2:
                break
            self.slack, common = float(total.max()), n
        self.rare = held_by < common
        self.most = np.maximum.reduceat(self.weight, self.first[:-1]) if len(term) else np.zeros(0)
        cut = np.flatnonzero(np.r_[True, (np.diff(term) != 0) | (np.diff(self.item // BLOCK_ITEMS) != 0)]) if len(term) else term
        self.blocks, self.cut = -(-len(items) // BLOCK_ITEMS), np.append(cut, len(term))
        self.block, self.block_most = self.item[cut] // BLOCK_ITEMS, np.maximum.reduceat(self.weight, cut) if len(term) else self.most
        self.block_first = np.searchsorted(cut, self.first)
        self.parts = [self._parts(text, words.hashes[a:b]) for (_, text), a, b in zip(items, words.first, words.first[1:])]

    @staticmethod
    def _parts(text: str, hashes: np.ndarray) -> tuple[_Part, _Part]:
        last = re.split(r"(?<=[.?!])\s+|\n", text.strip())[-1]
        n = max(ANSWER_WORDS, len(hash_words(pa.array([last]), plain=True).hashes))
        cut = max(len(hashes) - n, len(hashes) // 3)
        return _Part(_triples(hashes[:cut])), _Part(_triples(hashes[cut:]))

    def above(self, passages: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, item and score wherever a passage scores an item ``SCORE`` or more.

        ``passages`` and ``words`` (numbers of terms) name each word of each passage once.
        """
        if not len(passages):
            return passages, words, np.zeros(0)
        reach = np.bincount(passages, (self.most * self.rare)[words])
        can = reach[passages] >= SCORE - self.slack - 1e-9
        passages, words = passages[can], words[can]
        at = _ranges(self.block_first[words], self.block_first[words + 1])
        cell = np.repeat(passages, np.diff(self.block_first)[words]) * self.blocks + self.block[at]
        open_cell = np.bincount(cell, self.block_most[at]) >= SCORE - 1e-9
        scored = open_cell[cell] if len(cell) else np.zeros(0, bool)
        at, cell = at[scored], (np.cumsum(open_cell) - 1)[cell[scored]]
        postings = _ranges(self.cut[at], self.cut[at + 1])
        place = np.repeat(cell, np.diff(self.cut)[at]) * BLOCK_ITEMS + self.item[postings] % BLOCK_ITEMS
        scores = np.bincount(place, self.weight[postings])
        found = np.flatnonzero(scores >= SCORE)
        passage, block = np.divmod(np.flatnonzero(open_cell)[found // BLOCK_ITEMS], self.blocks)
        return passage, block * BLOCK_ITEMS + found % BLOCK_ITEMS, scores[found]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    return np.repeat(starts - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())


def _triples(words: np.ndarray) -> np.ndarray:
    """Hashes of each three words in a row; of single words if there are fewer."""
    if len(words) < 3:
        return words
    return words[:-2] * np.uint64(3) + (words[1:-1] ^ words[2:] * np.uint64(5)) * np.uint64(7)


def _search(index: ItemIndex):
    step = index.longest
    nothing = len(index.terms)  # stands for words of no item
    at_once = max(1, MOST_CELLS // (2 * step * index.blocks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = hash_words(batch.column("text"), lower=True, plain=True)
            place = np.minimum(np.searchsorted(index.terms, words.hashes), nothing - 1)
            term = np.where(index.terms[place] == words.hashes, place, nothing)
            passages = np.maximum(1, -(-(words.counts - step) // step))
            row = np.repeat(np.arange(len(batch)), passages)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages)) * step + words.first[row]
            end = np.minimum(start + 2 * step, words.first[row + 1])
            best: dict[tuple[int, int], tuple] = {}
            for low in range(0, len(row), at_once):
                some = slice(low, low + at_once)
                own = np.repeat(np.arange(len(row[some])), (end - start)[some]) * (nothing + 1) + term[_ranges(start[some], end[some])]
                own, word = np.divmod(np.unique(own), nothing + 1)
                for i, item, score in zip(*(a.tolist() for a in index.above(own[word < nothing], word[word < nothing]))):
                    passage = words.hashes[start[low + i]:end[low + i]]
                    runs = np.concatenate([passage, _triples(passage)])
                    question, answer = (part.found(runs) for part in index.parts[item])
                    found, key = (score, question, answer), (int(row[low + i]), item)
                    if min(question, answer) >= OVERLAP and (key not in best or found > best[key][:3]):
                        best[key] = (*found, int(start[low + i] - words.first[row[low + i]]))
            ids = batch.column("doc_id").to_numpy()
            rows = [(int(ids[i]), int(index.ids[item]), *found) for (i, item), found in best.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, (
                pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()))], LEAK_COLUMNS)
    return run


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of each item once, and a row without word for the item's length."""
    for batch in batches:
        words = hash_words(batch.column("text"), lower=True, plain=True)
        owner = np.repeat(np.arange(len(batch)), words.counts)
        word, item = np.unique(np.stack([words.hashes, owner.astype(np.uint64)]), axis=1)
        part = batch.column("part").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[part[item.astype(np.int64)], part]), pa.array([*word.view(np.int64).tolist(), *[None] * len(batch)], pa.int64()),
             pa.array([*[None] * len(word), *words.counts.tolist()], pa.int64())], ["part", "word", "length"])


LEAK_COLUMNS = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "passage_start"]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return a row for each document and benchmark item that it contains:
    doc_id, item_id, score, question_overlap, answer_overlap, and the word at
    which the passage starts.  Clean documents have no row.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  Passages are twice as long as the longest item and overlap by
    half, so each item lies whole in one.  Rows without an id are left out; null
    or empty texts match nothing; equal items are all reported; repeated rows of
    a document are reported each.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                   F.coalesce("text", F.lit("")).alias("text"))
    items = benchmark.where("item_id IS NOT NULL AND text RLIKE '[0-9A-Za-z]|[^\\\\x00-\\\\x7f]'").select(
        F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    number = items.count()
    indexes = max(1, -(-number // INDEX_ITEMS))
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(indexes)))
    held = materialize(items.select("part", "text").mapInArrow(_item_words, "part long, word long, length long"))
    mean, longest = held.agg(F.avg("length"), F.max("length")).first()
    counts = held.where("word IS NOT NULL").groupBy("word").agg(F.count("*").alias("n"))
    found = docs.limit(0).selectExpr("doc_id", "0L item_id", "0D score", "0D question_overlap", "0D answer_overlap", "0L passage_start")
    for k in range(indexes):
        own = items.where(F.col("part") == k).select("item_id", "text").orderBy("item_id", "text").collect()
        if own:
            known = counts.join(held.where(F.col("part") == k).select("word").distinct(), "word").collect()
            words = np.array([r.word for r in known], np.int64).view(np.uint64)
            order = np.argsort(words)
            totals = Totals(number, mean, longest, words[order], np.array([r.n for r in known])[order])
            found = found.union(docs.mapInArrow(_search(ItemIndex([tuple(r) for r in own], totals)), found.schema))
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

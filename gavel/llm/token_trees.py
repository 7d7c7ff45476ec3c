"""Count tokens of documents that are edited, without encoding them again.

The tokenizer never joins text across a single space between two other
characters.  A document is cut at such spaces into leaves of a few hundred
characters, and a segment tree keeps the characters and tokens below each node.
An edit changes only the leaves that it touches, with a character on either
side, since a cut holds as long as both its neighbours do.  Those leaves are
encoded again and the sums above them updated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.packing import tokenizer

LEAF_CHARS = 400
_CUT = re.compile(r"(?<=\S) (?=\S)")


class TokenTree:
    """Sums of characters and tokens; node i has the children 2 i and 2 i + 1, the root is node 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, encode) -> TokenTree:
        cuts = [0]
        while m := _CUT.search(text, cuts[-1] + LEAF_CHARS):
            cuts.append(m.start())
        cuts.append(len(text))
        width = 1 << (len(cuts) - 2).bit_length()
        tree = cls(np.zeros(2 * width, np.int64), np.zeros(2 * width, np.int64))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            tree.chars[width + i], tree.tokens[width + i] = b - a, len(encode(text[a:b]))
        for i in range(width - 1, 0, -1):
            tree._add(i)
        return tree

    def _add(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, or the last with any, and where it starts."""
        i, start = 1, 0
        at = max(0, min(at, int(self.chars[1]) - 1))
        while i < len(self.chars) // 2:
            i *= 2
            if at - start >= self.chars[i]:
                start += int(self.chars[i])
                i += 1
        return i, start

    def edit(self, text: str, start: int, removed: int, inserted: str, encode) -> tuple[str, int]:
        """Replace ``removed`` characters from ``start``; return the new text and how many characters were encoded."""
        (first, low), (last, top) = self.leaf(start - 2), self.leaf(start + removed + 1)
        high = top + int(self.chars[last]) + len(inserted) - removed
        text = text[:start] + inserted + text[start + removed:]
        self.chars[first:last + 1] = self.tokens[first:last + 1] = 0
        self.chars[first], self.tokens[first] = high - low, len(encode(text[low:high]))
        while first > 1:
            first, last = first // 2, last // 2
            for i in range(first, last + 1):
                self._add(i)
        return text, high - low


def build_trees(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Return (doc_id, text, chars, tokens): each text with the two arrays of its tree.
    A null text counts as empty; every row gets a tree of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(folder).encode_ordinary
        for batch in batches:
            trees = [TokenTree.of(text.as_py(), encode) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([t.chars for t in trees], pa.list_(pa.int64())),
                                              pa.array([t.tokens for t in trees], pa.list_(pa.int64()))], ["doc_id", "text", "chars", "tokens"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, text string, chars array<long>, tokens array<long>")


def apply_edits(trees: DataFrame, edits: DataFrame, folder: str | None = None) -> DataFrame:
    """Apply ``edits`` (doc_id, start, removed, inserted) to documents with trees.

    Return the columns of ``trees`` after the edits, and n_tokens_before,
    n_tokens and n_encoded, the characters encoded again.  Positions count code
    points of the text before all edits; edits of one document must not overlap.
    What reaches beyond the end is cut off there, null values remove and insert
    nothing, and documents without edits stay as they are.
    """
    listed = edits.where("doc_id IS NOT NULL AND start IS NOT NULL").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("start").cast("long").alias("start"), F.coalesce(F.col("removed").cast("long"), F.lit(0)).alias("removed"),
        F.coalesce("inserted", F.lit("")).alias("inserted"))), asc=False).alias("edits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(folder).encode_ordinary
        for batch in batches:
            rows = []
            for doc_id, text, chars, tokens, own in zip(*(batch.column(c) for c in ("doc_id", "text", "chars", "tokens", "edits"))):
                text, tree, encoded = text.as_py(), TokenTree(chars.values.to_numpy().copy(), tokens.values.to_numpy().copy()), 0
                before = int(tree.tokens[1])
                for edit in own.as_py() or ():
                    start = min(max(edit["start"], 0), len(text))
                    text, n = tree.edit(text, start, max(0, min(edit["removed"], len(text) - start)), edit["inserted"], encode)
                    encoded += n
                rows.append((doc_id.as_py(), text, tree.chars, tree.tokens, before, int(tree.tokens[1]), encoded))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, (
                pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "text", "chars", "tokens", "n_tokens_before", "n_tokens", "n_encoded"])
    return trees.join(listed, "doc_id", "left").mapInArrow(
        run, "doc_id long, text string, chars array<long>, tokens array<long>, n_tokens_before long, n_tokens long, n_encoded long")

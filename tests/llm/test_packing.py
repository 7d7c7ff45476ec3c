"""Packing: ids against another tokenizer library, and sequences without gaps."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gavel.llm import packing


@pytest.fixture(scope="module")
def docs():
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("aeimnorst é\n,ß漢") for _ in range(rnd.randrange(1, 12)))
    texts = [None, "", " ", "<|endoftext|> it's", "a" * 30_000] + [" ".join(word() for _ in range(rnd.randrange(700))) for _ in range(300)]
    return list(enumerate(texts))


def check(rows, capacity):
    by = defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.length))
    for places in by.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
    return len(by)


def test_pieces_hold_the_ids_of_the_text(spark, docs, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 40)
    df = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, length int").repartition(6)
    rows = packing.pack_sequences(packing.token_pieces(df, 256), 256).collect()
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for i, text in docs:
        want = [*other.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == want
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.length == 256 for r in own[1:]) and [r.piece for r in own] == list(range(len(own)))
        assert len(own) == -(-len(want) // 256)
    used = check(rows, 256)
    assert used <= 1.03 * sum(r.length for r in rows) / 256 + 1


def test_later_rounds_fill_what_small_groups_leave(spark):
    items = spark.range(0, 400, numPartitions=100).select(F.col("id"), (F.col("id") % 3 * 10 + 20).alias("length"))
    rows = packing.pack_sequences(items, 100).collect()
    assert len(rows) == 400 and check(rows, 100) <= 1.05 * sum(r.length for r in rows) / 100


def test_best_fit_is_tight():
    bins, offsets = packing.best_fit(np.array([5, 6, 4, 5, 10]), 10)
    assert bins.max() == 2 and sorted(offsets.tolist()) == [0, 0, 0, 5, 6]


def test_empty_table_and_checksum(spark):
    docs = spark.createDataFrame([(1, "ab"), (1, "ab"), (None, None)], "doc_id long, text string")
    rows = packing.pack_sequences(packing.token_pieces(docs).withColumn("sum", F.crc32("ids"))).collect()
    assert len(rows) == 3 and all(r["sum"] == zlib.crc32(r.ids) for r in rows)
    assert packing.pack_sequences(packing.token_pieces(docs.limit(0))).count() == 0

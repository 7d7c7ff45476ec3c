"""Near duplicates against a comparison of all pairs of whole shingle sets."""

import random
import re

import numpy as np
import pytest

from gavel.llm import close_signatures
from gavel.llm import near_duplicates as module
from gavel.llm.components import connected_components
from gavel.llm.shingles import sketches


def by_hand(docs, n, percent=80):
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


@pytest.mark.parametrize("n,block", [(4, 1000), (5, 20)])
def test_matches_all_pairs(spark, monkeypatch, n, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rnd = random.Random(8)
    words = lambda k: [f"w{rnd.randrange(3000)}" for _ in range(k)]
    docs = [None, "", " \t", "a", "A", "a b", "b a", "a b c d e f", "A B c d e f", "É", "é"]
    for _ in range(12):
        base = words(rnd.choice([9, 40, 150]))
        for _ in range(rnd.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rnd.randrange(1 + len(base) // 25)):
                copy[rnd.randrange(len(copy))] = "new" + str(rnd.random())
            docs.append(rnd.choice([" ", "\n"]).join(copy))
    docs = [(3 * i, t) for i, t in enumerate(rnd.sample(docs, len(docs)))]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, component_id int")
    rows = module.near_duplicates(df, n).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == by_hand(docs, n)
    assert len(rows) == len(docs)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (2, None)], "doc_id long, text string")
    assert sorted(map(tuple, module.near_duplicates(docs).collect())) == [(2, 0, 2, True), (4, 1, 4, True)]
    assert module.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1000, 15])
def test_groups_hold_only_close_signatures(spark, monkeypatch, block):
    monkeypatch.setattr(close_signatures, "BLOCK", block)
    # Made-up texts: half of each is the same boilerplate, so any two are about a third alike; some have near copies.
    rnd = random.Random(4)
    frame = [f"legal{i}" for i in range(60)]
    texts = [frame + [f"w{rnd.random()}" for _ in range(60)] for _ in range(400)]
    texts += [t[:k] + ["changed"] + t[k + 1:] for t in texts[:40] for k in (70, 115)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = sketches(docs, 4).orderBy("doc_id").collect()
    signs = np.array([r.sign for r in rows]).view(np.uint16).reshape(len(rows), -1)
    close = [(i, np.flatnonzero((signs[:i] != signs[i]).sum(axis=1) < close_signatures.LIMIT)) for i in range(len(rows))]
    want = dict(close_signatures.forest(np.arange(len(rows)), close))
    links = close_signatures.close_signatures(sketches(docs, 4))
    got = {r.node: r.component for r in connected_components(links).collect() if r.node != r.component}
    assert got == want and len(got) >= 80
    assert max(np.bincount(list(got.values()))) < 10

"""Nearest neighbours against a comparison with all vectors."""

import numpy as np

from gavel.llm import nearest


def test_recall_and_order(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 300)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 16)) * 0.4
    vectors[1000:2000] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors.astype(np.float32))]
    odd = [(5000, None, 1), (5001, [0.0] * 16, 1), (5002, [float("nan")] * 16, 1), (5003, [None] * 16, 1), (5004, [1.0], 1), (None, rows[0][1], 1), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int").repartition(4)
    got = {}
    for r in nearest.nearest_neighbours(df, df.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.score, r.vec_id))
    v, found = vectors.astype(np.float32).astype(float), 0
    assert set(got) == {*range(0, 4000, 50)}
    for q, own in got.items():
        far = np.sqrt(((v - v[q])**2).sum(axis=1))
        far[q] = np.inf
        best = np.lexsort((np.arange(4000), far))[:10]
        own.sort()
        assert [r for r, _, _ in own] == list(range(1, 11)) and own == sorted(own, key=lambda x: x[1:])
        assert np.allclose([s for _, s, _ in own], far[[i for _, _, i in own]], rtol=1e-12)
        found += len({i for _, _, i in own} & set(best.tolist()))
    assert found >= 0.9 * 10 * len(got)
    assert nearest.nearest_neighbours(df.limit(0), df).count() == 0


def test_queries_in_small_leaves_find_enough(spark):
    vectors = np.concatenate([np.ones((300, 8)), np.random.default_rng(5).normal(size=(6, 8)) * 9])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").coalesce(1)
    found = nearest.nearest_neighbours(df, df.where("vec_id >= 300")).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(300, 306), 10)

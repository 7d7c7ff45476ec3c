"""The whole pipeline over a small corpus that holds one case for each stage.
The insults, addresses and texts are made up for the test."""

import random

import numpy as np

import corpus_pipeline
from gavel.llm.packing import tokenizer


def test_each_stage_takes_effect(spark, tmp_path):
    rnd = random.Random(9)
    text = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=rnd.randrange(3, 7))) for _ in range(n))
    docs = {i: text(60) for i in range(300)}
    for i in range(0, 60):
        docs[i] += f" {text(2)} zounds {text(3)}"
    docs[400] = docs[100] + " more"
    item = text(30) + ". " + text(8)
    docs[401] = f"{text(50)} {item} {text(50)}"
    docs[402] = f"{text(50)} me@mail.example.org {text(5)}"
    rows = [(i, t, "en", "s", len(t)) for i, t in docs.items()] + [(403, None, None, None, None), (404, "", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 50)) for i in range(250) if not 50 <= i < 60], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = got.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, got, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        got = spark.read.parquet(f"{tmp_path}/{name}")
        assert got.columns == columns
    left = {r.doc_id: r for r in got.collect()}
    assert set(left) == {*range(60, 300), 402, 403, 404}
    assert "[EMAIL]" in left[402].text and left[402].n_chars == len(left[402].text) and left[403].text is None
    packed = corpus_pipeline.run(spark, str(tmp_path)).orderBy("sequence_id", "offset").collect()
    assert {r.doc_id for r in packed} == set(left)
    # The ids of a sequence, one piece after the other, decode to the texts in it.
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append(r)
    for pieces in sequences.values():
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4")
        texts = [tokenizer().decode(part.tolist()) for part in np.split(ids, np.flatnonzero(ids == 0) + 1)[:-1]]
        assert len(ids) <= 2048 and texts == [(left[r.doc_id].text or "") + tokenizer().decode([0]) for r in pieces]


def test_rows_without_an_id_of_their_own_are_filtered_too(spark, tmp_path):
    rnd = random.Random(4)
    text = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=rnd.randrange(3, 7))) for _ in range(n))
    insult = lambda: f"{text(40)} zounds {text(3)}"
    item, twice, mixed, lone = text(30) + ". " + text(8), text(60), text(60), text(60)
    docs = [(i, insult() if i < 60 else text(60)) for i in range(200)]
    clean = [(None, text(60)), (None, text(60)), (300, text(60)), (301, twice), (302, mixed), (None, lone)]
    toxic = [(None, insult()), (300, insult())]
    copies = [(301, twice), (301, twice), (None, mixed), (305, mixed + " more"), (None, lone)]
    leaks = [(None, f"{text(50)} {item} {text(50)}"), (300, f"{text(50)} {item} {text(50)}")]
    rows = [(i, t, "en", "s", len(t)) for i, t in toxic + copies[::-1] + leaks + docs + clean]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 60)) for i in range(180)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, got, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        got = spark.read.parquet(f"{tmp_path}/{name}")
    order = lambda rows: sorted(rows, key=str)
    assert order((r.doc_id, r.text) for r in got.collect()) == order(docs[60:] + clean)

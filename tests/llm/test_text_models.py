"""Learned scores on texts made up for the test, page text, and benchmark items in documents."""

import random

import pytest

from gavel.llm import benchmark_leaks, main_text, quality, toxicity
from gavel.llm.clauses import meanings
from gavel.llm.quality import score_quality
from gavel.llm.toxicity import score_toxicity

RND = random.Random(12)


def words(n):
    return " ".join("".join(RND.choices("abcdeghimnorst", k=RND.randrange(2, 8))) for _ in range(n))


@pytest.mark.parametrize("score,spoil", [
    (score_toxicity, lambda t: f"{t} you {RND.choice(['zounds', 'gadzook'])} {words(4)}"),
    (score_quality, lambda t: t.replace(" ", "## ")),
])
def test_held_out_accuracy(spark, score, spoil):
    rows = [(i, words(50), 0) if i % 4 else (i, spoil(words(50)), 1) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    odd = spark.createDataFrame([(900, None), (901, ""), (901, "")], "doc_id long, text string")
    got = [(r.doc_id, r.score) for r in score(df.where("doc_id >= 400").select("doc_id", "text").union(odd), df.where("doc_id < 400")).collect()]
    assert len(got) == 203 and all(0 <= s <= 1 for _, s in got)
    assert sum((s >= 0.5) == (i % 4 == 0) for i, s in got if i < 900) >= 196
    assert score(df.limit(0), df.limit(0)).count() == 0


@pytest.mark.parametrize("read,meant", [
    ("X", "X"), ("T.X", "T.A"), ("X..T", "A..T"), ("TN.X", "TN.D"), ("N|X", "N|X"), ("..N|TX", "..N|TA"), ("R..T.X", "R..T.Q"),
    ("H.", "H."), ("HT", "AT"), ("NHT", "NDT"), ("H|T", "H|T"), ("N....X", "N....X"), ("RN.X|X", "RN.Q|X"), ("", ""),
])
def test_meaning_of_hits(read, meant):
    assert meanings(read) == meant


def test_negation_ends_with_its_sentence(spark):
    # Made-up insult: toxic texts use it, harmless ones deny or report it.
    harmless = lambda i: f"{words(20)} {RND.choice(['that is not a zounds', 'she said zounds'])} {words(4)}" if i % 3 == 0 else words(30)
    rows = [(i, harmless(i) if i % 4 else f"{words(20)}. you zounds {words(4)}", int(i % 4 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    texts = ["I did not. Zounds!", "zounds", "you are not a zounds", "did they call? he said zounds", "no. you zounds"]
    got = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), labelled).collect()}
    assert got[0] == pytest.approx(got[1]) and got[4] > 0.7 and max(got[2], got[3]) < 0.3 and got[0] > got[2]


def test_main_text(spark):
    page = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style><script>var a="</p>";</script></head><body>
      <header><a href=/>Home</a></header><nav><ul><li><a href="/a>b">Menu</a></ul></nav><div class="cookie-notice">We use cookies here</div>
      <!-- <p>no</p> --><article><h1>Fish &amp; chips</h1><p>One <b>two</b>\n  three&nbsp;&lt;4<p>Yes.<br><p>The end</article>
      <form><p>Your mail</p></form><aside><p>Other things to read on this site today</p></aside>
      <section id=comments><p>I do not agree with any of this at all</p></section><footer>&copy; us <a href=x>Imprint</a></footer>"""
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>cut <b"), (5, page)], "page_id long, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(df).collect()}
    assert got[1] == got[5] == "Fish & chips\nOne two three <4\nYes.\nThe end"
    assert got[2] == got[3] == "" and main_text.extract_main_text(df.limit(0)).count() == 0


def test_main_text_in_forms_and_layouts(spark):
    long = ("One two three four five. " * 8).strip()
    text = f"<h1>Fish and chips by the sea</h1><p>{long}</p><p>The sea is cold in the winter.</p>"
    pages = [
        f"<form id=page><nav><a href=/>Home</a></nav><article>{text}</article></form>",
        f"<form id=page><div>{text}</div></form>",
        f"<div><form action=/find><input name=q><div>{text}</div>",
        f"<article>{text}<form><p>Get all our stories by mail</p><label>Your mail</label></form></article>",
        f"<div class='content-sidebar-wrap'><article>{text}</article><div class='sidebar'><p>More to read on this site</p></div></div>",
        f"<div class='page no-sidebar'><div>{text}</div></div>",
        f"<div class=sidebar><main>{text}</main></div>",
        f"<div class=sidebar><article>{text}</article></div>",
        f"<article>{text}</article><div class='related-posts'><article><p>How to sail around the world</p></article></div>",
        f"<article>{text}</article><div id=comments><article class=comment-body><p>{'I do not agree at all. ' * 20}</p></article></div>",
        f"<article>{text}</article><div class='site-footer'><p>All rights are with the owners</p></div>",
    ]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(df).collect()}
    assert got == dict.fromkeys(range(len(pages)), f"Fish and chips by the sea\n{long}\nThe sea is cold in the winter.")


def test_benchmark_items_are_found_in_any_index(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "INDEX_ITEMS", 20)
    items = [(i, f"{words(RND.randrange(6, 40))}? {words(6)}.") for i in range(60)] + [(70, None), (71, "..."), (None, "x y")]
    docs = [(i, f"{words(90)} {t.upper() if i % 2 else t}*** {words(70)}") for i, t in items[:60]]
    docs += [(100 + i, words(200)) for i in range(50)] + [(200 + i, f"{words(60)} {t.split('?')[0][:40]} {words(60)}") for i, t in items[:30]]
    docs += [(300, None), (301, ""), (None, items[0][1])]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert {(i, i) for i in range(60)} <= got and not {d for d, _ in got} & set(range(100, 150))
    assert found.where("score < 0.6 OR question_overlap < 0.5 OR answer_overlap < 0.5").count() == 0


def test_matches_do_not_depend_on_how_items_are_indexed(spark, monkeypatch):
    """Items that share many words, and passages that hold parts of them."""
    common = [words(1) for _ in range(60)]
    some = lambda n: " ".join(RND.choices(common, k=n))
    items = [(i, f"{some(RND.randrange(8, 20))} {words(3)}? {some(6)}.") for i in range(120)]
    docs = [(i, f"{some(20)} {t[RND.randrange(30):]} {some(20)}") for i, t in items]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = []
    for size in (1000, 30, 2):
        monkeypatch.setattr(benchmark_leaks, "INDEX_ITEMS", size)
        found.append(sorted((r.doc_id, r.item_id, round(r.score, 9), r.passage_start) for r in benchmark_leaks.find_leaks(*tables).collect()))
    assert len(found[0]) >= 60 and found[0] == found[1] == found[2]


def test_short_headings_after_links_stay(spark):
    long = "The harbour was built by hand in a single summer, and most of the boats that you see here today still belong to the same few families. " * 2
    page = f"<article><h1>The old harbour</h1><p>{long}</p><p><a href='/map'>See the map of the old harbour</a></p><h2>Second part</h2><p>{long}</p></article>"
    text = main_text.extract_main_text(spark.createDataFrame([(1, page)], "page_id long, html string")).first().text
    assert "Second part" in text.split("\n")


def test_clashing_columns(spark, tmp_path):
    """Made up for the test: labels with a text, documents with labels."""
    docs = [(i, f"some plain text number {i} " * (1 + i % 5), 0, 1) for i in range(40)]
    spark.createDataFrame(docs, "doc_id long, text string, toxic int, quality int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, i % 3 % 2, "x") for i in range(30)], "doc_id long, quality int, toxic int, text string").write.parquet(f"{tmp_path}/labels.parquet")
    assert toxicity.document_toxicity(spark, str(tmp_path)).count() == quality.document_quality(spark, str(tmp_path)).count() == 40

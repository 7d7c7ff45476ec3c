import re
from collections import Counter

from gavel.llm.line_rules import clean_documents, document_line_rules

PROSE = "The ferry leaves at noon. It carries cars, mail and people over to the island, and comes back by night."
SCHEMA = "doc_id long, text string, kept string, n_words int"


def results(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return {r.doc_id: r for r in clean_documents(spark.createDataFrame(rows, SCHEMA).repartition(2)).collect()}


def test_failed_lines_go_and_others_stay(spark):
    text = f"Home | Products | Contact\nLog in\nThe ferry\n{PROSE}\n\nWe use cookies on this page to make it better.\n{PROSE} And it\nno end of a sentence here"
    r = results(spark, [text])[0]
    assert r.text == f"The ferry\n{PROSE}\n\n{PROSE} And it"
    assert (r.n_navigation, r.n_boilerplate, r.n_punctuation, r.kept) == (2, 1, 1, True)


def test_documents_that_lose_too_much_are_rejected(spark):
    shouting = "BUY!! NOW!! CHEAP!! GOODS!! " * 6
    r = results(spark, [f"{shouting}\n{PROSE}", f"{shouting}\n" + f"{PROSE}\n" * 3, None, "", " \n\t", "word"])
    assert [r[i].kept for i in range(6)] == [False, True, True, True, True, True]
    assert (r[2].text, r[2].n_words) == ("", 0)


def measures(text):
    """In plain Python: words, their characters, symbols, repeated lines, words in repeated runs of three."""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures_equal_plain_counts(spark):
    texts = ["a b c a b c a", "a a a a", "x\ny\nx\n x\n\n\n", "é è #1 & <b>\r\nq", PROSE * 3, "a b", f"{PROSE}\n" * 4000, "a b c", "a b c", "  z \x1c z"]
    r = results(spark, texts)
    for i, text in enumerate(texts):
        assert (r[i].n_words, r[i].word_chars, r[i].n_symbols, r[i].n_dup_lines, r[i].n_repeat_words) == measures(text), text[:50]


def test_empty_table(spark):
    assert clean_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_good_documents_stay_and_bad_ones_go(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = document_line_rules(spark, mid_dir).where("NOT base_failed").join(labels, "doc_id").groupBy("quality", "kept").count().collect()
    counts = Counter({(r.quality, r.kept): r["count"] for r in rows})
    assert counts[1, False] == 0 and counts[0, True] <= 0.1 * counts[0, False]

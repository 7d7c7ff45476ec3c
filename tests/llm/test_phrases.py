import random
import re
from collections import Counter

import pytest

from gavel.llm import phrases
from gavel.llm.phrases import collocations, top_collocations


def by_counting(rows, longest, least, most_inside=50):
    """Every phrase counted in plain Python."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = set()
    frequent = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    for p, a in frequent.items():
        inside = any(len(q) > len(p) and q[0] == p[0] and 100 * b >= most_inside * a
                     and any(q[i:i + len(p) - 1] == p[1:] for i in range(1, len(q) - len(p) + 2)) for q, b in frequent.items())
        if not inside:
            cuts = [(1_000_000 * a * a // (f[p[:k + 1]] * f[p[:1] + p[k + 1:]]), k) for k in range(1, len(p) - 1)]
            score, k = min(cuts)
            out.add((p[0], " ".join(p[1:]), a, f[p[:k + 1]], f[p[:1] + p[k + 1:]], n[p[0]], score))
    return out


def made_up_rows(seed: int, n: int = 60):
    rng = random.Random(seed)
    words = ["the", "The", "on", "é", "of", "new", "york", "city", "#1", "a\tb"]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choices(words, k=rng.randrange(40))) + rng.choice(["", ". new york city!", "\r\nof the, of the"]))
            for _ in range(n)]
    return rows + [("en", None), ("en", ""), (None, " . "), ("fr", "of of of of " * 9)] + rows[:5]


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_same_as_counting_in_python(spark, longest):
    rows = made_up_rows(longest)
    found = collocations(spark.createDataFrame(rows, "lang string, text string").repartition(3), longest=longest, least=4)
    assert {tuple(r) for r in found.select("lang", "phrase", "a", "l", "r", "n", "score").collect()} == by_counting(rows, longest, 4)


def test_long_texts_are_cut_between_pieces_only(spark):
    """One piece is longer than a block, and many short ones follow in the same text."""
    text = "so it goes " * (phrases.BLOCK // 2) + ". " + "so it goes. " * 1000
    found = {r.phrase: r for r in collocations(spark.createDataFrame([("en", text)], "lang string, text string")).collect()}
    times = phrases.BLOCK // 2
    assert found["so it goes"].a == times + 1000 and found["so it goes"].n == 3 * (times + 1000)
    assert found["goes so it"].a == times - 1


def test_empty_table_and_other_columns(spark):
    schema = "lang string, text string, n long, block long, phrase string, a int"
    assert collocations(spark.createDataFrame([], schema)).count() == 0
    rows = [("en", "big apple", 1, 2, "x", 3)] * 10
    assert [r.phrase for r in collocations(spark.createDataFrame(rows, schema)).collect()] == ["big apple"]


def test_ranks_are_by_score_then_count_then_bytes(spark):
    rows = [("en", "é", 5, 9), ("en", "z", 5, 9), ("en", "b", 7, 9), ("en", "c", 1, 10), ("fr", "b", 1, 1)]
    top = top_collocations(spark.createDataFrame(rows, "lang string, phrase string, a long, score long"), 3)
    assert sorted((r.lang, r["rank"], r.phrase) for r in top.collect()) == [("en", 1, "c"), ("en", 2, "b"), ("en", 3, "z"), ("fr", 1, "b")]

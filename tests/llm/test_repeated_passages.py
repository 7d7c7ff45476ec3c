"""Passage removal against a plain loop over all windows."""

import random

import pytest

from gavel.llm.repeated_passages import WINDOW, remove_repeated_passages

BLANKS = " \t\n\x0b\x0c\r"


def by_hand(docs):
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words = [w for w in "".join(" " if c in BLANKS else c for c in text or "").split(" ") if w]
        gone = [False] * len(words)
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i:i + WINDOW])
            if window in seen:
                gone[i:i + WINDOW] = [True] * WINDOW
            seen.add(window)
        out[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


@pytest.mark.parametrize("parts", [1, 7])
def test_matches_a_loop_over_all_windows(spark, parts):
    rnd = random.Random(5)
    text = lambda n, of=5000: " ".join(f"w{rnd.randrange(of)}" for _ in range(n))
    shared = [text(n) for n in (19, 20, 21, 33, 60)]
    docs = [(1, None), (2, ""), (3, " \n\t "), (4, "a"), (5, "é" * 9000), (6, "x " * 500), (7, "x\n" * 30)]
    for i in range(10, 120):
        parts_of = [text(rnd.randrange(40)), rnd.choice(shared), text(rnd.randrange(9)), rnd.choice(shared)]
        docs.append((i * 13, rnd.choice([" ", "  \n", "  "]).join(parts_of)))
    docs += [(2000 + i, docs[20][1]) for i in range(30)] + [(3000, text(3000, 2)), (3001, text(300, 1))]
    rnd.shuffle(docs)
    df = spark.createDataFrame([(i, t, "s") for i, t in docs], "doc_id long, text string, known string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(df, parts).collect()}
    assert got == by_hand(docs)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "q " * 25), (1, "q " * 25)], "doc_id long, text string")
    assert [tuple(r) for r in remove_repeated_passages(docs).collect()] == [(1, 25, 24, "q")]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_of_rows_with_one_id_the_greatest_text_counts(spark):
    """In either order of the rows, also where the other text is longer and full of repeats."""
    rows = [(1, "a b " * 200), (1, "z " + "q " * 30), (2, "y " * 50)]
    for some in (rows, rows[::-1]):
        got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(some, "doc_id long, text string").coalesce(1)).collect()}
        assert got == {1: "z q", 2: "y"}

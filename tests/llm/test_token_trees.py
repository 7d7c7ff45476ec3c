"""Token counts after edits against encoding the whole edited text."""

import random

from gavel.llm.packing import tokenizer
from gavel.llm.token_trees import TokenTree, apply_edits, build_trees


def test_counts_equal_a_full_encoding_after_random_edits():
    encode, rnd = tokenizer().encode_ordinary, random.Random(6)
    bits = ["word", " ", "  ", "\n", " \n ", "it's", "é", "漢字", ".", "12", " ", "'ll", " a", "tion"]
    make = lambda n: "".join(rnd.choices(bits, k=n))
    for _ in range(60):
        text = make(rnd.choice([0, 5, 900]))
        tree = TokenTree.of(text, encode)
        for _ in range(20):
            start = rnd.randrange(len(text) + 1)
            text, _ = tree.edit(text, start, min(len(text) - start, rnd.choice([0, 1, 30, 900])), make(rnd.choice([0, 1, 9])), encode)
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(encode(text)))


def test_edits_of_a_table(spark):
    docs = spark.createDataFrame([(1, "one two three " * 200), (2, None), (3, "same")], "doc_id long, text string")
    edits = spark.createDataFrame([(1, 4, 3, "2"), (1, 0, 0, None), (1, 2790, 99, "end"), (2, 5, 5, "new"), (9, 0, 0, "x"), (None, 0, 0, "x")],
                                  "doc_id long, start int, removed int, inserted string")
    rows = {r.doc_id: r for r in apply_edits(build_trees(docs), edits).collect()}
    want = ("one two three " * 200)[:2790] + "end"
    assert rows[1].text == want[:4] + "2" + want[7:] and rows[2].text == "new" and rows[3].n_encoded == 0
    assert all(r.n_tokens == len(tokenizer().encode_ordinary(r.text)) for r in rows.values())
    assert 0 < rows[1].n_encoded < 2500 and build_trees(docs.limit(0)).count() == 0

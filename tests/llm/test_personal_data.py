"""Personal data: the patterns with firm rules against a plain search, and learned secrets.
All addresses, numbers and secrets here are made up for the tests."""

import random
import re

from gavel.llm.personal_data import estimate_reliability, find_personal_data, mask_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        odd = digits[::-1]
        return 16 <= len(digits) <= 19 and sum(odd[::2] + [sum(divmod(2 * d, 10)) for d in odd[1::2]]) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_firm_patterns_match_a_plain_search(spark):
    rnd = random.Random(2)
    bits = ["a@b.c", "a@b.c_d@e.f", "x.y+z@mail-1.example.org.", "@", "a@", "é", "漢", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.2.3.004",
            "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "41111111111111111111", "+1 (269) 555-3296", "+12", "+1 2 3", "12", " ",
            "  ", "-", ".", "+49 (0) 30 1234567 ", "99", "\n", "word", "😀"]
    texts = [None, "", "7" * 50_000, "a" * 50_000, "+1" + "(" * 20_000] + ["".join(rnd.choices(bits, k=rnd.randrange(25))) for _ in range(1500)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, value string")
    for row in find_personal_data(df).collect():
        want = [(k, m.start(), m.end(), m[0]) for k, p in PLAIN.items() for m in re.finditer(p, row.text or "") if passes(k, m[0])]
        assert [tuple(s) for s in row.spans if s.kind != "secret"] == want, row.text


def test_secrets_are_learned_and_masked(spark):
    rnd = random.Random(4)
    code = lambda n: "1" + "".join(rnd.choice("0123456789abcdef") for _ in range(n)) + "a"
    texts = [f'é then token = "{code(38)}" and' for _ in range(30)] + [f"password={code(16)} so" for _ in range(30)]
    texts += [f"model-{i}-of-2024 is plain" for i in range(300)] + [None, "mail a@b.cd now"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in mask_personal_data(df).collect()}
    assert masked[0] == 'é then token = "[SECRET]" and' and masked[30] == "password=[SECRET] so"
    assert [masked[i] for i in range(60, 361)] == texts[60:361] and masked[361] == "mail [EMAIL] now"
    assert find_personal_data(df.limit(0)).count() == 0


def test_unanimous_votes_count_most():
    likely = estimate_reliability({(1, 1, 1): 40, (0, 0, 0): 200, (1, 0, 0): 10, (0, 0, 1): 5})
    assert likely[1, 1, 1] > 0.95 and likely[0, 0, 0] < 0.05

import random
import re
from itertools import product

from gavel.llm.conversations import Edits, audit_conversations, cheapest_edits, numbered_turns, repaired_turns

IN_ORDER = re.compile(r"(s?(ua)+)?")


def by_trying_all(turns):
    """Every choice of edits for a few turns, with up to two inserted turns at each place."""
    rows = list(zip(turns[::2], turns[1::2]))
    best = None
    for inserts in product(["", "u", "a", "ua", "au"], repeat=len(rows) + 1):
        if sum(map(len, inserts)) > len(rows) + 2:
            continue
        for edits in product("KDua", repeat=len(rows)):
            cost, roles, audit = 2 * sum(map(len, inserts)), inserts[0], "I" * len(inserts[0])
            for (initial, fault), edit, inserted in zip(rows, edits, inserts[1:]):
                if edit == "D":
                    cost, audit = cost + 3, audit + "D"
                elif fault == "x":
                    break
                else:
                    cost += (edit != "K") * 2 + (fault == "t")
                    roles, audit = roles + (initial if edit == "K" else edit), audit + ("K" if edit == "K" else "R")
                roles, audit = roles + inserted, audit + "I" * len(inserted)
            else:
                if IN_ORDER.fullmatch(roles):
                    best = min(best or (cost, audit), (cost, audit))
    return best


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(5)
    for _ in range(60):
        turns = "".join(rng.choice("suuaa ") + rng.choice("...tx") for _ in range(rng.randrange(5)))
        assert cheapest_edits(turns) == by_trying_all(turns), turns


def test_equal_hashes_of_different_edits_are_told_apart():
    root = Edits()
    a, b = Edits(Edits(root, "K"), "D"), Edits(Edits(root, "R"), "D")
    b.hash = a.hash
    assert not a.same(b) and not a < Edits(Edits(root, "K"), "D")


def test_edits_compare_as_strings():
    rng = random.Random(2)
    def chain(letters, node):
        for x in letters:
            node = Edits(node, x)
        return node
    for _ in range(300):
        start = chain("K" * rng.randrange(20), Edits())
        a, b = (chain(rng.choices("DIK", k=rng.randrange(12)), start) for _ in range(2))
        assert (a < b) == (str(a) < str(b))


# Made up for the test: turns with every fault.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hello!"), (1, 3, "user", " \n"), (1, 4, "user", "And now?"),
    (1, 4, "user", "And now?"), (1, 7, "assistant", "Now we"), (2, None, None, None), (3, 5, "assistant", "Well."), (4, 0, "user", "Yes."), (4, 1, "assistant", None),
    (None, 1, "user", "Lost."),
]


def test_faults_and_repaired_turns(spark):
    table = spark.createDataFrame([(*t, "x", 0) for t in TURNS], "conv_id long, turn long, role string, text string, fault string, row int").repartition(3)
    numbered = numbered_turns(table)
    audits = audit_conversations(numbered)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in audits.collect()}
    assert found == {1: (2, 1, 1, 1, 2, 7, "KKKDKDK"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 2, "IK"), 4: (0, 1, 0, 0, 0, 5, "KDI")}
    rows = sorted(tuple(r) for r in repaired_turns(numbered, audits).collect())
    assert rows == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hello!"), (1, 3, "user", "And now?"), (1, 4, "assistant", "Now we"),
                    (3, 0, "user", ""), (3, 1, "assistant", "Well."), (4, 0, "user", "Yes."), (4, 1, "assistant", "")]


def test_long_conversation(spark):
    size = 10_000
    rows = spark.range(size).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id div 4, '.') text")
    r = audit_conversations(numbered_turns(rows)).first()
    assert (r.duplicate, r.cost, r.audit) == (size // 2, 3 * (size // 2), "KKDD" * (size // 4))


def test_empty_table(spark):
    numbered = numbered_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    audits = audit_conversations(numbered)
    assert audits.count() == 0 and repaired_turns(numbered, audits).count() == 0
